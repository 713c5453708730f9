"""SimHash fingerprints of texts, and search within a Hamming radius.

A text's terms are its pairs of neighbouring words, weighted by their length. Each
bit of a term's 128-bit hash votes for or against the same bit of the fingerprint, so
texts with common terms get fingerprints with few differing bits. All steps are
DataFrame expressions.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.tables import shuffle_partitions

BITS = 128
#: Holds 99 % of the texts whose word pairs overlap by 0.8 (measured: 18 bits apart on average); unrelated texts are about 64 apart.
RADIUS = 30
#: A block table finds rows that differ in at most this many bits of its block.
FLIPS = 2
#: The least share of fingerprints exactly at the radius that block tables find; nearer ones are found more often.
RECALL = 0.9
#: Two votes are summed in one number: the upper and the lower 32 bits.
LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, ``high``, ``low``): the two halves of each text's fingerprint.

    Rows with one id are one text. A null text and one without words have the
    fingerprint 0; a single word is a term of its own. A null id is an id like others.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    pairs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))
    terms = texts.select(F.col(id_col).alias("id"), words.alias("words")).select("id", F.explode_outer(pairs).alias("term"))
    terms = terms.select("id", F.col("term.word").alias("word"), F.col("term.next").alias("next"))
    weight = F.coalesce(F.length("word") + F.length("next"), F.lit(0)).cast("long")
    terms = terms.select("id", weight.alias("weight"), F.xxhash64("word", "next").alias("high"), F.xxhash64("next", "word").alias("low"))
    votes = [F.sum(F.shiftright(half, bit).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"{half}{bit}") for half in ("high", "low") for bit in range(32)]
    sums = terms.groupBy("id").agg(F.sum("weight").alias("weight"), *votes)

    def half(name: str) -> Column:
        value = F.lit(0).cast("long")
        for bit in range(32):
            lanes = {bit: F.col(f"{name}{bit}").bitwiseAND(F.lit(0xFFFFFFFF)), bit + 32: F.shiftrightunsigned(f"{name}{bit}", 32)}
            for place, votes_for in lanes.items():
                value = value.bitwiseOR(F.when(2 * votes_for > F.col("weight"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(0))
        return value

    return sums.select(F.col("id").alias(id_col), half("high").alias("high"), half("low").alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """The number of differing bits."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - distance(high, low, other_high, other_low) / BITS


def blocks(rows: int, radius: int) -> list[list[int]]:
    """The bits (0 to 127) that each block table looks at.

    Every permutation of the bits is cut into blocks that have no bit in common. Blocks
    get wider as the index grows, so a lookup meets about as many unrelated rows at any
    size, and there are as many tables as ``RECALL`` needs.
    """
    width = min(max(16, (rows - 1).bit_length()), BITS // 2)
    chance = sum(math.comb(width, k) * math.comb(BITS - width, radius - k) for k in range(min(FLIPS, radius) + 1)) / math.comb(BITS, radius)
    count = 1 if chance >= 1 else math.ceil(math.log(1 - RECALL) / math.log(1 - chance))
    draw, found = random.Random(128), []
    while len(found) < count:
        order = draw.sample(range(BITS), BITS)
        found += [order[start : start + width] for start in range(0, BITS - width + 1, width)]
    return found[:count]


def _bits(places: list[int]) -> tuple[Column, Column]:
    """The two halves of a fingerprint in which just these bits are set."""
    value = sum(1 << place for place in places)
    halves = value >> 64, value & (1 << 64) - 1
    high, low = (F.lit(half - (1 << 64) if half >> 63 else half).cast("long") for half in halves)
    return high, low


def neighbour_counts(queries: DataFrame, index: DataFrame, id_col: str, radius: int = RADIUS) -> DataFrame:
    """(id, ``n_near``): how many index rows block tables find within ``radius`` bits of each query.

    Each table keys the index by one block of its bits. A query looks up its own block
    and every block that differs in up to ``FLIPS`` bits, so only rows that agree in a
    block are compared in full. A pair counts in the first table that finds it. Equal
    fingerprints are one row with a count, on both sides. ``near_fingerprints`` misses
    nothing, but compares all pairs.
    """
    tables = [(places, *_bits(places)) for places in blocks(index.count(), radius)]
    masks = F.array(*[F.struct(F.lit(t).alias("table"), high.alias("high"), low.alias("low")) for t, (_, high, low) in enumerate(tables)])
    flips = []
    for places, _, _ in tables:
        single = [_bits([]), *(_bits([place]) for place in places)]
        flips.append(F.array(*[F.struct(F.lit(i).alias("place"), high.alias("high"), low.alias("low")) for i, (high, low) in enumerate(single)]))

    def key(high: Column, low: Column) -> Column:
        return F.xxhash64("mask.table", high.bitwiseAND(F.col("mask.high")), low.bitwiseAND(F.col("mask.low"))).alias("key")

    counted = index.groupBy("high", "low").agg(F.count("*").alias("rows"))
    stocked = counted.withColumn("mask", F.explode(masks)).select(key(F.col("high"), F.col("low")), "mask.table", "high", "low", "rows")

    wanted = queries.select(F.col("high").alias("q_high"), F.col("low").alias("q_low")).distinct()
    probes = wanted.withColumn("mask", F.explode(masks)).withColumn("flips", F.element_at(F.array(*flips), F.col("mask.table") + 1))
    probes = probes.withColumn("one", F.explode("flips")).withColumn("two", F.explode("flips"))
    probes = probes.where("one.place < two.place or two.place = 0 and one.place = 0")
    flipped = [F.col(f"q_{half}").bitwiseXOR(F.col(f"one.{half}")).bitwiseXOR(F.col(f"two.{half}")) for half in ("high", "low")]
    probes = probes.select(key(*flipped), "q_high", "q_low")

    high, low = F.col("high").bitwiseXOR(F.col("q_high")), F.col("low").bitwiseXOR(F.col("q_low"))
    finds = [F.when(F.bit_count(high.bitwiseAND(h)) + F.bit_count(low.bitwiseAND(l)) <= FLIPS, t) for t, (_, h, l) in enumerate(tables)]
    # Spark judges the probes by the few queries they come from and would broadcast them all.
    pairs = stocked.join(probes.hint("merge"), "key").where(F.bit_count(high) + F.bit_count(low) <= radius).where(F.col("table") == F.coalesce(*finds))
    found = pairs.groupBy("q_high", "q_low").agg(F.sum("rows").alias("n_near"))
    return queries.join(found, (F.col("high") == F.col("q_high")) & (F.col("low") == F.col("q_low"))).select(id_col, "n_near")


def near_fingerprints(queries: DataFrame, index: DataFrame, id_col: str, radius: int = RADIUS) -> DataFrame:
    """(id, ``n_near``): how many index rows lie within ``radius`` bits of each query.

    Every query is compared with every fingerprint, so none is missed, and the work grows
    with both: this is for small tables and for measuring ``neighbour_counts``. Equal
    fingerprints are one row with a count, on both sides.
    """
    counted = index.groupBy("high", "low").agg(F.count("*").alias("rows")).repartition(shuffle_partitions(index), "high", "low")
    wanted = queries.select(F.col("high").alias("q_high"), F.col("low").alias("q_low")).distinct()
    pairs = counted.join(wanted, distance(F.col("high"), F.col("low"), F.col("q_high"), F.col("q_low")) <= radius)
    found = pairs.groupBy("q_high", "q_low").agg(F.sum("rows").alias("n_near"))
    return queries.join(found, (F.col("high") == F.col("q_high")) & (F.col("low") == F.col("q_low"))).select(id_col, "n_near")
