"""Mixing sources to target weights by a low-discrepancy schedule.

Every source is one shuffled stream of words, cut into blocks of equal length.
Slot t of the mix belongs to the source whose share of [0, 1) holds the point
frac(t * golden ratio), so any stretch of the mix is close to the weights. The k-th
slot of a source takes its k-th block, starting over at the end of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.llm.tables import preceding_total, stored

BLOCK_WORDS = 512
WEIGHTS = (5, 2, 1)
#: Cells of [0, 1) that link points with source shares, and slots ranked in one window.
CELLS = 4096
SLOTS_TOGETHER = 65_536
GOLDEN = 0.6180339887498949


def _key(source: Column) -> Column:
    """A source name that is never null; null sorts last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def source_targets(sizes: DataFrame, total_share: float, most: float) -> DataFrame:
    """(``key``, ``source_size``, ``target``) per source.

    Weights repeat along the ordered sources. Sources are filled in proportion to their
    weight; one that reaches ``most`` times its size stops and leaves the rest to the
    others. Windows without keys run over one row per source.
    """
    sums = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("key")) - 1
    weights = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    rows = sums.withColumn("weight", weights).withColumn("limit", F.col("source_size") * most)
    everything = Window.partitionBy()
    # By rising limit per weight, a source is full if the level reached without it would exceed its limit.
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("amount", F.sum("source_size").over(everything) * F.lit(total_share))
    rows = rows.withColumn("left", F.col("amount") - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0)))
    rows = rows.withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0)))
    rows = rows.withColumn("level", F.col("left") / F.col("open_weight"))
    rows = rows.withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    rows = rows.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")))
    return rows.select("key", "source_size", "target")


def _slots(targets: DataFrame, count: int) -> DataFrame:
    """(``key``, ``turn``, ``slot``): the slots of the mix and their rank within their source."""
    total = F.sum("target").over(Window.partitionBy())
    end = F.sum("target").over(Window.orderBy("key")) / total
    shares = targets.where("target > 0").select("key", end.alias("end"), (end - F.col("target") / total).alias("start"))
    cells = F.sequence(F.floor(F.greatest("start", F.lit(0.0)) * CELLS), F.floor(F.col("end") * CELLS))
    shares = shares.withColumn("cell", F.explode(cells))
    slots = targets.sparkSession.range(count).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("point"))
    dealt = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(shares, "cell").where("point >= start and point < end")
    dealt = dealt.select("key", "slot", F.lit(1).alias("one"))
    return preceding_total(dealt, "key", F.floor(F.col("slot") / SLOTS_TOGETHER), ["slot"], "one", "turn").select("key", "turn", "slot")


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", total_share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents and the schedule of the mix.

    Sizes: id, ``size`` (words; null text: 0), ``source_size``, ``target`` (words that the
    mix takes from the source). Schedule: id, ``slot``, ``epoch``, ``first_word``,
    ``n_words``, one row per piece of a document in a slot. A null source is a source of
    its own; a document without words is in no slot. The order is drawn from a hash of
    the id, so reruns agree. Rows repeated with one id are each in the mix and counted
    together; other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(id_col).alias("id"), _key(F.col(source_col)).alias("key"), words.alias("size")), "sizes")
    targets = stored(source_targets(sizes, total_share, most), "targets")

    drawn = sizes.where("size > 0").withColumn("draw", F.xxhash64("id", F.lit("mix")))
    placed = preceding_total(drawn, "key", F.shiftright("draw", 52), ["draw", "id", "size"], "size", "start").join(targets, "key")
    # The stream repeats: epoch e of a document lies source_size * e words further on.
    epochs = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)))
    begin = F.col("start") + F.col("epoch") * F.col("source_size")
    epochs = epochs.withColumn("begin", begin).withColumn("stop", F.least(begin + F.col("size"), F.floor("target"))).where("stop > begin")
    turns = F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("stop") - 1) / BLOCK_WORDS))
    pieces = epochs.withColumn("turn", F.explode(turns))
    first = F.greatest("begin", F.col("turn") * BLOCK_WORDS)
    last = F.least("stop", (F.col("turn") + 1) * BLOCK_WORDS)
    pieces = pieces.select("id", "key", "turn", "epoch", (first - F.col("begin")).alias("first_word"), (last - first).alias("n_words"))

    count = targets.agg(F.sum(F.ceil(F.col("target") / BLOCK_WORDS))).first()[0] or 0
    # Points that fall short of a source's share leave its last blocks to the end of the mix.
    slot = F.coalesce("slot", F.lit(count) + F.col("turn"))
    schedule = pieces.join(_slots(targets, count), ["key", "turn"], "left").withColumn("slot", slot)
    sizes = sizes.join(targets, "key").select(F.col("id").alias(id_col), "size", "source_size", "target")
    return sizes, schedule.select(F.col("id").alias(id_col), "slot", "epoch", "first_word", "n_words")


def words_taken(sizes: DataFrame, schedule: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The sizes with ``taken``: the words that the mix takes from each document, repeats counted."""
    unused = sizes.withColumn("n_words", F.lit(0).cast("long"))
    used = schedule.select(id_col, "n_words")
    sums = unused.unionByName(used, allowMissingColumns=True).groupBy(id_col)
    return sums.agg(F.sum("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"), F.sum("n_words").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The input rows as often as the mix takes them, with all their columns.

    At most one document per source is taken in part; it counts when at least half of
    it is taken. Documents without words are left out.
    """
    taken = words_taken(*mixture(docs, id_col, text_col, source_col, total_share, most), id_col)
    copies = taken.where("size > 0").select(id_col, F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies, id_col).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*[F.col(name) for name in docs.columns])
