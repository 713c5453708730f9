"""Near-duplicate documents by a chosen-path set similarity join.

Each document becomes its set of word shingles. In every one of several
independent trees, a document's path is a list of minwise tokens of its set, so
two sets with similarity J share each further token with probability J. Rows
sorted by path form the tree: nodes branch until they are small, and small nodes
are compared exhaustively on one-bit minwise sketches. Pairs that look similar
are confirmed on their full sets.

A group of n near copies would give n^2 pairs. Therefore there are two passes:
first each document proposes only its best partners, then new trees, by other hash
functions, propose all similar pairs that the confirmed links have left in different
groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.llm.components import components
from ledgerlane.llm.tables import shuffle_partitions, split_by_ids, stored, without_ids
from ledgerlane.llm.words import WordHashes, shingle_hashes, texts

TREES = 12
DEPTH = 8
#: Bits of a sketch in the first pass over all documents, and in the second over those with similar partners.
SKETCH_BITS, FINE_BITS = 256, 2048
#: Nodes up to this many documents are compared without further branching.
SMALL_NODE = 64
PARTNERS = 2
_SEEDS = np.random.default_rng(20).integers(1, 2**32, (FINE_BITS, 2), dtype=np.uint64).astype(np.uint32)


def _minwise(shingles: np.ndarray, functions: int) -> np.ndarray:
    """The smallest value of each hash function over a set of shingle hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    factors, terms = _SEEDS[:functions, 0] | np.uint32(1), _SEEDS[:functions, 1]
    least = np.full(functions, 0xFFFFFFFF, np.uint32)
    for part in np.array_split(values, len(values) * functions // 250_000 + 1):
        if len(part):
            np.minimum(least, (part[:, None] * factors + terms).min(0), out=least)
    return least


def _floor(percent: int, bits: int) -> float:
    """Estimates from here on are followed up: four standard errors below the wanted similarity."""
    return percent / 100 - 8 * (0.09 / bits) ** 0.5


def _sketcher(shingle_words: int, functions: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, paths, bits = [], [], [], []
            for text in texts(batch.column(1)):
                shingles = shingle_hashes(hashes.of(text.lower().split()), shingle_words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                least = _minwise(shingles, functions)
                # The last functions: the two passes have different numbers of them, so each grows trees of its own.
                paths.append(least[-TREES * DEPTH :].astype(">u4").tobytes())
                bits.append(np.packbits((least * np.uint32(0x9E3779B1)) >> np.uint32(31)).tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(paths, pa.binary()), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_key", "paths", "bits"])

    return sketch


def _nodes(paths: np.ndarray) -> Iterator[slice]:
    """Runs of rows to compare: the first small node on each branch, or its full depth."""
    same = np.cumprod(paths[1:] == paths[:-1], axis=1).sum(1)
    waiting = [(0, len(paths), 1)]
    while waiting:
        start, end, depth = waiting.pop()
        cuts = np.flatnonzero(same[start : end - 1] < depth) + start + 1
        for a, b in zip([start, *cuts], [*cuts, end]):
            if b - a > SMALL_NODE and depth < paths.shape[1]:
                waiting.append((a, b, depth + 1))
            elif b - a > 1:
                yield slice(a, b)


def _pair_finder(floor: float, first_pass: bool) -> Callable:
    def similar(ids: np.ndarray, bits: np.ndarray, groups: np.ndarray) -> Iterator[tuple]:
        step = max(1, 500_000 // len(ids))
        for start in range(0, len(ids), step):
            rows = slice(start, start + step)
            apart = sum(np.bitwise_count(bits[rows, None, i] ^ bits[None, :, i]).astype(np.int16) for i in range(bits.shape[1]))
            likeness = 1 - apart.astype(np.float32) / (32 * bits.shape[1])
            likeness[groups[rows, None] == groups[None, :]] = -1
            if first_pass and len(ids) > PARTNERS:
                best = np.argpartition(-likeness, PARTNERS - 1, axis=1)[:, :PARTNERS]
                i, j = np.repeat(np.arange(len(best)), PARTNERS), best.ravel()
                found = likeness[i, j] >= floor
                i, j = i[found], j[found]
            else:
                i, j = np.nonzero(likeness >= floor)
                later = ids[i + start] < ids[j]
                i, j = i[later], j[later]
            yield ids[i + start], ids[j], likeness[i, j]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if sum(batch.num_rows for batch in rows) < 2:
            return
        table = pa.Table.from_batches(rows)
        columns = {name: table.column(name).to_numpy() for name in ("tree", "id", "grp")}
        paths = np.frombuffer(b"".join(table.column("path").to_pylist()), ">u4").reshape(-1, DEPTH)
        paths = np.column_stack([columns["tree"].astype(np.uint32), paths])
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(paths), -1)
        found: list[tuple] = []
        for node in _nodes(paths):
            found += similar(columns["id"][node], bits[node], columns["grp"][node])
            if len(found) > 1000:
                yield _pair_batch(found)
                found = []
        if found:
            yield _pair_batch(found)

    return pairs


def _pair_batch(found: list[tuple]) -> pa.RecordBatch:
    a, b, likeness = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(likeness)], ["a", "b", "likeness"])


def _candidates(sketches: DataFrame, floor: float, first_pass: bool) -> DataFrame:
    """Distinct pairs of ids whose sketches look similar and whose groups differ.

    Range partitions cut the sorted trees into equal shares, also within a node
    that holds a third of all rows; the ``tie`` deals such a node anew in each tree.
    """
    rows = sketches.select("id", "grp", "bits", "paths", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    path = F.expr(f"substring(paths, tree * {4 * DEPTH} + 1, {4 * DEPTH})")
    rows = rows.select("tree", path.alias("path"), F.xxhash64("id", "tree").alias("tie"), "id", "grp", "bits")
    order = ["tree", "path", "tie"]
    dealt = rows.repartitionByRange(shuffle_partitions(sketches), *order).sortWithinPartitions(*order)
    found = dealt.mapInArrow(_pair_finder(floor, first_pass), "a long, b long, likeness float")
    return found.groupBy("a", "b").agg(F.max("likeness").alias("likeness"))


def _shingle_sets(shingle_words: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_hashes(hashes.of(text.lower().split()), shingle_words) for text in texts(batch.column(1))]
            signed = [shingles.view(np.int64) for shingles in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed, pa.list_(pa.int64()))], ["id", "shingles"])

    return sets


def _confirmed(pairs: DataFrame, suspects: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, compared in integers."""
    sets = suspects.mapInArrow(_shingle_sets(shingle_words), "id long, shingles array<long>")
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - common
    return pairs.select("a", "b").join(first, "a").join(second, "b").where(100 * common >= percent * either).select("a", "b")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``.

    Two texts are linked when their sets of distinct shingles (runs of
    ``shingle_words`` words, A-Z lower-cased) overlap by ``percent`` of their union.
    ``component_id`` is the smallest id linked directly or through others, and that
    document is kept. A text with fewer words is one shingle; one without words, or
    null, is linked with nothing. Ids are integers; rows repeated with one id are one
    document, the longest text of which counts; rows without an id are left out.
    Other columns are ignored, an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = "id long, n_shingles long, set_key binary, paths binary, bits binary"
    sketches = stored(docs.mapInArrow(_sketcher(shingle_words, SKETCH_BITS), schema), "sketches")

    sets = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.first("paths").alias("paths"), F.first("bits").alias("bits"))
    sets = stored(sets.withColumn("grp", F.col("id")), "sets")
    proposed = stored(_candidates(sets, _floor(percent, SKETCH_BITS), first_pass=True), "proposed")
    ends = proposed.select("a", "b", "likeness", F.explode(F.array("a", "b")).alias("id"))
    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("likeness"), "a", "b"))
    chosen = ends.withColumn("rank", best).where(F.col("rank") <= PARTNERS).select("a", "b").distinct()
    similar = stored(ends.select("id").distinct(), "similar")
    possible, _ = split_by_ids(docs, similar, "id")
    suspects = stored(possible.join(similar, "id", "left_semi"), "suspects")
    links = stored(_confirmed(chosen, suspects, shingle_words, percent), "links")

    grouped = components(links)
    fine = suspects.mapInArrow(_sketcher(shingle_words, FINE_BITS), schema).join(grouped, "id", "left")
    fine = stored(fine.withColumn("grp", F.coalesce("component", "id")), "fine")
    missing = _candidates(fine, _floor(percent, FINE_BITS), first_pass=False).join(chosen, ["a", "b"], "left_anti")
    more = stored(_confirmed(missing, suspects, shingle_words, percent), "links")
    grouped = components(grouped.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    by_set = sets.select("set_key", "id").join(grouped, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return (
        sketches.select("id", "n_shingles", "set_key")
        .join(by_set, "set_key", "left")
        .groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "id")).alias("component_id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The input rows that stay: one document of each near-duplicate group, all columns."""
    dropped = stored(near_copies(docs, id_col, text_col, shingle_words, percent).where(~F.col("kept")).select(id_col), "near-copies")
    return without_ids(docs, dropped, id_col)
