"""Hard negatives: rows of another label that lie almost as near to an anchor as its positives.

All rows are sorted along a Hilbert curve through their vectors and stored as blocks of
neighbours, each with the least and the greatest value per dimension. Interval arithmetic
on these bounds gives the range of scores that a block can have with an anchor, so a
block is only compared with the anchors whose search windows it may meet. Scores are
inner products of whole numbers, hence exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.llm.tables import stored

#: Rows of a block, and anchors of a group.
BLOCK_ROWS = 1024
#: Anchors are broadcast in groups: at most this many at a time.
GROUPS_TOGETHER = 64
#: Vector components count as at most this large, so that they fit into four bytes.
LARGEST = 2**31 - 1
_BLOCK = "size int, ids binary, labels binary, vectors binary, anchors binary, low array<int>, high array<int>"
_ANCHOR = "id long, label int, vector binary, least array<double>, most array<double>"
_GROUP = "size int, ids binary, labels binary, vectors binary, least binary, most binary, low array<int>, high array<int>, from_score double, to_score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (one row each) on the Hilbert curve, as rows of bytes in their order."""
    x = cells.T.astype(np.uint32)
    for place in range(bits - 1, 0, -1):
        bit, below = np.uint32(1 << place), np.uint32((1 << place) - 1)
        for axis in range(len(x)):
            turned = (x[axis] & bit) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(turned, below, swapped).astype(np.uint32)
            x[axis] ^= swapped.astype(np.uint32)
    x = np.bitwise_xor.accumulate(x, axis=0)
    last = np.zeros(x.shape[1], np.uint32)
    for place in range(bits - 1, 0, -1):
        last ^= np.where(x[-1] & np.uint32(1 << place), np.uint32((1 << place) - 1), np.uint32(0)).astype(np.uint32)
    x ^= last
    planes = [(x >> np.uint32(place)) & np.uint32(1) for place in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), dimensions), np.int32)
    found[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy()
    return found


def _ranges(dimensions: int) -> Callable:
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"), dimensions)
                yield pa.RecordBatch.from_arrays([pa.array(range(dimensions), pa.int32()), pa.array(rows.min(0)), pa.array(rows.max(0))], ["axis", "low", "high"])

    return ranges


def _curve(low: np.ndarray, high: np.ndarray) -> Callable:
    """Add each row's place on the Hilbert curve; the grid gets finer the fewer dimensions there are."""
    bits = min(16, max(2, -(-64 // len(low))))
    width = (high.astype(np.float64) - low + 1) / (1 << bits)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch.column("vector"), len(low)) - low.astype(np.float64)) / width).astype(np.uint32)
            keys = [key.tobytes() for key in hilbert_keys(cells, bits)] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "place"])

    return placed


def _in_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in portions of ``size``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        while sum(part.num_rows for part in waiting) >= size:
            table = pa.Table.from_batches(waiting)
            yield table.slice(0, size)
            waiting = table.slice(size).to_batches()
    if sum(part.num_rows for part in waiting):
        yield pa.Table.from_batches(waiting)


def _row(schema: str, values: list) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"size": pa.int32(), "low": pa.list_(pa.int32()), "high": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array([value], kinds.get(name)) for name, value in zip(names, values)], names)


def _block_builder(dimensions: int, size: int) -> Callable:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_blocks(batches, size):
            vectors = _matrix(table.column("vector").combine_chunks(), dimensions)
            ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
            anchors = np.asarray(table.column("anchor").to_numpy(), bool)
            yield _row(_BLOCK, [len(ids), ids.astype("<i8").tobytes(), labels.astype("<i4").tobytes(), vectors.astype("<i4").tobytes(), anchors.tobytes(), vectors.min(0), vectors.max(0)])

    return blocks


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i4"), np.frombuffer(row["vectors"], "<i4").reshape(row["size"], -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products; single precision where it is exact."""
    exact = np.abs(a.astype(np.float64)).max() * np.abs(b.astype(np.float64)).max() * a.shape[1] < 2**24
    kind = np.float32 if exact else np.float64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.float64)


def _anchor_finder(positives: int) -> Callable:
    """Anchors of each block, with a score that their last positive reaches at least: the one inside the block."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors = _unpacked(row)
                chosen = np.flatnonzero(np.frombuffer(row["anchors"], bool))
                if not len(chosen):
                    continue
                scores = _scores(vectors[chosen], vectors)
                scores[(labels[chosen, None] != labels) | (ids[chosen, None] == ids)] = -np.inf
                least = np.full(len(chosen), -np.inf) if len(ids) < positives else -np.partition(-scores, positives - 1, axis=1)[:, positives - 1]
                packed = [vectors[i].tobytes() for i in chosen]
                windows = [pa.array(least[:, None].tolist(), pa.list_(pa.float64())), pa.array([[np.inf]] * len(chosen), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([pa.array(ids[chosen]), pa.array(labels[chosen]), pa.array(packed, pa.binary()), *windows], ["id", "label", "vector", "least", "most"])

    return anchors


def _group_builder(windows: int, size: int) -> Callable:
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_blocks(batches, size):
            # An anchor with fewer windows gets empty ones.
            least = np.array([row + [np.inf] * (windows - len(row)) for row in table.column("least").to_pylist()])
            most = np.array([row + [-np.inf] * (windows - len(row)) for row in table.column("most").to_pylist()])
            ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
            packed = b"".join(table.column("vector").to_pylist())
            vectors = np.frombuffer(packed, "<i4").reshape(len(ids), -1)
            yield _row(_GROUP, [len(ids), ids.astype("<i8").tobytes(), labels.astype("<i4").tobytes(), packed, least.tobytes(), most.tobytes(), vectors.min(0), vectors.max(0), least.min(), most.max()])

    return groups


class _Best:
    """The best rows found so far for every window of every anchor of a group."""

    def __init__(self, group: dict, count: int) -> None:
        self.ids, self.labels, self.vectors = _unpacked(group)
        self.least = np.frombuffer(group["least"]).reshape(len(self.ids), -1)
        self.most = np.frombuffer(group["most"]).reshape(len(self.ids), -1)
        self.scores = np.full((self.least.size, count), -np.inf)
        self.found = np.full((self.least.size, count), np.iinfo(np.int64).max)

    def compare(self, block: dict, same_label: bool) -> None:
        low, high = np.array(block["low"], np.float64), np.array(block["high"], np.float64)
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        floor = np.maximum(self.least, self.scores[:, -1].reshape(self.least.shape))
        meets = ((up @ high + down @ low)[:, None] >= floor) & ((up @ low + down @ high)[:, None] <= self.most)
        chosen = np.flatnonzero(meets.any(1))
        if not len(chosen):
            return
        ids, labels, vectors = _unpacked(block)
        scores = _scores(self.vectors[chosen], vectors)
        allowed = ((self.labels[chosen, None] == labels) == same_label) & (self.ids[chosen, None] != ids)
        for window in range(floor.shape[1]):
            inside = allowed & (scores >= floor[chosen, window, None]) & (scores <= self.most[chosen, window, None])
            i, j = np.nonzero(inside)
            if len(i):
                self._add(chosen[i] * floor.shape[1] + window, scores[i, j], ids[j])

    def _add(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        count = self.scores.shape[1]
        changed = np.unique(places)
        places = np.concatenate([places, np.repeat(changed, count)])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        ids = np.concatenate([ids, self.found[changed].ravel()])
        order = np.lexsort((ids, -scores, places))
        first = np.searchsorted(places[order], changed)
        best = order[first[:, None] + np.arange(count)]
        self.scores[changed], self.found[changed] = scores[best], ids[best]

    def rows(self) -> pa.RecordBatch:
        place, rank = np.nonzero(self.scores > -np.inf)
        anchor, window = np.divmod(place, self.least.shape[1])
        columns = [self.ids[anchor], window.astype(np.int32), self.found[place, rank], self.scores[place, rank].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor", "window", "found", "score"])


def _searcher(count: int, same_label: bool) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, _Best] = {}
        for batch in batches:
            for row in batch.to_pylist():
                group = row["anchor_group"]
                if group["number"] not in groups:
                    groups[group["number"]] = _Best(group, count)
                groups[group["number"]].compare(row, same_label)
        for best in groups.values():
            yield best.rows()

    return search


def _score_range(block_low: Column, block_high: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """The least and the greatest inner product between two boxes."""
    block = F.zip_with(block_low, block_high, lambda a, b: F.struct(a.cast("double").alias("a"), b.cast("double").alias("b")))
    anchors = F.zip_with(low, high, lambda a, b: F.struct(a.cast("double").alias("a"), b.cast("double").alias("b")))
    corners = F.zip_with(block, anchors, lambda x, y: F.array(x["a"] * y["a"], x["a"] * y["b"], x["b"] * y["a"], x["b"] * y["b"]))
    start = F.lit(0.0)
    return F.aggregate(corners, start, lambda sum, of: sum + F.array_min(of)), F.aggregate(corners, start, lambda sum, of: sum + F.array_max(of))


def _best_in_windows(blocks: DataFrame, anchors: DataFrame, windows: int, count: int, same_label: bool, block_rows: int) -> DataFrame:
    """(``anchor``, ``window``, ``found``, ``score``, ``rank``): the first ``count`` rows inside each window.

    Anchors are grouped and the groups broadcast, a bounded number at a time; each task
    keeps the best rows of its blocks.
    """
    sized = anchors.repartitionByRange(max(1, -(-anchors.count() // block_rows)), "id")
    groups = stored(sized.mapInArrow(_group_builder(windows, block_rows), _GROUP).withColumn("number", F.monotonically_increasing_id()), "anchor-groups")
    numbers = sorted(row.number for row in groups.select("number").collect())
    found = None
    for start in range(0, max(1, len(numbers)), GROUPS_TOGETHER):
        chosen = groups.where(F.col("number").isin(numbers[start : start + GROUPS_TOGETHER])).select(F.struct("*").alias("anchor_group"))
        least, most = _score_range(F.col("low"), F.col("high"), F.col("anchor_group.low"), F.col("anchor_group.high"))
        meets = (most >= F.col("anchor_group.from_score")) & (least <= F.col("anchor_group.to_score"))
        part = blocks.join(F.broadcast(chosen), meets).mapInArrow(_searcher(count, same_label), "anchor long, window int, found long, score long")
        part = stored(part, "block-searches")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def vector_blocks(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int, block_rows: int = BLOCK_ROWS) -> DataFrame | None:
    """The rows as blocks along the Hilbert curve, written to Parquet; None if no row takes part."""
    vector = F.transform(vector_col, lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(x.cast("double") * scale).cast("double"))).cast("int"))
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & whole)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows, "whole-vectors")
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0]
    if not dimensions:
        return None
    ranges = rows.select("vector").mapInArrow(_ranges(dimensions), "axis int, low int, high int").groupBy("axis").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    low, high = np.array([(row.low, row.high) for row in ranges.orderBy("axis").collect()]).T
    placed = rows.mapInArrow(_curve(low, high), "id long, label int, vector array<int>, anchor boolean, place binary")
    sorted_rows = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return stored(sorted_rows.mapInArrow(_block_builder(dimensions, block_rows), _BLOCK), "vector-blocks")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    Components are multiplied by ``scale`` and rounded down; a score is the inner product.
    An anchor's positives are its ``positives`` nearest rows of the same label; for each,
    the ``negatives`` nearest rows of other labels are listed whose score lies between
    ``least_percent`` of the positive's score and that score. Ties go to the smaller id.
    Rows without id, label or vector, or with a null or non-finite component, take no part;
    of rows repeated with one id, the first by label and vector does; shorter vectors end in
    zeros. Other columns are ignored, an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    blocks = vector_blocks(vectors, is_anchor, id_col, vector_col, label_col, scale, block_rows)
    if blocks is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = stored(blocks.mapInArrow(_anchor_finder(positives), _ANCHOR), "anchors")
    near = stored(_best_in_windows(blocks, anchors, 1, positives, same_label=True, block_rows=block_rows), "positives")

    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda positive: positive["score"])
    windows = near.groupBy(F.col("anchor").alias("id")).agg(scores.alias("scores"))
    least = F.transform("scores", lambda score: F.ceil(score * least_percent / 100).cast("double"))
    most = F.transform("scores", lambda score: score.cast("double"))
    searched = stored(anchors.drop("least", "most").join(windows, "id").select("id", "label", "vector", least.alias("least"), most.alias("most")), "anchors")
    hard = _best_in_windows(blocks, searched, positives, negatives, same_label=False, block_rows=block_rows)

    paired = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(paired, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
