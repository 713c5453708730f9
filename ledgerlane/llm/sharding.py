"""Shards of equal bytes by a k-d tree over document metadata.

A node that needs k shards is cut along its widest dimension at the weighted
quantile that leaves each side its share of the bytes, until every leaf is one
shard. The cuts of a level are found together: Spark sums the bytes of each node
in a grid over the dimension, and the cell that holds the quantile becomes the
next, finer grid. The driver sees the sums of the grids only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.tables import preceding_total, stored

CELLS = 1024
#: A place on a dimension: 20 bits for the value, 42 for the group's hash, which orders equal values.
VALUE_BITS, TIE_BITS = 20, 42
#: A cut may miss its quantile by this share of the node's bytes.
TOLERANCE = 1e-4


@dataclass
class Node:
    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    low: int = 0
    high: int = 1 << (VALUE_BITS + TIE_BITS)
    before: int = 0
    sides: list[Node] = field(default_factory=list)

    def place(self) -> Column:
        """The first shard of the leaf that a row falls into."""
        if not self.sides:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.sides[0].place()).otherwise(self.sides[1].place())


def _find_cuts(rows: DataFrame, nodes: list[Node], totals: dict[int, int]) -> None:
    """Set the cut of each node so that the left side gets its share of the bytes."""
    while nodes:
        step = {node.first: max(1, -(-(node.high - node.low) // CELLS)) for node in nodes}
        own = [(F.col("node") == node.first, F.col(node.dimension), node) for node in nodes]
        place = F.coalesce(*[F.when(mine & at.between(node.low, node.high - 1), at) for mine, at, node in own])
        cell = F.coalesce(*[F.when(mine, F.floor((F.col("place") - node.low) / step[node.first])) for mine, _, node in own])
        inside = rows.select("node", "size", place.alias("place")).where("place is not null")
        sums = inside.groupBy("node", cell.alias("cell")).agg(F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high")).collect()
        again = []
        for node in nodes:
            wanted = totals[node.first] * (node.shards // 2) / node.shards
            for row in sorted((row for row in sums if row.node == node.first), key=lambda row: row.cell):
                if node.before + row.size >= wanted:
                    break
                node.before += row.size
            # Cut on the side of the cell that is nearer to the quantile.
            node.cut = row.low if wanted - node.before < node.before + row.size - wanted else row.high + 1
            node.low, node.high = row.low, row.high + 1
            if row.high > row.low and row.size > TOLERANCE * totals[node.first]:
                again.append(node)
        nodes = again


def kd_shards(rows: DataFrame, dimensions: list[str], group: str, size: str, shards: int) -> DataFrame:
    """The rows with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in a shard).

    ``size`` is the weight to share out. Rows with equal ``group`` stay together as long
    as their dimensions agree; a group larger than a shard's share fills one alone. Null
    dimensions count as the smallest value, a null size as 0. Repeated rows each get a
    slot. An empty table gives an empty result.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    bounds = rows.agg(*[f(F.col(d).cast("double")) for d in dimensions for f in (F.min, F.max)]).first()
    tie = F.shiftrightunsigned(F.xxhash64(group), 64 - TIE_BITS)

    def placed(dimension: str, low: float | None, high: float | None) -> Column:
        value = F.coalesce((F.col(dimension) - F.lit(low)) / F.lit((high or 0) - (low or 0) or 1.0), F.lit(0.0))
        return F.shiftleft(F.floor(value * ((1 << VALUE_BITS) - 1)), TIE_BITS) + tie

    columns = {name: placed(d, *bounds[2 * i : 2 * i + 2]) for i, (name, d) in enumerate(zip(names, dimensions))}
    points = stored(rows.withColumns(columns | {"_size": F.coalesce(size, F.lit(0)), "_tie": tie}), "points")

    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        placed_rows = points.select(*names, F.col("_size").alias("size"), root.place().alias("node"))
        widths = [(F.max(name) - F.min(name)).alias(name) for name in names]
        measured = {row.node: row for row in placed_rows.groupBy("node").agg(F.sum("size").alias("size"), *widths).collect()}
        for node in level:
            node.dimension = max(names, key=lambda name: measured[node.first][name]) if node.first in measured else names[0]
        filled = [node for node in level if node.first in measured]
        _find_cuts(placed_rows, filled, {node.first: measured[node.first].size for node in filled})
        for node in level:
            half = node.shards // 2
            node.sides = [Node(node.first, half), Node(node.first + half, node.shards - half)]
        level = [side for node in level for side in node.sides if side.shards > 1]

    sharded = points.withColumn("shard", root.place()).withColumn("_one", F.lit(1)).withColumn("_draw", F.xxhash64(*rows.columns))
    slotted = preceding_total(sharded, "shard", F.shiftright("_draw", 52), ["_draw"], "_one", "slot")
    return slotted.select(*rows.columns, "shard", "slot")


def document_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's bytes in UTF-8 plus 8 (null: 8). Dimensions are the share of
    bytes beyond ASCII, which tells languages apart, and the logarithm of the mean line
    length. Both come from the text, so equal texts share a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long")
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (size + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        ((size - F.length(text)) / (size + 1)).alias("beyond_ascii"),
        F.log1p(size / (lines + 1)).alias("line_length"),
    )
    sharded = kd_shards(rows, ["beyond_ascii", "line_length"], "text_hash", "size", shards)
    return sharded.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
