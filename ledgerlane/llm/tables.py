"""Intermediate tables and running totals shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The files stay until the cluster clears its checkpoint folder.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def preceding_total(df: DataFrame, key: str, bucket: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same key.

    ``bucket`` must grow with ``order``. Totals are taken per bucket first, so a
    key with a third of all rows is spread over its buckets and no window holds
    more than one bucket. Keys must not be null.
    """
    rows = df.withColumn("_bucket", bucket)
    sums = rows.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(key, "_bucket", F.coalesce(F.sum("_sum").over(by_bucket), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(before, [key, "_bucket"])
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_bucket", "_before")
    )


#: A table of slots has at most this many rows of one number, so it may be broadcast whatever the input.
SLOTS = 1 << 19


def split_by_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose id may be among ``ids``, and those whose id surely is not.

    Ids are compared by a hash into a bounded number of slots. When few ids are wanted,
    most rows are told apart where they lie and only the others need a shuffle.
    """
    slot = F.pmod(F.xxhash64(F.col(id_col)), F.lit(SLOTS))
    taken = F.broadcast(ids.select(slot.alias("_slot")).distinct())
    slotted = rows.withColumn("_slot", slot)
    return slotted.join(taken, "_slot", "left_semi").drop("_slot"), slotted.join(taken, "_slot", "left_anti").drop("_slot")


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is not among ``ids``."""
    possible, others = split_by_ids(rows, ids, id_col)
    return others.unionByName(possible.join(ids, id_col, "left_anti"))
