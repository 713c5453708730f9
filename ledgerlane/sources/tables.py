"""Readers of the stored tables and of the feed in delivery order.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
The feed's order is the order the files were delivered in: files by first
arrival (arrival time, then arrival id), then physical line number. That
position is attached as plain columns so that later steps can sort or take
the maximum by it without any row-at-a-time code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.schema import FACT_COLUMNS, FEED_COLUMNS

# Position of a line in the feed, most significant first.
ORDER_COLUMNS = ["_arrived_at", "_arrival_id", "line_no"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table, 22 columns in table order."""
    return read_table(spark, data_dir, "stored_orders").select(*FACT_COLUMNS)


def first_arrivals(feed_files: DataFrame) -> DataFrame:
    """One row per file name: the time and id of its first arrival.

    A file delivered twice keeps its first arrival; later arrivals of the same
    name change nothing.
    """
    first = F.min(F.struct("arrived_at", "arrival_id"))
    return (
        feed_files.groupBy("file_name")
        .agg(first.alias("_first"))
        .select(
            "file_name",
            F.col("_first.arrived_at").alias("_arrived_at"),
            F.col("_first.arrival_id").alias("_arrival_id"),
        )
    )


def with_feed_order(lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Attach each line's file arrival position (left join: no line is lost).

    The arrivals side is one row per file; adaptive execution broadcasts it at
    run time when its measured size is small and shuffles it otherwise.
    """
    return lines.join(first_arrivals(feed_files), on="file_name", how="left")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a file delivered twice counts once."""
    return lines.dropDuplicates(["file_name", "line_no"])


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw feed row (copies of twice-delivered files included)."""
    return read_table(spark, data_dir, "order_lines_feed").select(*FEED_COLUMNS)


def read_ordered_feed(spark: SparkSession, data_dir: str, kind: str | None = "daily") -> DataFrame:
    """Raw feed rows with their delivery position columns."""
    files = read_table(spark, data_dir, "feed_files")
    if kind is not None:
        files = files.filter(F.col("file_kind") == kind)
    return with_feed_order(read_feed(spark, data_dir), files)
