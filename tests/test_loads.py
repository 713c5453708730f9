import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from ledgerlane.plans import jobs
from ledgerlane.sources import tables

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 1, 2)


def fact_of(spark, data_dir):
    return tables.read_fact(spark, data_dir).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))


def test_refused_backfill_returns_the_stored_table_and_names_the_rule(spark, small_dir, caplog):
    # Two backfill records at this scale have product names beyond the limit of 255 characters.
    folder = small_dir.replace("sf0.001", "sf0.1")
    got, want = jobs.backfill_csv_load(spark, folder), fact_of(spark, folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert any("product_name max_length: 2" in record.getMessage() for record in caplog.records)
