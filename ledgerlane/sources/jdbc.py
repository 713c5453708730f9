"""Delivering the cleaned rows into a relational warehouse table over JDBC.

The rows are written in parallel into a staging table made for this run
(5,000-row batches per task), then one set-based merge statement moves them
into the keyed table and the staging table is dropped, in a single
transaction on the database, so a failure leaves the table as it was.
Finally the table is read back. The merge text is PostgreSQL's
``INSERT ... ON CONFLICT``; other databases need their own statement.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.schema import FACT_COLUMNS, KEY, VALUE_COLUMNS

BATCH_ROWS = 5000


def merge_statement(table: str, staging: str, key: str = KEY) -> str:
    cols = ", ".join(FACT_COLUMNS)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in VALUE_COLUMNS + ["loaded_at"])
    return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} ON CONFLICT ({key}) DO UPDATE SET {updates}"


def _execute_in_transaction(spark: SparkSession, url: str, props: dict, statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def jdbc_upsert(source: DataFrame, url: str, table: str, ts: dt.datetime, props: dict | None = None) -> DataFrame:
    """Merge stamped source rows into ``table`` by key and return the table read back."""
    spark = source.sparkSession
    props = dict(props or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    stamped = source.withColumn("loaded_at", F.lit(ts).cast("timestamp_ntz")).select(*FACT_COLUMNS)
    (
        stamped.write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("batchsize", BATCH_ROWS)
        .options(**props)
        .mode("errorifexists")
        .save()
    )
    _execute_in_transaction(spark, url, props, [merge_statement(table, staging), f"DROP TABLE {staging}"])
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()
