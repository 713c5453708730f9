"""Registering the fact table and the reporting views by name for ad-hoc SQL.

Each name is a temporary view of the session: ``raw_orders`` is the table and
the nine others are the view functions applied to it, so a query such as
``SELECT * FROM monthly_summary WHERE month >= '2024-01-01'`` is planned by
Catalyst over the table scan. Registering again replaces the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlane.operators import views

TABLE_VIEW = "raw_orders"


def register_views(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Register the table and the nine views; one row per registered name."""
    fact.createOrReplaceTempView(TABLE_VIEW)
    table = spark.table(TABLE_VIEW)
    for name in views.VIEW_NAMES:
        views.VIEWS[name](table).createOrReplaceTempView(name)
    names = [TABLE_VIEW] + views.VIEW_NAMES
    return spark.createDataFrame([(n,) for n in names], "view_name string")
