"""Dashboard tiles and chart series over the fact table.

Series that the dashboard reads from a view roll up that view's rounded
figures (so they may differ by cents from rounding the raw sum). Where a
series needs only some of a view's columns it aggregates just those, so no
distinct count or ``Expand`` is paid for a figure that is then dropped.
Shares and trend lines are computed over the already aggregated series,
whose size is the number of groups, never the number of fact rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlane.functions import measures as M
from ledgerlane.operators import views as V


def kpi_total_revenue(fact: DataFrame) -> DataFrame:
    """Total revenue of the whole table, 2 places; NULL for an empty table."""
    return fact.agg(M.revenue().alias("total_revenue"))


def kpi_total_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders, not lines."""
    return fact.agg(M.orders().alias("total_orders"))


def kpi_unique_customers(fact: DataFrame) -> DataFrame:
    return fact.agg(M.customers().alias("unique_customers"))


def kpi_profit_margin(fact: DataFrame) -> DataFrame:
    """Ratio of sums, not a mean of margins."""
    return fact.agg(M.margin_pct().alias("profit_margin_pct"))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """The four headline tiles in one pass over the table."""
    return fact.agg(
        M.revenue().alias("total_revenue"),
        M.orders().alias("total_orders"),
        M.customers().alias("unique_customers"),
        M.margin_pct().alias("profit_margin_pct"),
    )


def monthly_revenue_profit(fact: DataFrame) -> DataFrame:
    """Revenue and profit per month, as in the monthly summary."""
    return (
        fact.groupBy(V.month_start().alias("month"))
        .agg(M.revenue().alias("total_revenue"), M.profit().alias("total_profit"))
        .orderBy("month")
    )


def _rolled_up(fact: DataFrame, detail: list[str], key: str) -> DataFrame:
    detailed = fact.groupBy(*detail).agg(M.revenue().alias("total_revenue"))
    return (
        detailed.groupBy(key)
        .agg(F.sum("total_revenue").cast(M.ROLLED_MONEY).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), key)
    )


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Category revenue as the sum of its sub-categories' rounded revenues."""
    return _rolled_up(fact, ["category", "sub_category"], "category")


def revenue_by_region(fact: DataFrame) -> DataFrame:
    """Region revenue as the sum of its (state, segment) rows' rounded revenues."""
    return _rolled_up(fact, ["region", "state", "segment"], "region")


def revenue_by_segment(fact: DataFrame) -> DataFrame:
    """Segment revenue and its share of the sum of all segments' rounded revenues."""
    per_segment = fact.groupBy("segment").agg(M.revenue().alias("total_revenue"))
    everything = Window.partitionBy()
    total = F.sum("total_revenue").over(everything)
    share = F.when(total != 0, F.col("total_revenue").cast("double") / total.cast("double"))
    return per_segment.select("segment", "total_revenue", share.alias("revenue_share")).orderBy(
        F.desc("total_revenue"), "segment"
    )


def top_n_customers(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-revenue rows of the customer lifetime-value view.

    Ties are broken by the customer keys, so the cut is deterministic. Spark
    plans ``orderBy(...).limit(n)`` as a per-partition top-n and a final merge,
    without sorting the whole view.
    """
    return V.top_customers(fact).orderBy(F.desc("total_revenue"), *V.CUSTOMER_KEYS).limit(n)


def orders_revenue_by_ship_mode(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("ship_mode")
        .agg(M.orders().alias("order_count"), M.revenue().alias("total_revenue"))
        .orderBy(F.desc("order_count"), "ship_mode")
    )


def margin_by_sub_category(fact: DataFrame) -> DataFrame:
    """Margin per sub-category, highest first with NULL margins first."""
    return (
        fact.groupBy("category", "sub_category")
        .agg(M.margin_pct().alias("profit_margin_pct"))
        .orderBy(F.col("profit_margin_pct").desc_nulls_first(), "category", "sub_category")
    )


def quarterly_trend(fact: DataFrame) -> DataFrame:
    """Quarterly revenue and orders with a least-squares trend line of revenue.

    The line is fitted to (quarter index, exact sales sum) over every quarter
    present; quarter index counts calendar quarters from the earliest one.
    """
    quarters = fact.groupBy(F.trunc("order_date", "quarter").alias("quarter_start")).agg(
        M.orders().alias("order_count"),
        F.sum("sales").alias("_sales"),
        M.revenue().alias("total_revenue"),
    )
    everything = Window.partitionBy()
    first = F.min("quarter_start").over(everything)
    index = (F.months_between("quarter_start", first) / 3).cast("int")
    with_index = quarters.withColumn("quarter_index", index)
    y = F.col("_sales").cast("double")
    x = F.col("quarter_index").cast("double")
    slope = F.regr_slope(y, x).over(everything)
    intercept = F.regr_intercept(y, x).over(everything)
    return with_index.select(
        "quarter_start",
        "quarter_index",
        "order_count",
        "total_revenue",
        (intercept + slope * x).alias("trend_revenue"),
    ).orderBy("quarter_start")


def browse_orders(fact: DataFrame, region: str = "West", year: int = 2024, limit: int = 100) -> DataFrame:
    """Rows of one region and order year, the ``limit`` smallest row_id values.

    The year is a date range so that the filter reaches the Parquet scan.
    """
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    return (
        fact.filter((F.col("region") == region) & F.col("order_date").between(F.lit(start), F.lit(end)))
        .orderBy("row_id")
        .limit(limit)
    )


def latest_months(fact: DataFrame, n: int = 6) -> DataFrame:
    """The n most recent rows of the monthly summary, newest first.

    The months are found from the dates alone, so only their rows are aggregated.
    """
    months = fact.select(V.month_start().alias("month")).distinct().orderBy(F.desc_nulls_last("month")).limit(n)
    first = months.agg(F.min("month")).first()[0]
    recent = fact.filter(F.col("order_date") >= F.lit(first)) if first else fact
    return V.monthly_summary(recent).orderBy(F.desc("month")).limit(n)


def category_revenue_ranking(fact: DataFrame) -> DataFrame:
    """Category and revenue per sub-category row, highest revenue first, not regrouped."""
    return (
        fact.groupBy("category", "sub_category")
        .agg(M.revenue().alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "category", "sub_category")
        .select("category", "total_revenue")
    )


def _sorted_list(col: str):
    return F.array_join(F.array_sort(F.collect_set(col)), ", ")


def dataset_profile(fact: DataFrame) -> DataFrame:
    """One-row profile: rows, money, distinct ids, date span, category and region lists."""
    return fact.agg(
        M.rows().alias("total_rows"),
        M.revenue().alias("total_revenue"),
        M.profit().alias("total_profit"),
        M.orders().alias("unique_orders"),
        M.customers().alias("unique_customers"),
        M.products().alias("unique_products"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        _sorted_list("category").alias("categories"),
        _sorted_list("region").alias("regions"),
    )


# Theta sketches of up to 2^14 values: exact below that, a standard error of 0.8% above.
SKETCH_LOG_SIZE = 14


def _estimated_distinct(column: str):
    return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_LOG_SIZE))).cast("bigint")


def approx_kpi_distincts(fact: DataFrame) -> DataFrame:
    """Estimated distinct orders, customers and products in one scan.

    The sketches merge map-side, so only one small sketch per task is shuffled.
    """
    return fact.agg(
        _estimated_distinct("order_id").alias("approx_orders"),
        _estimated_distinct("customer_id").alias("approx_customers"),
        _estimated_distinct("product_id").alias("approx_products"),
    )


def approx_monthly_customers(fact: DataFrame) -> DataFrame:
    """Estimated distinct customers per month in one scan; exact for months of a few thousand."""
    months = fact.groupBy(V.month_start().alias("month"))
    return months.agg(_estimated_distinct("customer_id").alias("approx_unique_customers")).orderBy("month")


#: Tiles of the dashboard, each with the columns that name its rows.
TILES = {
    "kpi_total_revenue": (kpi_total_revenue, []),
    "kpi_total_orders": (kpi_total_orders, []),
    "kpi_unique_customers": (kpi_unique_customers, []),
    "kpi_profit_margin": (kpi_profit_margin, []),
    "monthly_revenue_profit": (monthly_revenue_profit, ["month"]),
    "revenue_by_category": (revenue_by_category, ["category"]),
    "revenue_by_region": (revenue_by_region, ["region"]),
    "revenue_by_segment": (revenue_by_segment, ["segment"]),
    "top_n_customers": (top_n_customers, V.CUSTOMER_KEYS),
    "orders_revenue_by_ship_mode": (orders_revenue_by_ship_mode, ["ship_mode"]),
    "margin_by_sub_category": (margin_by_sub_category, ["category", "sub_category"]),
}


def tile_figures(fact: DataFrame) -> DataFrame:
    """All tiles as one table: ``tile``, ``item`` (the row's keys), ``measure``, ``value``."""

    def figures(name: str) -> DataFrame:
        compute, keys = TILES[name]
        tile = compute(fact)
        numbers = [f.name for f in tile.schema if f.name not in keys and isinstance(f.dataType, T.NumericType)]
        pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
        item = F.concat_ws(" | ", *[F.col(key).cast("string") for key in keys]) if keys else F.lit("")
        return tile.select(F.lit(name).alias("tile"), item.alias("item"), F.inline(pairs))

    return reduce(DataFrame.unionByName, map(figures, TILES))
