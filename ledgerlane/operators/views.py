"""The nine reporting views over the fact table.

Each view is a ``fact -> DataFrame`` function: one grouped aggregate with a
fixed sort. Group keys are appended to every sort so that ties come out in a
stable order. Distinct counts are exact. On a large table Catalyst plans each
as a partial (map-side) aggregate, one exchange on the group keys and a final
aggregate; views with two distinct counts add an ``Expand`` that first
aggregates on (keys, distinct value), which also spreads a hot group over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import measures as M

VIEW_NAMES = [
    "daily_summary",
    "monthly_summary",
    "category_performance",
    "regional_performance",
    "customer_segments",
    "shipping_analysis",
    "top_customers",
    "discount_impact",
    "data_quality",
]


def daily_summary(fact: DataFrame) -> DataFrame:
    """Orders, lines, units, revenue, profit and mean discount per order date."""
    return _daily(fact, "order_date")


def daily_summary_by_region(fact: DataFrame) -> DataFrame:
    """The daily summary split by region; an order with lines in two regions counts in each."""
    return _daily(fact, "order_date", "region")


def _daily(fact: DataFrame, *keys: str) -> DataFrame:
    return (
        fact.groupBy(*keys)
        .agg(
            M.orders().alias("order_count"),
            M.rows().alias("line_item_count"),
            M.units().alias("total_units"),
            M.revenue().alias("total_revenue"),
            M.profit().alias("total_profit"),
            M.mean_discount().alias("avg_discount"),
        )
        .orderBy(*keys)
    )


def month_start(col: str = "order_date"):
    return F.trunc(F.col(col), "month")


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Monthly orders, customers, units, revenue, profit, discount and margin."""
    return (
        fact.groupBy(month_start().alias("month"))
        .agg(
            M.orders().alias("order_count"),
            M.customers().alias("unique_customers"),
            M.units().alias("total_units"),
            M.revenue().alias("total_revenue"),
            M.profit().alias("total_profit"),
            M.mean_discount().alias("avg_discount"),
            M.margin_pct().alias("profit_margin_pct"),
        )
        .orderBy("month")
    )


def category_performance(fact: DataFrame) -> DataFrame:
    """Orders, units, revenue, profit, margin, mean line sale and discount per sub-category."""
    return (
        fact.groupBy("category", "sub_category")
        .agg(
            M.orders().alias("total_orders"),
            M.units().alias("total_units_sold"),
            M.revenue().alias("total_revenue"),
            M.profit().alias("total_profit"),
            M.margin_pct().alias("profit_margin_pct"),
            M.mean_sale().alias("avg_sale_amount"),
            M.mean_discount().alias("avg_discount"),
        )
        .orderBy(F.desc("total_revenue"), "category", "sub_category")
    )


def regional_performance(fact: DataFrame) -> DataFrame:
    """Orders, customers, revenue, profit and margin per region, state and segment."""
    return (
        fact.groupBy("region", "state", "segment")
        .agg(
            M.orders().alias("order_count"),
            M.customers().alias("unique_customers"),
            M.revenue().alias("total_revenue"),
            M.profit().alias("total_profit"),
            M.margin_pct().alias("profit_margin_pct"),
        )
        .orderBy(F.desc("total_revenue"), "region", "state", "segment")
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers, orders, revenue, profit, mean line value and discount per segment.

    ``avg_order_value`` is the mean per line, not per order.
    """
    return (
        fact.groupBy("segment")
        .agg(
            M.customers().alias("customer_count"),
            M.orders().alias("order_count"),
            M.revenue().alias("total_revenue"),
            M.profit().alias("total_profit"),
            M.mean_sale().alias("avg_order_value"),
            M.mean_discount().alias("avg_discount"),
        )
        .orderBy(F.desc("total_revenue"), "segment")
    )


def shipping_analysis(fact: DataFrame) -> DataFrame:
    """Orders, mean shipping days over lines, revenue and profit per ship mode."""
    return (
        fact.groupBy("ship_mode")
        .agg(
            M.orders().alias("order_count"),
            M.mean_ship_days().alias("avg_ship_days"),
            M.revenue().alias("total_revenue"),
            M.profit().alias("total_profit"),
        )
        .orderBy(F.desc("order_count"), "ship_mode")
    )


CUSTOMER_KEYS = ["customer_id", "customer_name", "segment"]


def top_customers(fact: DataFrame) -> DataFrame:
    """Lifetime value per (customer_id, customer_name, segment) as stored, no limit."""
    return (
        fact.groupBy(*CUSTOMER_KEYS)
        .agg(
            M.orders().alias("order_count"),
            M.units().alias("total_items"),
            M.revenue().alias("total_revenue"),
            M.profit().alias("total_profit"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .orderBy(F.desc("total_revenue"), *CUSTOMER_KEYS)
    )


def discount_band(col: str = "discount"):
    """Discount band label; first match wins, negative discounts land in 1-20%."""
    d = F.col(col)
    return (
        F.when(d.isNull(), F.lit("Missing"))
        .when(d == F.lit(0).cast("decimal(4,2)"), F.lit("No Discount"))
        .when(d <= F.lit(0.20).cast("decimal(4,2)"), F.lit("1-20%"))
        .when(d <= F.lit(0.40).cast("decimal(4,2)"), F.lit("21-40%"))
        .otherwise(F.lit("41%+"))
    )


def discount_impact(fact: DataFrame) -> DataFrame:
    """Rows, revenue, profit and margin per discount band, sorted by band text."""
    return (
        fact.groupBy(discount_band().alias("discount_band"))
        .agg(
            M.rows().alias("row_count"),
            M.revenue().alias("total_revenue"),
            M.profit().alias("total_profit"),
            M.margin_pct().alias("profit_margin_pct"),
        )
        .orderBy("discount_band")
    )


def data_quality(fact: DataFrame) -> DataFrame:
    """One-row health summary; one row of zeros and NULL dates for an empty table."""
    name = F.col("customer_name")
    return fact.agg(
        M.rows().alias("total_rows"),
        F.count_if(F.col("postal_code").isNull() | (F.col("postal_code") == "")).cast("bigint").alias("missing_postal_codes"),
        F.count_if(F.col("discount").isNull()).cast("bigint").alias("missing_discounts"),
        F.count_if(name != F.trim(name)).cast("bigint").alias("whitespace_names"),
        F.count_if(F.col("sales") == 0).cast("bigint").alias("zero_sales"),
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
        M.orders().alias("unique_orders"),
        M.customers().alias("unique_customers"),
        M.products().alias("unique_products"),
    )


VIEWS = {
    "daily_summary": daily_summary,
    "monthly_summary": monthly_summary,
    "category_performance": category_performance,
    "regional_performance": regional_performance,
    "customer_segments": customer_segments,
    "shipping_analysis": shipping_analysis,
    "top_customers": top_customers,
    "discount_impact": discount_impact,
    "data_quality": data_quality,
}
