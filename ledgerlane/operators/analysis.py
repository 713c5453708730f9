"""Analyses of customers, baskets and coming revenue over the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.functions import measures as M
from ledgerlane.operators.views import month_start


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers won in a month order again in later months, and for how much.

    A customer's cohort is the month of the first order. Lines are summed per
    customer, month and order first, so the join with the cohorts and the distinct
    counts see one row per order.
    """
    cohorts = fact.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    orders = fact.groupBy("customer_id", month_start().alias("order_month"), "order_id").agg(F.sum("sales").alias("sales"))
    active = orders.join(cohorts, "customer_id").groupBy("cohort_month", "order_month").agg(
        M.customers().alias("active_customers"), M.orders().alias("order_count"), M.revenue().alias("total_revenue")
    )
    # Every customer orders in the first month of its cohort.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("order_month"))
    return active.select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
        "order_count",
        "total_revenue",
    ).orderBy("cohort_month", "order_month")


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, with the lift over chance.

    Repeated lines of a product in an order count once. ``lift`` is above 1 when
    the pair is more frequent than independent purchases would make it.
    """
    baskets = fact.select("order_id", "product_id").distinct()
    all_orders = baskets.select("order_id").distinct().count()
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    each = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    rows = together.join(each.toDF("product_a", "orders_a"), "product_a").join(each.toDF("product_b", "orders_b"), "product_b")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.lit(all_orders) / chance
    return rows.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def revenue_forecast(fact: DataFrame, months: int = 12, last_month: dt.date | None = None) -> DataFrame:
    """Expected monthly revenue per category and region for the coming months.

    Each series is a straight trend plus a season, the mean distance from the trend
    in the same calendar month, drawn towards zero when few years are known. Months
    without sales count as 0. ``low`` and ``high`` lie two standard deviations of the
    past misfit away. ``last_month`` is the last complete month (its first day), by
    default the month of the latest order; later sales are ignored.
    """
    keys = ["category", "region"]
    sales = fact.groupBy(*keys, month_start().alias("month")).agg(F.sum("sales").cast("double").alias("revenue"))
    if last_month:
        sales = sales.where(F.col("month") <= F.lit(last_month))
    last = F.lit(last_month) if last_month else F.max(F.max("month")).over(Window.partitionBy())
    spans = sales.groupBy(*keys).agg(F.min("month").alias("first"), last.alias("last"))
    every_month = F.explode(F.sequence("first", F.add_months("last", months), F.expr("interval 1 month")))
    rows = spans.withColumn("month", every_month).join(sales, [*keys, "month"], "left")
    rows = rows.withColumn("revenue", F.when(F.col("month") <= F.col("last"), F.coalesce("revenue", F.lit(0.0))))

    series, same_month = Window.partitionBy(*keys), Window.partitionBy(*keys, F.month("month"))
    place = F.months_between("month", "first")
    line = F.regr_intercept("revenue", place).over(series) + F.regr_slope("revenue", place).over(series) * place
    rows = rows.withColumn("trend", F.coalesce(line, F.avg("revenue").over(series)))
    distance = F.col("revenue") - F.col("trend")
    season = F.coalesce(F.sum(distance).over(same_month), F.lit(0.0)) / (F.count(distance).over(same_month) + 1)
    rows = rows.withColumn("expected", F.col("trend") + season)
    rows = rows.withColumn("misfit", F.stddev_pop(F.col("revenue") - F.col("expected")).over(series))

    def money(amount):
        return F.round(F.greatest(amount, F.lit(0.0)), 2)

    return rows.where("month > last").select(
        *keys,
        "month",
        money(F.col("expected")).alias("expected_revenue"),
        money(F.col("expected") - 2 * F.col("misfit")).alias("low"),
        money(F.col("expected") + 2 * F.col("misfit")).alias("high"),
    ).orderBy(*keys, "month")
