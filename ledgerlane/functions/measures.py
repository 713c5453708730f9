"""Shared aggregate measures of the reporting views.

Money sums stay exact decimals and every figure is rounded once, half away
from zero. Means are an exact sum divided by a count (never ``avg`` of a
decimal, whose narrow result scale would round twice).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(21, 2)
ROLLED_MONEY = T.DecimalType(31, 2)
MEAN_RATE = T.DecimalType(16, 3)
MARGIN = T.DecimalType(28, 1)
SHIP_DAYS = T.DecimalType(22, 1)


def orders() -> Column:
    """Distinct orders: lines of one order count once."""
    return F.count_distinct("order_id")


def customers() -> Column:
    return F.count_distinct("customer_id")


def products() -> Column:
    return F.count_distinct("product_id")


def rows() -> Column:
    return F.count(F.lit(1))


def units() -> Column:
    return F.sum("quantity").cast("bigint")


def money_total(col: str) -> Column:
    """Exact sum of a money column rounded once to cents."""
    return F.round(F.sum(col), 2).cast(SUM_MONEY)


def revenue() -> Column:
    return money_total("sales")


def profit() -> Column:
    return money_total("profit")


def mean_discount() -> Column:
    """Unweighted mean of non-NULL discounts, 3 places; NULL if none."""
    return F.round(F.try_divide(F.sum("discount"), F.count("discount")), 3).cast(MEAN_RATE)


def margin_pct() -> Column:
    """100 x profit sum / sales sum, 1 place; NULL when sales sum to 0."""
    return F.round(F.try_divide(F.sum("profit"), F.sum("sales")) * 100, 1).cast(MARGIN)


def mean_sale() -> Column:
    """Sales sum per line, 2 places."""
    return F.round(F.try_divide(F.sum("sales"), F.count(F.lit(1))), 2).cast(SUM_MONEY)


def mean_ship_days() -> Column:
    """Mean over lines of ship_date - order_date in whole days, 1 place."""
    days = F.sum(F.datediff("ship_date", "order_date")).cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(days, F.count(F.datediff("ship_date", "order_date"))), 1).cast(SHIP_DAYS)
