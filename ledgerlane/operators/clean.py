"""The cleaning step: seven rules in a fixed order, then the fact schema.

Rules, in order: (1) strip customer names, (2) null placeholder postal codes,
(3) coerce discounts, (4) parse dates, (5) drop zero/zero lines, (6) keep the
last line per ``row_id`` in feed order, (7) round money. The order is
observable: zero filtering precedes dedup, so an earlier line survives when
the last one is zero/zero, and it precedes rounding, so 0.00004 is kept.

The only shuffle is the one on ``row_id`` for rule 6. It is a ranked window
with a limit of one per key, which Spark runs as a partial limit before the
exchange and a final one after it, so a key repeated many times sends at most
one row per map task. Rules 1-4 are per-row transforms that affect neither
filtering nor order, so the full cleaning step applies them after the window.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.functions import cleaning as C
from ledgerlane.schema import DATA_COLUMNS, FACT_TYPES, KEY
from ledgerlane.sources.tables import ORDER_COLUMNS

log = logging.getLogger(__name__)


def strip_customer_names(df: DataFrame, col: str = "customer_name") -> DataFrame:
    """Rule 1: remove leading and trailing Unicode whitespace, keep inner spaces."""
    return df.withColumn(col, C.strip_whitespace(col))


def normalize_postal_code(df: DataFrame, col: str = "postal_code") -> DataFrame:
    """Rule 2: missing or placeholder postal codes become NULL, real codes stay as written."""
    return df.withColumn(col, C.postal_code_or_null(col))


def coerce_discount(df: DataFrame, col: str = "discount") -> DataFrame:
    """Rule 3: discount text to double; blank or junk becomes 0.0."""
    return df.withColumn(col, C.discount_or_zero(col))


def parse_mixed_dates(df: DataFrame, cols=("order_date", "ship_date")) -> DataFrame:
    """Rule 4: date text in the accepted layouts to dates; anything else NULL."""
    for c in cols:
        df = df.withColumn(c, C.parse_mixed_date(c))
    return df


def drop_zero_rows(df: DataFrame, cols=("sales", "profit")) -> DataFrame:
    """Rule 5: drop lines whose sales and profit are both exactly zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & C.is_zero(c)
    return df.filter(~cond)


def dedup_keep_last(df: DataFrame, key: str | list[str] = KEY, order=tuple(ORDER_COLUMNS)) -> DataFrame:
    """Rule 6: per key, the line that comes last in feed order.

    Values are not compared: a later line wins even if it is older data.
    Exact copies (a file delivered twice) share a position and are identical,
    so whichever is taken gives the same row.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def round_measures(df: DataFrame, scales=None) -> DataFrame:
    """Rule 7: sales and profit to 4 places, discount to 2, ties to even on the double."""
    scales = scales or {"sales": 4, "profit": 4, "discount": 2}
    for c, p in scales.items():
        df = df.withColumn(c, C.round_half_even(c, p))
    return df


def row_rules(df: DataFrame) -> DataFrame:
    """Rules 1-4: per-row column transforms (names, postal codes, discount, dates)."""
    return (
        df.transform(strip_customer_names)
        .transform(normalize_postal_code)
        .transform(coerce_discount)
        .transform(parse_mixed_dates)
    )


def prepare_lines(feed: DataFrame) -> DataFrame:
    """Rules 1-5 on raw feed lines (row-local, no shuffle)."""
    return row_rules(feed).transform(drop_zero_rows)


def clean_lines(feed: DataFrame, order=tuple(ORDER_COLUMNS)) -> DataFrame:
    """Rules 1-7, keeping money as rounded doubles and the line's origin columns.

    This is the candidate that constraint checks read: a value that will not
    fit the fact table's decimals is still visible here.

    Rules 1-4 only transform columns of a row; they decide neither which lines
    are dropped (rule 5 reads sales and profit) nor which line wins (rule 6
    reads the delivery position). They are therefore applied after the
    keep-last window: the map side does only the numeric zero test and the
    partial top-1 per key, and the text rules run once per surviving row in the
    post-shuffle tasks, whose number does not depend on how the feed is split.
    """
    kept = dedup_keep_last(drop_zero_rows(feed), order=tuple(order))
    return row_rules(kept).transform(round_measures)


def conform_schema(df: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """The 21 fact columns in table order and types, and ``more`` columns by name.

    A value that cannot be represented (say sales of 10^8 in decimal(12,4))
    becomes NULL here and is reported by the constraint checks.
    """
    others = [value.alias(name) for name, value in (more or {}).items()]
    return df.select(*[F.col(c).try_cast(FACT_TYPES[c]).alias(c) for c in DATA_COLUMNS], *others)


def clean_sales(feed: DataFrame) -> DataFrame:
    """The whole cleaning step: ordered raw feed lines in, typed fact rows out.

    ``feed`` carries the raw feed columns plus the delivery position columns
    (see ``ledgerlane.sources.tables.with_feed_order``).
    """
    return conform_schema(clean_lines(feed))


def cleaning_report(feed: DataFrame) -> DataFrame:
    """Lines read, kept and removed by the cleaning step, in one pass over the feed.

    A line is a distinct (file_name, line_no). The kept count equals the number
    of distinct ``row_id`` among lines that are not zero/zero (rules 1-4 leave
    money alone), since rule 6 keeps exactly one line per such key; a NULL key
    is one more group.
    """
    kept = ~(C.is_zero("sales") & C.is_zero("profit"))
    counts = feed.agg(
        F.count_distinct("file_name", "line_no").alias("initial_count"),
        (
            F.count_distinct(F.when(kept, F.col(KEY)))
            + F.max(F.when(kept & F.col(KEY).isNull(), 1).otherwise(0))
        ).alias("cleaned_count"),
    )
    removed = F.col("initial_count") - F.coalesce(F.col("cleaned_count"), F.lit(0))
    return counts.select(
        F.col("initial_count").cast("bigint"),
        F.coalesce(F.col("cleaned_count"), F.lit(0)).cast("bigint").alias("cleaned_count"),
        removed.cast("bigint").alias("removed"),
        F.try_divide(removed * F.lit(100.0), F.col("initial_count")).cast("double").alias("removed_pct"),
    )


def log_report(report_row) -> None:
    log.info(
        "cleaning: read %s lines, kept %s, removed %s (%s%%)",
        report_row["initial_count"],
        report_row["cleaned_count"],
        report_row["removed"],
        report_row["removed_pct"],
    )


def raw_feed_quality(feed: DataFrame) -> DataFrame:
    """Defect profile of the raw feed before cleaning, over every row, in one pass."""
    discount = F.col("discount")
    blank = discount.isNull() | discount.rlike(r"^\s*$")
    zero_sales, zero_profit = C.is_zero("sales"), C.is_zero("profit")
    bad_date = C.parse_mixed_date("order_date").isNull() | C.parse_mixed_date("ship_date").isNull()
    counted = {
        "missing_postal_codes": C.postal_code_or_null("postal_code").isNull(),
        "blank_discounts": blank,
        "junk_discounts": ~blank & ~C.is_plain_decimal("discount"),
        "padded_names": C.has_edge_whitespace("customer_name"),
        "zero_sales_and_profit": zero_sales & zero_profit,
        "zero_sales_only": zero_sales & ~zero_profit,
        "zero_profit_only": zero_profit & ~zero_sales,
        "bad_dates": bad_date,
    }
    return feed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("file_name", "line_no").alias("distinct_lines"),
        F.count_distinct(KEY).alias("distinct_row_ids"),
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in counted.items()],
    )
