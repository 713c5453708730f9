"""Plain SQL statements of the simpler cleaning rules and reports, used to test the DataFrame code.

They run on DuckDB over ``order_lines_feed`` and ``feed_files``. A line is a
distinct (file_name, line_no); copies of a twice-delivered file are identical,
so ``SELECT DISTINCT`` over a line's columns keeps one of them.
"""

from __future__ import annotations

# Raw postal-code values that mean "no postal code", as in the cleaning rule.
PLACEHOLDERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', 'UNKNOWN')"
PLAIN_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
DISCOUNT = (
    f"CASE WHEN regexp_full_match(trim(discount), '{PLAIN_DECIMAL}') THEN CAST(trim(discount) AS DOUBLE) ELSE 0.0 END"
)
ZERO_ZERO = "coalesce(sales = 0 AND NOT isnan(sales) AND profit = 0 AND NOT isnan(profit), false)"


def _half_even(expr: str, places: int) -> str:
    scale = f"{10.0 ** places!r}"
    return f"round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale}"


# Leading or trailing whitespace as Python's str.strip() sees it: the Unicode
# separators (\p{Z}) plus tab, line feed, vertical tab, form feed, carriage
# return, U+001C..U+001F and U+0085.
EDGE_WHITESPACE = r"^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$"

STRIP_CUSTOMER_NAMES_SQL = f"""
SELECT DISTINCT file_name, line_no, row_id,
       regexp_replace(customer_name, '{EDGE_WHITESPACE}', '', 'g') AS customer_name
FROM order_lines_feed
"""

NORMALIZE_POSTAL_CODE_SQL = f"""
SELECT DISTINCT file_name, line_no, row_id,
       CASE WHEN postal_code IS NULL OR postal_code IN {PLACEHOLDERS} THEN NULL ELSE postal_code END AS postal_code
FROM order_lines_feed
"""

COERCE_DISCOUNT_SQL = f"""
SELECT DISTINCT file_name, line_no, row_id, {DISCOUNT} AS discount FROM order_lines_feed
"""

DROP_ZERO_ROWS_SQL = f"""
SELECT DISTINCT * FROM order_lines_feed WHERE NOT {ZERO_ZERO}
"""

ROUND_MEASURES_SQL = f"""
SELECT DISTINCT file_name, line_no, row_id,
       {_half_even("sales", 4)} AS sales, {_half_even("profit", 4)} AS profit,
       {_half_even(DISCOUNT, 2)} AS discount
FROM order_lines_feed
"""

DEDUP_KEEP_LAST_SQL = """
WITH arrivals AS (
  SELECT file_name, arrived_at, arrival_id,
         row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, arrival_id) AS n
  FROM feed_files WHERE file_kind = 'daily'
), ranked AS (
  SELECT f.*, row_number() OVER (
           PARTITION BY f.row_id
           ORDER BY a.arrived_at DESC NULLS LAST, a.arrival_id DESC NULLS LAST, f.line_no DESC) AS r
  FROM order_lines_feed f LEFT JOIN arrivals a ON a.file_name = f.file_name AND a.n = 1
)
SELECT * EXCLUDE (r) FROM ranked WHERE r = 1
"""

CLEANING_REPORT_SQL = f"""
WITH c AS (
  SELECT CAST(count(DISTINCT (file_name, line_no)) AS BIGINT) AS initial_count,
         CAST(count(DISTINCT row_id) FILTER (WHERE NOT {ZERO_ZERO})
              + max(CASE WHEN row_id IS NULL AND NOT {ZERO_ZERO} THEN 1 ELSE 0 END) AS BIGINT) AS cleaned_count
  FROM order_lines_feed
)
SELECT initial_count, cleaned_count, initial_count - cleaned_count AS removed,
       CASE WHEN initial_count <> 0
            THEN CAST(initial_count - cleaned_count AS DOUBLE) * 100.0::DOUBLE / CAST(initial_count AS DOUBLE) END
         AS removed_pct
FROM c
"""

# Accepted date layouts as patterns: M/D/YYYY (D/M/YYYY when the first number
# exceeds 12) and YYYY-M-D, each optionally followed by H:MM or H:MM:SS.
TIME_OF_DAY = "( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
SLASH_DATE = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + TIME_OF_DAY + "$"
ISO_DATE = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + TIME_OF_DAY + "$"


def _date(col: str) -> str:
    t = f"trim({col})"
    a, b = f"CAST(regexp_extract({t}, '{SLASH_DATE}', 1) AS INT)", f"CAST(regexp_extract({t}, '{SLASH_DATE}', 2) AS INT)"
    slash_year = f"CAST(regexp_extract({t}, '{SLASH_DATE}', 3) AS INT)"
    month, day = f"CASE WHEN {a} > 12 THEN {b} ELSE {a} END", f"CASE WHEN {a} > 12 THEN {a} ELSE {b} END"
    iso = [f"CAST(regexp_extract({t}, '{ISO_DATE}', {i}) AS INT)" for i in (1, 2, 3)]
    return (
        f"CASE WHEN regexp_full_match({t}, '{SLASH_DATE}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', {slash_year}, {month}, {day}) AS DATE) "
        f"WHEN regexp_full_match({t}, '{ISO_DATE}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', {iso[0]}, {iso[1]}, {iso[2]}) AS DATE) END"
    )


def clean_sales_sql(feed: str = "order_lines_feed") -> str:
    """The cleaning step over the raw feed lines of ``feed`` (a table name or a parenthesised query)."""
    return f"""
WITH arrivals AS (
  SELECT file_name, arrived_at, arrival_id,
         row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, arrival_id) AS n
  FROM feed_files WHERE file_kind = 'daily'
), kept AS (
  SELECT f.*, row_number() OVER (
           PARTITION BY f.row_id
           ORDER BY a.arrived_at DESC NULLS LAST, a.arrival_id DESC NULLS LAST, f.line_no DESC) AS r
  FROM {feed} f LEFT JOIN arrivals a ON a.file_name = f.file_name AND a.n = 1
  WHERE NOT {ZERO_ZERO}
)
SELECT row_id, order_id, {_date("order_date")} AS order_date, {_date("ship_date")} AS ship_date, ship_mode,
       customer_id, regexp_replace(customer_name, '{EDGE_WHITESPACE}', '', 'g') AS customer_name, segment,
       country, city, state,
       CASE WHEN postal_code IS NULL OR postal_code IN {PLACEHOLDERS} THEN NULL ELSE postal_code END AS postal_code,
       region, product_id, category, sub_category, product_name,
       try_cast({_half_even("sales", 4)} AS DECIMAL(12,4)) AS sales,
       quantity,
       try_cast({_half_even(DISCOUNT, 2)} AS DECIMAL(4,2)) AS discount,
       try_cast({_half_even("profit", 4)} AS DECIMAL(12,4)) AS profit
FROM kept WHERE r = 1
"""


CLEAN_SALES_SQL = clean_sales_sql()

UPSERT_CHANGE_COUNTS_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), t AS (SELECT * FROM stored_orders),
j AS (
  SELECT t.row_id IS NOT NULL AS in_t, s.row_id IS NOT NULL AS in_s,
         {" AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in [
             "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
             "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
             "product_name", "sales", "quantity", "discount", "profit"])} AS same
  FROM t FULL OUTER JOIN s ON t.row_id = s.row_id
)
SELECT CAST(count(*) FILTER (WHERE in_s) AS BIGINT) AS source_rows,
       CAST(count(*) FILTER (WHERE in_s AND NOT in_t) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE in_s AND in_t AND NOT same) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE in_s AND in_t AND same) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE in_t AND NOT in_s) AS BIGINT) AS untouched,
       CAST(count(*) FILTER (WHERE in_t AND NOT in_s) + count(*) FILTER (WHERE in_s) AS BIGINT) AS result_rows
FROM j
"""


PARSE_MIXED_DATES_SQL = f"""
SELECT DISTINCT file_name, line_no, row_id, {_date("order_date")} AS order_date, {_date("ship_date")} AS ship_date
FROM order_lines_feed
"""

RAW_FEED_QUALITY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT (file_name, line_no)) AS BIGINT) AS distinct_lines,
       CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_row_ids,
       CAST(count(*) FILTER (WHERE postal_code IS NULL OR postal_code IN {PLACEHOLDERS}) AS BIGINT) AS missing_postal_codes,
       CAST(count(*) FILTER (WHERE discount IS NULL OR regexp_full_match(discount, '[ \\t\\n\\x0b\\x0c\\r]*')) AS BIGINT)
         AS blank_discounts,
       CAST(count(*) FILTER (WHERE discount IS NOT NULL AND NOT regexp_full_match(discount, '[ \\t\\n\\x0b\\x0c\\r]*')
                             AND NOT coalesce(regexp_full_match(trim(discount), '{PLAIN_DECIMAL}'), false)) AS BIGINT)
         AS junk_discounts,
       CAST(count(*) FILTER (WHERE customer_name <> regexp_replace(customer_name, '{EDGE_WHITESPACE}', '', 'g')) AS BIGINT)
         AS padded_names,
       CAST(count(*) FILTER (WHERE {ZERO_ZERO}) AS BIGINT) AS zero_sales_and_profit,
       CAST(count(*) FILTER (WHERE coalesce(sales = 0 AND NOT isnan(sales), false)
                             AND NOT coalesce(profit = 0 AND NOT isnan(profit), false)) AS BIGINT) AS zero_sales_only,
       CAST(count(*) FILTER (WHERE coalesce(profit = 0 AND NOT isnan(profit), false)
                             AND NOT coalesce(sales = 0 AND NOT isnan(sales), false)) AS BIGINT) AS zero_profit_only,
       CAST(count(*) FILTER (WHERE {_date("order_date")} IS NULL OR {_date("ship_date")} IS NULL) AS BIGINT) AS bad_dates
FROM order_lines_feed
"""

def merged_sql(feed: str = "order_lines_feed") -> str:
    """CTEs ``s`` (cleaned feed) and ``merged``: the table a load would publish, without its load time."""
    return f"""
  s AS ({clean_sales_sql(feed)}),
  merged AS (
    SELECT t.* EXCLUDE (loaded_at) FROM stored_orders t ANTI JOIN s ON t.row_id = s.row_id
    UNION ALL SELECT * FROM s
  )"""


_MERGED = merged_sql() + f""",
  e AS (SELECT cleaned_count FROM ({CLEANING_REPORT_SQL}))
"""

CHECK_ROW_COUNT_SQL = f"""
WITH {_MERGED}
SELECT 'row_count' AS "check", CAST(count(*) AS VARCHAR) AS observed,
       CAST(any_value(e.cleaned_count) AS VARCHAR) AS expected, count(*) >= any_value(e.cleaned_count) AS passed
FROM merged, e
"""

VALIDATE_LOAD_SQL = f"""
WITH {_MERGED},
  m AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE order_date IS NULL) AS null_dates,
           CAST(sum(sales) AS DECIMAL(38,4)) AS total, min(order_date) AS first, max(order_date) AS last,
           count(DISTINCT order_id) AS orders
    FROM merged
  )
SELECT 'row_count' AS "check", CAST(n AS VARCHAR) AS observed, CAST(cleaned_count AS VARCHAR) AS expected,
       n >= cleaned_count AS passed FROM m, e
UNION ALL SELECT 'null_order_dates', CAST(null_dates AS VARCHAR), '0', null_dates = 0 FROM m
UNION ALL SELECT 'positive_revenue', coalesce(CAST(total AS VARCHAR), ''), '> 0', coalesce(total > 0, false) FROM m
UNION ALL SELECT 'date_range', strftime(first, '%Y-%m-%d') || ' to ' || strftime(last, '%Y-%m-%d'), '', true FROM m
UNION ALL SELECT 'unique_orders', CAST(orders AS VARCHAR), '', true FROM m
"""

CLEAN_SQL = {
    "strip_customer_names": STRIP_CUSTOMER_NAMES_SQL,
    "normalize_postal_code": NORMALIZE_POSTAL_CODE_SQL,
    "coerce_discount": COERCE_DISCOUNT_SQL,
    "drop_zero_rows": DROP_ZERO_ROWS_SQL,
    "round_measures": ROUND_MEASURES_SQL,
    "dedup_keep_last": DEDUP_KEEP_LAST_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "conform_schema": CLEAN_SALES_SQL,
    "upsert_change_counts": UPSERT_CHANGE_COUNTS_SQL,
    "parse_mixed_dates": PARSE_MIXED_DATES_SQL,
    "raw_feed_quality": RAW_FEED_QUALITY_SQL,
    "check_row_count": CHECK_ROW_COUNT_SQL,
    "validate_load": VALIDATE_LOAD_SQL,
}
