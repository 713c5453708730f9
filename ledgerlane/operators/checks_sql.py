"""Plain SQL statements of the single-table checks and run-log reports, used to test the DataFrame code.

They run on DuckDB over the fact table registered as ``stored_orders``.
"""

from __future__ import annotations

CHECK_NO_NULL_DATES_SQL = """
SELECT 'null_order_dates' AS "check",
       CAST(count(*) FILTER (WHERE order_date IS NULL) AS VARCHAR) AS observed,
       '0' AS expected,
       count(*) FILTER (WHERE order_date IS NULL) = 0 AS passed
FROM stored_orders
"""

CHECK_POSITIVE_REVENUE_SQL = """
SELECT 'positive_revenue' AS "check",
       coalesce(CAST(CAST(sum(sales) AS DECIMAL(38,4)) AS VARCHAR), '') AS observed,
       '> 0' AS expected,
       coalesce(sum(sales) > 0, false) AS passed
FROM stored_orders
"""

REPORT_DATE_RANGE_SQL = """
SELECT min(order_date) AS earliest_order, max(order_date) AS latest_order FROM stored_orders
"""

REPORT_UNIQUE_ORDERS_SQL = """
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders FROM stored_orders
"""

CHECKS_SQL = {
    "check_no_null_dates": CHECK_NO_NULL_DATES_SQL,
    "check_positive_revenue": CHECK_POSITIVE_REVENUE_SQL,
    "report_date_range": REPORT_DATE_RANGE_SQL,
    "report_unique_orders": REPORT_UNIQUE_ORDERS_SQL,
}
