"""Plain SQL statements of the dashboard tiles and series, used to test the DataFrame code.

They run on DuckDB over the fact table registered as ``stored_orders`` and
reuse the exact-rounding measures of the view statements.
"""

from __future__ import annotations

from ledgerlane.operators.views_sql import CUST, MARGIN, MONTHLY_SUMMARY_SQL, ORD, PROF, REV, TOP_CUSTOMERS_SQL

KPI_TOTAL_REVENUE_SQL = f"SELECT {REV} AS total_revenue FROM stored_orders"

KPI_TOTAL_ORDERS_SQL = f"SELECT {ORD} AS total_orders FROM stored_orders"

KPI_UNIQUE_CUSTOMERS_SQL = f"SELECT {CUST} AS unique_customers FROM stored_orders"

KPI_PROFIT_MARGIN_SQL = f"SELECT {MARGIN} AS profit_margin_pct FROM stored_orders"

KPI_SUMMARY_SQL = f"""
SELECT {REV} AS total_revenue, {ORD} AS total_orders, {CUST} AS unique_customers,
       {MARGIN} AS profit_margin_pct
FROM stored_orders
"""

MONTHLY_REVENUE_PROFIT_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, {REV} AS total_revenue, {PROF} AS total_profit
FROM stored_orders GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(total_revenue) AS DECIMAL(31,2)) AS total_revenue
FROM (SELECT category, sub_category, {REV} AS total_revenue FROM stored_orders GROUP BY category, sub_category)
GROUP BY category ORDER BY total_revenue DESC, category
"""

REVENUE_BY_REGION_SQL = f"""
SELECT region, CAST(sum(total_revenue) AS DECIMAL(31,2)) AS total_revenue
FROM (SELECT region, state, segment, {REV} AS total_revenue FROM stored_orders GROUP BY region, state, segment)
GROUP BY region ORDER BY total_revenue DESC, region
"""

REVENUE_BY_SEGMENT_SQL = f"""
SELECT segment, total_revenue,
       CASE WHEN sum(total_revenue) OVER () <> 0
            THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM (SELECT segment, {REV} AS total_revenue FROM stored_orders GROUP BY segment)
ORDER BY total_revenue DESC, segment
"""

TOP_N_CUSTOMERS_SQL = TOP_CUSTOMERS_SQL + "LIMIT 10\n"

ORDERS_REVENUE_BY_SHIP_MODE_SQL = f"""
SELECT ship_mode, {ORD} AS order_count, {REV} AS total_revenue
FROM stored_orders GROUP BY ship_mode ORDER BY order_count DESC, ship_mode
"""

MARGIN_BY_SUB_CATEGORY_SQL = f"""
SELECT category, sub_category, {MARGIN} AS profit_margin_pct
FROM stored_orders GROUP BY category, sub_category
ORDER BY profit_margin_pct DESC NULLS FIRST, category, sub_category
"""

BROWSE_ORDERS_SQL = """
SELECT * FROM stored_orders
WHERE region = 'West' AND order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY row_id LIMIT 100
"""

LATEST_MONTHS_SQL = f"SELECT * FROM ({MONTHLY_SUMMARY_SQL}) ORDER BY month DESC LIMIT 6"

CATEGORY_REVENUE_RANKING_SQL = f"""
SELECT category, total_revenue
FROM (SELECT category, sub_category, {REV} AS total_revenue FROM stored_orders GROUP BY category, sub_category)
ORDER BY total_revenue DESC, category, sub_category
"""

DATASET_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows, {REV} AS total_revenue, {PROF} AS total_profit,
       {ORD} AS unique_orders, {CUST} AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       min(order_date) AS first_order, max(order_date) AS last_order,
       coalesce(string_agg(DISTINCT category, ', ' ORDER BY category), '') AS categories,
       coalesce(string_agg(DISTINCT region, ', ' ORDER BY region), '') AS regions
FROM stored_orders
"""

DASHBOARD_SQL = {
    "kpi_total_revenue": KPI_TOTAL_REVENUE_SQL,
    "kpi_total_orders": KPI_TOTAL_ORDERS_SQL,
    "kpi_unique_customers": KPI_UNIQUE_CUSTOMERS_SQL,
    "kpi_profit_margin": KPI_PROFIT_MARGIN_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "monthly_revenue_profit": MONTHLY_REVENUE_PROFIT_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "revenue_by_segment": REVENUE_BY_SEGMENT_SQL,
    "top_n_customers": TOP_N_CUSTOMERS_SQL,
    "orders_revenue_by_ship_mode": ORDERS_REVENUE_BY_SHIP_MODE_SQL,
    "margin_by_sub_category": MARGIN_BY_SUB_CATEGORY_SQL,
    "browse_orders": BROWSE_ORDERS_SQL,
    "latest_months": LATEST_MONTHS_SQL,
    "category_revenue_ranking": CATEGORY_REVENUE_RANKING_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
}
