"""Plain SQL of the customer and basket analyses, used to test the DataFrame code."""

from __future__ import annotations

from ledgerlane.operators.views_sql import REV

CUSTOMER_RETENTION_SQL = f"""
WITH cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
  FROM stored_orders GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), active AS (
  SELECT cohort_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS order_count, {REV} AS total_revenue
  FROM stored_orders JOIN cohorts USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, order_month, CAST(date_diff('month', cohort_month, order_month) AS INT) AS months_since,
       cohort_size, active_customers, active_customers / cohort_size AS retention, order_count, total_revenue
FROM active JOIN sizes USING (cohort_month) ORDER BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM stored_orders
), each AS (
  SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM stored_orders)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b
"""

ANALYSIS_SQL = {
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
}
