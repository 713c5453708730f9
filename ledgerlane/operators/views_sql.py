"""Plain SQL statements of the reporting views, used to test the DataFrame code.

They run on DuckDB over the fact table registered as ``stored_orders``.
DuckDB divides decimals in floating point, so every rounded mean or ratio is
computed here from exact integers: for ``n / d`` at ``p`` places, half away
from zero, ``sign(n) * sign(d) * ((2|n| 10^p + |d|) // (2|d|)) / 10^p``.
"""

from __future__ import annotations


def _scaled(expr: str, scale: int) -> str:
    return f"CAST(({expr}) * {10**scale} AS HUGEINT)" if scale else f"CAST(({expr}) AS HUGEINT)"


def rounded_ratio(num: str, num_scale: int, den: str, den_scale: int, places: int, factor: int = 1) -> str:
    """SQL for factor x num / den rounded once, half away from zero, or NULL when den is 0.

    ``num`` and ``den`` are exact decimals or integers with the given scales.
    """
    n = f"({_scaled(num, num_scale)} * {factor} * {10 ** (den_scale + places)})"
    d = f"({_scaled(den, den_scale)} * {10**num_scale})"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = f"CAST('{1 / 10**places:.{places}f}' AS DECIMAL({places + 1},{places}))" if places else "1"
    return f"CASE WHEN {d} = 0 THEN NULL ELSE CAST({q} AS DECIMAL(30,0)) * {unit} END"


def _dec(expr: str, precision: int, scale: int) -> str:
    return f"CAST({expr} AS DECIMAL({precision},{scale}))"


REV = _dec("round(sum(sales), 2)", 21, 2)
PROF = _dec("round(sum(profit), 2)", 21, 2)
DISC = _dec(rounded_ratio("sum(discount)", 2, "count(discount)", 0, 3), 16, 3)
MARGIN = _dec(rounded_ratio("sum(profit)", 4, "sum(sales)", 4, 1, factor=100), 28, 1)
AVGSALE = _dec(rounded_ratio("sum(sales)", 4, "count(*)", 0, 2), 21, 2)
SHIPDAYS = _dec(rounded_ratio("sum(date_diff('day', order_date, ship_date))", 0,
                              "count(date_diff('day', order_date, ship_date))", 0, 1), 22, 1)
ORD = "CAST(count(DISTINCT order_id) AS BIGINT)"
CUST = "CAST(count(DISTINCT customer_id) AS BIGINT)"
ROWS = "CAST(count(*) AS BIGINT)"
UNITS = "CAST(sum(quantity) AS BIGINT)"

DAILY_SUMMARY_SQL = f"""
SELECT order_date, {ORD} AS order_count, {ROWS} AS line_item_count, {UNITS} AS total_units,
       {REV} AS total_revenue, {PROF} AS total_profit, {DISC} AS avg_discount
FROM stored_orders GROUP BY order_date ORDER BY order_date
"""

DAILY_SUMMARY_BY_REGION_SQL = f"""
SELECT order_date, region, {ORD} AS order_count, {ROWS} AS line_item_count, {UNITS} AS total_units,
       {REV} AS total_revenue, {PROF} AS total_profit, {DISC} AS avg_discount
FROM stored_orders GROUP BY order_date, region ORDER BY order_date, region
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, {ORD} AS order_count,
       {CUST} AS unique_customers, {UNITS} AS total_units, {REV} AS total_revenue,
       {PROF} AS total_profit, {DISC} AS avg_discount, {MARGIN} AS profit_margin_pct
FROM stored_orders GROUP BY 1 ORDER BY 1
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT category, sub_category, {ORD} AS total_orders, {UNITS} AS total_units_sold,
       {REV} AS total_revenue, {PROF} AS total_profit, {MARGIN} AS profit_margin_pct,
       {AVGSALE} AS avg_sale_amount, {DISC} AS avg_discount
FROM stored_orders GROUP BY category, sub_category
ORDER BY total_revenue DESC, category, sub_category
"""

REGIONAL_PERFORMANCE_SQL = f"""
SELECT region, state, segment, {ORD} AS order_count, {CUST} AS unique_customers,
       {REV} AS total_revenue, {PROF} AS total_profit, {MARGIN} AS profit_margin_pct
FROM stored_orders GROUP BY region, state, segment
ORDER BY total_revenue DESC, region, state, segment
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT segment, {CUST} AS customer_count, {ORD} AS order_count, {REV} AS total_revenue,
       {PROF} AS total_profit, {AVGSALE} AS avg_order_value, {DISC} AS avg_discount
FROM stored_orders GROUP BY segment ORDER BY total_revenue DESC, segment
"""

SHIPPING_ANALYSIS_SQL = f"""
SELECT ship_mode, {ORD} AS order_count, {SHIPDAYS} AS avg_ship_days,
       {REV} AS total_revenue, {PROF} AS total_profit
FROM stored_orders GROUP BY ship_mode ORDER BY order_count DESC, ship_mode
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, segment, {ORD} AS order_count, {UNITS} AS total_items,
       {REV} AS total_revenue, {PROF} AS total_profit,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM stored_orders GROUP BY customer_id, customer_name, segment
ORDER BY total_revenue DESC, customer_id, customer_name, segment
"""

DISCOUNT_BAND = """
CASE WHEN discount IS NULL THEN 'Missing'
     WHEN discount = 0 THEN 'No Discount'
     WHEN discount <= 0.20 THEN '1-20%'
     WHEN discount <= 0.40 THEN '21-40%'
     ELSE '41%+' END
"""

DISCOUNT_IMPACT_SQL = f"""
SELECT {DISCOUNT_BAND} AS discount_band, {ROWS} AS row_count, {REV} AS total_revenue,
       {PROF} AS total_profit, {MARGIN} AS profit_margin_pct
FROM stored_orders GROUP BY 1 ORDER BY 1
"""

DATA_QUALITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE postal_code IS NULL OR postal_code = '') AS BIGINT) AS missing_postal_codes,
       CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS missing_discounts,
       CAST(count(*) FILTER (WHERE customer_name <> trim(customer_name, ' ')) AS BIGINT) AS whitespace_names,
       CAST(count(*) FILTER (WHERE sales = 0) AS BIGINT) AS zero_sales,
       min(order_date) AS earliest_order, max(order_date) AS latest_order,
       CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products
FROM stored_orders
"""

VIEW_SQL = {
    "daily_summary": DAILY_SUMMARY_SQL,
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "regional_performance": REGIONAL_PERFORMANCE_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "shipping_analysis": SHIPPING_ANALYSIS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "discount_impact": DISCOUNT_IMPACT_SQL,
    "data_quality": DATA_QUALITY_SQL,
}
