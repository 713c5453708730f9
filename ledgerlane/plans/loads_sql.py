"""Plain SQL of the per-file replay report, used to test the DataFrame code.

It runs on DuckDB over ``order_lines_feed``, ``feed_files`` and
``stored_orders``: each daily file is cleaned on its own (zero/zero lines
dropped, last line per key), each key's version is compared with its previous
one, and counts and sales deltas are accumulated over the files in arrival
order.
"""

from __future__ import annotations

from ledgerlane.operators.clean_sql import CLEAN_SALES_SQL, ZERO_ZERO, merged_sql
from ledgerlane.operators.views_sql import DAILY_SUMMARY_SQL

REPLAY_FILE_LOADS_SQL = f"""
WITH arrivals AS (
  SELECT file_name, arrived_at, arrival_id,
         row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, arrival_id) AS n
  FROM feed_files WHERE file_kind = 'daily'
), steps AS (
  SELECT file_name, arrival_id,
         CAST(row_number() OVER (ORDER BY arrived_at, arrival_id, file_name) AS INT) AS step
  FROM arrivals WHERE n = 1
), lines AS (
  SELECT DISTINCT f.*, s.step FROM order_lines_feed f JOIN steps s ON s.file_name = f.file_name
), lines_read AS (
  SELECT step, count(DISTINCT line_no) AS lines_read FROM lines GROUP BY step
), per_file AS (
  SELECT row_id, step, coalesce(try_cast(round_even(sales * 10000.0, 0) / 10000.0 AS DECIMAL(12,4)), 0) AS sales
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id, step ORDER BY line_no DESC) AS r
        FROM lines WHERE NOT {ZERO_ZERO})
  WHERE r = 1
), versions AS (
  SELECT p.step,
         lag(p.step) OVER w IS NULL AND t.row_id IS NULL AS inserted,
         p.sales - CASE WHEN lag(p.step) OVER w IS NULL THEN coalesce(t.sales, 0) ELSE lag(p.sales) OVER w END AS delta
  FROM per_file p LEFT JOIN stored_orders t ON t.row_id = p.row_id
  WINDOW w AS (PARTITION BY p.row_id ORDER BY p.step)
), per_step AS (
  SELECT step, count(*) AS cleaned_count, count(*) FILTER (WHERE inserted) AS inserted, sum(delta) AS delta
  FROM versions GROUP BY step
), start AS (
  SELECT count(*) AS n0, coalesce(sum(sales), 0) AS s0 FROM stored_orders
)
SELECT s.step, s.arrival_id, s.file_name,
       CAST(coalesce(r.lines_read, 0) AS BIGINT) AS lines_read,
       CAST(coalesce(p.cleaned_count, 0) AS BIGINT) AS cleaned_count,
       CAST(coalesce(p.inserted, 0) AS BIGINT) AS inserted,
       CAST(coalesce(p.cleaned_count, 0) - coalesce(p.inserted, 0) AS BIGINT) AS updated,
       CAST(any_value(start.n0) OVER () + sum(coalesce(p.inserted, 0)) OVER (ORDER BY s.step) AS BIGINT) AS table_rows,
       CAST(any_value(start.s0) OVER () + sum(coalesce(p.delta, 0)) OVER (ORDER BY s.step) AS DECIMAL(22,4))
         AS total_sales
FROM steps s LEFT JOIN per_step p ON p.step = s.step LEFT JOIN lines_read r ON r.step = s.step, start
ORDER BY s.step
"""


# The stored table read back from its lookup layout: the same rows.
PARTITIONED_LAYOUT_WRITE_SQL = "SELECT * FROM stored_orders"

# The cleaned rows read back from their CSV export: the same rows.
CLEAN_CSV_EXPORT_SQL = CLEAN_SALES_SQL

# The names a view registration exposes.
REGISTER_VIEWS_SQL = """
SELECT * FROM (VALUES ('raw_orders'), ('daily_summary'), ('monthly_summary'), ('category_performance'),
  ('regional_performance'), ('customer_segments'), ('shipping_analysis'), ('top_customers'),
  ('discount_impact'), ('data_quality')) AS v(view_name)
"""

# Daily files whose first arrival is after the stored table's last write.
_NEW_FEED = """(SELECT f.* FROM order_lines_feed f WHERE f.file_name IN (
  SELECT file_name FROM (
    SELECT file_name, min(arrived_at) AS first_arrival FROM feed_files WHERE file_kind = 'daily' GROUP BY file_name)
  WHERE first_arrival > (SELECT max(loaded_at) FROM stored_orders)))"""

# The daily summary of the table after the newly arrived files are applied.
STREAMING_DAILY_SUMMARY_SQL = (
    "WITH" + merged_sql(_NEW_FEED) + "\n" + DAILY_SUMMARY_SQL.replace("FROM stored_orders", "FROM merged")
)
