"""Plain SQL of the physical line count, used to test the DataFrame code (DuckDB, ``feed_text_lines``)."""

from __future__ import annotations

RAW_LINE_COUNT_SQL = """
SELECT file_name, CAST(count(*) - 1 AS BIGINT) AS raw_row_count FROM feed_text_lines GROUP BY file_name
"""
