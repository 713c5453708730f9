"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the tables as ``<folder>/<name>.parquet``:
``order_lines_feed`` (raw daily feed lines), ``feed_files`` (file arrivals),
``feed_text_lines`` (raw text of backfill CSV exports) and ``stored_orders``
(the fact table as stored before the next load). Jobs that write tables put
them in a fresh folder under the session's checkpoint folder and return what
they read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.operators import analysis, checks, clean, dashboard, history, upsert, views
from ledgerlane.plans import catalog, loads, publish, shared_files
from ledgerlane.schema import FACT_COLUMNS, FEED_COLUMNS
from ledgerlane.session import scratch_path
from ledgerlane.sources import csv_files, csv_text, tables

log = logging.getLogger(__name__)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = tables.read_fact(spark, data_dir)
    return fact.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))


def _ordered_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_ordered_feed(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct feed line (a twice-delivered file counts once)."""
    return tables.distinct_lines(tables.read_feed(spark, data_dir))


# Reporting views over the stored fact table.


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.daily_summary(_fact(spark, data_dir))


def daily_summary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.daily_summary_by_region(_fact(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.monthly_summary(_fact(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.category_performance(_fact(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.regional_performance(_fact(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.customer_segments(_fact(spark, data_dir))


def shipping_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.shipping_analysis(_fact(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_customers(_fact(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.discount_impact(_fact(spark, data_dir))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.data_quality(_fact(spark, data_dir))


# Dashboard tiles and series.


def kpi_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_total_revenue(_fact(spark, data_dir))


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_total_orders(_fact(spark, data_dir))


def kpi_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_unique_customers(_fact(spark, data_dir))


def kpi_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_profit_margin(_fact(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_summary(_fact(spark, data_dir))


def monthly_revenue_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_revenue_profit(_fact(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_category(_fact(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_region(_fact(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_segment(_fact(spark, data_dir))


def top_n_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return dashboard.top_n_customers(_fact(spark, data_dir), n)


def orders_revenue_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.orders_revenue_by_ship_mode(_fact(spark, data_dir))


def margin_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.margin_by_sub_category(_fact(spark, data_dir))


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.quarterly_trend(_fact(spark, data_dir))


def browse_orders(spark: SparkSession, data_dir: str, region: str = "West", year: int = 2024, limit: int = 100) -> DataFrame:
    return dashboard.browse_orders(_fact(spark, data_dir), region, year, limit)


def latest_months(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return dashboard.latest_months(_fact(spark, data_dir), n)


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_revenue_ranking(_fact(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dataset_profile(_fact(spark, data_dir))


def approx_kpi_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.approx_kpi_distincts(_fact(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.approx_monthly_customers(_fact(spark, data_dir))


# Analyses of the stored fact table.


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.customer_retention(_fact(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.products_bought_together(_fact(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.revenue_forecast(_fact(spark, data_dir))


# Cleaning rules, each over the raw feed's distinct lines.


def _per_line(df: DataFrame, col: str) -> DataFrame:
    return df.select("file_name", "line_no", "row_id", col)


def strip_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_line(clean.strip_customer_names(_lines(spark, data_dir)), "customer_name")


def normalize_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_line(clean.normalize_postal_code(_lines(spark, data_dir)), "postal_code")


def coerce_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_line(clean.coerce_discount(_lines(spark, data_dir)), "discount")


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = clean.parse_mixed_dates(_lines(spark, data_dir))
    return parsed.select("file_name", "line_no", "row_id", "order_date", "ship_date")


def drop_zero_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_zero_rows(_lines(spark, data_dir)).select(*FEED_COLUMNS)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_keep_last(_ordered_feed(spark, data_dir)).select(*FEED_COLUMNS)


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = clean.coerce_discount(_lines(spark, data_dir))
    rounded = clean.round_measures(lines)
    return rounded.select("file_name", "line_no", "row_id", "sales", "profit", "discount")


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_sales(_ordered_feed(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.conform_schema(clean.clean_lines(_ordered_feed(spark, data_dir)))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = clean.cleaning_report(tables.read_feed(spark, data_dir))
    clean.log_report(report.first())
    return report


def raw_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.raw_feed_quality(tables.read_feed(spark, data_dir))


# Upserts, checks and loads.


def load_stamp(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None) -> DataFrame:
    return upsert.load_stamp(clean_sales(spark, data_dir), ts or _now())


def upsert_by_key(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None) -> DataFrame:
    return upsert.upsert_by_key(_fact(spark, data_dir), clean_sales(spark, data_dir), ts or _now())


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert.upsert_change_counts(_fact(spark, data_dir), clean_sales(spark, data_dir))


def _merged(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None) -> DataFrame:
    return loads.merged_table(_fact(spark, data_dir), _ordered_feed(spark, data_dir), ts or _now())


def _cleaned_count(spark: SparkSession, data_dir: str) -> int:
    return clean.cleaning_report(tables.read_feed(spark, data_dir)).first()["cleaned_count"]


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_row_count(_merged(spark, data_dir), _cleaned_count(spark, data_dir))


def check_no_null_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_no_null_dates(_fact(spark, data_dir))


def check_positive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_positive_revenue(_fact(spark, data_dir))


def report_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.report_date_range(_fact(spark, data_dir))


def report_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.report_unique_orders(_fact(spark, data_dir))


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the merged table: raises at the first failed check, else its five rows."""
    merged = _merged(spark, data_dir)
    rows = checks.validate_load(merged, _cleaned_count(spark, data_dir))
    return spark.createDataFrame(rows, checks.validation_report(merged, 0).schema)


def batch_sales_load(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """The whole daily load over every feed line; returns the published table."""
    root = root or scratch_path(spark, "sales_fact")
    result = loads.batch_sales_load(_ordered_feed(spark, data_dir), _fact(spark, data_dir), root, ts or _now())
    return publish.read_current(spark, root).select(*FACT_COLUMNS)


def dashboard_refresh(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None) -> DataFrame:
    """The daily load, then all dashboard tiles, written from the table current afterwards."""
    try:
        current = batch_sales_load(spark, data_dir, ts)
    except checks.LoadValidationError as refused:
        log.warning("load refused, the tiles show the stored table: %s", refused)
        current = _fact(spark, data_dir)
    return loads.stage(dashboard.tile_figures(current), "dashboard-tiles")


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.order_line_history(_ordered_feed(spark, data_dir), _fact(spark, data_dir))


def publish_snapshot(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None) -> DataFrame:
    """Load the feed onto a published table; return what readers see of the new version."""
    root = scratch_path(spark, "sales_fact")
    loads.load_into_table(_ordered_feed(spark, data_dir), root, ts or _now(), _fact(spark, data_dir))
    return shared_files.read_table(spark, root).select(*FACT_COLUMNS)


def partitioned_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    path = publish.layout_write(_fact(spark, data_dir), scratch_path(spark, "sales_layout"))
    return publish.read_layout(spark, path)


def replay_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    files = tables.read_table(spark, data_dir, "feed_files").filter(F.col("file_kind") == "daily")
    return loads.replay_file_loads(tables.read_feed(spark, data_dir), files, _fact(spark, data_dir))


# Backfill CSV text and whole-history loads.


def _text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "feed_text_lines")


def _files(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    files = tables.read_table(spark, data_dir, "feed_files")
    return files if kind is None else files.filter(F.col("file_kind") == kind)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill records parsed once and written to the checkpoint folder.

    Record assembly needs two running sums and a grouping per record; staging
    its result lets the ingest, the quarantine and the load read it as a plain
    table instead of parsing the text again.
    """
    records = loads.stage(csv_text.parsed_records(_text_lines(spark, data_dir)), "backfill-records")
    quarantined = records.filter(F.col("reason").isNotNull()).count()
    log.info("csv ingest: %s records quarantined", quarantined)
    return records


def _well_formed(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull()).select(*FEED_COLUMNS)


def csv_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _well_formed(_records(spark, data_dir))


def csv_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.csv_text_quarantine(_text_lines(spark, data_dir))


def raw_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.raw_line_count(_text_lines(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the cleaned backfill records (bad dates left as NULL)."""
    records = csv_text.csv_text_ingest(_text_lines(spark, data_dir))
    candidate = clean.clean_lines(tables.with_feed_order(records, _files(spark, data_dir, "backfill")))
    return checks.check_constraints(candidate)


def backfill_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything a backfill load leaves out: malformed records and records with bad dates."""
    records = _records(spark, data_dir)
    _, bad_dates = loads.date_quarantine(_well_formed(records).join(
        records.select("file_name", "line_no", "raw_text"), ["file_name", "line_no"]))
    return records.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "raw_text", "reason").unionByName(
        bad_dates.select("file_name", "line_no", "raw_text", F.lit("date").alias("reason"))
    )


def _current_after(load: Callable[[], object], spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """Run a load and return the table current afterwards: the new one, or the stored one if the load was refused."""
    try:
        load()
    except checks.LoadValidationError as refused:
        log.error("load refused, the stored table stays current: %s", refused)
    current = publish.read_current(spark, root)
    return (stored if current is None else current).select(*FACT_COLUMNS)


def backfill_csv_load(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None) -> DataFrame:
    """The table after loading the backfill exports; a load that breaks a constraint changes nothing."""
    root, stored = scratch_path(spark, "sales_fact"), _fact(spark, data_dir)
    records = _well_formed(_records(spark, data_dir))
    files = _files(spark, data_dir, "backfill")
    return _current_after(lambda: loads.backfill_csv_load(records, files, stored, root, ts or _now()), spark, root, stored)


def full_history_load(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None) -> DataFrame:
    """The table after loading every delivered file; a load that breaks a constraint changes nothing."""
    root, stored = scratch_path(spark, "sales_fact"), _fact(spark, data_dir)
    records = _well_formed(_records(spark, data_dir))
    feed, files = tables.read_feed(spark, data_dir), _files(spark, data_dir)
    return _current_after(lambda: loads.full_history_load(feed, records, files, stored, root, ts or _now()), spark, root, stored)


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows as CSV and return them read back with the fact schema."""
    path = csv_files.csv_export(clean_sales(spark, data_dir), scratch_path(spark, "clean_export"))
    return csv_files.read_export(spark, path)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.register_views(spark, _fact(spark, data_dir))
