import re

import pytest

from ledgerlane.operators import clean, dashboard, views
from ledgerlane.plans import jobs
from ledgerlane.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def formatted_plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


REPORT_JOBS = [
    "daily_summary", "monthly_summary", "category_performance", "regional_performance", "customer_segments",
    "shipping_analysis", "top_customers", "discount_impact", "data_quality", "kpi_summary", "revenue_by_segment",
    "top_n_customers", "quarterly_trend", "browse_orders", "latest_months", "dataset_profile",
    "approx_monthly_customers", "clean_sales", "raw_feed_quality", "upsert_change_counts", "replay_file_loads",
    "csv_text_quarantine", "check_constraints",
]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_in_plans(spark, small_dir, name):
    plan = optimized_plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_views_read_only_needed_columns(spark, small_dir):
    plan = optimized_plan(views.daily_summary(tables.read_fact(spark, small_dir)))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {c.split("#")[0] for c in columns.split(",")}
    assert names == {"order_id", "order_date", "sales", "quantity", "discount", "profit"}


def test_browse_filter_reaches_scan(spark, small_dir):
    plan = formatted_plan(dashboard.browse_orders(tables.read_fact(spark, small_dir), "West", 2024, 10))
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)
    assert "EqualTo(region,West)" in pushed
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in pushed
    assert "TakeOrderedAndProject" in plan


def test_top_n_is_a_top_k_not_a_full_sort(spark, small_dir):
    plan = optimized_plan(dashboard.top_n_customers(tables.read_fact(spark, small_dir), 10))
    assert "TakeOrderedAndProject" in plan


def test_keep_last_limits_before_the_exchange(spark, small_dir):
    plan = plan_of(clean.clean_lines(tables.read_ordered_feed(spark, small_dir)))
    assert plan.count("WindowGroupLimit") == 2
    hash_exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert [e for e in hash_exchanges if e.startswith("row_id")] == hash_exchanges[:1]
    assert all(e.startswith("row_id") or e.startswith("file_name") for e in hash_exchanges)


def test_two_distinct_counts_share_one_pass(spark, small_dir):
    plan = optimized_plan(views.monthly_summary(tables.read_fact(spark, small_dir)))
    assert plan.count("Scan parquet") == 1
    assert "Expand" in plan
