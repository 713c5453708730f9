import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F
from test_views import fact_rows

from ledgerlane.operators import analysis, dashboard
from ledgerlane.operators.history import order_line_history
from ledgerlane.plans import jobs
from ledgerlane.schema import DATA_COLUMNS
from ledgerlane.sources.tables import read_fact


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_forecast_finds_trend_and_season_of_a_held_out_year(spark):
    def revenue(i):
        return 1000 + 10 * i + 200 * math.sin(math.pi * i / 6)

    months = [dt.date(2019 + i // 12, i % 12 + 1, 5) for i in range(72)]
    fact = fact_rows(spark, [{"order_date": day, "sales": Decimal(f"{revenue(i):.4f}")} for i, day in enumerate(months)])
    rows = analysis.revenue_forecast(fact, last_month=dt.date(2023, 12, 1)).collect()
    assert [row.month for row in rows] == [dt.date(2024, m, 1) for m in range(1, 13)]
    for i, row in enumerate(rows):
        assert abs(row.expected_revenue - revenue(60 + i)) < 0.06 * revenue(60 + i)
        assert row.low <= row.expected_revenue <= row.high


def test_forecast_of_one_month_and_of_nothing(spark):
    fact = fact_rows(spark, [{"sales": Decimal(7)}])
    assert {row.expected_revenue for row in analysis.revenue_forecast(fact, 3).collect()} == {7.0}
    assert analysis.revenue_forecast(fact.limit(0)).count() == 0


def test_history_ends_at_the_merged_table(spark, small_dir):
    history = jobs.order_line_history(spark, small_dir).persist()
    merged = jobs.upsert_by_key(spark, small_dir)
    assert same_rows(history.where("valid_to is null").select(*DATA_COLUMNS), merged.select(*DATA_COLUMNS))
    assert same_rows(history.where("source_file is null").select(*DATA_COLUMNS), read_fact(spark, small_dir).select(*DATA_COLUMNS))
    history.unpersist()


def test_history_counts_changes_and_returns_but_no_resends(spark):
    stored = fact_rows(spark, [{"quantity": 1}])
    days = [dt.datetime(2025, 1, day) for day in range(1, 6)]
    sent = [(f"{day:%d}.csv", 1, day, i, quantity) for i, (day, quantity) in enumerate(zip(days, [1, 2, 2, 1, 3]))]
    files = spark.createDataFrame(sent, "file_name string, line_no long, _arrived_at timestamp_ntz, _arrival_id long, sent int")
    line = stored.drop("loaded_at").withColumns({c: F.col(c).cast("string") for c in ("order_date", "ship_date", "discount")})
    line = line.withColumns({c: F.col(c).cast("double") for c in ("sales", "profit")})
    feed = files.join(line, F.col("row_id") == 1).withColumn("quantity", F.col("sent")).drop("sent")
    rows = order_line_history(feed, stored).orderBy("version").collect()
    assert [(row.version, row.quantity, row.source_file) for row in rows] == [(1, 1, None), (2, 2, "02.csv"), (3, 1, "04.csv"), (4, 3, "05.csv")]
    assert [row.valid_from for row in rows] == [None, days[1], days[3], days[4]]
    assert [row.valid_to for row in rows] == [days[1], days[3], days[4], None]


def test_refreshed_tiles_show_the_loaded_table(spark, small_dir):
    tiles = jobs.dashboard_refresh(spark, small_dir)
    assert {row.tile for row in tiles.select("tile").distinct().collect()} == set(dashboard.TILES)
    assert tiles.count() == tiles.select("tile", "item", "measure").distinct().count()
    total = dashboard.kpi_total_revenue(jobs.upsert_by_key(spark, small_dir)).first()[0]
    assert tiles.where("tile = 'kpi_total_revenue'").first().value == float(total)


def test_tiles_show_the_stored_table_after_a_refused_load(spark, small_dir, monkeypatch):
    def refuse(*_):
        raise jobs.checks.LoadValidationError("refused")

    monkeypatch.setattr(jobs, "batch_sales_load", refuse)
    assert same_rows(jobs.dashboard_refresh(spark, small_dir), dashboard.tile_figures(read_fact(spark, small_dir)))
