import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from ledgerlane.operators import views, views_sql
from ledgerlane.schema import FACT_SCHEMA
from ledgerlane.sources.tables import read_fact

D = Decimal


def fact_rows(spark, rows):
    """Fact rows from partial dicts; unspecified columns get plain valid values."""
    base = {
        "row_id": 1,
        "order_id": "O-1",
        "order_date": dt.date(2024, 1, 5),
        "ship_date": dt.date(2024, 1, 8),
        "ship_mode": "Standard Class",
        "customer_id": "C1",
        "customer_name": "Ann Lee",
        "segment": "Consumer",
        "country": "United States",
        "city": "Springfield",
        "state": "Ohio",
        "postal_code": "43001",
        "region": "East",
        "product_id": "SKU-1",
        "category": "Furniture",
        "sub_category": "Chairs",
        "product_name": "Chair",
        "sales": D("10.0000"),
        "quantity": 1,
        "discount": D("0.00"),
        "profit": D("1.0000"),
        "loaded_at": dt.datetime(2025, 1, 1),
    }
    full = []
    for i, r in enumerate(rows):
        row = dict(base, row_id=i + 1, **r)
        full.append(tuple(row[f.name] for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(full, FACT_SCHEMA)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", views.VIEW_NAMES)
def test_view_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in views.VIEWS[name](read_fact(spark, data_dir)).collect()]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW stored_orders AS SELECT * FROM '{data_dir}/stored_orders.parquet'")
    want = con.sql(views_sql.VIEW_SQL[name]).fetchall()
    assert got == want


def test_discount_bands_first_match_wins(spark):
    discounts = [None, "0", "-0.10", "0.20", "0.21", "0.40", "0.41"]
    fact = fact_rows(spark, [{"discount": None if d is None else D(d)} for d in discounts])
    got = {r["discount_band"]: r["row_count"] for r in views.discount_impact(fact).collect()}
    assert got == {"Missing": 1, "No Discount": 1, "1-20%": 2, "21-40%": 2, "41%+": 1}
    assert sum(got.values()) == fact.count()


def test_margin_is_null_when_sales_sum_to_zero(spark):
    fact = fact_rows(spark, [{"sales": D("5"), "profit": D("1")}, {"sales": D("-5"), "profit": D("1")}])
    row = views.category_performance(fact).first()
    assert row["profit_margin_pct"] is None
    assert row["total_revenue"] == D("0.00")


def test_mean_discount_rounds_once(spark):
    rows = [{"discount": D("0.13")}] * 701 + [{"discount": D("0.12")}] * 1302
    row = views.daily_summary(fact_rows(spark, rows)).first()
    assert row["avg_discount"] == D("0.123")


def test_average_order_value_is_per_line(spark):
    fact = fact_rows(spark, [{"sales": D("10")}, {"sales": D("30")}])
    row = views.customer_segments(fact).first()
    assert row["avg_order_value"] == D("20.00")
    assert row["order_count"] == 1


def test_data_quality_of_empty_table(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    rows = views.data_quality(empty).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["total_rows"] == 0 and r["zero_sales"] == 0 and r["unique_orders"] == 0
    assert r["earliest_order"] is None and r["latest_order"] is None


def test_whitespace_names_count_spaces_only(spark):
    names = [" Ann", "Ann ", "\tAnn", "Ann"]
    fact = fact_rows(spark, [{"customer_name": n} for n in names])
    assert views.data_quality(fact).first()["whitespace_names"] == 2


def test_top_customers_keeps_two_spellings(spark):
    fact = fact_rows(spark, [{"customer_name": "Ann Lee"}, {"customer_name": "Ann  Lee"}])
    assert views.top_customers(fact).count() == 2


def test_shipping_days_mean_over_lines(spark):
    fact = fact_rows(
        spark,
        [
            {"order_date": dt.date(2024, 1, 1), "ship_date": dt.date(2024, 1, 2)},
            {"order_date": dt.date(2024, 1, 1), "ship_date": dt.date(2024, 1, 3)},
            {"order_date": dt.date(2024, 1, 5), "ship_date": dt.date(2024, 1, 4), "order_id": "O-2"},
        ],
    )
    row = views.shipping_analysis(fact).first()
    assert row["avg_ship_days"] == D("0.7")
    assert row["order_count"] == 2
