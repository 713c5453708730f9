import datetime as dt
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlane.operators import clean
from ledgerlane.schema import DATA_COLUMNS, FEED_SCHEMA
from ledgerlane.sources import tables

PLACEHOLDERS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "UNKNOWN"}
TIME = r"( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"


def py_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + TIME, t)
    if m:
        a, b, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
        month, day = (b, a) if a > 12 else (a, b)
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + TIME, t)
        if not m:
            return None
        y, month, day = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        return dt.date(y, month, day)
    except ValueError:
        return None


def py_discount(text):
    if text is None:
        return 0.0
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else 0.0


def py_round(x, p):
    return None if x is None or pd.isna(x) else float(np.rint(x * 10.0**p) / 10.0**p)


def brute_force_clean(data_dir):
    """The cleaning step in plain pandas, one rule at a time."""
    feed = pd.read_parquet(f"{data_dir}/order_lines_feed.parquet").drop_duplicates(["file_name", "line_no"])
    files = pd.read_parquet(f"{data_dir}/feed_files.parquet")
    files = files[files.file_kind == "daily"].sort_values(["arrived_at", "arrival_id"]).drop_duplicates("file_name")
    feed = feed.merge(files[["file_name", "arrived_at", "arrival_id"]], on="file_name", how="left")
    feed = feed.sort_values(["arrived_at", "arrival_id", "line_no"], na_position="first")
    feed["customer_name"] = feed["customer_name"].map(lambda s: s if s is None else s.strip())
    feed["postal_code"] = feed["postal_code"].map(lambda s: None if s is None or s in PLACEHOLDERS else s)
    feed["discount"] = feed["discount"].map(py_discount)
    feed["order_date"] = feed["order_date"].map(py_date)
    feed["ship_date"] = feed["ship_date"].map(py_date)
    zero = (feed["sales"] == 0) & (feed["profit"] == 0)
    feed = feed[~zero]
    feed = feed.drop_duplicates("row_id", keep="last")
    for c, p in [("sales", 4), ("profit", 4), ("discount", 2)]:
        feed[c] = feed[c].map(lambda x, p=p: py_round(x, p))
    return feed


def as_key(rows):
    return {r[0]: r for r in rows}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_sales_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = clean.clean_lines(tables.read_ordered_feed(spark, data_dir)).select(*DATA_COLUMNS).collect()
    want = brute_force_clean(data_dir)
    got_map = {r["row_id"]: tuple(r) for r in got}
    want_map = {
        r["row_id"]: tuple(None if (v is not None and not isinstance(v, str) and pd.isna(v)) else v for v in (r[c] for c in DATA_COLUMNS))
        for _, r in want.iterrows()
    }
    assert got_map.keys() == want_map.keys()
    for key, want_row in want_map.items():
        assert got_map[key] == want_row, key


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cleaning_report_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feed = tables.read_feed(spark, data_dir)
    report = clean.cleaning_report(feed).first()
    lines = pd.read_parquet(f"{data_dir}/order_lines_feed.parquet").drop_duplicates(["file_name", "line_no"])
    cleaned = clean.clean_sales(tables.read_ordered_feed(spark, data_dir)).count()
    assert report["initial_count"] == len(lines)
    assert report["cleaned_count"] == cleaned
    assert report["removed"] == len(lines) - cleaned
    assert report["removed_pct"] == pytest.approx(100.0 * (len(lines) - cleaned) / len(lines))


def feed_rows(spark, rows):
    """Raw feed lines from partial dicts; other fields get plain valid values."""
    base = {c: None for c in FEED_SCHEMA.fieldNames()}
    base.update(
        row_id=1, order_id="O-1", order_date="1/5/2023", ship_date="1/8/2023", ship_mode="Standard Class",
        customer_id="C1", customer_name="Ann Lee", segment="Consumer", country="United States", city="Springfield",
        state="Ohio", postal_code="43001", region="East", product_id="SKU-1", category="Furniture",
        sub_category="Chairs", product_name="Chair", sales=10.0, quantity=1, discount="0", profit=1.0,
        file_name="f1.csv",
    )
    out = []
    for i, r in enumerate(rows):
        row = dict(base, line_no=i + 2, **r)
        out.append(tuple(row[c] for c in FEED_SCHEMA.fieldNames()))
    return spark.createDataFrame(out, FEED_SCHEMA)


def test_strip_names_keeps_inner_spaces(spark):
    names = ["\tAnn  Lee ", "　Bo ", "   ", None, "Cé Dî"]
    df = clean.strip_customer_names(feed_rows(spark, [{"customer_name": n} for n in names]))
    got = [r["customer_name"] for r in df.orderBy("line_no").collect()]
    assert got == ["Ann  Lee", "Bo", "", None, "Cé Dî"]
    again = [r["customer_name"] for r in clean.strip_customer_names(df).orderBy("line_no").collect()]
    assert again == got


def test_postal_placeholders_become_null(spark):
    codes = ["", "NA", "UNKNOWN", "01234", " 02134", "98599-6984", None, "unknown"]
    df = clean.normalize_postal_code(feed_rows(spark, [{"postal_code": c} for c in codes]))
    got = [r["postal_code"] for r in df.orderBy("line_no").collect()]
    assert got == [None, None, None, "01234", " 02134", "98599-6984", None, "unknown"]


def test_discount_junk_becomes_zero(spark):
    texts = ["", "abc", "20%", "NaN", "0.2f", "-", None, " 0.2 ", ".2", "-0.1", "1e3", "5."]
    df = clean.coerce_discount(feed_rows(spark, [{"discount": t} for t in texts]))
    got = [r["discount"] for r in df.orderBy("line_no").collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.2, 0.2, -0.1, 0.0, 5.0]


def test_mixed_dates(spark):
    texts = ["1/5/2023", "2023-01-05", "13/5/2023", "5/6/2024", "2/30/2023", "", None, "1/5/23",
             "01/05/2023 14:30", "2023-1-5 7:05:09", "1/5/2023 25:00", "Jan 5 2023"]
    df = clean.parse_mixed_dates(feed_rows(spark, [{"order_date": t} for t in texts]))
    got = [r["order_date"] for r in df.orderBy("line_no").collect()]
    jan5 = dt.date(2023, 1, 5)
    assert got == [jan5, jan5, dt.date(2023, 5, 13), dt.date(2024, 5, 6), None, None, None, None,
                   jan5, jan5, None, None]
    assert got == [py_date(t) for t in texts]


def test_zero_rows(spark):
    pairs = [(0.0, 0.0), (0.0, -5.0), (5.0, 0.0), (None, 0.0), (-0.0, 0.0), (float("nan"), 0.0), (0.00004, 0.0)]
    df = clean.drop_zero_rows(feed_rows(spark, [{"sales": s, "profit": p} for s, p in pairs]))
    kept = [r["line_no"] - 2 for r in df.orderBy("line_no").collect()]
    assert kept == [1, 2, 3, 5, 6]


def test_rounding_ties_to_even_on_the_double(spark):
    df = clean.round_measures(
        feed_rows(spark, [{"discount": 0.125}, {"discount": 0.575}, {"discount": None}]).withColumn(
            "discount", F.col("discount").cast("double")
        )
    )
    got = [r["discount"] for r in df.orderBy("line_no").collect()]
    assert got == [0.12, 0.57, None]


def ordered(spark, rows, arrivals):
    lines = feed_rows(spark, rows)
    files = spark.createDataFrame(arrivals, "arrival_id bigint, file_name string, arrived_at timestamp_ntz")
    return tables.with_feed_order(lines, files)


ARRIVALS = [(1, "a.csv", dt.datetime(2024, 1, 1)), (2, "b.csv", dt.datetime(2024, 1, 2)),
            (3, "a.csv", dt.datetime(2024, 1, 3))]


def test_later_file_wins_even_with_older_data(spark):
    rows = [
        {"file_name": "b.csv", "row_id": 7, "quantity": 2},
        {"file_name": "a.csv", "row_id": 7, "quantity": 9},
    ]
    out = clean.clean_sales(ordered(spark, rows, ARRIVALS)).collect()
    assert [(r["row_id"], r["quantity"]) for r in out] == [(7, 2)]


def test_zero_last_line_lets_earlier_survive(spark):
    rows = [
        {"file_name": "a.csv", "row_id": 7, "quantity": 3},
        {"file_name": "b.csv", "row_id": 7, "sales": 0.0, "profit": 0.0},
    ]
    out = clean.clean_sales(ordered(spark, rows, ARRIVALS)).collect()
    assert [(r["row_id"], r["quantity"]) for r in out] == [(7, 3)]


def test_tiny_sales_kept_and_stored_as_zero(spark):
    out = clean.clean_sales(ordered(spark, [{"sales": 0.00004, "profit": 0.0, "file_name": "a.csv"}], ARRIVALS)).first()
    assert out["sales"] == Decimal("0.0000")


def test_dedup_does_not_depend_on_partitioning(spark, small_dir):
    feed = tables.read_ordered_feed(spark, small_dir)
    a = clean.dedup_keep_last(feed.repartition(1))
    b = clean.dedup_keep_last(feed.repartition(13, "line_no"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_feed_quality_counts(spark, small_dir):
    got = clean.raw_feed_quality(tables.read_feed(spark, small_dir)).first()
    pdf = pd.read_parquet(f"{small_dir}/order_lines_feed.parquet")
    assert got["total_rows"] == len(pdf)
    assert got["distinct_lines"] == len(pdf.drop_duplicates(["file_name", "line_no"]))
    assert got["distinct_row_ids"] == pdf["row_id"].nunique()
    assert got["missing_postal_codes"] == int(pdf["postal_code"].map(lambda s: s is None or s in PLACEHOLDERS).sum())
    blank = pdf["discount"].map(lambda s: s is None or s.strip() == "")
    assert got["blank_discounts"] == int(blank.sum())
    junk = pdf["discount"].map(lambda s: s is not None and s.strip() != "" and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s.strip(" ")))
    assert got["junk_discounts"] == int(junk.sum())
    assert got["padded_names"] == int(pdf["customer_name"].map(lambda s: s is not None and s != s.strip()).sum())
    zs, zp = pdf["sales"] == 0, pdf["profit"] == 0
    assert (got["zero_sales_and_profit"], got["zero_sales_only"], got["zero_profit_only"]) == (
        int((zs & zp).sum()), int((zs & ~zp).sum()), int((zp & ~zs).sum()))
    bad = pdf["order_date"].map(py_date).isna() | pdf["ship_date"].map(py_date).isna()
    assert got["bad_dates"] == int(bad.sum())


def test_hot_key_keeps_only_its_latest_line(spark):
    # Made-up feed: key 7 holds a third of all lines, spread over every file.
    rows, arrivals = [], []
    for f in range(30):
        arrivals.append((f + 1, f"f{f:02d}.csv", dt.datetime(2024, 1, 1) + dt.timedelta(hours=f)))
        for i in range(30):
            key = 7 if i % 3 == 0 else 1000 + f * 30 + i
            rows.append({"file_name": f"f{f:02d}.csv", "row_id": key, "quantity": f + 1, "sales": float(i + 1)})
    lines = feed_rows(spark, rows).repartition(16)
    files = spark.createDataFrame(arrivals, "arrival_id bigint, file_name string, arrived_at timestamp_ntz")
    out = clean.clean_sales(tables.with_feed_order(lines, files))
    got = {r["row_id"]: r for r in out.collect()}
    assert len(got) == 1 + 30 * 20
    hot = got[7]
    assert hot["quantity"] == 30 and hot["sales"] == Decimal("28.0000")
