import csv
import io
import re

import pandas as pd
import pytest

from ledgerlane.schema import DATA_COLUMNS, HEADER_TO_COLUMN
from ledgerlane.sources import csv_text

INTEGER = r"\s*[+-]?[0-9]+\s*"
NUMBER = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def brute_force(pdf):
    """Parse each file with Python's csv module: {(file, first line): (reason, values, raw text)}."""
    out = {}
    for name, group in pdf.sort_values(["file_name", "line_no"]).groupby("file_name"):
        lines = [l[:-1] if l.endswith("\r") else l for l in group["line"]]
        reader = csv.reader(io.StringIO("\n".join(lines), newline=""))
        header, end = None, 0
        for record in reader:
            start, end = end + 1, reader.line_num
            if header is None:
                header = record
                continue
            if not record:
                continue
            raw = "\n".join(lines[start - 1:end])
            values = dict(zip(header, record)) if len(record) == len(header) else None
            get = (lambda h: values[h] or None) if values else (lambda h: None)
            if values is None:
                reason = "field_count"
            elif not (get("Row ID") and re.fullmatch(INTEGER, get("Row ID")) and abs(int(get("Row ID"))) < 2**63):
                reason = "row_id"
            elif not (get("Quantity") and re.fullmatch(INTEGER, get("Quantity")) and abs(int(get("Quantity"))) < 2**31):
                reason = "quantity"
            elif any(get(h) is not None and not re.fullmatch(NUMBER, get(h)) for h in ("Sales", "Profit")):
                reason = "money"
            else:
                reason = None
            out[(name, start)] = (reason, values, raw)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_records_match_python_csv(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = pd.read_parquet(f"{data_dir}/feed_text_lines.parquet")
    want = brute_force(pdf)
    got = {(r["file_name"], r["line_no"]): r for r in csv_text.parsed_records(spark.createDataFrame(pdf)).collect()}
    assert got.keys() == want.keys()
    for key, (reason, values, raw) in want.items():
        row = got[key]
        assert row["reason"] == reason, key
        assert row["raw_text"] == raw, key
        if reason is None:
            for header, col in HEADER_TO_COLUMN.items():
                text = values[header] or None
                if col in ("row_id", "quantity"):
                    expected = None if text is None else int(text)
                elif col in ("sales", "profit"):
                    expected = None if text is None else float(text)
                else:
                    expected = text
                assert row[col] == expected, (key, col)


def lines_frame(spark, files):
    """Text lines for files given as {name: [line, ...]}; content made up for the test."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


HEADERS = list(HEADER_TO_COLUMN)


def record(values: dict, order=HEADERS) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow([values.get(h, "") for h in order])
    return buf.getvalue()


VALID = {
    "Row ID": "5", "Order ID": "SO-1", "Order Date": "1/5/2023", "Ship Date": "1/7/2023", "Ship Mode": "First Class",
    "Customer ID": "C1", "Customer Name": "Ann", "Segment": "Consumer", "Country": "United States",
    "City": "Springfield", "State": "Ohio", "Postal Code": "01234", "Region": "East", "Product ID": "SKU-1",
    "Category": "Furniture", "Sub-Category": "Chairs", "Product Name": "Chair", "Sales": "10.5", "Quantity": "2",
    "Discount": "0.2", "Profit": "1.25",
}


def test_header_order_and_quoting(spark):
    reversed_headers = list(reversed(HEADERS))
    tricky = dict(VALID, **{"Product Name": 'Desk, 24" wide\nwith drawer', "Row ID": "6"})
    text = {
        "one.csv": [record({h: h for h in HEADERS}), record(VALID)],
        "two.csv": [record({h: h for h in reversed_headers}, reversed_headers) + "\r"]
        + [line + "\r" for line in record(tricky, reversed_headers).split("\n")]
        + ["", record(dict(VALID, **{"Row ID": "7"}), reversed_headers)],
    }
    df = lines_frame(spark, text)
    rows = {r["row_id"]: r for r in csv_text.csv_text_ingest(df).collect()}
    assert sorted(rows) == [5, 6, 7]
    assert rows[6]["product_name"] == 'Desk, 24" wide\nwith drawer'
    assert rows[6]["line_no"] == 2 and rows[7]["line_no"] == 5
    assert rows[5]["postal_code"] == "01234" and rows[5]["sales"] == 10.5 and rows[5]["quantity"] == 2
    assert rows[7]["order_date"] == "1/5/2023"
    counts = {r["file_name"]: r["raw_row_count"] for r in csv_text.raw_line_count(df).collect()}
    assert counts == {"one.csv": 1, "two.csv": 4}
    assert csv_text.csv_text_quarantine(df).count() == 0


def test_malformed_records_are_quarantined(spark):
    text = {
        "bad.csv": [
            record({h: h for h in HEADERS}),
            record(dict(VALID, Quantity="x")),
            record(dict(VALID, Quantity="")),
            record(dict(VALID, **{"Row ID": ""})),
            record(VALID) + ",extra",
            record(dict(VALID, Sales="12abc")),
            record(dict(VALID, Sales="")),
        ]
    }
    df = lines_frame(spark, text)
    reasons = {r["line_no"]: r["reason"] for r in csv_text.csv_text_quarantine(df).collect()}
    assert reasons == {2: "quantity", 3: "quantity", 4: "row_id", 5: "field_count", 6: "money"}
    good = csv_text.csv_text_ingest(df).collect()
    assert [(r["line_no"], r["sales"]) for r in good] == [(7, None)]


def test_running_sum_crosses_blocks(spark):
    rows = [("f", i, 1) for i in range(1, 40)] + [("g", i, 2) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, v int")
    got = {(r["file_name"], r["line_no"]): r["s"] for r in csv_text.running_sum(df, "v", "s", block=7).collect()}
    assert got[("f", 1)] == 0 and got[("f", 39)] == 38 and got[("g", 4)] == 6


def test_ingest_columns(spark, small_dir):
    df = csv_text.csv_text_ingest(spark.read.parquet(f"{small_dir}/feed_text_lines.parquet"))
    assert df.columns == DATA_COLUMNS + ["file_name", "line_no"]
