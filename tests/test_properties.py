import csv
import datetime as dt
import io
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlane.functions import cleaning as C
from ledgerlane.operators import views
from ledgerlane.sources.csv_text import split_fields
from test_cleaning import py_date, py_discount
from test_views import fact_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

WHITESPACE = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", " "]
edge_text = st.text(alphabet=st.sampled_from(WHITESPACE + list("ab é")), max_size=8)
number_text = st.text(alphabet=st.sampled_from(list("0123456789.+- e%f")), max_size=7)
date_text = st.builds(
    lambda a, s1, b, s2, c, time: f"{a}{s1}{b}{s2}{c}{time}",
    st.integers(0, 40).map(str) | st.sampled_from(["2023", "99", "0"]),
    st.sampled_from(["/", "-"]),
    st.integers(0, 40).map(str),
    st.sampled_from(["/", "-"]),
    st.sampled_from(["2023", "2024", "23", "13", "5", "31", "20231"]),
    st.sampled_from(["", " 7:05", " 23:59:59", " 24:00", " 1:2", "  7:05"]),
)


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out"), "i").orderBy("i").collect()]


@SETTINGS
@given(st.lists(edge_text, min_size=1, max_size=40))
def test_strip_matches_python(spark, values):
    assert evaluate(spark, values, C.strip_whitespace) == [v.strip() for v in values]


@SETTINGS
@given(st.lists(number_text | st.none(), min_size=1, max_size=40))
def test_discount_matches_python(spark, values):
    assert evaluate(spark, values, C.discount_or_zero) == [py_discount(v) for v in values]


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=40))
def test_dates_match_python(spark, values):
    assert evaluate(spark, values, C.parse_mixed_date) == [py_date(v) for v in values]


@SETTINGS
@given(st.lists(st.sampled_from([None, "0", "-0.10", "0.05", "0.20", "0.21", "0.40", "0.41", "0.90"]), min_size=1, max_size=30))
def test_band_counts_add_up(spark, discounts):
    fact = fact_rows(spark, [{"discount": None if d is None else Decimal(d)} for d in discounts])
    rows = views.discount_impact(fact).collect()
    assert sum(r["row_count"] for r in rows) == len(discounts)


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r1.é')), max_size=6)


@SETTINGS
@given(st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=1, max_size=30))
def test_split_fields_round_trips_python_csv(spark, records):
    texts = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="", quoting=csv.QUOTE_MINIMAL).writerow(fields)
        texts.append(buf.getvalue())
    got = evaluate(spark, texts, split_fields)
    want = [list(next(csv.reader(io.StringIO(t, newline="")))) if t != "" else [""] for t in texts]
    assert [list(g) for g in got] == want
