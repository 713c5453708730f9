"""Parsing raw CSV text that is stored one physical line per row.

Legacy backfill exports arrive as text lines ``(file_name, line_no, line)``.
A record is one line, or several when a quoted field holds a line break. A
line begins a new record exactly when the quotes on all earlier lines of its
file are balanced (RFC 4180 quotes come in pairs, doubled quotes included),
so record boundaries follow from a running count of quote characters.

Running counts over a file are computed in two phases so that no task ever
holds a whole file: lines are cut into fixed-size blocks, block totals are
accumulated per file (one small row per block), and each line adds the sum
within its own block. Only the rare lines with unbalanced quotes go through
this; records group a handful of lines each. Fields are
split with a regular expression and bound to the names of the file's header,
whatever their order. Malformed records are kept aside with a reason instead
of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.schema import DATA_COLUMNS, FEED_TYPES, HEADER_TO_COLUMN

BLOCK_LINES = 65536

# One field after the comma that precedes it: a quoted field (doubled quotes
# inside) that ends at a comma or the record end, or else any run of non-commas.
FIELD = r',("(?:[^"]|"")*"(?=,|\z)|[^,]*)'
QUOTED = r'(?s)^"(.*)"$'
INTEGER = r"^\s*[+-]?[0-9]+\s*$"
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def running_sum(df: DataFrame, value: str, out: str, group: str = "file_name", order: str = "line_no",
                block: int = BLOCK_LINES) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same group (exclusive)."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    totals = blocked.groupBy(group, "_block").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.join(offsets, [group, "_block"])
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_block", "_offset")
    )


def physical_records(text_lines: DataFrame) -> DataFrame:
    """One row per record: file_name, first line_no, raw_text (lines joined by '\\n').

    Only lines with an odd number of quote characters can open or close a
    multi-line record, and they are rare: they are ranked within their file
    (the k-th such line opens a record when k is even and closes it when k is
    odd), each open/close pair becomes a short interval of line numbers, and
    only the lines of those intervals are grouped into records. Every other
    line is a record by itself and passes through without a shuffle of the
    text. A record left open runs to the file's last line. Trailing carriage
    returns are dropped; blank lines outside quotes are records with empty
    text (callers skip them).
    """
    lines = text_lines.select(
        "file_name",
        "line_no",
        F.regexp_replace("line", "\r$", "").alias("line"),
    )
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    odd = lines.filter(quotes % 2 == 1).select("file_name", "line_no", F.lit(1).alias("_one"))
    ranked = running_sum(odd, "_one", "_k")
    opens = ranked.filter(F.col("_k") % 2 == 0).select("file_name", F.col("line_no").alias("_open"), "_k")
    closes = ranked.filter(F.col("_k") % 2 == 1).select(
        "file_name", F.col("line_no").alias("_close"), (F.col("_k") - 1).alias("_k")
    )
    last = lines.groupBy("file_name").agg(F.max("line_no").alias("_last"))
    intervals = (
        opens.join(closes, ["file_name", "_k"], "left")
        .join(last, "file_name")
        .select("file_name", "_open", F.coalesce("_close", "_last").alias("_close"))
    )
    members = intervals.select(
        "file_name", "_open", F.explode(F.sequence("_open", "_close")).alias("line_no")
    )
    tagged = lines.join(members, ["file_name", "line_no"], "left")
    singles = tagged.filter(F.col("_open").isNull()).select("file_name", "line_no", F.col("line").alias("raw_text"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    multis = (
        tagged.filter(F.col("_open").isNotNull())
        .groupBy("file_name", "_open")
        .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("raw_text"))
        .select("file_name", F.col("_open").alias("line_no"), "raw_text")
    )
    return singles.unionByName(multis)


def split_fields(text: Column) -> Column:
    """RFC 4180 fields of one record, unquoted, as an array of strings.

    A record without any quote character is a plain comma split; only records
    that hold quotes go through the field pattern and unquoting.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)
    quoted = F.transform(
        tokens,
        lambda t: F.when(t.rlike(QUOTED), F.regexp_replace(F.regexp_extract(t, QUOTED, 1), '""', '"')).otherwise(t),
    )
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(quoted)


def parsed_records(text_lines: DataFrame) -> DataFrame:
    """Every non-blank data record with its fields bound by header name and a reason if malformed.

    Columns: file_name, line_no, raw_text, reason (NULL when well formed) and
    the 21 feed columns typed as in the daily feed (NULL where malformed).
    """
    records = physical_records(text_lines)
    headers = text_lines.filter(F.col("line_no") == 1).select(
        "file_name", split_fields(F.regexp_replace("line", "\r$", "")).alias("_header")
    )
    data = records.filter((F.col("line_no") > 1) & (F.col("raw_text") != "")).withColumn(
        "_fields", split_fields(F.col("raw_text"))
    )
    joined = data.join(headers, "file_name", "left")
    same_count = F.coalesce(F.size("_fields") == F.size("_header"), F.lit(False))
    # Position of each named field in the file's header, computed once per
    # record; values are then taken by index.
    positions = [
        F.array_position("_header", F.lit(h)).cast("int").alias(f"_p{i}") for i, h in enumerate(HEADER_TO_COLUMN)
    ]
    bound = joined.select("file_name", "line_no", "raw_text", "_fields", same_count.alias("_same"), *positions)
    index = {h: i for i, h in enumerate(HEADER_TO_COLUMN)}
    same_count = F.col("_same")

    def field(header: str) -> Column:
        pos = F.col(f"_p{index[header]}")
        value = F.when(same_count & (pos > 0), F.element_at(F.col("_fields"), pos))
        return F.when(value != "", value)

    row_id, quantity = field("Row ID"), field("Quantity")
    sales, profit = field("Sales"), field("Profit")

    def is_int(v: Column, kind: str) -> Column:
        return F.coalesce(v.rlike(INTEGER) & v.try_cast(kind).isNotNull(), F.lit(False))

    def bad_money(v: Column) -> Column:
        return v.isNotNull() & ~F.coalesce(v.rlike(NUMBER), F.lit(False))

    reason = (
        F.when(~same_count, F.lit("field_count"))
        .when(~is_int(row_id, "bigint"), F.lit("row_id"))
        .when(~is_int(quantity, "int"), F.lit("quantity"))
        .when(bad_money(sales) | bad_money(profit), F.lit("money"))
    )
    typed = []
    for header, col in HEADER_TO_COLUMN.items():
        value = field(header)
        if col in ("row_id", "quantity", "sales", "profit"):
            value = F.trim(value).try_cast(FEED_TYPES[col])
        typed.append(value.alias(col))
    return bound.select("file_name", "line_no", "raw_text", reason.alias("reason"), *typed)


def csv_text_ingest(text_lines: DataFrame) -> DataFrame:
    """Well-formed records as typed feed rows: 21 columns, file_name, line_no."""
    return (
        parsed_records(text_lines)
        .filter(F.col("reason").isNull())
        .select(*DATA_COLUMNS, "file_name", "line_no")
    )


def csv_text_quarantine(text_lines: DataFrame) -> DataFrame:
    """Malformed records: file_name, first line_no, raw_text and the first reason that applies."""
    return parsed_records(text_lines).filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "raw_text", "reason"
    )


def raw_line_count(text_lines: DataFrame) -> DataFrame:
    """Physical lines per file minus the header line; blank and continuation lines count."""
    return text_lines.groupBy("file_name").agg((F.count(F.lit(1)) - 1).cast("bigint").alias("raw_row_count"))
