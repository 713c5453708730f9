"""Exact duplicates, with frequent texts handled apart from the shuffle.

Misra-Gries summaries of each input partition name every text that may hold a
thousandth of all rows. Their exact counts and smallest ids are few rows, so they
are broadcast and settle those rows where they lie. All other texts are grouped
by an ordinary shuffle, in which no key can be large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.tables import split_by_ids, stored, without_ids

#: A text is frequent from one row in this many. At most 2 * FREQUENT_SHARE texts are broadcast.
FREQUENT_SHARE = 1000
COUNTERS = 2 * FREQUENT_SHARE


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Misra-Gries: at most COUNTERS digests, each counted short by at most rows / COUNTERS."""
    counts: dict[bytes, int] = {}
    for batch in batches:
        for pair in batch.column(0).value_counts().to_pylist():
            counts[pair["values"]] = counts.get(pair["values"], 0) + pair["counts"]
        if len(counts) > COUNTERS:
            cut = sorted(counts.values(), reverse=True)[COUNTERS]
            counts = {digest: n - cut for digest, n in counts.items() if n > cut}
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"])


def _digest(text_col: str) -> Column:
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(text, 256))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they match after each run of ASCII white space became one
    space; a null text counts as empty. The smallest id of a group stays. Rows
    repeated with one id are all kept if that id is; a null id never stays while
    the group has another one. Other columns are ignored, an empty table gives an
    empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), _digest(text_col).alias("digest")), "digests")
    # A true share of 1 / FREQUENT_SHARE leaves a summed count of at least half of it.
    summed = rows.select("digest").mapInArrow(_frequent, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    least = rows.count() / COUNTERS
    candidates = F.broadcast(summed.where(F.col("n") >= F.lit(least)).select("digest"))
    group = [F.min("id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = stored(rows.join(candidates, "digest", "left_semi").groupBy("digest").agg(*group), "frequent")
    frequent = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti")
    rest = others.join(others.groupBy("digest").agg(*group), "digest")
    return frequent.unionByName(rest).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One input row of each text, that of the smallest id, with all its columns.

    Rows whose id is null or repeated are told apart by their texts.
    """
    decided = exact_copies(docs, id_col, text_col)
    decided = stored(decided.select(id_col, "kept", F.unhex("text_sha256").alias("_digest")), "copies")
    repeated = decided.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull())
    unclear, clear = split_by_ids(docs, stored(repeated.select(id_col), "repeated-ids"), id_col)
    unclear = unclear.withColumn("_digest", _digest(text_col)).dropDuplicates([id_col, "_digest"])
    first = decided.where("kept").select(F.col(id_col).alias("_first"), F.col("_digest").alias("_kept")).distinct()
    same = (F.col("_digest") == F.col("_kept")) & F.col(id_col).eqNullSafe(F.col("_first"))
    unclear = unclear.join(first, same, "left_semi").drop("_digest")
    return without_ids(clear, decided.where("not kept").select(id_col), id_col).unionByName(unclear)
