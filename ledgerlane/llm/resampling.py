"""Drawing documents that resemble a target: importance resampling on hashed word runs.

Every run of one or two words falls into one of a fixed number of buckets. Buckets that
are more common in the target than in the corpus have a positive gain; a document's
weight is the mean gain of its runs. The documents with the highest weights, after
random noise has been added, are a sample drawn in proportion to the likelihood ratio of
target and corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.llm.tables import stored
from ledgerlane.llm.words import texts

#: Buckets are stored in two bytes each.
BUCKETS = 10_000
#: Characters of words; A-Z are lower-cased, all others separate words.
_WORDS = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def run_pattern(length: int) -> regex.Pattern:
    """A run of ``length`` words between single spaces; the space before it belongs to the match."""
    return regex.compile(rb" [^ ]++(?: [^ ]++){%d}(?= )" % (length - 1))


def run_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of words in a text, repeats included."""
    spaced = b" %s " % b" ".join(text.translate(_WORDS).split())
    found = [zlib.crc32(match[0][1:]) for pattern in patterns for match in pattern.finditer(spaced, overlapped=True)]
    return np.array(found, np.uint32) % np.uint32(buckets)


def _hasher(longest: int, buckets: int) -> Callable:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(length) for length in range(1, longest + 1)]
        for batch in batches:
            runs = [run_buckets(text, patterns, buckets).astype("<u2") for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([run.tobytes() for run in runs], pa.binary())], ["id", "runs"])

    return hashed


def _counter(buckets: int) -> Callable:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_py(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    return counts


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many runs of all texts fall into each bucket. Tasks send one row per bucket."""
    counts = hashed.select("runs").mapInArrow(_counter(buckets), "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    found = {row.bucket: row.runs for row in counts.collect()}
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """A thousand times the log of target share over corpus share, with one run more in every bucket."""
    all_corpus, all_target = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus, target)]


def _weigher(gains: list[int]) -> Callable:
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains, np.int64)
        for batch in batches:
            runs = [np.frombuffer(value.as_py(), "<u2") for value in batch.column(1)]
            sizes = pa.array([len(run) for run in runs], pa.int64())
            means = pa.array([int(gain[run].sum()) // len(run) if len(run) else 0 for run in runs], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, means], ["id", "n_features", "weight"])

    return weights


def ranked(scores: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the best ``percent`` of the rows that may be drawn, from 1; others have none.

    Scores are whole numbers of a narrow range. Rows are counted per score first, so only
    these counts are summed in one window, and rows of one score are ranked together.
    """
    levels = scores.where("drawable").groupBy("score").agg(F.count("*").alias("rows"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum("rows").over(higher), F.lit(0))
    wanted = F.floor(F.sum("rows").over(Window.partitionBy()) * percent / 100)
    levels = levels.select("score", above.alias("above"), wanted.alias("wanted")).where("above < wanted")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "drawable").orderBy("id"))
    drawn = F.col("drawable") & (place <= F.col("wanted"))
    return scores.join(levels, "score", "left").select("id", "n_features", "weight", "score", F.when(drawn, place).cast("long").alias("rank"))


def resembling_documents(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 25,
    least_words: int = 20,
    longest: int = 2,
    seed: int = 7,
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per input row: id, ``n_features``, ``weight``, ``score``, ``rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn; ``rank``
    orders them and is null for the rest. Noise comes from a hash of seed and id, so reruns
    agree. Ties go to the smaller id. A null text counts as empty: no features and weight
    0. A null id is drawn like others; rows repeated with one id are each a document. An
    empty table gives an empty result, an empty target a weight by rarity alone. Other
    columns are ignored. At most 65,536 ``buckets``.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")
    hasher = _hasher(longest, buckets)
    hashed = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {hashed.schema['id'].dataType.simpleString()}, runs binary"
    hashed = stored(hashed.mapInArrow(hasher, schema), "word-runs")
    wanted = target.select(F.lit(0).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(hasher, "id int, runs binary")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))

    rows = hashed.mapInArrow(_weigher(gains), schema.split(",")[0] + ", n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2**32)))
    # Texts of w words have w runs of one word, w - 1 of two, and so on.
    least_features = sum(max(0, least_words - length + 1) for length in range(1, longest + 1))
    rows = stored(rows.withColumn("score", F.col("weight") + noise).withColumn("drawable", F.col("n_features") >= least_features), "weights")
    return ranked(rows, percent).withColumnRenamed("id", id_col)
