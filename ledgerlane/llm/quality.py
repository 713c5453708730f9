"""Text quality by compression with dictionaries of good and bad text.

A text that resembles the good examples compresses better with their dictionary
than with that of the bad ones. The difference of the two sizes, normalised by the
text's length and by the sizes, becomes a probability through logistic regression.
Texts are compressed in short pieces: a long piece would soon match its own beginning
instead of the dictionaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.tables import stored, without_ids
from ledgerlane.llm.words import texts

DICTIONARY_BYTES = 500_000
#: Bounds of the labelled sample: texts per label for a dictionary, characters of each, rows for the calibration.
DICTIONARY_TEXTS = 3000
EXCERPT_CHARS, PART_CHARS = 20_000, 2000
CALIBRATION_ROWS = 8000
LEVEL = 3
PIECE_BYTES = 4096


def excerpt(text: Column, id_: Column) -> Column:
    """Up to EXCERPT_CHARS of a text, in parts drawn from all of it by a hash of their position."""
    last = F.greatest(F.ceil(F.length(text) / PART_CHARS).cast("int") - 1, F.lit(0))
    drawn = F.array_sort(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64(id_, i).alias("draw"), i.alias("part"))))
    parts = F.array_sort(F.slice(drawn, 1, EXCERPT_CHARS // PART_CHARS)["part"])
    return F.array_join(F.transform(parts, lambda i: F.substring(text, i * PART_CHARS + 1, F.lit(PART_CHARS))), "")


def _dictionary(samples: list[bytes]) -> bytes:
    pieces = [text[i : i + 2000] for text in samples for i in range(0, len(text), 2000)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to choose from: take them as they are
        return b"\n".join(pieces)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    plain = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**plain)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **plain)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    """Bytes of all pieces of a text, each compressed on its own."""
    return sum(len(compressor.compress(text[i : i + PIECE_BYTES])) for i in range(0, max(len(text), 1), PIECE_BYTES))


def _features(good: int, bad: int, size: int) -> list[float]:
    """Constant, size difference by length and by sizes, compressed share, length."""
    return [1.0, 30 * (bad - good) / (size + 1), 10 * (bad - good) / (bad + good), 3 * min(good, bad) / (size + 1), np.log1p(size) / 8]


def _measurer(dictionaries: tuple[bytes, bytes], finish: Callable[[np.ndarray], pa.Array]) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = map(_compressor, dictionaries)
        for batch in batches:
            rows = [_features(_compressed_size(good, text), _compressed_size(bad, text), len(text)) for text in texts(batch.column("text"))]
            kept = [batch.column(name) for name in batch.schema.names if name != "text"]
            names = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*kept, finish(np.array(rows).reshape(-1, 5))], [*names, "result"])

    return measure


def _fitted(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by damped Newton steps."""
    weights = np.zeros(5)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - 0.01 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(5)
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 2)
    return weights


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per input row: id and ``score``, the chance from 0 to 1 that the label is 1.

    ``labels`` holds id and a 0/1 label for some documents. Dictionaries and
    calibration learn from disjoint samples of them, chosen by a hash of the id and
    bounded by the constants above; whole texts are scored. Rows with a null label or
    id teach nothing. Without any usable label every score is 0.5. Null texts count as
    empty; an empty text gets the score of its (zero) length.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    known = known.dropDuplicates(["id"]).withColumn("draw", F.xxhash64("id", F.lit("quality")))
    teaching = known.where("draw % 2 = 0")
    samples = [teaching.where(F.col("label") == label).orderBy("draw").limit(DICTIONARY_TEXTS) for label in (0, 1)]
    calibrating = known.where("draw % 2 <> 0").orderBy("draw").limit(CALIBRATION_ROWS)

    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    excerpts = text.join(F.broadcast(samples[0].unionByName(samples[1])), "id").select("id", "label", excerpt(F.col("text"), F.col("id")).alias("text"))
    taught = sorted((row.id, row.label, (row.text or "").encode()) for row in excerpts.toLocalIterator())
    dictionaries = tuple(_dictionary([text for _, label, text in taught if label == wanted]) for wanted in (0, 1))

    measured = text.join(F.broadcast(calibrating), "id").select("label", "text")
    collect = _measurer(dictionaries, lambda rows: pa.array(list(rows), pa.list_(pa.float64())))
    rows = measured.mapInArrow(collect, "label int, result array<double>").toPandas()
    weights = np.zeros(5)
    if len(rows):
        weights = _fitted(np.array(rows["result"].tolist()), rows["label"].to_numpy())

    score = _measurer(dictionaries, lambda rows: pa.array(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))))
    id_type = docs.schema[id_col].dataType.simpleString()
    return text.mapInArrow(score, f"id {id_type}, result double").select(F.col("id").alias(id_col), F.col("result").alias("score"))


def without_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", least: float = 0.5) -> DataFrame:
    """The input rows, with all their columns, whose score is ``least`` or more."""
    rejected = stored(quality_scores(docs, labels, id_col, text_col, label_col).where(F.col("score") < least).select(id_col), "rejected")
    return without_ids(docs, rejected, id_col)
