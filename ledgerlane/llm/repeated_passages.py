"""Removal of passages that repeat across documents.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark deals the
hashes out by their value, so each task sees all places of its windows and finds
those whose document is not the first with that window. The windows found merge
into the longest intervals to remove.

Within one Arrow batch a repeated window is settled at once and only its first
document goes on, so a passage that a third of all documents share reaches a task
once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.tables import shuffle_partitions, split_by_ids, stored
from ledgerlane.llm.words import WordHashes, mixed, texts

WINDOW_WORDS = 50
BASE = 0x5851F42D4C957F2D
#: Characters of text whose windows are held at a time.
BATCH_BYTES = 8_000_000


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2^64, of every run of ``size`` word hashes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    powers = np.full(len(words), BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    # In the sums the word at i counts as word * BASE^(last - i); each window is then brought to the same powers.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[::-1])])
    common = np.uint64(pow(BASE, 1 - len(words), 1 << 64))
    return mixed((sums[size:] - sums[:-size]) * powers[: len(words) - size + 1] * common)


def _later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same hash, for each row."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes, sorted_ids = hashes[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]]))
    least = np.repeat(np.minimum.reduceat(sorted_ids, first), np.diff(np.append(first, len(order))))
    later = np.empty(len(order), bool)
    later[order] = sorted_ids > least
    return later


def _squeezed(values: np.ndarray) -> bytes:
    """Slowly growing numbers as compressed differences."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def _unsqueezed(data: bytes, dtype: type) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), dtype), dtype=dtype)


PLACES = "part int, hashes binary, ids binary, starts binary"


def _places(part: list[int], hashes: list[bytes], ids: list[np.ndarray], starts: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(part, pa.int32()), pa.array(hashes, pa.binary()), pa.array(map(_squeezed, ids), pa.binary()), pa.array(map(_squeezed, starts), pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["part", "hashes", "ids", "starts"])


def _window_maker(size: int, parts: int) -> Callable:
    def dealt(group: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        found = [(number, window_hashes(words, size)) for number, words in sorted(group, key=lambda x: x[0])]
        hashes = np.concatenate([x for _, x in found])
        ids = np.concatenate([np.full(len(x), number, np.int64) for number, x in found])
        starts = np.concatenate([np.arange(len(x), dtype=np.int32) for _, x in found])
        if not len(hashes):
            return _places([], [], [], [])
        settled = _later(hashes, ids)
        rows = [(int(ids[0] % parts), b"", ids[settled], starts[settled])] if settled.any() else []
        hashes, ids, starts = hashes[~settled], ids[~settled], starts[~settled]
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        for rows_of in np.split(order, np.searchsorted(part[order], np.arange(1, parts))):
            if len(rows_of):
                rows.append((int(part[rows_of[0]]), hashes[rows_of].tobytes(), ids[rows_of], starts[rows_of]))
        return _places(*map(list, zip(*rows)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, group, held = WordHashes(), [], 0
        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                words = text.split()
                if len(words) >= size:
                    group.append((number, known.of(words)))
                    held += len(text)
                if held > BATCH_BYTES:
                    yield dealt(group)
                    group, held = [], 0
        if group:
            yield dealt(group)

    return windows


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray], list[bool]]:
    hashes, ids, starts, settled = [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            ids.append(_unsqueezed(row["ids"], np.int64))
            starts.append(_unsqueezed(row["starts"], np.int32))
            settled.append(not row["hashes"])
    return hashes, ids, starts, settled


def _repeat_finder(parts: int) -> Callable:
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places of windows that begin in a document with a smaller id, dealt by document."""
        hashes, ids, starts, settled = _gathered(batches)
        if not ids:
            return
        known = np.repeat(settled, [len(x) for x in ids])
        all_ids, all_starts = np.concatenate(ids), np.concatenate(starts)
        del ids, starts
        known[~known] = _later(np.concatenate(hashes), all_ids[~known]) if not all(settled) else False
        all_ids, all_starts = all_ids[known], all_starts[known]
        part = (mixed(all_ids.view(np.uint64)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        order = np.lexsort([all_starts, all_ids, part])
        rows = [x for x in np.split(order, np.searchsorted(part[order], np.arange(1, parts))) if len(x)]
        yield _places([int(part[x[0]]) for x in rows], [b""] * len(rows), [all_ids[x] for x in rows], [all_starts[x] for x in rows])

    return repeats


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with the starts of all its repeated windows."""
    _, ids, starts, _ = _gathered(batches)
    if not ids:
        return
    all_ids, all_starts = np.concatenate(ids), np.concatenate(starts)
    order = np.lexsort([all_starts, all_ids])
    numbers, first = np.unique(all_ids[order], return_index=True)
    each = np.split(all_starts[order], first[1:])
    yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(map(_squeezed, each), pa.binary())], ["id", "starts"])


def _intervals(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The longest runs of words covered by windows with these starts."""
    starts = np.unique(starts)
    breaks = np.flatnonzero(np.diff(starts) > size)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + size).tolist())) if len(starts) else []


def _remover(size: int) -> Callable:
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                counts, spans, kept = [], [], []
                for text, found in zip(texts(part.column("text")), part.column("starts").to_pylist()):
                    words = text.split()
                    intervals = _intervals(_unsqueezed(found, np.int32), size) if found else []
                    counts.append(len(words))
                    spans.append([{"first": first, "end": end} for first, end in intervals])
                    for first, end in reversed(intervals):
                        del words[first:end]
                    kept.append(b" ".join(words).decode())
                span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
                columns = [part.column("id"), pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "removed", "kept_text"])

    return removed


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per input row: id, ``n_words``, ``removed``, ``kept_text``.

    A word is removed when it lies in a window of ``window_words`` words, all within one
    document, that also starts in a document with a smaller id. ``removed`` lists the
    intervals [first, end) in words; ``kept_text`` joins the other words by one blank.
    A null or empty text has no words. Ids are integers; rows repeated with one id count
    as the same document; a row without an id is returned whole and counts for no other.
    Other columns are ignored, an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = shuffle_partitions(docs)
    windows = rows.where("id is not null").mapInArrow(_window_maker(window_words, parts), PLACES)
    repeats = windows.repartitionById(parts, F.col("part")).mapInArrow(_repeat_finder(parts), PLACES)
    found = stored(repeats.repartitionById(parts, F.col("part")).mapInArrow(_by_document, "id long, starts binary"), "repeats")
    schema = "id long, n_words long, removed array<struct<first: long, end: long>>, kept_text string"
    possible, others = split_by_ids(rows, found, "id")
    joined = possible.join(found, "id", "left").unionByName(others.withColumn("starts", F.lit(None).cast("binary")))
    return joined.mapInArrow(_remover(window_words), schema).withColumnRenamed("id", id_col)
