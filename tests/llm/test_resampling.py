import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ledgerlane.llm.resampling import resembling_documents


def plain_runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(run.encode()) % 10_000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def plain_draw(docs, target):
    """The same draw over a list of (id, text), step by step."""
    runs = [(i, *plain_runs(text)) for i, text in docs]
    s, t = Counter(b for _, found, _ in runs for b in found), Counter(b for text in target for b in plain_runs(text)[0])
    sums = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, found, n_words in runs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * sums[0] / ((s[b] + 1) * sums[1]))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= 20])
    drawable = sorted((-row[3], row[0]) for row in rows if row[4])
    ranks = {i: rank for rank, (_, i) in enumerate(drawable[: 25 * len(drawable) // 100], 1)}
    return {row[0]: (*row[1:4], ranks.get(row[0])) for row in rows}


ODD = {500: "A-b  c’d É\x00x\x7f9", 501: "x" * 100_000, 502: " ".join("abcdefghijklmnopqrst"), 503: " ".join("abcdefghijklmnopqrs")}


@pytest.mark.parametrize("with_target", [True, False])
def test_draw_equals_a_plain_one(spark, texts, with_target):
    rows = list((texts | ODD).items())
    target = [texts[i] for i in range(0, 20)] + [None, ""] if with_target else []
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text in rows], "doc_id long, text string, id string, score long").repartition(5)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = {row.doc_id: tuple(row)[1:] for row in resembling_documents(docs, wanted).collect()}
    assert got == plain_draw(rows, target)


def test_repeated_null_and_missing_rows(spark, no_docs):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20), (2, None)], "doc_id long, text string")
    rows = resembling_documents(docs, docs, percent=100).collect()
    assert sorted(row.rank for row in rows if row.rank) == [1, 2, 3] and len(rows) == 4
    assert resembling_documents(no_docs, docs).count() == 0


def test_documents_of_the_target_weigh_more(spark, texts):
    docs = spark.createDataFrame([(i, text) for i, text in texts.items() if i < 60], "doc_id long, text string")
    rows = resembling_documents(docs, docs.where("doc_id < 20")).collect()
    assert min(row.weight for row in rows if row.doc_id < 20) > max(row.weight for row in rows if row.doc_id >= 20)
