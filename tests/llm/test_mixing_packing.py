import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlane.llm.mixing import mixed_documents, mixture, words_taken
from ledgerlane.llm.packing import packed_pieces, packed_sequences
from ledgerlane.llm.quality import excerpt, quality_scores, without_low_quality
from ledgerlane.llm.sharding import document_shards

RANKS, REFERENCE = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))


def filled(sizes, weights, amount):
    """Targets by raising a common level until the amount is shared out."""
    low, high = 0.0, amount
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * s, level * w) for s, w in zip(sizes, weights))
        low, high = (level, high) if total < amount else (low, level)
    return [min(2 * s, low * w) for s, w in zip(sizes, weights)]


def test_mix_meets_its_targets(docs, texts):
    rows = words_taken(*mixture(docs)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts)
    assert all(row["size"] == len((texts[row.doc_id] or "").encode().split()) and row.taken <= 2 * row["size"] for row in rows)
    sources = sorted({row.source for row in rows}, key=lambda s: (s is None, s))
    sizes = [sum(row["size"] for row in rows if row.source == s) for s in sources]
    wanted = filled(sizes, [(5, 2, 1)[i % 3] for i in range(len(sources))], 1.5 * sum(sizes))
    for source, target in zip(sources, wanted):
        own = [row for row in rows if row.source == source]
        assert abs(own[0].target - target) < 1 and target - 1.01 <= sum(row.taken for row in own) <= target + 0.01
    assert sorted(rows) == sorted(words_taken(*mixture(docs)).join(docs.select("doc_id", "source"), "doc_id").collect())


def test_any_stretch_of_the_mix_is_near_the_weights(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 500).alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    _, schedule = mixture(rows, total_share=1.0)
    begin = schedule.where("slot < 100").join(rows, "doc_id").groupBy("source").agg(F.sum("n_words").alias("n")).collect()
    shares = {row.source: row.n / sum(r.n for r in begin) for row in begin}
    assert abs(shares["s0"] - 0.625) < 0.05 and abs(shares["s1"] - 0.25) < 0.05


def test_mixed_documents_repeat_whole_rows(docs, no_docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.unionByName(docs)).count() == 0
    assert mixed_documents(no_docs).count() == 0


def test_rows_repeated_with_one_id_are_counted_together(docs):
    sizes, schedule = mixture(docs.unionByName(docs))
    assert words_taken(sizes, schedule).where("taken > 2 * size").count() == 0
    assert words_taken(sizes, schedule).agg(F.sum("size")).first()[0] == sizes.agg(F.sum("size")).first()[0]


def test_packed_ids_rebuild_every_document(docs, texts, no_docs):
    odd = docs.select("doc_id", F.when(F.col("doc_id") == 3, "a  b \n c\0d   e <|endoftext|> \n").otherwise(F.col("text")).alias("text"))
    given = {row.doc_id: row.text or "" for row in odd.collect()}
    tokenizer = Tokenizer.from_file(REFERENCE)
    pieces = packed_sequences(odd, RANKS).collect()
    for i, text in given.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert packed_sequences(no_docs, RANKS).count() == 0


def test_sequences_need_no_padding():
    lengths = [5000, 1, 1, 30, 2047, 900, 900, 900, 12]
    pieces = packed_pieces(lengths)
    full = {}
    for _, _, length, sequence, offset in pieces:
        assert offset == full.get(sequence, 0)
        full[sequence] = offset + length
    assert sum(full.values()) == sum(lengths) and all(n == 2048 or n & (n - 1) == 0 for n in full.values())


def test_quality_is_learned_from_labels(spark, no_docs):
    good = [(i, f"the river runs past {i} quiet fields and old stone houses near the town " * 3) for i in range(0, 200, 2)]
    bad = [(i, f"$$$ WIN!!! {i} ### CLICK %%% NOW!!! $$$ {i * 7} &&& FREE!!! " * 3) for i in range(1, 200, 2)]
    rows = spark.createDataFrame([*good, *bad, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(140)] + [(141, None), (None, 1)], "doc_id long, quality int")
    scores = {row.doc_id: row.score for row in quality_scores(rows, labels).collect()}
    assert len(scores) == 202 and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(140, 200)]) > 0.95
    assert without_low_quality(rows, labels).columns == rows.columns
    assert {row.score for row in quality_scores(rows, labels.where("false")).collect()} == {0.5}
    assert quality_scores(no_docs, labels).count() == 0


def test_long_texts_are_judged_like_short_ones(spark):
    # Texts made up for the test: both labels draw from the same words, with different frequencies.
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 9))) for _ in range(3000)]

    def text(label, size):
        return " ".join(draw.choices(words[:2000] if label else words[1000:], k=size))

    rows = [(i, text(i % 2, draw.randint(50, 400))) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    long = [(1000 + i, text(i % 2, 80_000)) for i in range(6)]
    scores = quality_scores(spark.createDataFrame(rows + long, "doc_id long, text string"), labels).where("doc_id >= 1000").collect()
    assert {row.doc_id: row.score >= 0.5 for row in scores} == {1000 + i: i % 2 == 1 for i in range(6)}


def test_excerpts_come_from_the_whole_text(spark):
    long = "".join(f"{i:07d} " for i in range(25_000))
    rows = spark.createDataFrame([(1, long), (2, long[:19_001]), (3, ""), (4, None)], "id long, text string")
    got = {row.id: row.part for row in rows.select("id", excerpt(F.col("text"), F.col("id")).alias("part")).collect()}
    places = [int(word) for word in got[1].split()]
    assert len(got[1]) == 20_000 and places == sorted(set(places)) and places[-1] > 12_500
    assert got[2] == long[:19_001] and not got[3] and not got[4]


def test_shards_have_equal_bytes_and_keep_equal_texts_together(docs, texts, no_docs):
    small = docs.where("doc_id <> 406")
    rows = document_shards(small, 5).collect()
    sizes, groups = {}, {}
    for row in rows:
        assert row["size"] == len((texts[row.doc_id] or "").encode()) + 8
        sizes.setdefault(row.shard, []).append(row)
        groups.setdefault(texts[row.doc_id] or "", set()).add(row.shard)
    totals = [sum(r["size"] for r in own) for own in sizes.values()]
    assert set(sizes) == set(range(5)) and max(totals) < 1.2 * sum(totals) / 5
    assert all(len(shards) == 1 for shards in groups.values())
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in sizes.values())
    assert document_shards(no_docs, 5).count() == 0
