import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerlane.llm.components import components
from ledgerlane.llm.exact_copies import exact_copies, without_copies
from ledgerlane.llm.near_copies import near_copies, without_near_copies
from ledgerlane.llm.repeated_passages import without_repeated_passages


def words(text):
    return (text or "").encode().split()


def test_exact_copies_match_plain_grouping(docs, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for i in g}
    assert {row[0]: tuple(row[1:]) for row in exact_copies(docs).collect()} == want
    left = without_copies(docs)
    assert left.columns == docs.columns and {row.doc_id for row in left.collect()} == {min(g) for g in groups.values()}


def test_a_text_with_most_rows_is_one_group(spark, docs):
    many = docs.unionByName(spark.range(1000, 9000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text")), allowMissingColumns=True)
    sizes = {row.group_size for row in exact_copies(many).where("doc_id >= 1000").collect()}
    assert sizes == {8000}


def test_null_ids_never_stay_beside_others(spark):
    rows = exact_copies(spark.createDataFrame([(None, "a"), (2, "a"), (2, "a")], "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.keep_id, row.kept) for row in rows) == [(0, 2, False), (2, 2, True), (2, 2, True)]


def test_repeated_and_null_ids_leave_one_row_of_each_text(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (2, "c d"), (3, "c\n d"), (None, "a"), (None, "d"), (None, "d"), (4, "e"), (5, "e")]
    left = without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.text, row.doc_id or 0) for row in left) == [("a", 1), ("b", 1), ("c d", 2), ("d", 0), ("e", 4)]


def shingles(text, size):
    found = [w.lower() for w in words(text)]
    size = min(size, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def test_near_copies_match_all_pairs(docs, texts):
    for size in (2, 5):
        sets = {i: shingles(text, size) for i, text in texts.items()}
        group = {i: i for i in texts}
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
        got = near_copies(docs, shingle_words=size).collect()
        assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert without_near_copies(docs).columns == docs.columns


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {row.id: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_repeated_passages_match_plain_windows(docs, texts):
    first, want = {}, {}
    for i in sorted(texts):
        found = words(texts[i])
        gone = set()
        for at in range(len(found) - 49):
            if first.setdefault(tuple(found[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        want[i] = (len(found), len(gone), b" ".join(w for at, w in enumerate(found) if at not in gone).decode())
    got = without_repeated_passages(docs).collect()
    assert {row.doc_id: (row.n_words, sum(s.end - s.first for s in row.removed), row.kept_text) for row in got} == want
    assert any(removed for _, removed, _ in want.values())


def test_empty_tables(no_docs):
    for operator in (exact_copies, near_copies, without_repeated_passages, without_copies, without_near_copies):
        assert operator(no_docs).count() == 0


def test_pairs_just_above_the_threshold_are_found_among_common_boilerplate(spark):
    draw = random.Random(9)
    common = " ".join(f"common{i}" for i in range(300))
    rows = []
    for i in range(800):
        own = [f"w{draw.randrange(100_000)}" for _ in range(60)]
        edited = own[:24] + [f"w{draw.randrange(100_000)}" for _ in range(36)]
        rows += [(2 * i, f"{common} {' '.join(own)}"), (2 * i + 1, f"{common} {' '.join(edited)}")]
    first, second = (shingles(text, 2) for _, text in rows[:2])
    assert 0.80 <= len(first & second) / len(first | second) < 0.83
    got = {row.doc_id: row.component_id for row in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()}
    assert all(group in (i, i - i % 2) for i, group in got.items())
    found = sum(got[2 * i + 1] == 2 * i for i in range(800))
    assert found >= 0.98 * 800, found
