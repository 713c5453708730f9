"""Secrets in texts: known forms, and strings that look random.

Two Markov models of neighbouring characters, one of random strings and one of
ordinary words, give every long token a log-likelihood ratio. All steps are DataFrame
expressions; the models are one array of 128 x 128 numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.spans import apart_from, places

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, and what the match must fulfil.
FORMS = [
    ("assign", ASSIGNED, lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda match: F.length(match) >= 20),
    ("hex", r"[0-9a-f]{24,}", lambda match: F.lit(True)),
]
#: Tokens that the models judge: with a letter, not part of a longer word. Random keys may lack digits.
TOKEN = r"(?<![\p{L}\p{N}+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}(?![\p{L}\p{N}+/_-])"
CHARACTERS = 128
#: Mean log-likelihood ratio per character pair from which a token counts as random.
LEAST_RATIO = 0.5
#: Random strings that teach the model of keys; the model of ordinary strings learns from all documents.
RANDOM_STRINGS = 20_000


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(``token``, ``random``, ``count``): the words of all documents, and encoded digests.

    Known secrets are cut out of the texts first, and words are counted where they lie. The
    digests are written as hexadecimal numbers and in base 64, as keys are.
    """
    clean = F.col(text_col)
    for _, pattern, _ in FORMS:
        clean = F.regexp_replace(clean, pattern, " ")
    words = docs.select(F.explode(F.regexp_extract_all(clean, F.lit(r"[A-Za-z0-9+/_-]{4,}"), F.lit(0))).alias("token")).groupBy("token").agg(F.count("*").alias("count"))
    digest = F.sha2(F.concat(F.lit("sample:"), F.col("id").cast("string")), 256)
    codes = F.array(digest, F.upper(digest), F.regexp_replace(F.base64(F.unhex(digest)), "=", ""))
    random = docs.sparkSession.range(RANDOM_STRINGS).select(F.explode(codes).alias("token"), F.lit(True).alias("random"), F.lit(1).cast("long").alias("count"))
    return words.select("token", F.lit(False).alias("random"), "count").unionByName(random)


def trained_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of each character pair, random against ordinary; add-one smoothing."""
    pairs_in = F.expr("transform(sequence(1, length(token) - 1), i -> substring(token, i, 2))")
    pairs = samples.where("length(token) > 1").select("random", "count", F.explode(pairs_in).alias("pair")).where(r"pair rlike '^[\\x00-\\x7F]+$'")
    counts = {(row.random, row.pair): row["n"] for row in pairs.groupBy("random", "pair").agg(F.sum("count").alias("n")).collect()}
    firsts: dict[tuple, int] = {}
    for (random, pair), count in counts.items():
        firsts[random, pair[0]] = firsts.get((random, pair[0]), 0) + count

    def log_chance(random: bool, pair: str) -> float:
        return math.log((counts.get((random, pair), 0) + 1) / (firsts.get((random, pair[0]), 0) + 64))

    pairs_of = [chr(a) + chr(b) for a in range(CHARACTERS) for b in range(CHARACTERS)]
    return [log_chance(True, pair) - log_chance(False, pair) for pair in pairs_of]


def likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean ratio over the character pairs of an ASCII token of two or more characters."""
    model = F.split(F.lit(" ".join(f"{ratio:.4f}" for ratio in ratios)), " ").cast("array<double>")
    places_of = F.sequence(F.lit(1), F.length(token) - 1)

    def add(total: Column, i: Column) -> Column:
        pair = F.ascii(F.substring(token, i, 1)) * CHARACTERS + F.ascii(F.substring(token, i + 1, 1))
        return total + F.get(model, pair)

    return F.aggregate(places_of, F.lit(0.0), add) / (F.length(token) - 1)


def secret_spans(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``spans``, an array of ``start``, ``kind``, ``end``, ``text``.

    Kinds are those of FORMS and ``random``; spans are ordered by start, then kind in that
    order, and count code points. A random token inside a known form is not listed again.
    A null or empty text has no spans; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def kind_spans(number: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["text"].alias("text")))

    def fulfilling(spans: Column, test: Callable[[Column], Column]) -> Column:
        return F.filter(spans, lambda s: test(s["text"]))

    rows = docs.select(F.col(id_col), text.alias("_text"))
    known = [kind_spans(i, kind, fulfilling(places(F.col("_text"), F.lit(pattern)), test)) for i, (kind, pattern, test) in enumerate(FORMS)]
    rows = rows.select(id_col, F.concat(*known).alias("known"), places(F.col("_text"), F.lit(TOKEN)).alias("tokens"))
    random = F.filter(apart_from(F.col("tokens"), F.col("known")), lambda t: likelihood_ratio(t["text"], ratios) >= LEAST_RATIO)
    return rows.select(id_col, F.array_sort(F.concat("known", kind_spans(len(FORMS), "random", random))).alias("spans"))
