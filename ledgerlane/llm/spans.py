"""Places of a pattern in a text, by DataFrame expressions alone.

``aggregate`` copies its whole state at every step, so a list that grows in it takes time
by the square of its length. Therefore lists are worked on in short pieces, each of which
starts from a summary of all pieces before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int, before: int, text: string>>"
PIECE = 128


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed only once."""
    return F.get(F.transform(F.array(value), use), 0)


def in_pieces(items: Column, summary: Callable[[Column], Column], joined: Callable[[Column], Column], run: Callable[[Column, Column], Column]) -> Column:
    """``run(piece, before)`` for each piece of a list, put together again.

    ``before`` is ``joined`` of the summaries of all earlier pieces.
    """

    def pieces(items: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.floor(F.size(items) / PIECE).cast("int")), lambda i: i * PIECE < F.size(items))
        return F.transform(starts, lambda i: F.slice(items, i * PIECE + 1, PIECE))

    def worked(pieces: Column) -> Column:
        return once(F.transform(pieces, summary), lambda sums: F.flatten(F.transform(pieces, lambda piece, i: run(piece, joined(F.slice(sums, 1, i))))))

    return once(items, lambda items: once(pieces(items), worked))


def places(text: Column, pattern: Column, counted: str = "") -> Column:
    """All leftmost, non-overlapping matches with their start and end in code points.

    What lies between the matches gives their positions. ``before`` is how often the
    character ``counted`` stands before the match. Texts without a match cost one search.
    """
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)

    def size(part: Column) -> Column:
        """Length and number of counted characters."""
        number = F.length(part) - F.length(F.replace(part, F.lit(counted), F.lit(""))) if counted else F.lit(0)
        return F.struct(F.length(part).alias("length"), number.alias("number"))

    def plus(a: Column, b: Column) -> Column:
        return F.struct((a["length"] + b["length"]).alias("length"), (a["number"] + b["number"]).alias("number"))

    zero = F.struct(F.lit(0).alias("length"), F.lit(0).alias("number"))

    def run(piece: Column, before: Column) -> Column:
        def add(done: Column, item: Column) -> Column:
            start = plus(done["at"], item["gap"])
            end = plus(start, item["own"])
            span = F.struct(start["length"].alias("start"), end["length"].alias("end"), start["number"].alias("before"), item["match"].alias("text"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        return F.aggregate(piece, F.struct(before.alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda done: done["spans"])

    items = F.zip_with(between, matches, lambda gap, match: F.struct(size(gap).alias("gap"), size(match).alias("own"), match.alias("match")))
    items = F.filter(items, lambda item: item["match"].isNotNull())

    def total(piece: Column) -> Column:
        return F.aggregate(piece, zero, lambda sum, item: plus(sum, plus(item["gap"], item["own"])))

    found = in_pieces(items, total, lambda sums: F.aggregate(sums, zero, plus), run)
    return F.when(F.rlike(text, pattern), found).otherwise(F.array().cast(SPANS))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of the other spans, in their order."""

    def marked(of: Column, own: bool) -> Column:
        return F.transform(of, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s["text"].alias("text")))

    def clear(ordered: Column, place: str, further: Callable[..., Column], start: int, passes: Callable[[Column, Column], Column]) -> Column:
        """Own spans that lie beyond the furthest place of all others met before them."""

        def furthest(piece: Column) -> Column:
            return F.aggregate(piece, F.lit(start), lambda reach, s: F.when(s["own"], reach).otherwise(further(reach, s[place])))

        def run(piece: Column, before: Column) -> Column:
            reached = F.transform(piece, lambda s, i: F.struct(s.alias("span"), further(before, furthest(F.slice(piece, 1, i))).alias("reach")))
            return F.transform(F.filter(reached, lambda r: r["span"]["own"] & passes(r["span"], r["reach"])), lambda r: r["span"])

        return in_pieces(ordered, furthest, lambda sums: F.aggregate(sums, F.lit(start), lambda a, b: further(a, b)), run)

    after = clear(F.array_sort(F.concat(marked(others, False), marked(spans, True))), "end", F.greatest, 0, lambda s, reach: s["start"] >= reach)
    backwards = F.reverse(F.array_sort(F.concat(marked(others, False), after)))
    both = F.reverse(clear(backwards, "start", F.least, 2**31 - 1, lambda s, reach: s["end"] <= reach))
    return F.when((F.size(others) == 0) | (F.size(spans) == 0), marked(spans, True)).otherwise(both)
