"""Conversations as training texts that can be read back exactly.

Each turn is written between markers that name its role. The written text is parsed
again by the template's grammar: markers alternate between the beginning and the end of
one turn, and nothing stands between turns. A turn that does not come back as it was
holds something that looks like a marker; it is escaped, and must then come back. All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Role, and the markers around its turns.
MARKERS = [("system", "[SYS]", "[/SYS]"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>")]
#: Turns of other roles name the role in the marker, in URL encoding.
OTHER_BEGIN, OTHER_END = "[ROLE ", "[/ROLE]"
#: What follows the bracket that opens a marker.
_INSIDE = r"(?:/?SYS\]|/?INST\]|/?s>|ROLE [A-Za-z0-9.*_+%-]*\]|/ROLE\])"
CONTROL = r"[\[<]" + _INSIDE
TRAINED_ROLE = "assistant"


def _by_role(role: Column, marker: int, other: Column) -> Column:
    chosen = F.when(role == MARKERS[0][0], F.lit(MARKERS[0][marker]))
    for known in MARKERS[1:]:
        chosen = chosen.when(role == known[0], F.lit(known[marker]))
    return chosen.otherwise(other)


def begin_marker(role: Column) -> Column:
    return _by_role(role, 1, F.concat(F.lit(OTHER_BEGIN), F.url_encode(role), F.lit("]")))


def end_marker(role: Column) -> Column:
    return _by_role(role, 2, F.lit(OTHER_END))


def escaped(text: Column) -> Column:
    """Put a backslash into everything that is a marker, or one with backslashes after its bracket."""
    return F.regexp_replace(text, r"([\[<])(\\*" + _INSIDE + ")", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*" + _INSIDE + ")", "$1$2")


def parsed_turns(written: Column) -> Column:
    """The turns of a written text, as an array of ``role`` and ``text``; null where the grammar is broken."""
    # Between the markers lie, in turn, nothing and the text of a turn.
    parts = F.struct(F.regexp_extract_all(written, F.lit(CONTROL), F.lit(0)).alias("markers"), F.split(written, CONTROL, -1).alias("gaps"))
    # As the element of an array, the parts are computed once and not again for every turn.
    return F.get(F.transform(F.array(parts), _turns), 0)


def _turns(parts: Column) -> Column:
    markers, gaps = parts["markers"], parts["gaps"]

    def turn(i: Column) -> Column:
        begin, end = F.get(markers, 2 * i), F.get(markers, 2 * i + 1)
        role = F.when(begin.startswith(OTHER_BEGIN) & (end == OTHER_END), F.url_decode(F.regexp_extract(begin, r"^\[ROLE (.*)\]$", 1)))
        for known, first, last in MARKERS:
            role = F.when((begin == first) & (end == last), F.lit(known)).otherwise(role)
        return F.when(F.get(gaps, 2 * i) == "", F.struct(role.alias("role"), unescaped(F.get(gaps, 2 * i + 1)).alias("text")))

    pairs = F.floor(F.size(markers) / 2).cast("int")
    turns = F.transform(F.filter(F.sequence(F.lit(0), pairs), lambda i: i < pairs), turn)
    whole = (F.size(markers) % 2 == 0) & (F.element_at(gaps, -1) == "")
    checked = F.transform(F.array(turns), lambda found: F.when(whole & F.forall(found, lambda turn: turn["role"].isNotNull()), found))
    return F.get(checked, 0)


def written_turns(turns: DataFrame, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The input rows with ``before``, ``written`` and ``after``: a turn's markers and its text between them.

    A text that the parser would not return as it was is escaped; one that even then does
    not come back is an error. A null role or text counts as empty. Every row is treated
    where it lies.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    before, after = begin_marker(role), end_marker(role)

    def comes_back(written: Column) -> Column:
        want = F.array(F.struct(role.alias("role"), text.alias("text")))
        return F.coalesce(parsed_turns(F.concat(before, written, after)) == want, F.lit(False))

    # Without a bracket before a marker's inside there is nothing to mistake, so most texts are searched once.
    suspect = F.rlike(text, F.lit(r"[\[<]\\*" + _INSIDE))
    safe = F.when(comes_back(escaped(text)), escaped(text)).otherwise(F.raise_error(F.lit("a turn cannot be written reversibly")).cast("string"))
    written = F.when(~suspect, text).when(comes_back(text), text).otherwise(safe)
    return turns.select("*", before.alias("before"), written.alias("written"), after.alias("after"))


def formatted_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id and ``segments``, an array of ``text`` and ``trained``.

    The joined segments are the training text. ``trained`` marks the words of the
    assistant, the only ones from which a model should learn; markers are not among them.
    Turns are in order of their number, null first, then by role and text, so rows repeated
    with one number are each a turn in a fixed order. Null ids are one conversation. A
    conversation is one row and must fit into a task's memory. Other columns are ignored;
    an empty table gives an empty result.
    """
    rows = turns.select(F.col(id_col).alias("_id"), F.col(turn_col).alias("_turn"), F.coalesce(F.col(role_col), F.lit("")).alias("_role"), F.col(text_col).alias("_text"))
    rows = written_turns(rows, "_role", "_text")
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("_turn", F.lit(-(2**63))).alias("turn"), F.col("_role").alias("role"), "written", "before", "after")))

    def segments(turn: Column) -> Column:
        trained = turn["role"] == TRAINED_ROLE
        parts = [(turn["before"], F.lit(False)), (turn["written"], trained), (turn["after"], F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), learned.alias("trained")) for text, learned in parts])

    grouped = rows.groupBy("_id").agg(ordered.alias("turns"))
    return grouped.select(F.col("_id").alias(id_col), F.flatten(F.transform("turns", segments)).alias("segments"))


def joined(segments: Column, trained_only: bool = False) -> Column:
    """The training text, or only the part of it that is learned."""
    chosen = F.filter(segments, lambda segment: segment["trained"]) if trained_only else segments
    return F.array_join(F.transform(chosen, lambda segment: segment["text"]), "")


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per formatted conversation: id, ``turns`` parsed from its text, ``learned``, ``formatted_chars``.

    ``learned`` is the text under the loss mask, without escapes.
    """
    learned = F.filter("segments", lambda segment: segment["trained"])
    texts = formatted.select(id_col, joined(F.col("segments")).alias("text"), F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "").alias("learned"))
    return texts.select(id_col, parsed_turns(F.col("text")).alias("turns"), "learned", F.length("text").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: counts and digests of their turns and of the learned text."""
    rows = read_back(formatted_conversations(turns))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
