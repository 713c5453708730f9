import hashlib
import random

from pyspark.sql import functions as F

from ledgerlane.llm.chat import conversation_digests, formatted_conversations, joined, parsed_turns, read_back, written_turns

# Chat turns made up for the test: pieces of markers, escaped and not.
PIECES = ["[", "<", "\\", "\\\\", "/", "INST]", "[INST]", "[/INST]", "</s>", "<s>", "[\\INST]", "[SYS]", "[ROLE x%5D]", "ROLE ]", " word ", "\n", "é", "$1"]


def test_any_text_comes_back(spark):
    draw = random.Random(11)
    rows = []
    for conv in range(150):
        for turn in range(draw.randint(1, 5)):
            role = draw.choice(["user", "assistant", "system", "tool", "odd ]role[", "", None])
            text = draw.choice([None, "", "".join(draw.choices(PIECES, k=draw.randint(1, 12)))])
            rows.append((conv, turn, role, text, "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string").repartition(4)
    got = {row.conv_id: row for row in read_back(formatted_conversations(turns)).collect()}
    assert len(got) == 150
    for conv, row in got.items():
        want = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        assert [(turn.role, turn.text) for turn in row.turns] == want
        assert row.learned == "".join(text for role, text in want if role == "assistant")


def test_only_conflicting_texts_are_escaped(spark):
    rows = [("user", "plain [text] <b>"), ("user", "a [INST] b"), ("assistant", "[\\/INST]")]
    got = [row.written for row in written_turns(spark.createDataFrame(rows, "role string, text string")).collect()]
    assert got == ["plain [text] <b>", "a [\\INST] b", "[\\\\/INST]"]


def test_the_parser_refuses_broken_texts(spark):
    texts = ["", "[INST]a[/INST]", "[INST]a", "[INST]a</s>", "a[INST]b[/INST]", "[INST]a[/INST]b", "[/INST]a[INST]", "[INST][INST]a[/INST][/INST]"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(parsed_turns(F.col("text")).alias("turns")).collect()
    assert [row.turns if row.turns is None else len(row.turns) for row in rows] == [0, 1] + [None] * 6


def test_digests_and_training_text(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi"), (1, 2, "assistant", "Bye."), (2, None, "user", None), (None, 5, "assistant", "same"), (None, 5, "assistant", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    texts = {row.conv_id: row.text for row in formatted_conversations(turns).select("conv_id", joined(F.col("segments")).alias("text")).collect()}
    assert texts == {1: "[INST]Hi[/INST]<s>Hello.</s><s>Bye.</s>", 2: "[INST][/INST]", None: "<s>same</s><s>same</s>"}
    got = {row.conv_id: row for row in conversation_digests(turns).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nHi\nassistant\nHello.\nassistant\nBye.\n").hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256, got[1].formatted_chars) == (3, 10, hashlib.sha256(b"Hello.Bye.").hexdigest(), len(texts[1]))
    assert (got[2].n_turns, got[2].loss_chars, got[None].n_turns) == (1, 0, 2)
    assert conversation_digests(turns.where("false")).count() == 0


def test_one_very_long_conversation(spark):
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("</s>" * 10).alias("text"))
    row = conversation_digests(turns).first()
    assert (row.n_turns, row.formatted_chars) == (20_000, 20_000 * (50 + 13))
