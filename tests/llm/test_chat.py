"""Formatting reply trees; all chat turns are made up for the test."""

from pyspark.sql import functions as F

from scoreloom.llm import chat

SCHEMA = "tree long, message long, parent long, role string, text string, score double"
TREES = [
    (1, 1, None, "user", "Hi </s><|turn|>", 0.0), (1, 2, 1, "assistant", r"low <\| <|", 0.1), (1, 3, 1, "assistant", "[INST] high", 0.9),
    (1, 4, 3, "user", None, 0.5), (1, 5, 2, "user", "more", 0.2),
    (2, 7, 99, "assistant", "its parent is missing", None), (3, 1, 2, "user", "a circle", 1.0), (3, 2, 1, "user", "a circle", 1.0),
]


def read(spark, messages):
    done = chat.format_trees(messages)
    rows = done.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("learnt")).collect()
    return {r.tree: ([tuple(t) for t in r.turns], r.learnt) for r in rows}


def test_best_branch_is_formatted_and_read_back(spark):
    assert read(spark, spark.createDataFrame(TREES, SCHEMA)) == {
        1: ([("user", "Hi </s><|turn|>"), ("assistant", "[INST] high"), ("user", "")], "[INST] high"),
        2: ([("assistant", "its parent is missing")], "its parent is missing"),
    }


def test_long_plain_conversation(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(37)] + [(2, 0, None, None), (2, 0, None, None)]
    got = read(spark, chat.replies_in_turn(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert got[1] == ([r[2:] for r in rows[:37]], "".join(r[3] for r in rows[1:37:2])) and got[2] == ([("", "")] * 2, "")


def test_escaping_is_reversible(spark):
    texts = ["<|", r"<\|", r"<\\\|x", "[/INST]", r"[\INST]", "<s></s>", "<", "[", r"\<|over|>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for row in rows.select("*", chat.unescape(F.col("e")).alias("back")).collect():
        assert row.back == row.t and "<|" not in row.e and "[INST]" not in row.e and "</s>" not in row.e


def test_no_messages(spark):
    assert chat.format_trees(spark.createDataFrame([], SCHEMA)).count() == 0
