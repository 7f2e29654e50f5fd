"""Turn trees of replies into training conversations.

A message may have several replies.  Each way from the first message to one
without a reply is a branch; branches are ranked by the mean score of their
messages, and the best one of each tree becomes one formatted conversation
with a mask over the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_root

START, MIDDLE, END = "<|turn|>", "<|says|>", "<|over|>"

#: Begins of strings that chat templates use for control; texts that hold one get a backslash after its first character.
_CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text without any control string; ``unescape`` gives it back exactly."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2")


def replies_in_turn(rows: DataFrame, tree: str = "conv_id", order: tuple[str, ...] = ("turn", "role", "text")) -> DataFrame:
    """Rows of plain conversations as trees in which each message replies to the one before."""
    place = F.row_number().over(Window.partitionBy(tree).orderBy(*order)).cast("long")
    placed = rows.select(F.col(tree).alias("tree"), "role", "text", place.alias("message"))
    return placed.select("*", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame) -> DataFrame:
    """``tree``, ``message`` and ``place`` (0 for the last) of each message on the best branch of each tree.

    Messages have unique ids in their tree.  Each join of the table with
    itself doubles the stretch of the way up that a row covers, so the number of joins
    follows the logarithm of the depth.  A message whose parent is missing
    starts a branch; those that reply to each other in a circle belong to
    none.  The longer branch wins on equal scores, then the smaller last id.
    """
    scratch_root(messages.sparkSession)
    nodes = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score")).checkpoint()
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    replies = nodes.where("parent is not null").join(known, ["tree", "parent"], "left")
    up = F.when(F.col("known"), F.col("parent"))
    state = replies.select("tree", "message", up.alias("up"), "score", F.lit(1).cast("long").alias("steps")).unionByName(
        nodes.where("parent is null").select("tree", "message", F.col("parent").alias("up"), "score", F.lit(1).cast("long").alias("steps")))
    state, jumps, size = state.checkpoint(), [], nodes.count()
    while 2 ** len(jumps) <= size:
        live = state.where("up is not null")
        if live.isEmpty():
            break
        jumps.append(live.select("tree", "message", "up"))
        above = state.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("steps").alias("further"))
        state = live.join(above, ["tree", "up"]).select(
            "tree", "message", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("steps") + F.col("further")).alias("steps"),
        ).unionByName(state.where("up is null")).checkpoint()

    answered = nodes.where("parent is not null").select("tree", F.col("parent").alias("message"))
    leaves = state.where("up is null").join(answered, ["tree", "message"], "left_anti")
    rank = F.struct(-F.col("score") / F.col("steps"), -F.col("steps"), "message")
    path = leaves.groupBy("tree").agg(F.min_by("message", rank).alias("message")).withColumn("place", F.lit(0).cast("long"))
    for k in reversed(range(len(jumps))):
        higher = path.join(jumps[k], ["tree", "message"]).select("tree", F.col("up").alias("message"), F.col("place") + 2**k)
        path = path.union(higher).checkpoint()
    return path


def format_trees(messages: DataFrame) -> DataFrame:
    """``tree``, ``formatted`` and ``loss`` (spans of the assistant's texts) for each tree.

    ``messages`` has columns ``tree``, ``message``, ``parent``, ``role``,
    ``text`` and ``score``.  Null roles and texts are written as empty, null
    scores count 0, and a table without rows gives none.
    """
    said = messages.select("tree", "message", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    turns = best_branches(messages).join(said, ["tree", "message"]).groupBy("tree").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("place")).alias("place"), "role", "text"))).alias("turns"))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t.role), F.lit(MIDDLE)).alias("head"), escape(t.text).alias("body"), (t.role == "assistant").alias("learnt")))
    written = turns.select("tree", parts.alias("parts"))
    nowhere = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done.at + F.length(part.head)
        end = start + F.length(part.body)
        spans = F.when(part.learnt, F.concat(done.spans, F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(done.spans)
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(END))), "")
    return written.select("tree", formatted.alias("formatted"), F.aggregate("parts", nowhere, step, lambda done: done.spans).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, as they were before escaping."""
    pieces = F.filter(F.split(formatted, r"<\|over\|>"), lambda p: p != "")
    halves = F.transform(pieces, lambda p: F.split(F.substring(p, F.lit(len(START) + 1), F.length(p)), r"<\|says\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the mask, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s.start + 1, s.end - s.start))), "")
