"""Chat formatting of reply trees: each of the best branches of a tree becomes one conversation.

Messages point to the message they answer. Self-joins double the distance each message
looks up the tree per round, so all root-to-leaf paths are known after the logarithm of the
depth. A path's score is the sum of its messages' scores, by which the paths of a tree are
ranked. A conversation is known by its tree and the leaf at which its path ends.

A conversation is written turn by turn, one row per turn in order of ``position``: joined,
the rows are its text, and no task ever holds a whole conversation. The template is

    <|turn|>role<|text|>text<|end|>

and a new line. Control strings inside roles and texts, of this and other common templates,
get a backslash after their first character (one more if they have some already), which
``unescape`` takes away again. Assistant texts carry loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.components import written

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"
# What follows the first character of control strings: <|name|>, <s>, </s>, <<SYS>>, [INST], [/INST].
CONTROL = r"(\|[A-Za-z0-9_]+\|>|/?s>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def best_paths(messages: DataFrame, paths: int | None = 1, min_score: float | None = None) -> DataFrame:
    """The messages on the best root-to-leaf paths of each tree, with the path's ``leaf`` and their ``position`` from 0.

    Each tree gives up to ``paths`` paths, or all if that is None, and only those that score
    at least ``min_score`` if that is given. Messages that paths share are in each of them.

    ``messages`` has tree, node, parent, score and any other columns, of which ``leaf`` and
    ``position`` are replaced. A message whose parent
    is null or missing is a root. Of repeated nodes in a tree one stays. Null trees and scores
    count as one tree and as 0; rows with a null node and messages that answer each other in a
    circle belong to no path. Of equal scores the smaller leaf wins.
    """
    keys = ["tree", "node"]
    messages = messages.drop("leaf", "position").where("node is not null").dropDuplicates(keys)
    # Trees are told apart by a text that is never null.
    nodes = messages.select(F.to_json(F.struct("tree")).alias("tree"), "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    jump = nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"), "score"
    )
    jumps = [written(jump.withColumn("new", F.lit(True)), "chat")]
    longest = jumps[0].count()
    # Trees leave as soon as all their messages have found the root, so a long one doesn't keep the others at work.
    while 1 << (len(jumps) - 1) < longest and not jumps[-1].where("up is not null").isEmpty():
        seeking = jumps[-1].where("up is not null")
        above = jumps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("score").alias("gain"))
        doubled = seeking.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("score") + F.col("gain")).alias("score"), F.lit(True).alias("new")
        )
        there = jumps[-1].where("up is null").withColumn("new", F.lit(False)).join(seeking.select("tree").distinct(), "tree", "left_semi")
        jumps.append(written(doubled.union(there), "chat"))
    rooted = reduce(DataFrame.union, (jump.where("up is null and new") for jump in jumps)).drop("new")
    leaves = rooted.join(nodes.select("tree", F.col("parent").alias("node")).where("node is not null"), keys, "left_anti")
    if min_score is not None:
        leaves = leaves.where(F.col("score") >= min_score)
    if paths is not None:
        best_first = Window.partitionBy("tree").orderBy(-F.col("score"), "node")
        leaves = leaves.withColumn("nth", F.row_number().over(best_first)).where(F.col("nth") <= paths)
    path = leaves.select("tree", F.col("node").alias("leaf"), "node")
    # From the leaf up: whoever is on the path brings in the one above it, at every distance.
    for jump in reversed(jumps[:-1]):
        path = path.join(jump.where("up is not null").select("tree", "node", "up"), keys, "left").select("tree", "leaf", F.explode(F.array_compact(F.array("node", "up"))).alias("node"))
    places = path.join(rooted, keys).select(F.col("tree").alias("_tree"), "leaf", "node", F.col("depth").alias("position"))
    return messages.withColumn("_tree", F.to_json(F.struct("tree"))).join(places, ["_tree", "node"]).drop("_tree")


def format_turns(turns: DataFrame) -> DataFrame:
    """(tree, leaf, position, formatted, loss_from, loss_to) of turns(tree, leaf, position, role, text).

    The loss mask covers the characters from ``loss_from`` up to ``loss_to`` of ``formatted``:
    the texts of assistants. Null roles and texts are empty.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turns = turns.select("tree", "leaf", "position", F.col("role").eqNullSafe(ASSISTANT).alias("loss"), F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"))
    start = F.char_length("head")
    return turns.select(
        "tree",
        "leaf",
        "position",
        F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
        F.when(F.col("loss"), start).otherwise(0).alias("loss_from"),
        F.when(F.col("loss"), start + F.char_length("body")).otherwise(0).alias("loss_to"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """(tree, leaf, position, role, text, loss_text, n_chars): turns as they were before formatting."""
    turn = F.col("formatted")
    middle = F.instr(turn, TEXT)
    role = F.substring(turn, F.lit(len(TURN) + 1), middle - 1 - len(TURN))
    text = F.substring(turn, middle + len(TEXT), F.char_length(turn) - middle - len(TEXT) - len(END))
    loss = F.substring(turn, F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from"))
    return formatted.select(
        "tree", "leaf", "position", unescape(role).alias("role"), unescape(text).alias("text"), unescape(loss).alias("loss_text"), F.char_length(turn).alias("n_chars")
    )
