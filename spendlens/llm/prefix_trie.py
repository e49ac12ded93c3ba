"""Prefix trie of conversations: which openings they share, and how much text that saves.

A node is a distinct sequence of first turns; the root has none. All conversations that
start with a node's turns are its members, and the smallest id among them names the node
together with its depth.

Turns become ids, and every conversation a row of ``BLOCK`` turn-id columns. One ROLLUP over
these columns aggregates all prefixes at once, and grouping_id tells their depth. A longer
conversation continues in further rows, each keyed by the node at which the row before it
ended, so one ROLLUP covers conversations of any length.

Turn ids are two 64-bit hashes of a turn's place, role and text. The id of a node is the XOR
of its turns' ids, so the node before it, and the one at which a block starts, follow from
it without a search.

Sums over subtrees need no walk either. A conversation owns the nodes named after it, which
are the last ones on its path. So a subtree's childless nodes are counted by their owners,
and text is shared where a conversation's path runs through nodes that it doesn't own; both
are plain sums over the members of a node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import written
from spendlens.llm.numbering import numbered

BLOCK = 8
# Blocks of a conversation whose ids are joined up in one go.
CHUNK = 1 << 12
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
NODE = ["a", "b"]


def _xor(values: list[Column]) -> Column:
    return reduce(lambda x, y: x.bitwiseXOR(y), values)


def _blocks(turns: DataFrame) -> DataFrame:
    """Rows of ``BLOCK`` turns of (conv, place, a, b, bytes), keyed by the node before them.

    A conversation without turns has a null place and gets one row without turns.
    """
    slot, turn = F.col("place") % BLOCK, F.struct("a", "b", "bytes")
    rows = turns.groupBy("conv", F.coalesce(F.floor(F.col("place") / BLOCK), F.lit(0)).alias("block")).agg(
        *[F.max(F.when(slot == i, turn)).alias(t) for i, t in enumerate(TURNS)],
        *[F.coalesce(F.bit_xor(c), F.lit(0)).alias(f"own_{c}") for c in NODE],
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("own_bytes"),
    )
    # What lies before a block, chunk by chunk, so that no task gets all blocks of a long conversation.
    rows = written(rows.withColumn("chunk", F.floor(F.col("block") / CHUNK)), "trie-blocks")
    chunks = rows.groupBy("conv", "chunk").agg(*[F.bit_xor(f"own_{c}").alias(c) for c in NODE], F.sum("own_bytes").alias("bytes"))
    before = "over (partition by {} order by {} rows between unbounded preceding and 1 preceding)"
    earlier = before.format("conv", "chunk")
    chunks = chunks.selectExpr("conv", "chunk", *[f"coalesce(bit_xor({c}) {earlier}, 0L) as far_{c}" for c in NODE], f"coalesce(sum(bytes) {earlier}, 0L) as far_bytes")
    earlier = before.format("conv, chunk", "block")
    rows = rows.selectExpr("*", *[f"coalesce(bit_xor(own_{c}) {earlier}, 0L) as near_{c}" for c in NODE], f"coalesce(sum(own_bytes) {earlier}, 0L) as near_bytes")
    return rows.join(chunks, ["conv", "chunk"]).select(
        "conv", "block", *TURNS, *[F.col(f"far_{c}").bitwiseXOR(F.col(f"near_{c}")).alias(f"key_{c}") for c in NODE],
        (F.col("far_bytes") + F.col("near_bytes")).alias("key_bytes"), *[f"own_{c}" for c in NODE], "own_bytes",
    )


def _all_prefixes(blocks: DataFrame, combined: dict[str, str], final: dict[str, str]) -> DataFrame:
    """One row per node with aggregates over its members, by one ROLLUP over the turn columns.

    Equal rows are combined first, so copies of a conversation cost one row. ``combined`` has
    the aggregates of that step, ``final`` those over its results.
    """
    path = ["block", "key_a", "key_b", "key_bytes", *TURNS]
    alike = blocks.groupBy(*path).agg(*[F.expr(e).alias(n) for n, e in combined.items()])
    rolled = alike.sparkSession.sql(
        f"""SELECT {", ".join(path)}, {BLOCK} - bit_count(grouping_id()) AS level, {", ".join(f"{e} AS {n}" for n, e in final.items())}
            FROM {{alike}} GROUP BY block, key_a, key_b, key_bytes, ROLLUP({", ".join(TURNS)})""",
        alike=alike,
    )
    # A row is a node where it has as many turns as columns; that before a later block is the last of an earlier one.
    length = reduce(lambda x, y: x + y, [F.col(t).isNotNull().cast("int") for t in TURNS])
    nodes = rolled.where((length == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
    last = F.coalesce(*[F.col(t) for t in reversed(TURNS)])
    up_to = {c: _xor([F.col(f"key_{c}"), *[F.coalesce(F.col(t)[c], F.lit(0)) for t in TURNS]]) for c in NODE}
    text = reduce(lambda x, y: x + y, [F.coalesce(F.col(t)["bytes"], F.lit(0)) for t in TURNS])
    return nodes.select(
        *[up_to[c].alias(c) for c in NODE],
        *[up_to[c].bitwiseXOR(last[c]).alias(f"up_{c}") for c in NODE],  # null for the root
        (F.col("block") * BLOCK + F.col("level")).cast("long").alias("depth"),
        F.coalesce(last["bytes"], F.lit(0)).alias("bytes"),
        (F.col("key_bytes") + text - F.coalesce(last["bytes"], F.lit(0))).alias("bytes_before"),
        *final,
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie of ``turns``, and the node at which each conversation ends.

    Nodes have conv_id (the smallest member) and depth, which together are unique;
    parent_conv_id (the parent's conv_id; null for the root); n_convs, the number of members;
    n_children; n_leaves, the childless nodes in the subtree, the node itself included; and
    saved_bytes, the UTF-8 bytes of text in the subtree that need no second copy if shared
    turns are kept once. Ends have conv_id (the conversation), end_conv_id and depth.

    Turns are taken in ascending order, null first; those of equal order by role and text. A
    null role or text is empty. Repeated rows are turns of their own. Rows with a null id are
    left out. ``conversations`` may name more conversations, by ``id_col``: those without
    turns are members of the root alone. Without any conversation there is no node.
    """
    role_, text_ = F.coalesce(F.col(role).cast("string"), F.lit("")), F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Two hashes that start from different values tell turns apart; texts themselves aren't shuffled.
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(order).alias("turn"), role_.alias("role"),
        *[F.xxhash64(F.lit(c), role_, text_).alias(c) for c in NODE], F.octet_length(text_).cast("long").alias("bytes"),
    )
    rows = numbered(rows, "conv", ["turn", "role", "a", "b"])
    rows = rows.select("conv", "place", *[F.xxhash64(c, "place", F.lit(c)).alias(c) for c in NODE], "bytes")
    named = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv")) if conversations is not None else rows.select("conv")
    rows = rows.unionByName(named.distinct(), allowMissingColumns=True)
    blocks = written(_blocks(rows), "trie-blocks")

    counted = {"n_convs": "count(*)", "conv_id": "min(conv)"}
    nodes = written(_all_prefixes(blocks, counted, {"n_convs": "sum(n_convs)", "conv_id": "min(conv_id)"}), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    nodes = written(nodes.join(parents, ["up_a", "up_b"], "left"), "trie-nodes")

    # Per conversation: where it ends, text on the part of its path that it doesn't own, childless nodes it owns.
    whole = blocks.groupBy("conv").agg(*[F.bit_xor(f"own_{c}").alias(f"end_{c}") for c in NODE], F.sum("own_bytes").alias("bytes"))
    owned = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.sum("bytes").alias("owned"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    whole = written(
        whole.join(owned, "conv", "left").select(
            "conv", "end_a", "end_b", (F.col("bytes") - F.coalesce("owned", F.lit(0))).alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves")
        ),
        "trie-conversations",
    )
    shares = blocks.join(whole.select("conv", "shared", "leaves"), "conv")
    sums = {"shared": "sum(shared)", "leaves": "sum(leaves)", "first": "min(struct(conv, shared))"}
    sums = _all_prefixes(shares, sums, {"shared": "sum(shared)", "n_leaves": "sum(leaves)", "first": "min(first)"})
    nodes_out = nodes.join(sums.select(*NODE, "shared", "n_leaves", "first"), NODE).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("bytes_before")).alias("saved_bytes"),
    )
    ends = whole.select(F.col("conv"), F.col("end_a").alias("a"), F.col("end_b").alias("b")).join(
        nodes.select(*NODE, F.col("conv_id").alias("end_conv_id"), "depth"), NODE
    )
    return nodes_out, ends.select(F.col("conv").alias("conv_id"), "end_conv_id", "depth")
