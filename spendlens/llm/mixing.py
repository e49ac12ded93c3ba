"""Mixing sources to target weights with a low-discrepancy schedule.

The mix has as many words as the input. Sources share them by weight, but none is
repeated more than ``MAX_REPEATS`` times; what such a source can't take goes to the
others by weight.

A source's documents are shuffled, laid end to end, repeated up to its target and cut
into blocks of equal size. The mix is a row of slots, one per block. Slot i belongs to
the source into whose share of the cumulative weights the i-th van der Corput point
falls, so every stretch of the mix has close to the target weights; its rank among the
source's slots says which block it gets. A document is in the block in which it begins.

Shuffles depend on ids and a seed only, so equal runs give equal mixes. Everything with
one row per document, block or slot is split into buckets of bounded size, whatever a
source's share; only the source totals, one row per source, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
SEED = 17
# Documents or slots in a bucket, within which positions are added up in one task.
BUCKET_ROWS = 20_000
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """How much each source gives to a mix as large as all of them, at most ``max_repeats`` times its size."""
    targets, left, open_ones = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_ones:
        whole = sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if left * weights[i] / whole > max_repeats * sizes[i]}
        for i in full or open_ones:
            targets[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / whole
        left -= sum(targets[i] for i in full)
        open_ones -= full or open_ones
    return targets


def schedule(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """(slot, source, block): the order in which sources give their blocks, source by its position in ``blocks``."""
    total = sum(blocks)
    bits = max(1, (total - 1).bit_length())
    ends = np.cumsum(blocks)

    def owner(points: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ends, points.to_numpy(), side="right").astype(np.int32))

    owner.__annotations__ = {"points": pa.Array, "return": pa.Array}
    # Nondeterministic to Spark, which would otherwise look owners up again for every filter it derives from the joins.
    owners = F.arrow_udf(owner, "int").asNondeterministic()
    # The van der Corput point of a slot is its number with the binary digits reversed.
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    slots = (
        spark.range(1 << bits if total else 0)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .where(F.col("point") < total)
        .select("slot", owners("point").alias("source"), F.expr(f"slot div {BUCKET_ROWS}").alias("bucket"))
    )
    return _positions(slots, "slot", F.lit(1)).select("slot", "source", F.col("start").alias("block"))


def _positions(rows: DataFrame, order: str, size: Column) -> DataFrame:
    """``rows`` with ``start``, the size of all earlier rows of their source, and ``nth`` in their bucket.

    Rows are in order of bucket, then of ``order``. Sums are made per bucket first.
    """
    own = Window.partitionBy("source", "bucket").orderBy(order)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source", "bucket").agg(F.sum(size).alias("n"))
    before = totals.select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        rows.withColumns({"nth": F.row_number().over(own), "upto": F.sum(size).over(own.rowsBetween(Window.unboundedPreceding, 0))})
        .join(before, ["source", "bucket"])
        .withColumn("start", F.col("before") + F.col("upto") - size)
        .drop("before", "upto")
    )


def draw(
    docs: DataFrame,
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document and time it is taken, or one row with no slot if it isn't taken.

    Columns: ``doc`` (the input row as a struct), ``size`` in words, ``source_size`` and
    ``target`` of its source, ``row`` (tells input rows apart, also repeated ones), ``slot``
    (its place in the mix) and ``taken`` (words it gives there; less than its size only for
    the last document of a source). Sources are ordered by code point, null last, and have
    ``weights`` in turn. Documents without words are never taken.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).cast("string").alias("name"), word_count(F.col(text)).alias("size"))
    totals = [tuple(r) for r in rows.groupBy("name").agg(F.sum("size"), F.count("*")).collect()]
    totals.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [r[1] for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(totals))])
    blocks = [-(-round(t) // block_words) for t in targets]
    buckets = max(1, sum(r[2] for r in totals) // BUCKET_ROWS)
    sources = spark.createDataFrame(
        [(r[0], i, s, t, round(t)) for i, (r, s, t) in enumerate(zip(totals, sizes, targets, strict=True))],
        "known string, source int, source_size long, target double, words long",
    )
    shuffled = F.xxhash64(F.lit(seed), F.col(f"doc.{id_col}"), "size")
    placed = _positions(
        rows.join(F.broadcast(sources), F.col("name").eqNullSafe(F.col("known"))).drop("name", "known")  # one row per source
        .withColumns({"mixed": shuffled, "bucket": F.pmod(F.shiftright(shuffled, 16), F.lit(buckets))}),
        "mixed", F.col("size"),
    )
    # Where the document begins in each repetition, as far as the source's target goes.
    rounds = F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: k * F.col("source_size") + F.col("start"))
    begins = F.when(F.col("size") > 0, F.filter(rounds, lambda at: at < F.col("words")))
    taken = (
        placed.withColumn("at", F.explode_outer(begins))
        .withColumns({
            "block": F.expr(f"at div {block_words}"),
            "taken": F.when(F.col("at").isNull(), 0).otherwise(F.least("size", F.col("words") - F.col("at"))),
            "row": F.struct("source", "bucket", "nth"),
        })
        .select("doc", "size", "source_size", "target", "row", "source", "block", "taken")
    )
    return taken.join(schedule(spark, blocks), ["source", "block"], "left").drop("source", "block")


def first_words(text: Column, size: Column, taken: Column) -> Column:
    """The whole text, or its first words if fewer are taken."""
    words = F.split(F.regexp_replace(text, "^" + SPACE, ""), SPACE)
    return F.when(taken >= size, text).otherwise(F.array_join(F.slice(words, 1, taken.cast("int")), " "))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    drawn = draw(docs).select("doc.doc_id", "size", "source_size", "target", "row", "slot", "taken")
    return drawn.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum("taken").alias("taken"), F.min("slot").alias("first_slot")
    ).drop("row")
