"""Near-duplicate texts by SimHash, found with a hierarchical index in Gray order.

A text's fingerprint has 64 bits; each is the majority over the hashes of its word
shingles. Texts are near-duplicates when their fingerprints differ in few bits, and
duplicate groups are the components of that relation.

Search: cut the 64 bits into ``blocks`` blocks. Two fingerprints within ``max_bits``
agree in full on at least ``blocks - max_bits`` of them, so comparing those that
share such a set of blocks finds every pair. One task holds whole sets of that kind
as an index: fingerprints sorted by Gray rank, whose upper nodes stand for the bit
pattern that all below them share. A search goes down from the top with all queries
at once, adds up the differing bits of each node's shared pattern, and leaves a whole
group as soon as the sum exceeds ``max_bits``, or when the group already hangs
together with the query.

Only different fingerprints are searched. A task reports links of a spanning forest,
not all pairs, so large groups of copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import bound_batches, each
from spendlens.llm.components import connected_components, local_roots, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64
# Fingerprints under one node of each level of the index, from the top down.
FANOUT = (4096, 256, 16, 1)
# Fingerprints a task indexes at once, cut between groups.
INDEXED_ROWS = 400_000
QUERIES_AT_ONCE = 4096


def _fingerprint(text: bytes | None, words_each: int, seed: int) -> int:
    words = (text or b"").lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    line = b" ".join(words)
    if len(words) <= words_each:
        return digest(line, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - words_each + 1].tolist()
    counts = np.zeros(BITS, np.int64)
    hashes = [digest(line[i:j], seed) for i, j in zip(starts, ends[words_each - 1 :].tolist(), strict=True)]
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(((2 * counts > len(hashes)).astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> Column:
    """The SimHash of a text as a signed long (the same 64 bits).

    Words are runs of anything but ASCII white space, with A to Z in lower case. Every
    occurrence of a shingle counts. A text with fewer words is one shingle; null, empty
    and blank texts have fingerprint zero.
    """

    def compute(texts: pa.Array) -> pa.Array:
        found = np.array([_fingerprint(t, shingle_words, seed) for t in each(texts)], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "long")(text.cast("binary"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Positions of bit patterns in the Gray sequence, in which neighbours differ in one bit."""
    out = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


class GrayIndex:
    """Fingerprints in groups, sorted by Gray rank within them, below nodes of shared bit patterns."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        order = np.lexsort((gray_rank(prints), groups))
        self.prints, self.groups = prints[order], groups[order]
        n = len(order)
        new = np.flatnonzero(np.concatenate(([True], self.groups[1:] != self.groups[:-1])))
        size = np.diff(np.append(new, n))
        within = np.arange(n) - np.repeat(new, size)
        # Level 0 has a node per group; below, each node holds up to so many fingerprints.
        self.starts = [new] + [np.flatnonzero(within % width == 0) for width in FANOUT]
        self.shared, self.pattern, self.first, self.last = [], [], [], []
        for level, starts in enumerate(self.starts):
            all_ones = np.bitwise_and.reduceat(self.prints, starts)
            any_ones = np.bitwise_or.reduceat(self.prints, starts)
            self.shared.append(~(all_ones ^ any_ones))
            self.pattern.append(all_ones)
            if level + 1 < len(self.starts):
                below = self.starts[level + 1]
                self.first.append(np.searchsorted(below, starts))
                self.last.append(np.searchsorted(below, np.append(starts[1:], n)))
        self.own_group = np.repeat(np.arange(len(new)), size)

    def links(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """A spanning forest, as two arrays of fingerprints, of all pairs within max_bits in a group."""
        n = len(self.prints)
        labels = np.arange(n)
        step = 64  # a few queries first: in a dense group they join nearly everything
        start = 0
        while start < n:
            query = np.arange(start, min(n, start + step))
            start, step = start + step, min(QUERIES_AT_ONCE, step * 4)
            node = self.own_group[query]
            for level in range(len(self.starts)):
                bits = np.bitwise_count((self.prints[query] ^ self.pattern[level][node]) & self.shared[level][node])
                keep = bits <= max_bits
                low = np.minimum.reduceat(labels, self.starts[level])
                high = np.maximum.reduceat(labels, self.starts[level])
                keep &= (low[node] != labels[query]) | (high[node] != labels[query])
                query, node = query[keep], node[keep]
                if level < len(self.first):
                    first, count = self.first[level][node], self.last[level][node] - self.first[level][node]
                    query = np.repeat(query, count)
                    node = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(query))
            labels = local_roots(n, query, node, labels)
        hung = np.flatnonzero(labels != np.arange(n))
        return self.prints[hung], self.prints[labels[hung]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all different fingerprints ``f`` at most ``max_bits`` apart."""
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [
        sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        for chosen in combinations(range(blocks), blocks - max_bits)
    ]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shared = prints.select(
        "f", F.posexplode(F.array(*[F.col("f").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "bits")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        rows = 0

        def found(data: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate(([True], (data[1:, :2] != data[:-1, :2]).any(axis=1)))
            group = np.cumsum(new)
            alone = np.bincount(group)[group] == 1
            a = b = np.zeros(0, np.uint64)
            if not alone.all():
                a, b = GrayIndex(group[~alone], data[~alone, 2].view(np.uint64)).links(max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            kept.append(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            rows += batch.num_rows
            if rows >= INDEXED_ROWS:
                data = np.concatenate(kept)
                cut = np.flatnonzero((data[1:, :2] != data[:-1, :2]).any(axis=1))
                if len(cut):
                    yield found(data[: cut[-1] + 1])
                    data = data[cut[-1] + 1 :]
                kept, rows = [data], len(data)
        if rows:
            yield found(np.concatenate(kept))

    sorted_groups = shared.select("mask", "bits", "f").repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return sorted_groups.mapInArrow(search, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, key, fingerprint, group, component) per row of ``docs``.

    ``group`` is a fingerprint that stands for the group, ``component`` the smallest id in it.
    Rows with equal fingerprints hang together, those without words included. A row with a
    null id gets the smallest id of the others of its group, null if there is none. Rows with
    the same id stay separate rows; ``key`` is a hash of id and text that equal rows share.
    """
    bound_batches(docs.sparkSession)
    prints = written(
        docs.select(F.col(id_col).alias("id"), row_key(id_col, text).alias("key"), fingerprint(F.col(text), shingle_words).alias("f")),
        "simhash",
    )
    classes = prints.groupBy("f").agg(F.min("id").alias("first"))
    linked = connected_components(near_links(classes.select("f"), max_bits), "simhash")
    named = classes.join(linked.withColumnRenamed("node", "f"), "f", "left").select(
        "f", "first", F.coalesce("component", "f").alias("group")
    )
    groups = named.groupBy("group").agg(F.min("first").alias("component"))
    of_print = named.join(groups, "group").select("f", "group", "component")
    return prints.join(of_print, "f").select("id", "key", F.col("f").alias("fingerprint"), "group", "component")


def row_key(id_col: str, text: str) -> Column:
    """128 bits of hash over id and text."""
    return F.struct(*[F.xxhash64(F.lit(seed), id_col, text).alias(f"k{seed}") for seed in (1, 2)])


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest id stays (null ids last).

    Of equal ids the smallest key decides, and of equal rows one stays.
    """
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    kept = near_duplicates(docs, id_col, text).groupBy("group").agg(F.min(order).alias("kept"))
    keyed = docs.select(F.struct("*").alias("doc"), row_key(id_col, text).alias("key"))
    return keyed.join(kept.select("kept.key"), "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
