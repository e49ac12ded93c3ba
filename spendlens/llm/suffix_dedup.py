"""Removal of repeated byte strings with a distributed suffix array.

Every byte that lies in a string of ``MIN_BYTES`` bytes that also starts somewhere else in
the corpus is removed, in all places where the string occurs.

The suffix array is sparse: it holds the suffixes that begin at anchors (see ``anchors``)
which occur more than once. Any repeated string has such an anchor inside, at the same
place in all its occurrences. It is made by merge sort:

1. Each task sorts the suffixes it finds into runs and front-codes them: a suffix is the
   number of bytes it shares with the one before it, and the rest.
2. Runs go to the task that owns their anchors.
3. There a loser tree merges them. It keeps for each run the length of the prefix its head
   shares with the last suffix that went out, so no known common prefix is compared again.

Suffixes of one anchor then lie together with their common prefix lengths. Taking their
neighbourhoods from the longest prefix to the shortest, and comparing the bytes before the
anchor within them, gives how far each occurrence agrees with any other on both sides.

Suffixes reach as far as the windows around their anchor, so a run's rows stay small.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spendlens.llm.anchors import find_segments, in_bitmap, mix, parts, repeated_anchors
from spendlens.llm.batches import bound_batches, by_text_size, each
from spendlens.llm.components import with_cut

MIN_BYTES = 200
GRAM_BYTES = 32
# Suffixes that one bucket of the merge has on average.
BUCKET_SUFFIXES = 8_000
MIN_BUCKETS = 64
# Spans after which a bucket hands on what it has found.
SPANS_AT_ONCE = 20_000
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix, of which ``known`` bytes needn't be looked at."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


class LoserTree:
    """Merges sorted runs of (shared prefix length, suffix, any item), given the prefix shared within the run.

    ``shared[i]`` is what the head of run i has in common with the last suffix that went
    out. Of two heads the one that shares more is smaller; only heads that share equally
    much are compared, from that byte on.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes, list]]]):
        self.size = 1 << max(0, len(runs) - 1).bit_length()
        self.runs = [iter(r) for r in runs] + [iter(())] * (self.size - len(runs))
        self.heads: list[tuple[int, bytes, list] | None] = [next(r, None) for r in self.runs]
        self.shared = [0] * self.size
        winners = list(range(self.size))
        self.losers = [0] * self.size
        level = self.size
        while level > 1:
            level //= 2
            winners = [self._play(level + i, winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        self.winner = winners[0]

    def _play(self, node: int, a: int, b: int) -> int:
        """The smaller head's run; the other stays at the node, with what it shares with the winner."""
        x, y, heads = self.shared[a], self.shared[b], self.heads
        if heads[b] is None:
            winner, loser = a, b
        elif heads[a] is None:
            winner, loser = b, a
        elif x != y:
            winner, loser = (a, b) if x > y else (b, a)
        else:
            s, t = heads[a][1], heads[b][1]
            same = common_prefix(s, t, x)
            winner, loser = (a, b) if s[same : same + 1] <= t[same : same + 1] else (b, a)
            self.shared[loser] = same
        self.losers[node] = loser
        return winner

    def __iter__(self) -> Iterator[tuple[int, bytes, list]]:
        """(prefix shared with the suffix before, suffix, item) in order."""
        while (head := self.heads[self.winner]) is not None:
            run = self.winner
            yield self.shared[run], head[1], head[2]
            following = self.heads[run] = next(self.runs[run], None)
            self.shared[run] = following[0] if following else 0
            node, winner = (run + self.size) // 2, run
            while node:
                winner = self._play(node, winner, self.losers[node])
                node //= 2
            self.winner = winner


def agreements(lefts: list[bytes], shared: list[int], rights: list[int], least: int) -> tuple[list[int], list[int]]:
    """How far each occurrence of an anchor agrees with any other, to the left and right.

    Occurrences are different and sorted by the text from the anchor on, of which the
    neighbours i - 1 and i share ``shared[i]`` bytes. ``lefts`` hold the text before the
    anchor, backwards. Only agreements of ``least`` bytes in all count. Neighbourhoods
    that share more are joined first, the smaller put into the larger; there the best
    partner of an occurrence is next to it in the order of the text before the anchor.
    """
    n = len(lefts)
    left, right = [0] * n, [0] * n
    sets = [[(text, i)] for i, text in enumerate(lefts)]
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in sorted(range(1, n), key=shared.__getitem__, reverse=True):
        same = shared[i]
        a, b = find(i - 1), find(i)
        if len(sets[a]) < len(sets[b]):
            a, b = b, a
        large, small = sets[a], sets[b]
        for entry in small:
            at = bisect_left(large, entry)
            for text, other in large[max(0, at - 1) : at + 1]:
                before = common_prefix(text, entry[0])
                if before + same >= least:
                    for one in (entry[1], other):
                        left[one] = max(left[one], before)
                        right[one] = max(right[one], same)
        for entry in small:
            insort(large, entry)
        root[b], sets[b] = a, []
    return left, right


def _runs(texts: list[bytes], bitmap: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Per group of texts: text number, first byte, anchor, end of each segment, and its anchor's hash."""
    for group in parts([len(t) for t in texts], MIN_BYTES):
        data = b"".join([texts[i][a:b] for i, a, b in group])
        sizes = np.array([b - a for _, a, b in group])
        found = find_segments(_CODES[np.frombuffer(data, np.uint8)], sizes, MIN_BYTES, GRAM_BYTES)
        keep = slice(None) if bitmap is None else in_bitmap(bitmap, found.hash)
        first, last, anchor, hashes = found.first[keep], found.last[keep], found.anchor[keep], found.hash[keep]
        part = np.searchsorted(np.cumsum(sizes), first, side="right")
        text, base = np.array([i for i, _, _ in group]), np.array([a for _, a, _ in group]) - (np.cumsum(sizes) - sizes)
        yield text[part], first + base[part], anchor + base[part], last + base[part] + MIN_BYTES, hashes


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, text_hash, spans) of documents(id, text_hash, text binary) that hold repeated strings.

    ``spans`` are [from, to) byte ranges, not sorted, which may overlap.
    """
    spark, id_type = docs.sparkSession, docs.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, 0):
            found = [run[4] for run in _runs([t or b"" for t in batch.column(0).to_pylist()], None)]
            hashes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["hash", "n"])

    bitmap, repeated = repeated_anchors(docs.select("text").mapInArrow(count, "hash long, n long"), "suffix-dedup")
    bitmap, buckets = spark.sparkContext.broadcast(bitmap), max(MIN_BUCKETS, repeated // BUCKET_SUFFIXES)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per bucket: a front-coded run of suffixes, and where each comes from."""
        for batch in by_text_size(batches, 2):
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            rows: dict[int, list[tuple[bytes, bytes, int, int]]] = {}
            for run in _runs(texts, bitmap.value):
                owner = mix(run[4]) % np.uint64(buckets)
                for text, first, anchor, end, bucket in zip(*(c.tolist() for c in run[:4]), owner.tolist(), strict=True):
                    own = texts[text]
                    rows.setdefault(bucket, []).append((own[anchor:end], own[first:anchor][::-1], text, anchor))
            out = []
            for bucket, suffixes in rows.items():
                suffixes.sort()
                shared, before = [], b""
                for suffix, *_ in suffixes:
                    shared.append(common_prefix(before, suffix))
                    before = suffix
                rest = [s[0][k:] for s, k in zip(suffixes, shared, strict=True)]
                docs_of = pa.array([s[2] for s in suffixes])
                out.append((bucket, shared, rest, [s[1] for s in suffixes], batch.column(0).take(docs_of).to_pylist(),
                            batch.column(1).take(docs_of).to_pylist(), [s[3] for s in suffixes]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), run_schema.types, strict=True)], schema=run_schema)

    id_arrow = to_arrow_type(docs.schema["id"].dataType)
    run_schema = pa.schema([
        ("bucket", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())), ("before", pa.list_(pa.binary())),
        ("id", pa.list_(id_arrow)), ("text_hash", pa.list_(pa.int64())), ("anchor", pa.list_(pa.int64())),
    ])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, runs = None, []
        for batch in batches:
            for i in range(batch.num_rows):  # one bucket's runs at a time, not the batch's
                own = batch.column(0)[i].as_py()
                if own != bucket and runs:
                    yield from merged(runs)
                    runs = []
                bucket = own
                runs.append([column[i].values for column in batch.columns[1:]])
        if runs:
            yield from merged(runs)

    def merged(runs: list[list[pa.Array]]) -> Iterator[pa.RecordBatch]:
        """Spans of one bucket's runs, which are decoded as the tree asks for them; one anchor's suffixes are held at a time."""

        def decoded(run: list[pa.Array]) -> Iterator[tuple[int, bytes, list]]:
            suffix = b""
            for shared, rest, *place in zip(*map(each, run), strict=True):
                suffix = suffix[:shared] + rest
                yield shared, suffix, place

        spans: list[tuple] = []
        group: dict[tuple[bytes, bytes], list[list]] = {}
        shared: list[int] = []

        def finish() -> None:
            different = list(group)
            left, right = agreements([d[1] for d in different], shared, [len(d[0]) for d in different], MIN_BYTES)
            for (suffix, before), l, r, items in zip(different, left, right, group.values(), strict=True):
                if len(items) > 1:
                    l, r = len(before), len(suffix)
                if r:
                    spans.extend((own, text_hash, anchor - l, anchor + r) for _, own, text_hash, anchor in items)

        def found() -> pa.RecordBatch:
            columns = zip(*spans, strict=True) if spans else ([], [], [], [])
            types = (id_arrow, pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["id", "text_hash", "from", "to"])

        for same, suffix, item in LoserTree([decoded(r) for r in runs]):
            if same < GRAM_BYTES:
                finish()
                group.clear()
                shared.clear()
                if len(spans) > SPANS_AT_ONCE:
                    yield found()
                    spans.clear()
            key = (suffix, item[0])
            if key in group:
                group[key].append(item)
            else:
                group[key] = [item]
                shared.append(same)
        finish()
        yield found()

    runs = docs.select("id", "text_hash", "text").mapInArrow(
        sort, f"bucket int, shared array<int>, rest array<binary>, before array<binary>, id array<{id_type}>, text_hash array<long>, anchor array<long>"
    )
    spans = runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, f"id {id_type}, text_hash long, from long, to long")
    return spans.groupBy("id", "text_hash").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def cut(text: Column, spans: Column) -> Column:
    """A struct (kept binary, n_bytes, n_removed, n_spans): the text's bytes without the spans."""

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(each(texts), each(spans), strict=True):
            text, kept, at, runs = text or b"", [], 0, 0
            end = -1
            for span in sorted((s["from"], s["to"]) for s in own or ()):
                if span[0] > end:
                    runs += 1
                    kept.append(text[at : span[0]])
                end = at = max(end, span[1])
            kept = b"".join([*kept, text[at:]])
            rows.append((kept, len(text), len(text) - len(kept), runs))
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["kept", "n_bytes", "n_removed", "n_spans"])

    remove.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    # Declared nondeterministic so that a filter on the result doesn't have Spark cut every text twice.
    removed = F.arrow_udf(remove, "kept binary, n_bytes long, n_removed long, n_spans long").asNondeterministic()
    return removed(text.cast("binary"), spans)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``cut``: the kept bytes and counts of each text (see ``cut``).

    Null texts are empty. Rows with the same id and text are repeats of each other. All other
    columns stay; a column named ``cut`` is replaced.
    """
    bound_batches(docs.sparkSession)
    own = [F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("text_hash")]
    spans = repeated_spans(docs.select(*own, F.col(text).cast("binary").alias("text")))
    return with_cut(docs, own, spans, lambda spans: cut(F.col("doc")[text], spans))


def deduplicated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without byte strings of 200 bytes that the corpus repeats."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
