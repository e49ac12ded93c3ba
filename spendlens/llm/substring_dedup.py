"""Removal of passages that an earlier document already has, with an FM-index per shard.

A window is ``WINDOW`` consecutive words of a text. Every word in a window that also starts
in a document with a smaller id is removed; windows are judged on the input.

Equal windows have equal anchors (see ``anchors``), so the text around each repeated anchor
goes to the shard that owns it. A shard indexes its different passages in an FM-index and
streams them through it by backward search, which reports where they match passages of
earlier documents over at least a window. Equal passages are indexed once and searched at
most twice: for the first document that has them, and for all later ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spendlens.llm.anchors import MIX, find_segments, in_bitmap, mix, parts, repeated_anchors
from spendlens.llm.batches import bound_batches, by_text_size, each
from spendlens.llm.components import with_cut
from spendlens.llm.fm_index import FMIndex, repeated_windows

WINDOW = 50
GRAM_WORDS = 8
# Words in one index; a shard has more only if one anchor does.
INDEXED_WORDS = 1 << 18
SLICE_BYTES = 1 << 19
NO_ID = np.iinfo(np.int64).max
_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(MIX), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, base, np.uint64)))) for base in (MIX, inverse))


def word_codes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code, from, to) of each word between ASCII white space: a 64-bit hash and its bytes' place."""
    found, start = [], 0
    while start < len(data):
        space = _SPACE.search(data, start + SLICE_BYTES)
        stop = space.end() if space else len(data)
        part = np.frombuffer(data, np.uint8, stop - start, start)
        inside = np.concatenate(([False], ~_IS_SPACE[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        power, inverse = _powers(1 << (len(part) - 1).bit_length())
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_CODES[part] * power[: len(part)])))
        found.append((mix((sums[end] - sums[begin]) * inverse[begin]), begin + start, end + start))
        start = stop
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)


def _passages(texts: list[bytes]) -> Iterator[tuple]:
    """Per group of texts, for each segment: text number, first word, its bytes' range in the joined texts, these, anchor's hash."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and size < SLICE_BYTES:
            size += len(texts[stop])
            stop += 1
        data = b"\n".join(texts[start:stop])
        codes, begin, end = word_codes(data)
        limits = np.cumsum([len(t) + 1 for t in texts[start:stop]])
        words_to = np.searchsorted(begin, limits)
        words = np.diff(words_to, prepend=0)
        for group in parts(words.tolist(), WINDOW):
            text, low, high = (np.array(c) for c in zip(*group, strict=True))
            base = (words_to - words)[text]
            sizes = high - low
            units = np.concatenate([codes[a:b] for a, b in zip(base + low, base + high, strict=True)])
            found = find_segments(units, sizes, WINDOW, GRAM_WORDS)
            part = np.searchsorted(np.cumsum(sizes), found.first, side="right")
            shift = (base + low - (np.cumsum(sizes) - sizes))[part]
            first, last = found.first + shift, found.last + shift + WINDOW - 1
            yield text[part] + start, first - base[part], begin[first], end[last], data, found.hash
        start = stop


def _matches(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """(row, from, to): words of passages (anchor, id, .., passage) that an earlier document has, whole anchors given."""
    same: dict[tuple[int, bytes], list[int]] = {}
    for i, row in enumerate(rows):
        same.setdefault((row[0], b" ".join(row[4].split())), []).append(i)
    passages = list(same)
    codes, _, _ = word_codes(b" ".join([words for _, words in passages]))
    _, symbols = np.unique(codes, return_inverse=True)
    length = np.array([words.count(b" ") + 1 for _, words in passages])
    starts = np.cumsum(length + 1) - length - 1
    text = np.zeros(len(symbols) + len(passages), np.int64)
    text[np.arange(len(symbols)) + np.repeat(np.arange(len(passages)), length)] = symbols + 1
    first = np.array([min(rows[i][1] for i in items) for items in same.values()])
    index = FMIndex(text, np.repeat(first, length + 1))
    # All later copies of a passage find the same, so it is searched once for them and once for its first document.
    later = np.array([min((rows[i][1] for i in items if rows[i][1] > own), default=own) for items, own in zip(same.values(), first.tolist(), strict=True)])
    for asked, owner in ((np.arange(len(passages)), first), (np.flatnonzero(later > first), later)):
        found = repeated_windows(index, text, starts[asked], length[asked], owner[asked], WINDOW)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], found, [False])).astype(np.int8)))
        of = np.searchsorted(starts, edges[::2], side="right") - 1
        for passage, low, high in zip(of.tolist(), (edges[::2] - starts[of]).tolist(), (edges[1::2] - starts[of]).tolist(), strict=True):
            for i in same[passages[passage]]:
                if (rows[i][1] > first[passage]) == (owner is later):
                    yield i, low, high + WINDOW - 1


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(id, text_hash, spans) of documents(id long, text_hash, text binary): word ranges that earlier documents have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, 0):
            found = [p[5] for p in _passages([t or b"" for t in batch.column(0).to_pylist()])]
            hashes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["hash", "n"])

    bitmap, _ = repeated_anchors(docs.select("text").mapInArrow(count, "hash long, n long"), "substring-dedup")
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)
    names = ["anchor", "id", "text_hash", "first", "passage"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, 2):
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            for text, first, begin, end, data, hashes in _passages(texts):
                keep = in_bitmap(bitmap.value, hashes)
                rows = pa.array(text[keep])
                passages = [data[a:b] for a, b in zip(begin[keep].tolist(), end[keep].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first[keep]), pa.array(passages, pa.binary())],
                    names=names,
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        words = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if words >= INDEXED_WORDS and row[0] != rows[-1][0]:
                    yield matched(rows)
                    rows, words = [], 0
                rows.append((row[0], NO_ID if row[1] is None else row[1], *row[2:]))
                words += WINDOW + GRAM_WORDS
        if rows:
            yield matched(rows)

    def matched(rows: list[tuple]) -> pa.RecordBatch:
        spans = [(None if rows[i][1] == NO_ID else rows[i][1], rows[i][2], rows[i][3] + a, rows[i][3] + b) for i, a, b in _matches(rows)]
        columns = zip(*spans, strict=True) if spans else ([], [], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "text_hash", "from", "to"])

    passages = docs.select("id", "text_hash", "text").mapInArrow(gather, "anchor long, id long, text_hash long, first long, passage binary")
    sharded = passages.repartition("anchor").sortWithinPartitions("anchor")
    spans = sharded.mapInArrow(search, "id long, text_hash long, from long, to long")
    return spans.groupBy("id", "text_hash").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def cut_words(text: Column, spans: Column) -> Column:
    """A struct (kept, n_words, n_removed): the words outside the spans, joined by one space."""

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(each(texts), each(spans), strict=True):
            words, kept, at = (text or b"").split(), [], 0
            for low, high in sorted((s["from"], s["to"]) for s in own or ()):
                kept += words[at:low]
                at = max(at, high)
            kept += words[at:]
            rows.append((b" ".join(kept), len(words), len(words) - len(kept)))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        kept, *counts = columns
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).view(pa.string()), *(pa.array(c, pa.int64()) for c in counts)], names=["kept", "n_words", "n_removed"]
        )

    remove.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    # Declared nondeterministic so that a filter on the result doesn't have Spark cut every text twice.
    removed = F.arrow_udf(remove, "kept string, n_words long, n_removed long").asNondeterministic()
    return removed(text.cast("binary"), spans)


def without_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``cut``: each text without passages of earlier documents (see ``cut_words``).

    Ids are integers (others are refused, since "earlier" means a smaller one); a null id counts as later than all others. Rows with the same id don't
    take words from each other. Null texts have no words. All other columns stay; a column
    named ``cut`` is replaced.
    """
    bound_batches(docs.sparkSession)
    if not isinstance(docs.schema[id_col].dataType, IntegralType):
        raise TypeError(f"column {id_col} must hold integers, not {docs.schema[id_col].dataType.simpleString()}")
    own = [F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text)).alias("text_hash")]
    spans = repeated_passages(docs.select(*own, F.col(text).cast("binary").alias("text")))
    return with_cut(docs, own, spans, lambda spans: cut_words(F.col("doc")[text], spans))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are left without passages of 50 words that earlier documents have."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_earlier_passages(docs).select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256")
    )
