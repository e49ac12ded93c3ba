"""Packing documents into training sequences along a space-filling curve, so that alike ones share a sequence.

The tokens of a document are hashed into a vector of ``BUCKETS`` counts, which random
directions project to ``DIMENSIONS`` numbers. These make a cell of a fine grid, and the
cell's place on a Hilbert curve through the grid is the document's key. Neighbours on the
curve are neighbours in space, so documents in range-sorted order of their keys lie beside
documents with similar words.

Sequences are cut from this order as from one long text: each takes the next ``capacity``
tokens, so only the documents at its borders are cut. What is left at the end of a partition
becomes sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import bound_batches, by_text_size
from spendlens.llm.components import written
from spendlens.llm.encoding import encoder, read_tokenizer

CAPACITY = 4096
END_ID = 2
BUCKETS, DIMENSIONS, GRID_BITS = 1 << 10, 3, 20
# Texts encoded at once, by bytes.
ENCODED_BYTES = 1 << 21


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The places of grid cells (one row each, ``bits`` bits per coordinate) on a Hilbert curve."""
    x = cells.T.astype(np.int64)
    # From the coarsest halves to the finest, turn each sub-cube so that the curve runs through it alike.
    for bit in range(bits - 1, 0, -1):
        half, below = 1 << bit, (1 << bit) - 1
        for axis in x:
            upper = (axis & half) != 0
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Each document's key, from its token ids; documents without tokens have that of a vector of zeros."""
    directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    places = np.zeros((len(documents), DIMENSIONS))
    for row, ids in enumerate(documents):
        bucket = (ids * np.uint32(0x9E3779B1)) >> np.uint32(22)
        weights = np.sqrt(np.bincount(bucket, minlength=BUCKETS))
        places[row] = weights @ directions / max(1.0, np.sqrt(len(ids)))  # the length of weights
    cells = (places / 8 + 0.5) * (1 << GRID_BITS)  # unit vectors stay well within -4 and 4
    return hilbert_keys(np.clip(cells, 0, (1 << GRID_BITS) - 1).astype(np.int64), GRID_BITS)


def cut(lengths: np.ndarray, borders: np.ndarray, at: int = 0) -> tuple[np.ndarray, ...]:
    """Cuts items that lie end to end from ``at`` on wherever a border falls inside one.

    Returns, per piece in order: its item, its start in the item, its length, and the place
    where it starts.
    """
    ends = at + np.cumsum(lengths)
    edges = np.union1d(ends, borders[(borders > at) & (borders < ends[-1])])
    starts = np.concatenate(([at], edges[:-1]))
    item = np.searchsorted(ends, starts, side="right")
    return item, starts - (ends - lengths)[item], edges - starts, starts


def _pieces(rows: pa.RecordBatch, item: np.ndarray, start: np.ndarray, length: np.ndarray, sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    """Pieces of the rows' ids, which follow each other in one buffer, as a batch of results."""
    ids = pa.concat_arrays([rows.column("ids")])
    first, data = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset], ids.buffers()[2]
    edges = np.concatenate(([0], 4 * np.cumsum(length))).astype(np.int32) + first
    own = pa.Array.from_buffers(pa.binary(), len(item), [None, pa.py_buffer(edges), data])
    taken = [rows.column(c).take(pa.array(item)) for c in ("id", "doc_tokens")]
    return pa.RecordBatch.from_arrays(
        [taken[0], *(pa.array(v.astype(np.int64)) for v in (start, length)), own, taken[1], *(pa.array(v.astype(np.int64)) for v in (sequence, offset))],
        names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def keyed_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """(id, key, doc_tokens, ids): every document's token ids with the end id, and its key on the curve.

    ``ids`` are little-endian unsigned 32-bit integers. A null text is empty.
    """
    bound_batches(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder(tokenizer_json.value)
        for batch in by_text_size(batches, 1, ENCODED_BYTES):
            ids = encoded(batch.column(1).to_pylist())
            keys = curve_keys([np.frombuffer(own, "<u4") for own in ids])
            sizes = pa.array([len(own) // 4 + 1 for own in ids], pa.int64())
            arrays = [batch.column(0), pa.array(keys), sizes, pa.array([own + end for own in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "key", "doc_tokens", "ids"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, key long, doc_tokens long, ids binary"
    return written(docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary")).mapInArrow(encode, schema), "curve")


def pack_along_curve(keyed: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` tokens: (id, start, length, ids, doc_tokens, sequence_id, offset).

    ``keyed`` is the result of ``keyed_documents``. Each token lies in one piece. ``start`` is
    the piece's place in its document and ``offset`` that in its sequence, which is filled from
    0 without gaps. A sequence has ``capacity`` tokens or a power of two. Equal documents have
    equal keys and lie side by side in order of their ids; an empty table has no sequences.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The pieces of the open sequence wait, since they are cut again if it stays open.
        first, at, waiting = TaskContext.get().partitionId() << 40, 0, []
        for rows in batches:
            if not rows.num_rows:
                continue
            lengths = rows.column("doc_tokens").to_numpy()
            end = at + int(lengths.sum())
            item, start, length, place = cut(lengths, np.arange(at // capacity + 1, end // capacity + 1) * capacity, at)
            pieces = _pieces(rows, item, start, length, first + place // capacity, place % capacity)
            full = int(np.searchsorted(place, end // capacity * capacity))
            if end // capacity > at // capacity:
                yield from waiting
                waiting = []
                yield pieces.slice(0, full)
                pieces = pieces.slice(full)
            if pieces.num_rows:
                waiting.append(pieces.take(pa.array(np.arange(pieces.num_rows))))  # a copy, to let go of the batch
            at = end
        if waiting:
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            left = at % capacity
            powers = [1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]
            borders = np.cumsum(powers)
            item, start, length, place = cut(rows.column("length").to_numpy(), borders)
            nth = np.searchsorted(borders, place, side="right")
            start += rows.column("start").to_numpy()[item]
            yield _pieces(rows, item, start, length, first + at // capacity + nth, place - (borders - powers)[nth])

    id_type = keyed.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    along = keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return along.select("id", "doc_tokens", "ids").mapInArrow(fill, schema)


def documents_along_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of up to 4,096 tokens with similar documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pack_along_curve(keyed_documents(docs)).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
