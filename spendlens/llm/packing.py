"""Packing token sequences of documents into fixed-length training sequences, best fit decreasing.

Documents become pieces: whole where they fit, cut every ``capacity`` tokens where they
don't. Best fit decreasing takes the longest piece first and puts it into the open
sequence with the least room that still holds it. Pieces of one length are alike, so
only the number of pieces per length is packed: at most ``capacity`` numbers, however
many documents there are. A segment tree over the remaining capacities finds the
tightest open sequence in logarithmic time, and runs of sequences with equal room are
filled together, which gives what packing piece by piece would give. Each piece then
looks up its place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.batches import bound_batches
from spendlens.llm.components import written
from spendlens.llm.encoding import encoder, read_tokenizer

CAPACITY = 2048
END_ID = 0
# Texts encoded before their pieces go out; bounds a batch of results.
TEXTS_AT_ONCE = 500


class OpenSequences:
    """Runs of open sequences by remaining capacity, under a segment tree of which capacities have any."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.any[node] = bool(self.runs.get(room))
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open sequence has."""
        node = length + self.size
        while not self.any[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.size


def best_fit_decreasing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows (length, first rank, pieces per sequence, first sequence, offset), sorted by the
    first two: the piece of that length with rank r of the run goes into sequence
    ``first sequence + r // per sequence``, at ``offset + r % per sequence * length``.
    """
    open_ones, opened, places = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = open_ones.tightest(length)
            if room is None:
                room = capacity
                first, count = opened, -(-left // (room // length))
                opened += count
            else:
                first, count = open_ones.take(room)
            each = min(room // length, left)
            full = min(count, left // each)
            places.append((length, rank, each, first, capacity - room))
            open_ones.put(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < count and room == capacity:  # the last new sequence takes the rest
                if left:
                    places.append((length, rank, left, first + full, 0))
                    open_ones.put(room - left * length, first + full, 1)
                    left = 0
            else:
                open_ones.put(room, first + full, count - full)
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5)


def cut_pieces(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: (id, piece, start, length, ids, task, rank).

    ``ids`` are little-endian unsigned 32-bit integers. A null text is empty and has only
    the end id. ``rank`` counts pieces of equal length within the task that made them; the
    result is written, so these numbers stay as they are when executors are lost.
    """
    bound_batches(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()
    arrow_names = ["id", "piece", "start", "length", "ids", "task", "rank"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer_json.value), TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for row, ids in enumerate(encode(part.column(1).to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((row, piece, start // 4, length, own, task, ranks[length]))
                        ranks[length] += 1
                row, *columns = zip(*rows, strict=True)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *arrays], names=arrow_names)

    schema = f"id {id_type}, piece int, start long, length long, ids binary, task int, rank long"
    return written(docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary")).mapInArrow(cut, schema), "packing")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with length, task and rank) with their ``sequence_id`` and ``offset`` in it.

    Places are the same at every run over the same pieces. Sequences are filled from
    offset 0 without gaps; their ids count from 0.
    """
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(best_fit_decreasing(by_length, capacity))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        known, lengths, ranks = places.value, length.to_numpy(), rank.to_numpy()
        key = known[:, 0] << 48 | known[:, 1]
        row = known[np.searchsorted(key, lengths << 48 | ranks, side="right") - 1]
        nth = ranks - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * lengths)], names=["sequence_id", "offset"]
        )

    place.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    placed = F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("rank"))
    return pieces.join(ranked, ["task", "length"]).withColumn("place", placed).select("*", "place.*").drop("place", "before", "task", "rank")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    pieces = cut_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
