"""A compressed file of token ids: canonical length-limited Huffman codes in independent blocks.

Frequent ids get short codes. Code lengths come from the counts of all ids and are at most
``MAX_CODE_BITS`` (more only if the ids need it), so one table lookup decodes an id. A file
is a folder with three Parquet tables:

* ``codes`` (token, bits): the code lengths, from which the canonical codes follow;
* ``blocks``: whole documents in ascending id order, encoded end to end, and how many ids
  of the part lie before them (``first``). A block can be read without any other. Its ``checkpoints`` say at which bit every
  ``CHECKPOINT_TOKENS``-th id begins, so a reader can start there, or decode all stretches
  side by side;
* ``parts`` (part, first): how many ids lie before each part of the file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.batches import bound_batches, each
from spendlens.llm.components import written
from spendlens.llm.encoding import encoder, read_tokenizer
from spendlens.session import new_work_dir

END_ID = 1
MAX_CODE_BITS = 16
BLOCK_TOKENS = 1 << 17
CHECKPOINT_TOKENS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """The best code lengths of at most ``max_bits``, by package-merge; counts are positive.

    Going up, each level merges the counts with the pairs of the level below. Going down,
    the cheapest ``2 n - 2`` items of the top level say how many of the smallest counts get
    one more bit there, and how many pairs are needed from below.
    """
    n = len(counts)
    if n == 1:
        return np.ones(1, np.int64)
    max_bits = max(max_bits, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    is_leaf, packages = [], np.zeros(0)
    for _ in range(max_bits):
        items = np.concatenate((leaves, packages))
        by_cost = np.argsort(items, kind="stable")
        is_leaf.append(by_cost < n)
        items = items[by_cost]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, needed = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        own = int(level[:needed].sum())
        lengths[order[:own]] += 1
        needed = 2 * (needed - own)
    return lengths


class Codebook:
    """Canonical codes of tokens, given their lengths: in order of length, then of token."""

    def __init__(self, tokens: np.ndarray, bits: np.ndarray):
        order = np.lexsort((tokens, bits))
        tokens, bits = tokens[order], bits[order].astype(np.int64)
        self.width = int(bits.max(initial=1))
        share = np.left_shift(1, self.width - bits)
        first = np.cumsum(share) - share
        self.code = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
        self.bits = np.zeros(len(self.code), np.int64)
        self.code[tokens] = first >> (self.width - bits)
        self.bits[tokens] = bits
        # By the next ``width`` bits: the token they begin with, and its length.
        self.token_at = np.repeat(tokens, share).astype(np.uint32)
        self.bits_at = np.repeat(bits, share).astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' codes end to end, and the bit at which every CHECKPOINT_TOKENS-th id begins."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        word, room = starts >> 6, 64 - (starts & 63) - bits
        over = room < 0
        codes = self.code[ids]
        here = np.where(over, codes >> np.maximum(-room, 0).astype(np.uint64), codes << np.maximum(room, 0).astype(np.uint64))
        words = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        group = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[group]] = np.add.reduceat(here, group)
        words[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[: int(ends[-1] + 7) // 8], starts[::CHECKPOINT_TOKENS]

    def decode(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """All n ids, one of every stretch between checkpoints at a time."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        next_bits = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, last = checkpoints.astype(np.int64), len(next_bits) - 1
        out = np.zeros((CHECKPOINT_TOKENS, len(at)), np.uint32)
        for i in range(min(CHECKPOINT_TOKENS, n)):
            look = next_bits[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.width)
            out[i] = self.token_at[look]
            at += self.bits_at[look]
        return out.T.ravel()[:n]


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode all texts, each followed by ``end_id``, and write them to a new token file.

    Null texts are empty. Documents are in ascending id order, null ids first; repeated ids
    stay separate documents.
    """
    bound_batches(docs.sparkSession)
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([ids + end for ids in encoder(tokenizer_json.value)(each(texts))], pa.binary())

    tokens.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    encoded = docs.select(F.col(id_col).alias("id"), F.arrow_udf(tokens, "binary")(F.col(text).cast("binary")).alias("ids"))
    encoded = written(encoded, "token-file")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                own = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    counts = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    token = counts["token"].to_numpy(np.int64)  # one row per entry of the vocabulary at most
    bits = code_lengths(counts["n"].to_numpy(np.int64)) if len(token) else token
    spark.createDataFrame([*zip(token.tolist(), bits.tolist(), strict=True)], "token long, bits long").coalesce(1).write.parquet(f"{path}/codes")
    book = spark.sparkContext.broadcast((token, bits))
    names = ["part", "first", "ids", "sizes", "checkpoints", "data"]
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook, part, first = Codebook(*book.value), TaskContext.get().partitionId(), 0
        ids: list[pa.Scalar] = []
        tokens: list[np.ndarray] = []
        size = 0

        def made() -> pa.RecordBatch:
            data, checkpoints = codebook.encode(np.concatenate(tokens))
            rows = [[part], [first], [ids], [[len(t) for t in tokens]], [checkpoints.tolist()], [data]]
            return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types, strict=True)], names=names)

        for batch in batches:
            types = (pa.int32(), pa.int64(), pa.list_(batch.column(0).type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            for doc, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc)
                tokens.append(np.frombuffer(own, "<u4"))
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield made()
                    first, ids, tokens, size = first + size, [], [], 0
        if ids:
            yield made()

    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id", "ids")
    schema = f"part int, first long, ids array<{id_type}>, sizes array<long>, checkpoints array<long>, data binary"
    ordered.mapInArrow(encode, schema).write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")).coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, ids) per document: how many ids lie before it, and its own as little-endian 32-bit integers."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    book = spark.sparkContext.broadcast((codes["token"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)))
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    parts = spark.read.parquet(f"{path}/parts").withColumnRenamed("first", "before")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = Codebook(*book.value)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, checkpoints, data, start = (c[row] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                tokens = codebook.decode(data.as_py(), checkpoints.values.to_numpy(), int(sizes.sum()))
                ends = np.cumsum(sizes)
                own = [tokens[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + ends - sizes), pa.array(own, pa.binary())], names=["id", "start", "ids"]
                )

    start = (F.col("before") + F.col("first")).alias("start")
    placed = blocks.join(F.broadcast(parts), "part").select("ids", "sizes", "checkpoints", "data", start)  # one row per part
    return placed.mapInArrow(decode, f"id {id_type}, start long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, number of ids and checksum, read back from a token file of all documents."""
    path = new_work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), path)
    return read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
