"""Near-duplicate embeddings by sorted projection passes.

Equal vectors are handled once, with their number. A pass hashes every other vector to 64
random bits, each the side of a random plane through the mean vector on which it lies, and
sorts by them. Near vectors agree in most bits, so they often lie close together in that order;
each is compared with the ``WINDOW`` vectors before it. Pairs found near join groups, over all
passes. The number of passes follows from the number of vectors and from how far they spread
around their mean: a pair that is just near enough stays apart in a round of passes with a
chance of about ``MISS``. Rounds repeat until one joins no groups, so vectors that lie in
clusters get more passes.

An exact check follows: within each group all pairs are compared in double precision, in blocks.
So no false link is counted, and none is missed between vectors of one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components, local_roots, written

MIN_COSINE = 0.95
# Neighbours in the order of a pass with which a vector is compared, at least.
WINDOW = 1024
# The chance that a round of passes keeps a pair apart whose cosine is the least that counts, and the most passes in a round.
MISS = 1e-3
ROUND_PASSES = 32
# Rows of a pass that one task compares, about.
TASK_ROWS = 65_536
# A block of a group has at most so many rows and numbers; a task holds two blocks.
BLOCK_ROWS = 65_536
BLOCK_VALUES = 1 << 22
# Smaller groups are cut into blocks of so many rows, up to this number of blocks, to keep all cores busy.
SMALL_BLOCK_ROWS = 4096
SMALL_BLOCKS = 8
# Rows of either block that are multiplied at once, and links that are gathered before they are joined.
TILE_ROWS = 1024
LINKS_AT_ONCE = 1 << 20


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of a list column as rows of length 1 in double precision; shorter ones end in zeros."""
    sizes, values = column.value_lengths().to_numpy(), column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)  # squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _near_in_cell(units: np.ndarray, copies: np.ndarray, split: int, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the copies of near rows and the first row that links lead to.

    Rows before ``split`` are compared with those from it on, or with each other if ``same``.
    """
    single = units.astype(np.float32)
    least = min_cosine - (units.shape[1] + 4) * 2.0**-23  # more than single precision can be off
    links, roots = np.zeros(len(units), np.int64), np.arange(len(units))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(0, split, TILE_ROWS):
        left = single[i : min(i + TILE_ROWS, split)]
        for j in range(i if same else split, len(units), TILE_ROWS):
            products = left @ single[j : j + TILE_ROWS].T
            if products.max() < least:
                continue
            maybe = products >= least
            a, b = i + np.flatnonzero(maybe.any(axis=1)), j + np.flatnonzero(maybe.any(axis=0))
            near = units[a] @ units[b].T >= min_cosine
            if i == j:
                near &= a[:, None] < b
            links[a] += near @ copies[b]
            links[b] += copies[a] @ near
            x, y = np.nonzero(near & (roots[a][:, None] != roots[b]))
            found.append((a[x], b[y]))
            if sum(len(x) for x, _ in found) >= LINKS_AT_ONCE:
                roots = local_roots(len(units), *map(np.concatenate, zip(*found, strict=True)), roots)
                found = []
    if found:
        roots = local_roots(len(units), *map(np.concatenate, zip(*found, strict=True)), roots)
    return links, roots


def _passes(count: int, spread: float, min_cosine: float) -> int:
    """Passes in a round for ``count`` vectors whose mean squared distance from their mean is ``spread``."""
    cosine = max(0.0, 1 - (1 - min_cosine) / max(spread, 1e-9))  # of a pair that is just near, as seen from the mean
    same_bit = 1 - math.acos(min(1.0, cosine)) / math.pi
    met = same_bit ** max(0.0, math.log2(max(1, count) / WINDOW))  # they share the bits that tell windows apart
    return 1 if met >= 1 - MISS else min(ROUND_PASSES, math.ceil(math.log(MISS) / math.log1p(-met)))


def _mean(vectors: DataFrame, width: int) -> np.ndarray:
    """The mean of the vectors' directions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            units = _unit(batch.column(0))
            total[: units.shape[1]] += units.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])

    totals = vectors.select("v").mapInArrow(add, "total array<double>").select(F.posexplode("total").alias("at", "x"))
    sums = totals.groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    return np.array([row.x for row in sums]) / max(1, vectors.count())


def _joined(groups: np.ndarray, vectors: np.ndarray, start: int, least: float) -> pa.RecordBatch:
    """Links between groups that have near vectors, of which one is at ``start`` or later."""
    single = vectors.astype(np.float32)
    names, group = np.unique(groups, return_inverse=True)
    x, y = np.nonzero((single[start:] @ single.T >= least) & (group[start:, None] != group))
    roots = local_roots(len(names), group[start:][x], group[y])
    at = np.flatnonzero(roots != np.arange(len(names)))
    return _found(names[at], names[roots[at]])


def _found(a: np.ndarray, b: np.ndarray | None = None, seam: int | None = None, vectors: np.ndarray | None = None) -> pa.RecordBatch:
    """Links a-b, or the vectors at one end of a task, which its neighbour's have yet to be compared with."""
    n = len(a)
    columns = [
        pa.array(a, pa.int64()), pa.nulls(n, pa.int64()) if b is None else pa.array(b, pa.int64()), pa.array([seam] * n, pa.int64()),
        pa.nulls(n, pa.binary()) if vectors is None else pa.array([v.tobytes() for v in vectors], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["a", "b", "seam", "half"])


def _halves(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1)


def joined_groups(vectors: DataFrame, mean: np.ndarray, passes: range, min_cosine: float) -> DataFrame:
    """Links (a, b) between groups of vectors(group, v) that the given passes find near each other."""
    width = len(mean)
    # Windows hold half-precision vectors: a pair on the brink may join groups, which the exact check then tells apart.
    least = min_cosine - 2.0**-10 - (width + 4) * 2.0**-23

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.zeros((batch.num_rows, width))
            own = _unit(batch.column(1))
            units[:, : own.shape[1]] = own
            half = pa.array([v.tobytes() for v in units.astype(np.float16)], pa.binary())
            for number in passes:
                planes = np.random.default_rng(number).standard_normal((width, 64))
                bits = np.packbits((units - mean) @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)
                hashes = (bits ^ np.uint64(1 << 63)).view(np.int64)  # signed numbers in the order of the bits
                columns = [pa.array(np.full(len(units), number, np.int32)), pa.array(hashes), batch.column(0), half]
                yield pa.RecordBatch.from_arrays(columns, names=["pass", "bits", "group", "half"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        groups, halves = np.zeros(0, np.int64), np.zeros((0, width), np.float16)
        for batch in batches:
            own, half = batch.column(0).to_numpy(), _halves(batch.column(1))
            if not len(groups):
                yield _found(own[:WINDOW], None, task, half[:WINDOW])
            for i in range(0, len(own), WINDOW):
                start = len(groups)
                groups, halves = np.concatenate([groups, own[i : i + WINDOW]]), np.concatenate([halves, half[i : i + WINDOW]])
                yield _joined(groups, halves, start, least)
                groups, halves = groups[-WINDOW:], halves[-WINDOW:]
        yield _found(groups, None, task + 1, halves)

    def compare_seam(seam: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_joined(seam.column("a").to_numpy(), _halves(seam.column("half")), 0, least)]).select(["a", "b"])

    order = ["pass", "bits", "group"]
    tasks = max(1, vectors.count() * len(passes) // TASK_ROWS)
    hashed = vectors.select("group", "v").mapInArrow(project, "pass int, bits long, group long, half binary")
    ordered = hashed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("group", "half")
    found = written(ordered.mapInArrow(compare, "a long, b long, seam long, half binary"), "embeddings")
    seams = found.where("seam is not null").select("seam", "a", "half").groupBy("seam").applyInArrow(compare_seam, "a long, b long")
    return written(found.where("seam is null").select("a", "b").union(seams), "embeddings")


def near_groups(vectors: DataFrame, width: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vectors(id, copies, v) with ``group``, which near vectors share."""
    mean = _mean(vectors, width)
    passes = _passes(vectors.count(), 1 - float(mean @ mean), min_cosine)
    grouped, first = vectors.withColumn("group", F.col("id")), 0
    while True:
        links = joined_groups(grouped, mean, range(first, first + passes), min_cosine)
        if links.isEmpty():
            return grouped
        merged = connected_components(links, "embeddings")
        kept = grouped.join(merged, grouped["group"] == merged["node"], "left")
        grouped = written(kept.select("id", "copies", "v", F.coalesce("component", "group").alias("group")), "embeddings")
        first += passes


def near_links(vectors: DataFrame, width: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(id, root, links) for vectors(id, copies, v, group), one row per pair of a group's blocks in which a vector has near ones.

    ``links`` counts the copies of those near ones, ``root`` is a vector that links lead to.
    """
    rows = max(1, min(BLOCK_ROWS, BLOCK_VALUES // (width or 1)))
    sizes = vectors.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / rows), F.least(F.lit(SMALL_BLOCKS), F.floor(F.col("n") / SMALL_BLOCK_ROWS))).cast("int")
    cells = (
        vectors.join(sizes, "group")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "id", "copies", "v")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, found = None, [], []
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if low == high:
                    continue
                if parts and (keys[low] != cell).any():
                    found.append(compared(parts))
                    parts = []
                cell = keys[low]
                parts.append(batch.slice(low, high - low))
            yield from pa.Table.from_batches(found, links_schema).combine_chunks().to_batches()
            found = []
        if parts:
            yield compared(parts)

    def compared(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        x, y, own, ids, copies = (table.column(i).to_numpy() for i in range(1, 6))
        split = int(np.searchsorted(own, x[0], "right"))
        links, roots = _near_in_cell(_unit(table.column(6).chunk(0)), copies, split, x[0] == y[0], min_cosine)
        at = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[roots[at]]), pa.array(links[at])], schema=links_schema)

    links_schema = pa.schema([("id", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])
    dealt = cells.repartition("group", "x", "y").sortWithinPartitions("group", "x", "y", "own")
    return dealt.mapInArrow(compare, "id long, root long, links long")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """(id, n_links, component, kept) per row, by cosine similarity in double precision.

    ``n_links`` counts other rows near to it, ``component`` is the smallest id reachable over
    links, ``kept`` says whether that is its own. Null, empty and zero vectors and those with
    null or non-finite numbers link with nothing. Ids are integers; rows with a null id link
    with nothing either. Rows that repeat an id count as vectors of their own.
    """
    v = F.col("v")
    usable = (
        F.col("id").isNotNull() & v.isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    )
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("v"))
    rows = written(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "embeddings")
    # One vector stands for all equal ones, under the smallest id; repeated ids are told apart by a number of their own.
    equal = rows.where("usable").groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    equal = written(equal.withColumn("id", F.monotonically_increasing_id()), "embeddings")
    width = equal.agg(F.max(F.size("v"))).first()[0] or 0
    near = written(near_links(near_groups(equal, width, min_cosine), width, min_cosine), "embeddings")
    groups = connected_components(near.select(F.col("id").alias("a"), F.col("root").alias("b")), "embeddings")
    links = near.groupBy("id").agg(F.sum("links").alias("links"))
    smallest = (
        equal.join(groups, equal["id"] == groups["node"], "left")
        .select("id", "first", "copies", F.coalesce("component", "id").alias("group"))
    )
    named = smallest.join(smallest.groupBy("group").agg(F.min("first").alias("component")), "group").join(links, "id", "left")
    found = equal.select("id", "v").join(named, "id").select("v", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where("usable").join(found, "v").select("id", "n_links", "component")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component")))


def deduplicated_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates, its group and whether it stays."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
