"""Arrow batches of bounded size: texts vary from a few bytes to many megabytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

TEXT_BYTES = 1 << 23
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Have Spark send Python about ``TEXT_BYTES`` at a time; a session's own setting stays.

    By default a batch is 10,000 rows, which executors hold on both sides.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(TEXT_BYTES))


def edges_by_size(texts: pa.Array, most: int = TEXT_BYTES) -> list[tuple[int, int]]:
    """Ranges of rows whose texts add up to about ``most`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]


def by_text_size(batches: Iterable[pa.RecordBatch], column: int, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of the texts in a column (see ``edges_by_size``)."""
    for batch in batches:
        for start, end in edges_by_size(batch.column(column), most):
            yield batch.slice(start, end - start)


def each(values: pa.Array) -> Iterator:
    """Python values one at a time, where a list of all would hold every text twice."""
    return (value.as_py() for value in values)
