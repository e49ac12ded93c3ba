"""Column batches: one upsert statement's values as 17 parallel arrays.

Unnesting zips the arrays by position. The row count is the longest array's
length; a shorter array contributes NULL at the positions it lacks, as a
multi-array UNNEST would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.schemas import COLUMN_BATCH_FIELDS


def unnest_columns(batches: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per position: batch_id, 1-based position, then each array's element."""
    cols = columns or COLUMN_BATCH_FIELDS
    zipped = F.arrays_zip(*[F.col(c) for c in cols])
    exploded = batches.select("batch_id", F.posexplode(zipped).alias("pos", "z"))
    return exploded.select(
        "batch_id", (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("z")[c].alias(c) for c in cols],
    )


def batch_sizes(batches: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per batch_id, the number of positions (longest array, summed over statements)."""
    cols = columns or COLUMN_BATCH_FIELDS
    longest = F.greatest(*[F.coalesce(F.size(c), F.lit(0)) for c in cols]) if len(cols) > 1 else F.size(cols[0])
    return batches.groupBy("batch_id").agg(F.sum(longest).cast("long").alias("records"))
