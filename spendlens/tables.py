"""Reading the standard tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Reads always pass the
declared schema, so Spark never infers types and a missing column shows up as
NULL rather than as a different plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.session import checkpoint_root, new_work_dir

# Largest per-run table (one row per extraction run) that joins ship to every
# task instead of shuffling the record side: a few tens of bytes per row, so
# well under a hundred megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Landing tables whose rows are expensive to type or parse (regular expressions,
# JSON bodies): worth spreading over all cores when a file yields few splits.
CPU_HEAVY = {"insight_records", "insight_pages"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the default parallelism if it has fewer partitions.

    A small file with one or two row groups reads as one or two tasks; typing
    or parsing it then leaves most cores idle. Inputs that already have at least
    as many splits as there are cores (any large table) are returned unchanged,
    so this adds no shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API: leave the plan as it is
        return df
    return df.repartition(cores) if partitions < cores else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return spread(df) if name in CPU_HEAVY else df


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder and read from there, for plans that use it twice."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, *, materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows`` rows.

    Used for per-run tables joined to record tables on batch_id: broadcasting
    them keeps a hot run (one run holding a large share of the records) out of
    a single shuffle partition. Larger tables are left to a shuffle join, where
    adaptive execution splits skewed partitions. With ``materialize`` the table
    is checkpointed first, so an expensive derivation is not computed twice
    (once for the count, once for the join).
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
