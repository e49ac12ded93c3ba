"""A run's extract, whichever way it was landed.

A run's records are landed as record files, as raw API pages, or as column
batches. This module types all three into the same columns, with the run's
batch_id, and reports per run how many records landed and whether its page
chain failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.normalize import type_records
from spendlens.sources.column_batches import batch_sizes, unnest_columns
from spendlens.sources.pages import chain_records
from spendlens.tables import broadcast_if_small


def typed_extracts(
    wire: DataFrame, batches: DataFrame, *, missing_conversions: int | None = 0, as_landed: bool = False
) -> DataFrame:
    """:func:`type_records` output with batch_id for wire records and the positions of column batches.

    With ``as_landed`` typed records keep the landed one as JSON in a column of that name.
    """
    def typed_from(landing: DataFrame, **kinds: str) -> DataFrame:
        if as_landed:
            fields = [c for c in wire.columns if c in landing.columns and c != "batch_id"] + [c for c in ("date",) if c in landing.columns]
            landing = landing.withColumn("as_landed", F.to_json(F.struct(*fields)))
        keep = ["batch_id", "as_landed"] if as_landed else ["batch_id"]
        return type_records(landing, missing_conversions=missing_conversions, keep=keep, **kinds)

    return typed_from(wire).unionByName(typed_from(unnest_columns(batches), date_column="date", conversions="total"))


def landed_extracts(
    runs: DataFrame,
    records: DataFrame,
    pages: DataFrame,
    batches: DataFrame,
    *,
    missing_conversions: int | None = 0,
    as_landed: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Type the extracts of ``runs`` from the landing each run names.

    Returns ``(typed, sizes, wire)``: ``typed`` is :func:`type_records` output
    with batch_id for every landed record; ``sizes`` has one row per run with
    ``records`` (extract size; for pages, the data elements of the visited
    pages, even when the chain fails) and ``chain_failed``; ``wire`` holds the
    raw wire records of record and page runs, for snapshots. ``as_landed`` is as in :func:`typed_extracts`.
    """
    def landed(kind: str) -> DataFrame:
        return broadcast_if_small(runs.where(F.col("landed_as") == kind).select("batch_id"))

    rec = records.join(landed("records"), "batch_id", "left_semi")
    pg = pages.join(landed("pages"), "batch_id", "left_semi")
    cb = batches.join(landed("columns"), "batch_id", "left_semi")

    chain_recs, chain_runs = chain_records(pg)
    wire_cols = ["batch_id", *[c for c in rec.columns if c != "batch_id"]]
    wire = rec.select(*wire_cols).unionByName(chain_recs.select(*wire_cols))

    typed = typed_extracts(wire, cb, missing_conversions=missing_conversions, as_landed=as_landed)

    counts = (
        rec.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("records"))
        .unionByName(batch_sizes(cb))
        .unionByName(chain_runs.select("batch_id", "records"))
    )
    failed = chain_runs.where(~F.col("completed")).select("batch_id", F.lit(True).alias("chain_failed"))
    sizes = (
        runs.select("batch_id", "landed_as")
        .join(counts, "batch_id", "left")
        .join(failed, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("records", F.lit(0).cast("long")).alias("records"),
            # A pages run with no page at all has no chain to complete.
            (F.coalesce("chain_failed", F.lit(False)) | ((F.col("landed_as") == "pages") & F.col("records").isNull()))
            .alias("chain_failed"),
        )
    )
    return typed, sizes, wire
