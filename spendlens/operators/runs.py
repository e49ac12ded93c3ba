"""Run outcomes: per extraction run and per ad account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.normalize import run_checks

OUTCOMES = ["loaded", "rejected", "failed", "empty"]


def sync_run_report(runs: DataFrame, typed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per run: landing, extract size, and outcome (failed, empty, rejected or loaded).

    ``typed`` and ``sizes`` come from
    :func:`spendlens.sources.extracts.landed_extracts` over the same runs.
    """
    checks = run_checks(typed).select("batch_id", "accepted")
    joined = runs.select("batch_id", "landed_as").join(sizes, "batch_id", "left").join(checks, "batch_id", "left")
    records = F.coalesce("records", F.lit(0).cast("long"))
    outcome = (
        F.when(F.coalesce("chain_failed", F.lit(False)), "failed")
        .when(records == 0, "empty")
        .when(~F.coalesce("accepted", F.lit(True)), "rejected")
        .otherwise("loaded")
    )
    return joined.select("batch_id", "landed_as", records.alias("records"), outcome.alias("outcome"))


def account_sync_status(runs: DataFrame, report: DataFrame) -> DataFrame:
    """Per ad account: run count, runs per outcome, and the latest as_of that loaded."""
    joined = runs.select("batch_id", "account_id", "as_of").join(report.select("batch_id", "outcome"), "batch_id")
    return joined.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.sum((F.col("outcome") == o).cast("long")).alias(o) for o in OUTCOMES],
        F.max(F.when(F.col("outcome") == "loaded", F.col("as_of"))).alias("last_loaded_as_of"),
    )
