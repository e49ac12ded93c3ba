"""Reports over landed extracts: records outside their requested range, campaign names, conversions by type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parsing import conversion_value, parse_date
from spendlens.operators.upsert import run_order
from spendlens.tables import broadcast_if_small


def late_rows(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and date, the records dated outside the run's requested range.

    Only records whose ``date_start`` is a real date count; when a run's since
    is after its until, every dated record counts. The run's bounds are copied.
    """
    dated = records.select("batch_id", parse_date("date_start").alias("date")).where(F.col("date").isNotNull())
    bounds = broadcast_if_small(runs.select("batch_id", "since", "until"))
    outside = dated.join(bounds, "batch_id").where(
        (F.col("since") > F.col("until")) | (F.col("date") < F.col("since")) | (F.col("date") > F.col("until"))
    )
    return outside.groupBy("batch_id", "date", "since", "until").agg(
        F.count(F.lit(1)).alias("rows")
    ).select("batch_id", "date", "since", "until", "rows")


def campaign_name_history(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Every exact name each campaign was reported under, with its runs and when.

    Rows without a campaign_id are skipped; a NULL name is its own row. The
    (campaign, name, run) triples are de-duplicated with map-side combining
    before the run times are joined in, so a campaign reported in every run of
    a hot account adds one row per run, not one per record.
    """
    triples = records.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "campaign_name", "batch_id"
    ).distinct()
    timed = triples.join(broadcast_if_small(runs.select("batch_id", "started_at")), "batch_id", "left")
    return timed.groupBy("campaign_id", "campaign_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def conversion_breakdown(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Conversions per campaign and action type, counting only each key's latest report.

    ``records`` are wire records with batch_id, ``runs`` (batch_id, started_at) the loaded
    runs among which the latest is looked for; NULL key parts are equal. If that run repeats
    a key, all its records count. A NULL action type is its own row, a NULL value 0.
    """
    key = ["campaign_id", "adset_id", "ad_id", "date_start"]
    timed = records.join(broadcast_if_small(runs.select("batch_id", "started_at")), "batch_id")
    timed = timed.select(*key, "conversions", run_order().alias("at"))
    latest = timed.withColumn("latest", F.max("at").over(Window.partitionBy(*key))).where("at = latest")
    actions = latest.select("campaign_id", F.explode("conversions").alias("action")).where("action is not null")
    value = F.coalesce(conversion_value(F.col("action")), F.lit(0))
    return actions.groupBy("campaign_id", F.col("action.action_type").alias("action_type")).agg(
        F.sum(value).cast("double").alias("conversions")
    )
