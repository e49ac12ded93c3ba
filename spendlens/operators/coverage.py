"""What the extraction runs cover: dates still to fetch, and records that later runs no longer report.

A run requests every date of its range. Ranges are laid out day by day, which gives far fewer
rows than the records fetched for those days. "Later" is run order: ``started_at``, then
``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.upsert import RUN_ORDER, run_order
from spendlens.schemas import KEY
from spendlens.tables import broadcast_if_small, materialized

# Outcomes after which a date is up to date; a run with any other has to be fetched again.
SETTLED = ["loaded", "empty"]


def requested_days(runs: DataFrame, *columns: str) -> DataFrame:
    """One row per run and date it requests, with its place ``at`` in run order and further columns."""
    days = F.explode(F.sequence("since", "until")).alias("date")
    return runs.where("since <= until").select("account_id", run_order().alias("at"), *columns, days)


def backfill_plan(runs: DataFrame) -> DataFrame:
    """Per ad account, the longest unbroken ranges of dates that a backfill should fetch.

    ``runs`` has account_id, since, until, started_at, batch_id and outcome. Between an
    account's least and greatest requested date, a date is open when no run requested it or
    the latest one that did was rejected or failed.
    """
    latest = requested_days(runs, "outcome").groupBy("account_id", "date").agg(F.max_by("outcome", "at").alias("outcome"))
    latest = latest.checkpoint(eager=True)
    # Open ranges are what lies between neighbouring settled dates; the days around the whole span count as settled.
    span = latest.groupBy("account_id").agg(F.date_sub(F.min("date"), 1).alias("a"), F.date_add(F.max("date"), 1).alias("b"))
    settled = latest.where(F.col("outcome").isin(SETTLED)).select("account_id", "date")
    settled = settled.union(span.select("account_id", F.explode(F.array("a", "b"))))
    following = F.lead("date").over(Window.partitionBy("account_id").orderBy("date"))
    return settled.withColumn("next", following).where(F.datediff("next", "date") > 1).select(
        "account_id", F.date_add("date", 1).alias("since"), F.date_sub("next", 1).alias("until")
    )


def vanished_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Keys that an account's later runs over the same date no longer report, with the last run that did.

    ``records`` has batch_id and the key columns, of which NULL equals NULL; ``runs``
    (account_id, since, until, started_at, batch_id) are the loaded runs. ``missed_by`` counts
    the later runs whose range holds the key's date: a running count over the runs of each
    account and date, so records are never joined with the ranges of all runs.
    """
    # A run's place among those of its account: a number, which groupings take the greatest of without sorting.
    place = F.rank().over(Window.partitionBy("account_id").orderBy(*RUN_ORDER))
    runs = runs.withColumn("place", place)
    reported = records.join(broadcast_if_small(runs.select("batch_id", "account_id", "place")), "batch_id")
    last = materialized(reported.groupBy("account_id", *KEY).agg(F.max("place").alias("place")), "last-reports")
    asked = last.select("account_id", "date", "place").distinct().withColumn("runs", F.lit(0))
    covering = requested_days(runs, "place").select("account_id", "date", "place", F.lit(1).alias("runs"))
    by_run = asked.union(covering).groupBy("account_id", "date", "place").agg(F.sum("runs").alias("runs"))
    later = Window.partitionBy("account_id", "date").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    missed = by_run.withColumn("missed_by", F.sum("runs").over(later)).where("missed_by > 0").drop("runs")
    named = runs.select("account_id", "place", F.col("batch_id").alias("last_batch_id")).distinct()
    missed = broadcast_if_small(missed.join(named, ["account_id", "place"]), materialize=True)
    return last.join(missed, ["account_id", "date", "place"]).select("account_id", *KEY, "last_batch_id", "missed_by")
