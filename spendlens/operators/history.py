"""How reported values move across runs: restatements, conversion lag and load changes.

Daily figures are restated in later runs as clicks, spend and conversions
accrue. These reports use the runs a load would accept (no rule broken) and
keys with no NULL part, ordered by run (``started_at``, then ``batch_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.normalize import complete_key, violation_counts
from spendlens.operators.upsert import run_order
from spendlens.schemas import KEY, UPDATE_COLUMNS
from spendlens.tables import broadcast_if_small


def faultless_records(typed: DataFrame, runs: DataFrame) -> DataFrame:
    """Keyed records of runs with no rule broken, with the run's order columns.

    ``typed`` is type_records output keeping ``batch_id`` and ``date_start``.
    """
    faulty = violation_counts(typed, key_date="date_start").select("batch_id").distinct()
    good_runs = runs.select("batch_id", "started_at", "as_of", "kind").join(faulty, "batch_id", "left_anti")
    return typed.where(complete_key()).join(broadcast_if_small(good_runs, materialize=True), "batch_id")


def restatement_log(records: DataFrame) -> DataFrame:
    """Per key: how many runs reported it, and spend and conversions in the first and last report."""
    return records.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min_by(F.struct("spend", "conversions"), run_order()).alias("first"),
        F.max_by(F.struct("spend", "conversions"), run_order()).alias("last"),
    ).select(
        *KEY, "reports",
        F.col("first.spend").alias("first_spend"), F.col("last.spend").alias("last_spend"),
        F.col("first.conversions").alias("first_conversions"), F.col("last.conversions").alias("last_conversions"),
    )


def conversion_lag_profile(records: DataFrame) -> DataFrame:
    """Per lag (run day minus reported day): reports, conversions, final conversions and completeness.

    A key's final conversions are those of its latest report. The final value
    is attached with a window per key (one shuffle on the fine-grained key)
    and everything is then summed per lag.
    """
    w = Window.partitionBy(*KEY)
    with_final = records.select(
        F.datediff("as_of", "date").cast("int").alias("lag"),
        "conversions",
        F.max_by("conversions", run_order()).over(w).alias("final"),
    )
    sums = with_final.groupBy("lag").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("conversions").cast("long").alias("conversions"),
        F.sum("final").cast("long").alias("final_conversions"),
    )
    return sums.select(
        "lag", "reports", "conversions", "final_conversions",
        F.when(F.col("final_conversions") != 0, F.col("conversions") / F.col("final_conversions"))
        .cast("double").alias("completeness"),
    )


def fact_changes(before: DataFrame, after: DataFrame, written: DataFrame) -> DataFrame:
    """Per date of ``after``: rows inserted (new id), changed, and left unchanged.

    A kept row counts as changed when a name column, a metric or objective
    differs, NULL differing from a value. Only rows of the ``written`` dates are
    compared; all others are unchanged.
    """
    days = [r.date for r in written.select("date").distinct().collect()]  # no more than days in the calendar
    here = F.col("date").isin(days)
    zero = F.lit(0).cast("long")
    same = after.where(~here).groupBy("date").agg(F.count(F.lit(1)).alias("unchanged"))
    after, before = after.where(here), before.where(here)
    b = before.select("id", *[F.col(c).alias(f"old_{c}") for c in UPDATE_COLUMNS], F.lit(True).alias("was_stored"))
    joined = after.join(b, "id", "left")
    differs = F.lit(False)
    for c in UPDATE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    stored = F.coalesce(F.col("was_stored"), F.lit(False))
    return joined.groupBy("date").agg(
        F.sum((~stored).cast("long")).alias("inserted"),
        F.sum((stored & differs).cast("long")).alias("changed"),
        F.sum((stored & ~differs).cast("long")).alias("unchanged"),
    ).unionByName(same.select("date", zero.alias("inserted"), zero.alias("changed"), "unchanged"))
