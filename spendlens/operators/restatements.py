"""What successive runs reported for each ad and day: every version, usable reports of rejected runs, final conversions.

Records are typed ones with their run's ``batch_id`` and ``started_at``. "Later" is run order:
``started_at``, then ``batch_id``. NULL key parts equal each other unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.delivery import DEFAULT_LOOKBACK
from spendlens.operators.normalize import RULES, complete_key, run_checks
from spendlens.operators.upsert import RUN_ORDER, run_order
from spendlens.schemas import FACT_VALUE_COLUMNS, KEY, UPDATE_COLUMNS
from spendlens.tables import broadcast_if_small


def as_loaded(typed: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Records with their run's start and further columns, typed as the job that loads the run would.

    ``typed`` has NULL conversions where a record lacks the list. A backfill keeps that; a
    daily sync stores 0, except in column batches, which hold totals.
    """
    known = broadcast_if_small(runs.select("batch_id", "started_at", "kind", "landed_as", *columns))
    lacking = F.col("conversions").isNull() & ~F.col("bad_conversions") & (F.col("kind") == "sync") & (F.col("landed_as") != "columns")
    records = typed.join(known, "batch_id").withColumn("conversions", F.when(lacking, 0).otherwise(F.col("conversions")))
    return records.drop("kind", "landed_as")


def fact_versions(records: DataFrame) -> DataFrame:
    """Every version of each key's figures, with the time from and to which it was current.

    ``records`` are those of loaded runs. A report starts a version when a name, a metric or
    the objective differs from the report before it, even if it brings back older values. Runs
    that hold a key twice are left out whole. ``valid_to`` is NULL on a key's last version.
    """
    twice = run_checks(records, null_safe=True).where("repeated_keys > 0").select("batch_id")
    reports = records.join(broadcast_if_small(twice, materialize=True), "batch_id", "left_anti")
    by_run = Window.partitionBy(*KEY).orderBy(*RUN_ORDER)
    figures = F.struct(*UPDATE_COLUMNS)
    # The first report has none before it, and a struct is never equal to NULL.
    started = reports.withColumn("starts", ~figures.eqNullSafe(F.lag(figures).over(by_run))).where("starts")
    return started.select(
        *KEY, F.row_number().over(by_run).alias("version"), "batch_id",
        F.col("started_at").alias("valid_from"), F.lead("started_at").over(by_run).alias("valid_to"), *UPDATE_COLUMNS,
    )


def figures_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The figures as they stood at ``moment``: of each key, the version that was current then."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def judged(records: DataFrame) -> DataFrame:
    """Records of rejected runs with ``reason``: why a record can't be recovered, or NULL if it can.

    That is the rules it breaks, or that its run holds the same key in an invalid record or
    with other values.
    """
    same_key = Window.partitionBy("batch_id", *KEY)
    values = F.struct(*FACT_VALUE_COLUMNS)
    broken = F.concat_ws(", ", *[F.when(F.col(rule), F.lit(rule)) for rule in RULES[:-1]])
    reason = (
        F.when(~F.col("valid"), broken)
        .when(~F.bool_and("valid").over(same_key), "key_in_invalid_record")
        .when(F.min(values).over(same_key) != F.max(values).over(same_key), "key_with_other_values")
    )
    return records.withColumn("reason", reason)


def recovered(usable: DataFrame, loaded: DataFrame) -> DataFrame:
    """One record per key that rejected runs can still supply, from the latest run that offers it.

    ``usable`` are records of rejected runs that :func:`judged` gave no reason against;
    ``loaded`` has the keys of loaded runs' records, with ``started_at``. A key that a later loaded run
    reported is left out, so no record is older than what is stored.
    """
    offers = usable.select(*KEY, run_order().alias("offered"), F.struct("batch_id", *FACT_VALUE_COLUMNS).alias("record"))
    stored = loaded.select(*KEY, run_order().alias("stored"))
    latest = offers.unionByName(stored, allowMissingColumns=True).groupBy(*KEY).agg(
        F.max("offered").alias("offered"), F.max_by("record", "offered").alias("record"), F.max("stored").alias("stored")
    )
    return latest.where("offered is not null and (stored is null or stored < offered)").select("record.*")


def conversion_nowcast(records: DataFrame, final_lag: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Reported and expected final conversions per campaign and day.

    ``records`` are those of daily syncs, with ``as_of``; only complete keys count, and NULL
    conversions are 0. Reports are final ``final_lag`` days after the day. Earlier ones are
    multiplied by how much conversions grew from their lag to the final one, over all ads and
    days reported at both; by 1 where either sum isn't positive.
    """
    lag = F.datediff("as_of", "date")
    reports = records.where(complete_key()).select(
        *KEY, F.coalesce("conversions", F.lit(0)).cast("long").alias("n"), lag.alias("lag"), run_order().alias("at")
    ).where("lag >= 0")
    at_lag = [F.max_by("n", F.when(F.col("lag") == k, F.col("at"))).alias(f"n{k}") for k in range(final_lag + 1)]
    per_key = reports.groupBy(*KEY).agg(F.max_by(F.struct("n", "lag"), "at").alias("latest"), *at_lag).checkpoint(eager=True)
    both = [
        F.sum(F.when(F.col(f"n{k}").isNotNull() & F.col(f"n{final_lag}").isNotNull(), F.col(c))).alias(f"{name}{k}")
        for k in range(final_lag) for name, c in (("early", f"n{k}"), ("final", f"n{final_lag}"))
    ]
    sums = per_key.agg(F.count("*"), *both).first().asDict()  # two numbers per lag
    growth = [1.0] * (final_lag + 1)
    for k in range(final_lag):
        early, final = sums[f"early{k}"] or 0, sums[f"final{k}"] or 0
        if early > 0 and final > 0:
            growth[k] = final / early
    stage = F.least("latest.lag", F.lit(final_lag))
    expected = sum((F.coalesce(F.sum(F.when(stage == k, F.col("latest.n"))), F.lit(0)) * g for k, g in enumerate(growth)), F.lit(0.0))
    return per_key.groupBy("campaign_id", "date").agg(F.sum("latest.n").alias("reported"), expected.alias("expected"))
