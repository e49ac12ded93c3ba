"""Creating and refreshing the stored rollups.

A refresh scans the facts once into the shared campaign-by-day aggregate,
stores it, and derives the daily, weekly and campaign rollups from it. Each
rollup is written as a new version and becomes current only when complete; a
failure in one is recorded and the others still refresh. The aggregate becomes
current last, so it always shows the facts as the stored rollups know them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import rollups
from spendlens.plans.store import Store
from spendlens.session import checkpoint_root
from spendlens.tables import materialized

log = logging.getLogger("spendlens.refresh")

STATUS_SCHEMA = "rollup string, rows bigint, status string"


SHARED = "campaign_days"


def _shared_aggregate(store: Store) -> str:
    """The folder of a new campaign-by-day aggregate of the facts, partitioned by date."""
    return store.stage_rollup(SHARED, rollups.campaign_day_rollup(store.facts()).hint("rebalance", "date"), ["date"])


def _stored_rows(store: Store, name: str) -> int:
    path = store.rollup_path(name)
    return store.spark.read.parquet(path).count() if path else 0


def refresh_rollups(store: Store, names=None, builders=None) -> DataFrame:
    """Recompute and store each rollup; one row per rollup with its stored row count and status.

    ``builders`` maps a rollup name to a function of the campaign-by-day
    aggregate; it defaults to the standard derivations.
    """
    names = list(names or rollups.ROLLUP_NAMES)
    builders = builders or {n: rollups.ROLLUPS[n]["from_campaign_day"] for n in names}
    status, path = [], None
    stagings = store.unrefreshed()
    try:
        path = _shared_aggregate(store)
        shared = store.spark.read.parquet(path)
    except Exception as exc:  # each rollup then aggregates the facts by itself
        log.error("failed to store the shared aggregate: %s", exc)
        shared = rollups.campaign_day_rollup(store.facts())
    for name in names:
        try:
            store.write_rollup(name, builders[name](shared, ordered=False))
            status.append((name, _stored_rows(store, name), "refreshed"))
            log.info("refreshed rollup %s", name)
        except Exception as exc:  # keep refreshing the others; the old version stays current
            log.error("failed to refresh rollup %s: %s", name, exc)
            status.append((name, _stored_rows(store, name), "failed"))
    if path and set(names) == set(rollups.ROLLUP_NAMES) and all(s == "refreshed" for _, _, s in status):
        store.publish_rollup(SHARED, path)
        store.log_refreshed(stagings)
    return store.spark.createDataFrame(status, STATUS_SCHEMA)


def create_rollups(store: Store, names=None) -> DataFrame:
    """Create each missing rollup from the current facts; existing ones are left as they are."""
    names = list(names or rollups.ROLLUP_NAMES)
    missing = [n for n in names if store.rollup_path(n) is None]
    status = [(n, _stored_rows(store, n), "exists") for n in names if n not in missing]
    if missing:
        created = refresh_rollups(store, missing)
        status += [(r.rollup, r.rows, "created" if r.status == "refreshed" else r.status) for r in created.collect()]
    order = {n: i for i, n in enumerate(names)}
    status.sort(key=lambda r: order[r[0]])
    return store.spark.createDataFrame(status, STATUS_SCHEMA)


def refresh_changed(store: Store) -> DataFrame:
    """Refresh the three rollups by recomputing only the groups that changed since the last refresh.

    The store's log tells which dates were written since then, also by a load that stopped
    before its refresh. Only their facts are read and aggregated by campaign and day; where
    that differs from the stored aggregate, the dates, their weeks and the campaigns (with
    the old name of a renamed one) are recomputed from the aggregate, which is far smaller
    than the facts. All other stored rollup rows stay as they were, and so do the aggregate's
    files of other dates. A group left with no rows disappears. Returns the status per rollup.
    """
    spark = store.spark
    checkpoint_root(spark)
    if any(store.rollup_path(n) is None for n in [SHARED, *rollups.ROLLUP_NAMES]):
        return refresh_rollups(store)
    stagings = store.unrefreshed()
    written = store.changed_dates(stagings).checkpoint(eager=True)
    stored = store.rollup(SHARED).select(*rollups.CAMPAIGN_DAY_COLUMNS)
    days = [r.date for r in written.collect()]  # no more than days in the calendar
    fresh = materialized(rollups.campaign_day_rollup(store.facts_on(written)), "campaign-days")
    before = stored.where(F.col("date").isin(days))
    # Rows of either side that the other lacks.
    sides = before.withColumn("side", F.lit(-1)).unionByName(fresh.withColumn("side", F.lit(1)))
    changed = sides.groupBy(*rollups.CAMPAIGN_DAY_COLUMNS).agg(F.sum("side").alias("side")).where("side <> 0")
    changed = changed.select("campaign_id", "campaign_name", "date").distinct().checkpoint(eager=True)
    dates = [r.date for r in changed.select("date").distinct().collect()]
    now = stored.where(~F.col("date").isin(dates)).unionByName(fresh.where(F.col("date").isin(dates)))

    weeks = changed.select(rollups.week_start("date").alias("week")).distinct()
    groups = changed.select("campaign_id", "campaign_name").distinct()

    def in_groups(df: DataFrame, how: str) -> DataFrame:
        same = [df[c].eqNullSafe(groups[c]) for c in groups.columns]
        return df.join(groups, same[0] & same[1], how)

    plans = {
        "daily": (
            store.rollup("daily").where(~F.col("date").isin(dates)),
            rollups.daily_from_campaign_day(now.where(F.col("date").isin(dates)), ordered=False),
        ),
        "weekly": (
            store.rollup("weekly").join(weeks, "week", "left_anti"),
            rollups.weekly_from_campaign_day(
                now.withColumn("week", rollups.week_start("date")).join(weeks, "week", "left_semi"), ordered=False
            ),
        ),
        "campaign": (
            in_groups(store.rollup("campaign"), "left_anti"),
            rollups.campaign_from_campaign_day(in_groups(now, "left_semi"), ordered=False),
        ),
    }
    status = []
    for name, (kept, recomputed) in plans.items():
        if not dates:
            status.append((name, _stored_rows(store, name), "refreshed"))
            continue
        try:
            path = store.write_rollup(name, kept.unionByName(recomputed))
            status.append((name, spark.read.parquet(path).count(), "refreshed"))
        except Exception as exc:  # the previous version stays current
            log.error("failed to refresh rollup %s: %s", name, exc)
            status.append((name, _stored_rows(store, name), "failed"))
    # Last, so that a refresh that stopped or failed finds the same differences when it is repeated.
    if all(s == "refreshed" for _, _, s in status):
        if dates:
            store.replace_rollup_dates(SHARED, fresh.where(F.col("date").isin(dates)))
        store.log_refreshed(stagings)
    return spark.createDataFrame(status, STATUS_SCHEMA)
