"""The load jobs: daily sync, range backfill, record-file upserts and store setup.

Each job works on a :class:`~spendlens.plans.store.Store` and takes its inputs
as DataFrames read with explicit schemas, so the same job runs over landed
tables, snapshots or a live source.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.operators import restatements
from spendlens.operators.audits import null_key_dedup, null_key_inflation
from spendlens.operators.normalize import complete_key, type_records
from spendlens.operators.registry import seed_registry
from spendlens.operators.upsert import merge_feed
from spendlens.plans.load import change_facts, load_runs
from spendlens.plans.refresh import create_rollups, refresh_rollups
from spendlens.plans.store import Store
from spendlens.session import checkpoint_root
from spendlens.sources import api, snapshots
from spendlens.sources.column_batches import unnest_columns
from spendlens.sources.extracts import landed_extracts
from spendlens.tables import materialized

log = logging.getLogger("spendlens.jobs")


def sync(
    store: Store,
    runs: DataFrame,
    records: DataFrame,
    pages: DataFrame,
    batches: DataFrame,
    *,
    wave_by: str | None = None,
) -> DataFrame:
    """Load every daily sync run's extract in run order, then refresh the rollups.

    The rollups are refreshed even when nothing loaded. Returns the run log rows
    of this load (one per run: outcome, records received and upserted).
    """
    sync_runs = runs.where(F.col("kind") == "sync")
    typed, sizes, _ = landed_extracts(sync_runs, records, pages, batches, missing_conversions=0)
    result = load_runs(store, sync_runs, typed, sizes, wave_by=wave_by)
    refresh_rollups(store)
    return result


def backfill(
    store: Store,
    runs: DataFrame,
    records: DataFrame,
    pages: DataFrame,
    batches: DataFrame,
    snapshot_path: str,
    *,
    wave_by: str | None = None,
) -> DataFrame:
    """Load every backfill run's fixed range in run order without refreshing the rollups.

    Each run's raw extract is written as a JSON snapshot first and the load
    reads the snapshot back, so what was loaded can be replayed. Every call writes
    to a new folder under ``snapshot_path``, with ``records`` and, for runs landed
    as column batches, ``columns``; a stopped backfill is simply started again. An absent
    conversions list loads as NULL. A run whose since is after its until has an
    empty extract and changes nothing.
    """
    backfill_runs = runs.where(F.col("kind") == "backfill")
    valid_range = backfill_runs.where(F.col("since") <= F.col("until")).select("batch_id")
    _, sizes, wire = landed_extracts(backfill_runs, records, pages, batches, missing_conversions=None)
    folder = f"{snapshot_path}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    snapshots.write_snapshot(wire.join(valid_range, "batch_id", "left_semi"), f"{folder}/records")
    in_columns = backfill_runs.where(F.col("landed_as") == "columns").join(valid_range, "batch_id", "left_semi")
    columns = unnest_columns(batches.join(in_columns.select("batch_id"), "batch_id", "left_semi"))
    snapshots.write_snapshot(columns, f"{folder}/columns", fields=[c for c in columns.columns if c != "batch_id"])
    replayed = store.spark.read.schema(columns.schema).json(f"{folder}/columns")
    typed = type_records(
        snapshots.read_snapshot(store.spark, f"{folder}/records"), missing_conversions=None, keep=["batch_id"]
    ).unionByName(type_records(replayed, date_column="date", conversions="total", keep=["batch_id"]))
    sizes = sizes.join(valid_range.withColumn("in_range", F.lit(True)), "batch_id", "left").select(
        "batch_id",
        F.when(F.col("in_range"), F.col("records")).otherwise(F.lit(0).cast("long")).alias("records"),
        F.when(F.col("in_range"), F.col("chain_failed")).otherwise(F.lit(False)).alias("chain_failed"),
    )
    return load_runs(store, backfill_runs, typed, sizes, wave_by=wave_by)


def upsert_record_runs(
    store: Store,
    runs: DataFrame,
    records: DataFrame,
    *,
    null_safe: bool = False,
    wave_by: str | None = None,
) -> DataFrame:
    """Apply every run that has landed record files, of either kind, in run order."""
    landed = runs.join(records.select("batch_id").distinct(), "batch_id", "left_semi")
    typed = type_records(records, missing_conversions=0, keep=["batch_id"])
    sizes = records.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("records")).select(
        "batch_id", "records", F.lit(False).alias("chain_failed")
    )
    return load_runs(store, landed, typed, sizes, null_safe=null_safe, wave_by=wave_by)


def load_feed(store: Store, feed: DataFrame, now: dt.datetime | None = None) -> None:
    """Load a feed that carries the key and some of the other value columns, such as spend alone.

    Stored rows take over the feed's columns and keep the others; new rows get the table's
    defaults in the columns the feed lacks (see :func:`~spendlens.operators.upsert.merge_feed`).
    Only the dates in the feed are read and written. A feed with two lines for a key is refused.
    """
    checkpoint_root(store.spark)
    feed = materialized(feed, "feed")
    repeated = feed.where(complete_key()).groupBy(*schemas.KEY).count().where("count > 1").first()
    if repeated:
        raise ValueError(f"the feed has {repeated['count']} lines for {[repeated[k] for k in schemas.KEY]}")
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if not feed.isEmpty():
        change_facts(store, merge_feed(store.facts_on(feed.select("date")), feed, now), "feed")


def remove_repeats(store: Store) -> None:
    """Repair the facts so that each key, NULL parts included, has one row; only dates with repeats are written."""
    checkpoint_root(store.spark)
    dates = null_key_inflation(store.facts()).select("date").distinct().checkpoint(eager=True)
    if not dates.isEmpty():
        change_facts(store, null_key_dedup(store.facts_on(dates)), "repair")


def recover_rejected(records: DataFrame, loaded: DataFrame, quarantine: str) -> DataFrame:
    """Records that rejected runs can still supply; all that can't be used are written to ``quarantine``.

    ``records`` are those of rejected runs and ``loaded`` the keys of loaded ones (see
    :func:`~spendlens.operators.restatements.recovered`). The quarantine, a new folder, has each
    record with its run and the ``reason``.
    """
    judged = materialized(restatements.judged(records), "judged-records")
    judged.where("reason is not null").write.parquet(quarantine)
    return restatements.recovered(judged.where("reason is null"), loaded)


def init_store(store: Store, registry: DataFrame | None = None, seed: DataFrame | None = None) -> DataFrame:
    """Create the empty fact table and any missing rollup, and seed the registry.

    ``registry`` is an existing registry to start from (used only when the
    store has none yet); ``seed`` holds seed entries with ``entry_no``. Stored
    registry rows never change, so running this again changes nothing.
    Returns the rollup status.
    """
    checkpoint_root(store.spark)
    created = store.create_facts()
    if created:
        log.info("created empty fact table at %s", store.facts_path)
    if not store.has_registry():
        start = registry if registry is not None else store.spark.createDataFrame([], schemas.REGISTRY)
        start.select(*schemas.REGISTRY_COLUMNS).write.mode("errorifexists").parquet(store.registry_path)
    if seed is not None:
        current = store.registry()
        # Materialize the additions before appending to the folder they were read from.
        additions = seed_registry(current, seed).join(current.select("slug"), "slug", "left_anti").checkpoint(eager=True)
        if additions.limit(1).count() > 0:
            additions.write.mode("append").parquet(store.registry_path)
    return create_rollups(store)


def _run_id(account: str, as_of: dt.date, started_at: dt.datetime) -> int:
    digest = hashlib.sha1(f"{account}|{as_of}|{started_at.isoformat()}".encode()).digest()
    return int.from_bytes(digest[:7], "big")


def sync_from_api(
    store: Store,
    accounts: list[str],
    as_of: dt.date,
    lookback_days: int = 3,
    *,
    source_options: dict | None = None,
    started_at: dt.datetime | None = None,
) -> DataFrame:
    """Extract each account's trailing window from the API, load it in order, then refresh the rollups.

    The window runs from ``as_of - lookback_days`` through ``as_of`` (so a
    lookback of N names N + 1 dates). Each account is one run; an account
    whose paging fails is recorded as failed and loads nothing, while the other
    accounts still load. The extract is fetched once (checkpointed) so
    validation and the merge see the same rows. ``source_options`` are passed
    to the ``ads_insights`` source (transport, token, base URL, ...).
    """
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    spark = store.spark
    started_at = started_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    since = as_of - dt.timedelta(days=lookback_days)
    runs = spark.createDataFrame(
        [(_run_id(a, as_of, started_at), a, "sync", as_of, lookback_days, since, as_of, started_at, "api")
         for a in accounts],
        schemas.SYNC_RUNS,
    )
    requests = [{"account": a, "since": since.isoformat(), "until": as_of.isoformat(), "tag": a} for a in accounts]
    api.register(spark)
    reader = spark.read.format("ads_insights").option("requests", json.dumps(requests)).option("onError", "record")
    for key, value in (source_options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load().checkpoint(eager=True)
    by_account = runs.select("batch_id", F.col("account_id").alias("request_tag"))
    complete, failed = (rows.join(by_account, "request_tag") for rows in api.completed_records(raw))
    records = complete.select("batch_id", *schemas.WIRE_FIELDS)
    typed = type_records(records, missing_conversions=0, keep=["batch_id"])
    counts = records.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("records"))
    failed = failed.select("batch_id", F.lit(True).alias("failed"))
    sizes = runs.select("batch_id").join(counts, "batch_id", "left").join(failed, "batch_id", "left").select(
        "batch_id",
        F.coalesce("records", F.lit(0).cast("long")).alias("records"),
        F.coalesce("failed", F.lit(False)).alias("chain_failed"),
    )
    result = load_runs(store, runs, typed, sizes)
    refresh_rollups(store)
    return result
