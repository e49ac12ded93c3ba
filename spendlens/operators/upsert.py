"""Upsert of accepted runs into the fact table, by key, in run order.

Applying runs one after another is equivalent to one set-based merge:

* whether a run is accepted depends only on its own records, so checks are
  computed for all runs at once;
* for a key, the last accepted run (by ``started_at``, then ``batch_id``)
  supplies the overwritten columns, and the first one creates the row when the
  key was not stored yet;
* a stored row remembers the run that last wrote it, so a run that arrives after
  later ones changes only what they left alone;
* records whose key has a NULL part never match (unless keys compare
  null-safely), so each becomes a new row.

The merge is one aggregation on the full key, which is fine-grained (campaign,
ad set, ad and day), plus one join with the stored rows of the touched dates.
New rows get ids derived from the creating run and the key (or, for records
with a NULL key part, the run, values and occurrence), so recomputing a lost
partition reproduces the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators.normalize import complete_key
from spendlens.operators.keyed import with_defaults
from spendlens.schemas import FACT_COLUMNS, FACT_VALUE_COLUMNS, KEY, LAST_RUN, STORED_FACTS, UPDATE_COLUMNS
from spendlens.tables import broadcast_if_small

RUN_ORDER = ["started_at", "batch_id"]
# The key for groupings that sort: dates are told apart at once, while ids share long beginnings.
SORT_KEY = ["date", "ad_id", "adset_id", "campaign_id"]


def run_order() -> Column:
    return F.struct(*[F.col(c) for c in RUN_ORDER])


def with_last_run(facts: DataFrame) -> DataFrame:
    """``facts`` as a store keeps them: with the run that last wrote each row, NULL where it isn't known."""
    stored = STORED_FACTS[LAST_RUN].dataType
    last = F.col(LAST_RUN) if LAST_RUN in facts.columns else F.lit(None)
    return facts.select(*FACT_COLUMNS, last.cast(stored).alias(LAST_RUN))


def utc_wall_clock(ts) -> Column:
    """A timestamp as the wall-clock time in UTC, without a time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast(T.TimestampNTZType()))


def derived_id(*parts: Column) -> Column:
    """A uuid-formatted id hashed from the given values (NULLs distinguished)."""
    text = F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    h = F.md5(text)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def merge_runs(facts: DataFrame, batch: DataFrame, *, null_safe: bool = False) -> DataFrame:
    """The fact table after applying the accepted records in ``batch`` in run order.

    ``facts`` has the fact columns and may have ``last_run``, which the result
    has; ``batch`` has ``batch_id``, ``started_at`` and the 17 fact value columns
    of accepted runs only. A matched stored row keeps id, status and created_at
    and takes the name columns, the nine metrics and objective from the key's
    latest run, even when NULL, unless a later run wrote the row before. Other
    records become new rows with NULL status, created at their run's start.
    With ``null_safe`` NULL key parts match each other: every stored row of a
    key is overwritten and a new key becomes exactly one row.
    """
    keyed = batch if null_safe else batch.where(complete_key())
    latest = keyed.groupBy(*SORT_KEY).agg(
        F.max_by(F.struct(*UPDATE_COLUMNS), run_order()).alias("new"),
        F.min_by(F.struct("batch_id", "started_at"), run_order()).alias("first"),
        F.max(run_order()).cast(STORED_FACTS[LAST_RUN].dataType).alias("run"),
    )
    f = with_last_run(facts).alias("f")
    n = latest.alias("n")
    eq = [
        (F.col(f"f.{k}").eqNullSafe(F.col(f"n.{k}")) if null_safe else F.col(f"f.{k}") == F.col(f"n.{k}"))
        for k in SORT_KEY
    ]
    cond = eq[0]
    for e in eq[1:]:
        cond = cond & e
    joined = f.join(n, cond, "full_outer")

    stored = F.col("f.id").isNotNull()
    in_order = F.col(f"f.{LAST_RUN}").isNull() | (F.col(f"f.{LAST_RUN}") <= F.col("n.run"))
    updated = F.col("n.new").isNotNull() & in_order
    cols = {}
    for c in FACT_COLUMNS:
        if c == "id":
            cols[c] = F.when(stored, F.col("f.id")).otherwise(
                derived_id(F.col("n.first.batch_id"), *[F.col(f"n.{k}") for k in KEY])
            )
        elif c in KEY:
            cols[c] = F.when(stored, F.col(f"f.{c}")).otherwise(F.col(f"n.{c}"))
        elif c in UPDATE_COLUMNS:
            cols[c] = F.when(updated, F.col(f"n.new.{c}")).otherwise(F.col(f"f.{c}"))
        elif c == "status":
            cols[c] = F.when(stored, F.col("f.status")).otherwise(F.lit(None).cast("string"))
        elif c == "created_at":
            cols[c] = F.when(stored, F.col("f.created_at")).otherwise(utc_wall_clock(F.col("n.first.started_at")))
    last = F.when(updated, F.col("n.run")).otherwise(F.col(f"f.{LAST_RUN}"))
    merged = joined.select(*[cols[c].alias(c) for c in FACT_COLUMNS], last.alias(LAST_RUN))
    if null_safe:
        return merged

    # Each record with a NULL key part is a new row. Its id hashes the run, the
    # typed values and its occurrence among identical records of that run, so
    # even exact repeats get distinct ids and a recomputed task reproduces them.
    # Only these records are windowed, partitioned by run and content.
    identity = ["batch_id", *FACT_VALUE_COLUMNS]
    occurrence = F.row_number().over(Window.partitionBy(*identity).orderBy(*identity))
    loose = batch.where(~complete_key()).withColumn("_occurrence", occurrence).select(
        derived_id(F.lit("loose"), *[F.col(c) for c in identity], F.col("_occurrence")).alias("id"),
        *FACT_VALUE_COLUMNS,
        F.lit(None).cast("string").alias("status"),
        utc_wall_clock("started_at").alias("created_at"),
        run_order().cast(STORED_FACTS[LAST_RUN].dataType).alias(LAST_RUN),
    )
    return merged.unionByName(loose)


def merge_feed(facts: DataFrame, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """The fact table after loading a feed that carries the key and some of the other value columns.

    ``feed`` has one line per key. A stored row with that key takes the columns the feed
    carries, even when NULL, and keeps all others. Every other line, and any whose key has a
    NULL part, becomes a new row created at ``now``, with the table's defaults in the columns
    the feed lacks.
    """
    carried = [c for c in UPDATE_COLUMNS if c in feed.columns]
    news = feed.select(*KEY, F.struct(*carried).alias("_new"))
    updated = with_last_run(facts).join(news, KEY, "left")
    for c in carried:
        updated = updated.withColumn(c, F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)))
    new_id = derived_id(F.lit("feed"), F.lit(now.isoformat()), *[F.col(k) for k in KEY])
    added = feed.join(facts.select(*KEY), KEY, "left_anti").select(new_id.alias("id"), *KEY, *carried)
    return updated.drop("_new").unionByName(with_last_run(with_defaults(added, "facts", now)))


def accepted_batch(typed: DataFrame, checks: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of accepted runs with their run's start time, ready for :func:`merge_runs`.

    The per-run side (accepted runs and their start) is one small table, joined
    by a size-checked broadcast so the records are never shuffled by run.
    """
    ok_runs = checks.where("accepted").select("batch_id").join(runs.select("batch_id", "started_at"), "batch_id")
    return typed.join(broadcast_if_small(ok_runs), "batch_id").select("batch_id", "started_at", *FACT_VALUE_COLUMNS)
