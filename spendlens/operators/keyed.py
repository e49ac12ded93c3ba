"""General keyed-table operators: insert defaults, insert-if-absent, ordered group collect.

These are the building blocks behind the registry and fact loads, usable on
any keyed table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import schemas

# Defaults a store applies to columns an insert leaves out, per table. Metrics
# default to 0 and text to empty only when the column is omitted altogether; a
# NULL that is present stays NULL.
FACT_DEFAULTS = {
    "spend": 0, "impressions": 0, "clicks": 0, "conversions": 0, "reach": 0,
    "cpm": 0, "cpp": 0, "ctr": 0, "cpc": 0,
}
REGISTRY_DEFAULTS = {"description": ""}


def with_defaults(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Add the columns ``df`` omits with the table's defaults, in table order.

    ``table`` is ``facts`` or ``registry``. Facts get a fresh ``id``, NULL
    ``status``, ``created_at = now`` and zero metrics; the registry gets an empty
    description and ``created_at`` of ``now``'s date. Other omitted columns are
    NULL.
    """
    if table == "facts":
        schema, defaults = schemas.FACTS, dict(FACT_DEFAULTS)
        defaults["created_at"] = now.replace(tzinfo=None)
    elif table == "registry":
        schema, defaults = schemas.REGISTRY, dict(REGISTRY_DEFAULTS)
        defaults["created_at"] = now.date()
    else:
        raise ValueError(f"unknown table {table!r}")
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif table == "facts" and field.name == "id":
            cols.append(F.expr("uuid()").alias("id"))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """``target`` plus the rows of ``batch`` whose key it lacks; per key the first by ``order_by`` wins.

    Keys compare exactly (NULL never matches). Stored rows never change. One
    aggregation per key (``min_by``) and one anti join.
    """
    cols = [c for c in target.columns]
    order = F.struct(*[F.col(c) for c in order_by])
    firsts = batch.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in batch.columns if c not in keys]), order).alias("_first")
    ).select(*keys, "_first.*")
    new = firsts.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*cols))


def collect_ordered(df: DataFrame, by: list[str], order_by: list[Column], fields: list[str],
                    name: str = "entries") -> DataFrame:
    """One row per group of ``by`` with its rows' ``fields`` as an array sorted by ``order_by``.

    ``order_by`` holds sort expressions on the rows (ascending; negate a
    numeric or date expression for descending). The array is sorted inside the
    aggregation, so a group's rows meet in one task: use it on groups of
    bounded size (a registry author, not a campaign's facts).
    """
    sort_key = F.struct(*[e.alias(f"_k{i}") for i, e in enumerate(order_by)])
    entry = F.struct(sort_key.alias("_sort"), *[F.col(f) for f in fields])
    grouped = df.groupBy(*by).agg(F.array_sort(F.collect_list(entry)).alias("_sorted"))
    return grouped.select(
        *by, F.transform("_sorted", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name)
    )


def newest_first(date_column: str) -> Column:
    """A sort key that orders a date column newest first in :func:`collect_ordered`."""
    return -F.unix_date(F.col(date_column))


def lookback(df: DataFrame, as_of, days: int = 3, column: str = "date") -> DataFrame:
    """Rows dated from ``as_of - days`` through ``as_of``, both inclusive (``days + 1`` dates)."""
    if days < 0:
        raise ValueError("days must not be negative")
    end = F.lit(str(as_of)).cast(T.DateType())
    return df.where(F.col(column).between(F.date_sub(end, days), end))
