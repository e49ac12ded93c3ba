"""Bounded, ordered reads of the three rollups.

A rollup is addressed by name (``daily``, ``weekly`` or ``campaign``). Bounds
are inclusive dates: daily rows test ``date``, weekly rows test the Monday of
the week, and campaigns test containment (``first_date >= since`` and
``last_date <= until``), so a campaign that only overlaps the range is left
out and its totals stay lifetime totals. The result is a lazy
filter-sort-limit plan; with a limit Spark plans it as a top-k
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.rollups import ROLLUPS, campaign_order


def _bound(value):
    """None and empty text mean no bound; anything else must be an ISO date."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"bound is not a yyyy-MM-dd date: {value!r}") from exc


def _limit(value):
    if value is None or value == "":
        return None
    try:
        n = int(value)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"limit is not a whole number: {value!r}") from exc
    if n < 0:
        raise ValueError(f"limit must not be negative: {n}")
    return n


def query_view(rollup: DataFrame, name: str, since=None, until=None, limit=None) -> DataFrame:
    """Rows of rollup ``name`` within the bounds, in the rollup's order, first ``limit``.

    ``rollup`` holds the rows of that rollup (stored or computed). An unknown
    name or a negative limit raises ``ValueError``; ``limit=0`` gives no rows.
    """
    if name not in ROLLUPS:
        raise ValueError(f"unknown view: {name!r}; expected one of {sorted(ROLLUPS)}")
    spec = ROLLUPS[name]
    lo, hi, n = _bound(since), _bound(until), _limit(limit)
    out = rollup
    if lo is not None:
        out = out.where(F.col(spec["since"]) >= F.lit(lo))
    if hi is not None:
        out = out.where(F.col(spec["until"]) <= F.lit(hi))
    out = out.orderBy(*spec["order"]())
    if n is not None:
        out = out.limit(n)
    return out


def daily_range(daily: DataFrame, since=None, until=None) -> DataFrame:
    """Daily rows with ``since <= date <= until``, newest first."""
    return query_view(daily, "daily", since, until)


def weekly_range(weekly: DataFrame, since=None, until=None) -> DataFrame:
    """Weekly rows whose Monday lies within the bounds, newest first."""
    return query_view(weekly, "weekly", since, until)


def campaign_range(campaigns: DataFrame, since=None, until=None) -> DataFrame:
    """Campaigns whose whole life lies within the bounds, highest spend first."""
    return query_view(campaigns, "campaign", since, until)


def campaign_ranking(campaigns: DataFrame) -> DataFrame:
    """All campaigns by lifetime spend, unknown spend first, ties by id and name."""
    return campaigns.orderBy(*campaign_order())


def top_campaigns(campaigns: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` campaigns with the highest lifetime spend (top-k, no full sort)."""
    return campaigns.orderBy(*campaign_order()).limit(n)


def _json_fields(df: DataFrame) -> list:
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif f.dataType.typeName() in ("decimal", "integer", "long", "short", "byte"):
            c = c.cast("string")
        fields.append(c.alias(f.name))
    return fields


def to_json_rows(df: DataFrame) -> DataFrame:
    """Each row as one compact JSON object with every column, in column order.

    Dates are written yyyy-MM-dd, decimals and integers as JSON strings in
    plain notation with their scale ('2.01', '1000', '0.00'), and NULL fields
    are kept as null.
    """
    return df.select(F.to_json(F.struct(*_json_fields(df)), {"ignoreNullFields": "false"}).alias("json"))


DAILY_JSON_COLUMNS = ["date", "spend", "impressions", "clicks", "conversions", "ctr", "cpc"]


def json_lines(daily: DataFrame) -> DataFrame:
    """The daily rollup as (date, json), one JSON object per day in the rollup's column order."""
    d = daily.select(*DAILY_JSON_COLUMNS)
    return d.select("date", F.to_json(F.struct(*_json_fields(d)), {"ignoreNullFields": "false"}).alias("json"))


def export_json_lines(daily: DataFrame, path: str) -> None:
    """Write the daily rollup as JSON lines text files."""
    json_lines(daily).select(F.col("json").alias("value")).write.text(path)


def read_json_lines(spark, path: str) -> DataFrame:
    """Read exported lines back as (date, json)."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.date").cast("date").alias("date"), F.col("value").alias("json"))
