"""General keyed operators: defaults, insert-if-absent, ordered collect, lookback, JSON rows, array snapshots."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.operators import keyed, views


def test_with_defaults_fills_only_omitted_columns(spark):
    df = spark.createDataFrame([("c1", dt.date(2024, 1, 7), None)], "campaign_id string, date date, clicks string")
    now = dt.datetime(2024, 1, 10, 12, 0)
    row = keyed.with_defaults(df, "facts", now).collect()[0]
    assert row.id and row.created_at == now and row.status is None
    assert row.clicks is None and row.impressions == 0 and row.spend == 0
    assert keyed.with_defaults(df, "facts", now).columns == schemas.FACT_COLUMNS
    reg = keyed.with_defaults(spark.createDataFrame([("s", "t")], "slug string, title string"), "registry", now)
    r = reg.collect()[0]
    assert (r.description, r.created_at, r.file) == ("", dt.date(2024, 1, 10), None)


def test_insert_if_absent_keeps_stored_and_first_new(spark):
    target = spark.createDataFrame([("x", "stored")], "slug string, title string")
    batch = spark.createDataFrame(
        [(1, "x", "new x"), (2, "y", "first y"), (3, "y", "second y"), (4, "Y", "upper")],
        "n long, slug string, title string",
    )
    got = sorted(tuple(r) for r in keyed.insert_if_absent(target, batch, ["slug"], ["n"]).collect())
    assert got == [("Y", "upper"), ("x", "stored"), ("y", "first y")]


def test_collect_ordered_sorts_within_groups(spark):
    df = spark.createDataFrame(
        [("a", "s2", dt.date(2024, 1, 2)), ("a", "s1", dt.date(2024, 1, 2)), ("a", "s3", dt.date(2024, 1, 5)),
         ("b", "s4", dt.date(2024, 1, 1))],
        "author string, slug string, created_at date",
    )
    out = keyed.collect_ordered(df, ["author"], [keyed.newest_first("created_at"), F.col("slug")], ["slug"])
    got = {r.author: [e.slug for e in r.entries] for r in out.collect()}
    assert got == {"a": ["s3", "s1", "s2"], "b": ["s4"]}


def test_lookback_names_days_plus_one_dates(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 15)], "date date")
    got = [r.date.day for r in keyed.lookback(days, "2024-01-10", 3).orderBy("date").collect()]
    assert got == [7, 8, 9, 10]
    assert [r.date.day for r in keyed.lookback(days, "2024-01-10", 0).collect()] == [10]


def test_to_json_rows_formats(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 8), "2.01", 1000, None)], "date date, spend string, impressions long, ctr string"
    ).select("date", F.col("spend").cast("decimal(22,2)"), "impressions", F.col("ctr").cast("decimal(24,2)"))
    line = views.to_json_rows(df).collect()[0].json
    assert line == '{"date":"2024-01-08","spend":"2.01","impressions":"1000","ctr":null}'
