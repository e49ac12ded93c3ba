"""Dashboard figures over the daily rollup: trailing KPIs, cards and a chart series.

The dashboard looks back a fixed number of days from ``as_of`` with no upper
bound. Totals count NULL as 0, so an empty window gives zeros, and the ratios
are recomputed from the totals rather than averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.formats import count, money, percent
from spendlens.functions.metrics import cpc, ctr, day_label, days_ago
from spendlens.schemas import SUM_MONEY

def _zero_sums() -> list:
    return [
        F.coalesce(F.sum(F.coalesce("spend", F.lit(0).cast(SUM_MONEY))), F.lit(0)).cast(SUM_MONEY).alias("spend"),
        *[
            F.coalesce(F.sum(F.coalesce(m, F.lit(0))), F.lit(0)).cast("long").alias(m)
            for m in ("impressions", "clicks", "conversions")
        ],
    ]


def kpi_totals(daily: DataFrame, as_of, days: int = 30) -> DataFrame:
    """One row: totals over daily rows dated on or after ``as_of - days``, with ratios."""
    window = daily.where(F.col("date") >= days_ago(as_of, days))
    return window.agg(*_zero_sums()).select(
        "spend", "impressions", "clicks", "conversions",
        ctr("clicks", "impressions").alias("ctr"),
        cpc("spend", "clicks").alias("cpc"),
    )


def kpi_cards(totals: DataFrame) -> DataFrame:
    """Six labelled cards (position 1-6) from a one-row KPI totals frame."""
    cards = F.array(
        F.struct(F.lit(1).alias("position"), F.lit("Total Spend").alias("label"), money("spend").alias("value")),
        F.struct(F.lit(2).alias("position"), F.lit("Impressions").alias("label"), count("impressions").alias("value")),
        F.struct(F.lit(3).alias("position"), F.lit("Clicks").alias("label"), count("clicks").alias("value")),
        F.struct(F.lit(4).alias("position"), F.lit("CTR").alias("label"), percent("ctr", "impressions").alias("value")),
        F.struct(F.lit(5).alias("position"), F.lit("CPC").alias("label"), money("cpc").alias("value")),
        F.struct(F.lit(6).alias("position"), F.lit("Conversions").alias("label"), count("conversions").alias("value")),
    )
    return totals.select(F.inline(cards)).select(
        F.col("position").cast(T.IntegerType()).alias("position"), "label", "value"
    )


def daily_series(daily: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Label, spend and clicks per day of the window, oldest first, NULL shown as 0."""
    return (
        daily.where(F.col("date") >= days_ago(as_of, days))
        .select(
            "date",
            day_label("date").alias("label"),
            F.coalesce("spend", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("spend"),
            F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
        )
        .orderBy("date")
    )


def trailing_kpis(daily: DataFrame, days: int = 30) -> DataFrame:
    """For every rollup date d, KPI totals and ratios over dates d - days to d.

    Each daily row is fanned out to the ``days + 1`` dates whose window holds
    it and summed per target date. This stays a parallel aggregation (no
    unpartitioned window), and its size is ``days + 1`` times the number of
    distinct dates.
    """
    fanned = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days))).alias("target"),
        "spend", "impressions", "clicks", "conversions",
    )
    dates = daily.select(F.col("date").alias("target")).distinct()
    sums = fanned.join(dates, "target", "left_semi").groupBy("target").agg(*_zero_sums())
    return sums.select(
        F.col("target").alias("date"), "spend", "impressions", "clicks", "conversions",
        ctr("clicks", "impressions").alias("ctr"),
        cpc("spend", "clicks").alias("cpc"),
    ).orderBy("date")

