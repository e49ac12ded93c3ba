"""Daily, weekly and per-campaign rollups of the fact table.

Each rollup sums spend, impressions, clicks and conversions (NULLs ignored, NULL
when every value is NULL) and derives click-through rate and cost per click
from the sums. Every fact row counts, including rows repeated by reloads.

The three rollups can be computed straight from the facts, or from one shared
campaign-by-day aggregate (:func:`campaign_day_rollup`): summing its sums gives
the same totals, so a refresh scans the facts once. All aggregations are plain
``groupBy`` with partial (map-side) aggregation, so a hot campaign or day is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.metrics import cpc, ctr, week_start
from spendlens.schemas import ROLLUP_MEASURES, SUM_MONEY

CAMPAIGN_DAY_COLUMNS = [
    "campaign_id", "campaign_name", "date", "spend", "impressions", "clicks", "conversions", "rows",
]


def measure_sums(prefix: str = "") -> list[Column]:
    """Sums of the four measures, typed as the rollups store them."""
    return [
        F.sum("spend").cast(SUM_MONEY).alias(prefix + "spend"),
        F.sum("impressions").cast("long").alias(prefix + "impressions"),
        F.sum("clicks").cast("long").alias(prefix + "clicks"),
        F.sum("conversions").cast("long").alias(prefix + "conversions"),
    ]


def ratios(prefix: str = "") -> list[Column]:
    return [
        ctr(prefix + "clicks", prefix + "impressions").alias("ctr"),
        cpc(prefix + "spend", prefix + "clicks").alias("cpc"),
    ]


def campaign_order() -> list[Column]:
    """Highest spend first with unknown spend leading, ties by id then name."""
    return [F.col("total_spend").desc_nulls_first(), F.col("campaign_id").asc(), F.col("campaign_name").asc()]


def _period_rollup(facts: DataFrame, period: Column, name: str) -> DataFrame:
    return (
        facts.groupBy(period.alias(name))
        .agg(*measure_sums())
        .select(name, "spend", "impressions", "clicks", "conversions", *ratios())
    )


def daily_rollup(facts: DataFrame, *, ordered: bool = True) -> DataFrame:
    """One row per date with measure sums and ratios, newest first."""
    out = _period_rollup(facts, F.col("date"), "date")
    return out.orderBy(F.col("date").desc()) if ordered else out


def weekly_rollup(facts: DataFrame, *, ordered: bool = True) -> DataFrame:
    """One row per Monday-based week with measure sums and ratios, newest first."""
    out = _period_rollup(facts, week_start("date"), "week")
    return out.orderBy(F.col("week").desc()) if ordered else out


def campaign_rollup(facts: DataFrame, *, ordered: bool = True) -> DataFrame:
    """One row per (campaign_id, campaign_name): lifetime sums, ratios, first and last date."""
    out = (
        facts.groupBy("campaign_id", "campaign_name")
        .agg(*measure_sums("total_"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .select(
            "campaign_id", "campaign_name", "total_spend", "total_impressions", "total_clicks",
            "total_conversions", *ratios("total_"), "first_date", "last_date",
        )
    )
    return out.orderBy(*campaign_order()) if ordered else out


def campaign_day_rollup(facts: DataFrame) -> DataFrame:
    """One row per (campaign_id, campaign_name, date) with measure sums and a row count."""
    return facts.groupBy("campaign_id", "campaign_name", "date").agg(
        *measure_sums(), F.count(F.lit(1)).alias("rows")
    ).select(*CAMPAIGN_DAY_COLUMNS)


def _resum() -> list[Column]:
    return [
        F.sum("spend").cast(SUM_MONEY).alias("spend"),
        *[F.sum(m).cast("long").alias(m) for m in ROLLUP_MEASURES[1:]],
    ]


def daily_from_campaign_day(cd: DataFrame, *, ordered: bool = True) -> DataFrame:
    out = cd.groupBy("date").agg(*_resum()).select("date", "spend", "impressions", "clicks", "conversions", *ratios())
    return out.orderBy(F.col("date").desc()) if ordered else out


def weekly_from_campaign_day(cd: DataFrame, *, ordered: bool = True) -> DataFrame:
    out = (
        cd.groupBy(week_start("date").alias("week"))
        .agg(*_resum())
        .select("week", "spend", "impressions", "clicks", "conversions", *ratios())
    )
    return out.orderBy(F.col("week").desc()) if ordered else out


def campaign_from_campaign_day(cd: DataFrame, *, ordered: bool = True) -> DataFrame:
    out = (
        cd.groupBy("campaign_id", "campaign_name")
        .agg(
            *[s.alias("total_" + m) for s, m in zip(
                [F.sum("spend").cast(SUM_MONEY)] + [F.sum(m).cast("long") for m in ROLLUP_MEASURES[1:]],
                ROLLUP_MEASURES,
            )],
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .select(
            "campaign_id", "campaign_name", "total_spend", "total_impressions", "total_clicks",
            "total_conversions", *ratios("total_"), "first_date", "last_date",
        )
    )
    return out.orderBy(*campaign_order()) if ordered else out


# Stored rollups by name: how to build each from the facts or from the shared
# campaign-by-day aggregate, which column the lower and upper bounds test, and
# the order rows are returned in.
ROLLUPS = {
    "daily": {
        "from_facts": daily_rollup,
        "from_campaign_day": daily_from_campaign_day,
        "since": "date", "until": "date",
        "order": lambda: [F.col("date").desc()],
    },
    "weekly": {
        "from_facts": weekly_rollup,
        "from_campaign_day": weekly_from_campaign_day,
        "since": "week", "until": "week",
        "order": lambda: [F.col("week").desc()],
    },
    "campaign": {
        "from_facts": campaign_rollup,
        "from_campaign_day": campaign_from_campaign_day,
        "since": "first_date", "until": "last_date",
        "order": campaign_order,
    },
}
ROLLUP_NAMES = list(ROLLUPS)


TOTAL = "decimal(38,2)"


def _measure_totals(df: DataFrame, prefix: str, name: str) -> DataFrame:
    """One row per measure with the column's total (NULLs ignored, NULL when all are NULL)."""
    sums = df.agg(*[F.sum(prefix + m).cast(TOTAL).alias(m) for m in ROLLUP_MEASURES])
    return sums.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias(name)) for m in ROLLUP_MEASURES]))
        .alias("t")
    ).select("t.measure", f"t.{name}")


def consistency(facts: DataFrame, daily: DataFrame, weekly: DataFrame, campaign: DataFrame) -> DataFrame:
    """Per measure, its total over the facts and over each rollup, and whether all four agree."""
    out = (
        _measure_totals(facts, "", "fact_total")
        .join(_measure_totals(daily, "", "daily_total"), "measure")
        .join(_measure_totals(weekly, "", "weekly_total"), "measure")
        .join(_measure_totals(campaign, "total_", "campaign_total"), "measure")
    )
    f = F.col("fact_total")
    agree = f.eqNullSafe(F.col("daily_total")) & f.eqNullSafe(F.col("weekly_total")) & f.eqNullSafe(
        F.col("campaign_total")
    )
    return out.select("measure", "fact_total", "daily_total", "weekly_total", "campaign_total", agree.alias("agree"))
