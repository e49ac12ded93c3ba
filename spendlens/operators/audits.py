"""Data-quality audits and repairs of the stored fact table.

Keys here are (campaign_id, adset_id, ad_id, date). A key with a NULL ad set or
ad never conflicted on load, so every reload of such a row added it again;
these audits find those copies, measure what they add, and repair them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.normalize import complete_key
from spendlens.schemas import FACT_COLUMNS, KEY, SUM_MONEY

AUDIT_RULES = [
    "null_spend", "null_impressions", "null_clicks", "null_conversions",
    "negative_metric", "clicks_above_impressions", "repeated_key",
]


def fact_audit(facts: DataFrame) -> DataFrame:
    """One row per rule, always present, with the number of fact rows breaking it."""
    negative = F.lit(False)
    for m in ["spend", "impressions", "clicks", "conversions", "reach"]:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    row_rules = facts.agg(
        F.sum(F.col("spend").isNull().cast("long")).alias("null_spend"),
        F.sum(F.col("impressions").isNull().cast("long")).alias("null_impressions"),
        F.sum(F.col("clicks").isNull().cast("long")).alias("null_clicks"),
        F.sum(F.col("conversions").isNull().cast("long")).alias("null_conversions"),
        F.sum(negative.cast("long")).alias("negative_metric"),
        F.sum(F.coalesce(F.col("clicks") > F.col("impressions"), F.lit(False)).cast("long")).alias(
            "clicks_above_impressions"
        ),
    )
    repeated = (
        facts.where(complete_key()).groupBy(*KEY).count().where(F.col("count") > 1)
        .agg(F.sum("count").alias("repeated_key"))
    )
    wide = row_rules.unionByName(
        repeated.select(*[F.lit(None).cast("long").alias(r) for r in AUDIT_RULES[:-1]], "repeated_key"),
        allowMissingColumns=True,
    ).agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("long").alias(r) for r in AUDIT_RULES])
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in AUDIT_RULES])).alias("a")
    ).select("a.rule", "a.rows")


def null_key_inflation(facts: DataFrame) -> DataFrame:
    """Groups of rows sharing a key with a NULL ad set or ad (NULL equal to NULL) and more than one row."""
    loose = facts.where(F.col("adset_id").isNull() | F.col("ad_id").isNull())
    return (
        loose.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.sum("spend").cast(SUM_MONEY).alias("spend_total"))
        .where(F.col("copies") > 1)
        .select(*KEY, "copies", "spend_total")
    )


def null_key_dedup(facts: DataFrame) -> DataFrame:
    """Keep one row per key (NULL parts equal): the latest created_at, ties by the greatest id.

    Keys without NULL parts are already unique, so only rows with a NULL ad set
    or ad are grouped; the rest pass through without a shuffle.
    """
    loose = facts.where(F.col("adset_id").isNull() | F.col("ad_id").isNull())
    tight = facts.where(F.col("adset_id").isNotNull() & F.col("ad_id").isNotNull())
    latest = loose.groupBy(*KEY).agg(
        F.max_by(F.struct(*facts.columns), F.struct("created_at", "id")).alias("keep")
    ).select("keep.*")
    return tight.unionByName(latest)


def campaign_date_gaps(facts: DataFrame) -> DataFrame:
    """Days strictly inside each campaign's first and last date on which it has no fact row.

    Only the distinct (campaign, date) pairs are windowed per campaign, so a
    campaign's partition holds at most one row per calendar day however many
    ads it runs; each gap between two consecutive days is expanded in place.
    """
    days = facts.select("campaign_id", "date").where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("campaign_id").orderBy("date")
    with_next = days.withColumn("next_date", F.lead("date").over(w))
    gaps = with_next.where(F.datediff("next_date", "date") > 1)
    return gaps.select(
        "campaign_id",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))).alias("date"),
    )


def approx_active_ads_daily(facts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per date with delivery, the approximate number of distinct ads with impressions.

    HyperLogLog++ with relative standard deviation ``rsd``; the default keeps a
    2% relative error at four standard deviations, with a fixed-size sketch per
    date however many ads there are.
    """
    return (
        facts.where(F.col("impressions") > 0)
        .groupBy("date")
        .agg(F.approx_count_distinct("ad_id", rsd).cast("double").alias("active_ads"))
    )


def approx_cpc_percentiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per campaign, the row count and approximate median and 90th percentile of spend per click.

    ``percentile_approx`` returns values that occur in the data, with rank error
    at most 1/``accuracy`` of the rows, from a bounded sketch per campaign.
    """
    rows = facts.where((F.col("clicks") > 0) & F.col("spend").isNotNull()).select(
        "campaign_id", (F.col("spend").cast("double") / F.col("clicks")).alias("v")
    )
    return rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"),
    ).select("campaign_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
