"""How ads deliver below and across campaigns: ad sets, objectives, ageing ads, and what syncs re-read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.metrics import ctr, ratio_hundredths, week_start
from spendlens.operators.rollups import measure_sums, ratios

DEFAULT_LOOKBACK = 3
FATIGUE_DAYS = 3


def adset_daily_rollup(facts: DataFrame) -> DataFrame:
    """One row per (campaign_id, adset_id, date) with measure sums and ratios.

    Names don't matter, so a renamed ad set stays one. Campaign-level rows (NULL
    adset_id) are a group of their own in each campaign.
    """
    keys = ["campaign_id", "adset_id", "date"]
    return facts.groupBy(*keys).agg(*measure_sums()).select(*keys, "spend", "impressions", "clicks", "conversions", *ratios())


def objective_mix(facts: DataFrame) -> DataFrame:
    """Per Monday-based week and objective, its spend, clicks and conversions and their share of the week in percent.

    A share is 0 when the week has none of the measure, and NULL when the week has some
    but the objective's values are all NULL.
    """
    sums = facts.groupBy(week_start("date").alias("week"), "objective").agg(*measure_sums())
    week = Window.partitionBy("week")  # a row per objective
    cents = (F.col("spend") * 100).cast("decimal(38,0)")

    def share(value):
        return ratio_hundredths(value, F.sum(value).over(week), 10000)

    return sums.select(
        "week", "objective", "spend", "clicks", "conversions",
        share(cents).alias("spend_share"), share(F.col("clicks")).alias("clicks_share"),
        share(F.col("conversions")).alias("conversions_share"),
    )


def ad_fatigue(facts: DataFrame, fatigue_days: int = FATIGUE_DAYS) -> DataFrame:
    """CTR per ad and day of its life, how many days in a row it fell, and whether it keeps falling.

    Days without impressions or known clicks have no CTR and no row, but the ad's life
    starts on its first day whatever its metrics. An ad is ``fatigued`` when its CTR fell
    on each of its last ``fatigue_days`` rows or more.
    """
    daily = facts.where("ad_id is not null").groupBy("ad_id", "date").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    ad = Window.partitionBy("ad_id")  # a row per day
    by_day = ad.orderBy("date")
    rated = (
        daily.withColumn("life_day", F.datediff("date", F.min("date").over(ad)) + 1)
        .where("impressions > 0 and clicks is not null")
        .withColumn("ctr", ctr("clicks", "impressions"))
    )
    fell = F.coalesce(F.col("ctr") < F.lag("ctr").over(by_day), F.lit(False))
    falls = rated.withColumn("fell", fell).withColumn("streak", F.sum(F.when(F.col("fell"), 0).otherwise(1)).over(by_day))
    streak = Window.partitionBy("ad_id", "streak").orderBy("date")
    counted = falls.withColumn("falling_days", F.row_number().over(streak) - 1)
    return counted.select(
        "ad_id", "date", "life_day", "impressions", "clicks", "ctr", "falling_days",
        (F.max_by("falling_days", "date").over(ad) >= fatigue_days).alias("fatigued"),
    )


def lookback_windows(runs: DataFrame, default_days: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Per account and date, how many daily syncs read it, and the first and last day on which one did.

    A sync reads its day and the ``lookback_days`` before it: N + 1 dates for a lookback of
    N, ``default_days`` where it is NULL, none where it is negative.
    """
    days = F.coalesce("lookback_days", F.lit(default_days))
    read = runs.where((F.col("kind") == "sync") & (days >= 0)).select(
        "account_id", "as_of", F.explode(F.sequence(F.date_sub("as_of", days), F.col("as_of"))).alias("date")
    )
    return read.groupBy("account_id", "date").agg(
        F.count("*").alias("reads"), F.min("as_of").alias("first_read"), F.max("as_of").alias("last_read")
    )


def account_daily_rollup(facts: DataFrame, runs: DataFrame, reported: DataFrame) -> DataFrame:
    """Daily sums and ratios per ad account.

    ``reported`` has a row (batch_id, campaign_id) for each time a run reported a campaign. A
    campaign belongs to the account of the latest run that did, whatever became of the run;
    facts of campaigns that no run reported have a NULL account.
    """
    latest = F.max_by("account_id", F.struct("started_at", "batch_id"))
    pairs = reported.where("campaign_id is not null").select("batch_id", "campaign_id").distinct()
    owners = pairs.join(runs, "batch_id").groupBy("campaign_id").agg(latest.alias("account_id"))
    daily = facts.groupBy("campaign_id", "date").agg(*measure_sums())
    sums = daily.join(owners, "campaign_id", "left").groupBy("account_id", "date").agg(*measure_sums())
    return sums.select("account_id", "date", "spend", "impressions", "clicks", "conversions", *ratios())
