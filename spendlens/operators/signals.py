"""Signals in the stored facts: days on which spend broke with its past, and ads that really do better than others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USUAL_DAYS = 30
LEAST_KNOWN_DAYS = 7
SPREADS = 5
# Beyond this many standard errors a difference has 95% confidence.
SURE = 1.96


def _twice_median(values: Column) -> Column:
    """The sum of the middle two values (the middle one twice if their number is odd), which is exact."""
    ordered, size = F.array_sort(values), F.size(values)
    return F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))


def spend_anomalies(facts: DataFrame) -> DataFrame:
    """Days on which a campaign's spend was far from that of its 30 days before.

    ``usual`` is the median spend of the known days among those, ``spread`` the median distance
    from it. A day is far off when it differs by more than 5 spreads; with fewer than 7
    known days it isn't judged. Days without any spend value are unknown, not 0.
    """
    daily = facts.groupBy("campaign_id", "date").agg(F.sum("spend").alias("spend")).where("spend is not null")
    # A row per campaign and day; days are numbered so that the window counts calendar days.
    before = Window.partitionBy("campaign_id").orderBy(F.unix_date("date")).rangeBetween(-USUAL_DAYS, -1)
    known = daily.withColumn("known", F.collect_list("spend").over(before)).where(F.size("known") >= LEAST_KNOWN_DAYS)
    # Medians stay sums of two values, and distances are doubled with them, so that comparisons are exact.
    usual = known.withColumn("usual2", _twice_median(F.col("known")))
    spread = usual.withColumn("spread4", _twice_median(F.transform("known", lambda x: F.abs(x + x - F.col("usual2")))))
    off = F.abs(F.col("spend") + F.col("spend") - F.col("usual2"))
    return spread.where(off + off > F.col("spread4") * SPREADS).select(
        "campaign_id", "date", "spend", (F.col("usual2") / 2).cast("double").alias("usual"), (F.col("spread4") / 4).cast("double").alias("spread")
    )


def ad_comparison(facts: DataFrame) -> DataFrame:
    """Click-through rates of each two ads of an ad set over the days on which both ran.

    ``z`` is their difference in standard errors, and ``winner`` the better ad if that is
    certain to 95%. Rows without impressions, or with clicks below 0 or above impressions,
    don't count.
    """
    group = ["campaign_id", "adset_id", "date"]
    sound = facts.where("adset_id is not null and ad_id is not null and impressions > 0 and clicks between 0 and impressions")
    daily = sound.groupBy(*group, "ad_id").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))

    def side(name: str) -> DataFrame:
        return daily.select(*group, F.col("ad_id").alias(f"ad_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in ("impressions", "clicks")])

    pairs = side("a").join(side("b"), group).where("ad_a < ad_b").groupBy("campaign_id", "adset_id", "ad_a", "ad_b").agg(
        F.count("*").alias("days"), *[F.sum(c).alias(c) for c in ("impressions_a", "clicks_a", "impressions_b", "clicks_b")]
    )
    a, b = F.col("impressions_a"), F.col("impressions_b")
    clicks = F.col("clicks_a") + F.col("clicks_b")
    rate = clicks / (a + b)
    error = F.sqrt(rate * (1 - rate) * (1 / a + 1 / b))
    z = F.when((clicks > 0) & (clicks < a + b), (F.col("clicks_a") / a - F.col("clicks_b") / b) / error)
    winner = F.when(F.col("z") > SURE, F.col("ad_a")).when(F.col("z") < -SURE, F.col("ad_b"))
    return pairs.withColumn("z", z).withColumn("winner", winner)
