"""Daily spend forecast per campaign, and how campaigns stand against their monthly budgets.

A campaign's forecast is a weighted mean of its daily spend up to the last day of the data,
in which each day weighs half as much as the one after it. Days without a row count as no
spend, from the campaign's first day on. Spend moves in flights that start and stop, so recent
days tell more than a longer mean or a trend. The mean needs one sum per campaign, which is
combined inside each task before the shuffle, however large the campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.metrics import ratio_hundredths
from spendlens.schemas import SUM_MONEY

# Older days would weigh less than a billionth.
WINDOW = 28


def spend_forecast(facts: DataFrame, horizon: int = 14) -> DataFrame:
    """Every campaign's expected spend on each of the ``horizon`` days after the data ends.

    Columns: campaign_id, date, forecast_spend. A campaign that stopped long ago, or spent a
    negative amount, is expected to spend nothing. Without facts there is no row.
    """
    end = F.lit(facts.agg(F.max("date")).first()[0]).cast("date")
    age = F.datediff(end, "date")
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast("double")
    sums = facts.groupBy("campaign_id").agg(
        F.sum(F.when(age < WINDOW, spend * F.pow(F.lit(0.5), age)).otherwise(0.0)).alias("spend"), F.max(age).alias("oldest")
    )
    # The weights of all days since the first add up to 2 - 2 ** -oldest.
    weights = 2 - F.pow(F.lit(0.5), F.least("oldest", F.lit(WINDOW - 1)))
    expected = F.round(F.greatest(F.col("spend") / weights, F.lit(0.0)), 2).cast(SUM_MONEY)
    days = F.array(*[F.lit(k) for k in range(1, horizon + 1)]).cast(T.ArrayType(T.IntegerType()))
    return sums.select("campaign_id", expected.alias("forecast_spend"), F.explode(days).alias("day")).select(
        "campaign_id", F.date_add(end, F.col("day")).alias("date"), "forecast_spend"
    )


def campaign_pacing(facts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per campaign, this month's spend so far, the share of its budget that is, and the spend expected by month end.

    The month is that of the latest date in the facts. A month's budget entries add up; a
    campaign without any has a NULL budget, of which 0 percent is used. A campaign with a
    budget but no spend counts too.
    """
    last = facts.agg(F.max("date").alias("last")).select("last", F.trunc("last", "month").alias("month"), F.datediff(F.last_day("last"), "last").alias("left")).first()
    month = F.lit(last.month).cast("date")
    zero = F.lit(0).cast(SUM_MONEY)
    spent = facts.where(F.col("date") >= month).groupBy("campaign_id").agg(F.coalesce(F.sum("spend"), zero).cast(SUM_MONEY).alias("spend"))
    planned = budgets.where(F.col("month") == month).groupBy("campaign_id").agg(F.sum("budget").cast(SUM_MONEY).alias("budget"))
    ahead = spend_forecast(facts, last.left or 0).groupBy("campaign_id").agg(F.sum("forecast_spend").alias("ahead"))
    spend = F.coalesce("spend", zero)
    return planned.join(spent, "campaign_id", "full_outer").join(ahead, "campaign_id", "left").select(
        "campaign_id", month.alias("month"), "budget", spend.alias("spend"),
        ratio_hundredths(spend * 100, F.col("budget") * 100, 10000).alias("budget_used"),
        (spend + F.coalesce("ahead", zero)).cast(SUM_MONEY).alias("projected_spend"),
    )
