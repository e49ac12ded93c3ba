"""Ratios and calendar helpers used by every rollup and report.

Click-through rate is clicks per 100 impressions and cost per click is spend
per click, both the exact quotient rounded half away from zero to two places.
Decimal division in Spark keeps a limited number of places, so rounding its
result again can move a value that lies just below a half-cent boundary. The
ratio is therefore computed as an integer quotient: a floored decimal division
corrected by one step with exact whole-number products.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.schemas import RATIO

_WHOLE = T.DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for whole, non-negative a and positive b."""
    a = a.cast(_WHOLE)
    b = b.cast(_WHOLE)
    q0 = F.floor(a / b).cast(_WHOLE)
    one = F.lit(1).cast(_WHOLE)
    return (
        F.when((q0 * b).cast(_WHOLE) > a, q0 - one)
        .when(((q0 + one) * b).cast(_WHOLE) <= a, q0 + one)
        .otherwise(q0)
        .cast(_WHOLE)
    )


def ratio_hundredths(numerator: Column, denominator: Column, scale_up: int) -> Column:
    """numerator * scale_up / denominator / 100, half away from zero, as decimal(24,2).

    0 when the denominator is NULL, zero or negative; NULL when the denominator
    is positive and the numerator is NULL.
    """
    n = numerator.cast(_WHOLE) * F.lit(scale_up).cast(_WHOLE)
    d = denominator.cast(_WHOLE)
    two = F.lit(2).cast(_WHOLE)
    magnitude = _floor_div(two * F.abs(n) + d, two * d)
    hundredths = F.when(n < 0, -magnitude).otherwise(magnitude)
    value = (hundredths / F.lit(100).cast(_WHOLE)).cast(RATIO)
    return F.when(denominator > 0, value).otherwise(F.lit(0).cast(RATIO))


def ctr(clicks, impressions) -> Column:
    """Clicks per 100 impressions, rounded half away from zero to 2 places."""
    return ratio_hundredths(_col(clicks), _col(impressions), 10000)


def cpc(spend, clicks) -> Column:
    """Spend per click, rounded half away from zero to 2 places.

    Spend carries at most two places, so it is exact in whole cents.
    """
    cents = (_col(spend) * 100).cast(_WHOLE)
    return ratio_hundredths(cents, _col(clicks), 1)


def week_start(c) -> Column:
    """The Monday on or before a date, as a date."""
    return F.trunc(_col(c), "week")


def days_ago(as_of, n: int) -> Column:
    """``as_of`` minus ``n`` days, as a date."""
    base = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.date_sub(base, n)


def day_label(c) -> Column:
    """Month and day of a date, written MM-dd."""
    return F.date_format(_col(c), "MM-dd")
