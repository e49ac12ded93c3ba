"""Display formats for dashboard cards and JSON export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """'$' then the amount grouped by commas with exactly two places: '$1,234.50', '$-1.00'.

    The amount is rounded half away from zero first, because ``format_number``
    alone would round half to even.
    """
    rounded = F.round(_col(c).cast(T.DecimalType(38, 4)), 2)
    return F.concat(F.lit("$"), F.format_number(rounded, 2))


def count(c) -> Column:
    """A whole number grouped by commas: '1,850'."""
    return F.format_number(_col(c).cast("long"), 0)


def percent(ratio, denominator) -> Column:
    """A ratio with two places and '%' ('0.43%'); '0%' when the denominator is not positive."""
    text = F.concat(_col(ratio).cast(T.DecimalType(24, 2)).cast("string"), F.lit("%"))
    return F.when(_col(denominator) > 0, text).otherwise(F.lit("0%"))


def plain_text(c) -> Column:
    """A decimal or count as plain text with its scale ('2.01', '1000', '0.00')."""
    return _col(c).cast("string")
