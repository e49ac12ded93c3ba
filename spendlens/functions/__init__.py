"""Column expressions: typing wire text, ratios, calendar helpers and display formats."""

from spendlens.functions.formats import count, money, percent, plain_text
from spendlens.functions.metrics import cpc, ctr, day_label, days_ago, ratio_hundredths, week_start
from spendlens.functions.parsing import (
    conversions_total,
    parse_date,
    parse_decimal,
    parse_int,
    valid_conversions,
    valid_date,
    valid_decimal,
    valid_int,
)

__all__ = [
    "count", "cpc", "ctr", "day_label", "days_ago", "money",
    "parse_date", "parse_decimal", "parse_int", "percent", "plain_text",
    "ratio_hundredths", "valid_conversions", "valid_date", "valid_decimal",
    "valid_int", "week_start",
]
