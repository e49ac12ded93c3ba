"""Typing wire text into fact values.

All functions return Spark Column expressions, so they run inside whole-stage
code generation on the executors. Each ``parse_*`` returns the typed value, or
NULL when the text is NULL or invalid; each ``valid_*`` says whether the text
is acceptable (NULL text is acceptable and stays NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Patterns end in \z (the very end of the text): a plain $ would also accept
# a trailing line break, which the casts would then trim away.
# Plain decimal text: an optional minus, digits, and an optional fraction.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Whole-number text: an optional minus and digits only ('12.0' is not whole).
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Texts joined by commas, of digits, minus signs and points between digits. A cast accepts none
# of these texts unless it is plain decimal text.
_NUMBERS_PATTERN = r"^[0-9,-]*+(?:(?<=[0-9])\.[0-9][0-9,-]*+)*+\z"
# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Wide enough to hold any int-range total exactly, with room for fractions.
_EXACT = T.DecimalType(38, 18)
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_numbers(*cols) -> Column:
    """True if a cast accepts none of the texts unless it is plain decimal text: one quick match for a whole record.

    ``parse_decimal`` and ``parse_int`` take it as ``plain`` and then match only texts of other records.
    """
    return F.concat_ws(",", *cols).rlike(_NUMBERS_PATTERN)


def parse_decimal(c, precision: int, scale: int, plain: Column | None = None) -> Column:
    """Decimal text rounded half away from zero; NULL if not plain or too large."""
    c = _col(c)
    matches = c.rlike(NUMBER_PATTERN)
    return F.when(matches if plain is None else plain | matches, c.try_cast(T.DecimalType(precision, scale)))


def valid_decimal(c, precision: int, scale: int) -> Column:
    c = _col(c)
    return c.isNull() | parse_decimal(c, precision, scale).isNotNull()


def parse_int(c, plain: Column | None = None) -> Column:
    """Whole-number text within int range; NULL otherwise."""
    c = _col(c)
    matches = c.rlike(INTEGER_PATTERN)
    # The cast takes no fraction, so plain decimal text needs no other check.
    return F.when(matches if plain is None else plain | matches, c.try_cast(T.IntegerType()))


def valid_int(c) -> Column:
    c = _col(c)
    return c.isNull() | parse_int(c).isNotNull()


def parse_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd; NULL otherwise."""
    c = _col(c)
    # There is no year 0000, though a cast accepts it.
    return F.when(c.rlike(DATE_PATTERN) & (c >= "0001"), c.try_cast("date"))


def valid_date(c) -> Column:
    c = _col(c)
    return c.isNull() | parse_date(c).isNotNull()


def conversion_value(x: Column) -> Column:
    """An action's value as an exact number; NULL if it is absent or not plain decimal text."""
    return _exact(x["value"])


def _exact(v: Column) -> Column:
    return F.when(v.rlike(NUMBER_PATTERN), v.try_cast(_EXACT))


def _sum_of_ints(values: Column) -> Column:
    """Sum of the values if each one present is an int as a cast writes it, which is quick to add; else NULL."""
    ints = values.try_cast("array<int>")
    # NULL stands as 0 on both sides, so text that is no int differs from what the cast made of it.
    same = F.array_join(ints.cast("array<string>"), ",", "0") == F.array_join(values, ",", "0")
    return F.when(same, F.aggregate(ints, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0))))


def _conversions_exact_sum(values: Column) -> Column:
    """Exact sum of the values; NULL counts 0. A sum too large to hold is NULL."""
    zero = F.lit(0).cast(_EXACT)
    return F.aggregate(
        values,
        zero,
        lambda acc, v: F.try_add(acc, F.coalesce(_exact(v), zero)).try_cast(_EXACT),
    )


def _conversions_values_ok(values: Column) -> Column:
    """True when every present value is plain decimal text that fits the sum."""
    return F.forall(values, lambda v: v.isNull() | _exact(v).isNotNull())


def _whole_int(total: Column) -> Column:
    return F.when(
        (total == F.floor(total)) & total.between(_INT_MIN, _INT_MAX),
        total.cast(T.IntegerType()),
    )


def conversions_total(c, missing: int | None = 0) -> Column:
    """Sum a record's conversion actions over all action types.

    A NULL list gives ``missing`` (0 for the daily sync, NULL for backfills);
    an empty list gives 0. NULL elements and NULL values count 0. Any value that
    is not plain decimal text, or a total that is fractional or outside int
    range, gives NULL.
    """
    arr = _col(c)
    # Only the values are used, so that Parquet files needn't be read for the action types.
    values = arr["value"]
    exact = F.when(_conversions_values_ok(values), _whole_int(_conversions_exact_sum(values)))
    # The quick sum stands here once, as each mention would compute it again.
    typed = F.coalesce(_sum_of_ints(values).try_cast(T.IntegerType()), exact)
    missing_value = F.lit(None).cast(T.IntegerType()) if missing is None else F.lit(missing).cast(T.IntegerType())
    return F.when(arr.isNull(), missing_value).otherwise(typed)


def valid_conversions(c) -> Column:
    """False when a value is not a number or the total is not a whole int."""
    arr = _col(c)
    return arr.isNull() | conversions_total(arr).isNotNull()
