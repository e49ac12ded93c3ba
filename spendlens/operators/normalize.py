"""Typing landed records into fact columns, and the checks a load applies first.

A load types every field and rejects a whole run when any record is invalid
or when a complete key appears twice in it, so a bad extract never half-loads.
Typing is a single projection of built-in expressions; the per-run checks are
two aggregations with map-side combining (no window, no join back).

Validity rules: ``campaign_id`` and the date are required; numbers are plain
decimal text with an optional minus, rounded half away from zero to the column
scale and rejected when too large; integer columns take whole-number text in
int range; dates are real ``yyyy-MM-dd`` dates; conversions sum numerically and
must total a whole int. A NULL field stays NULL and is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.parsing import (
    conversions_total,
    parse_date,
    parse_decimal,
    parse_int,
    plain_numbers,
)
from spendlens.schemas import FACT_VALUE_COLUMNS, KEY

_DECIMAL_SPECS = {"spend": (12, 2), "cpm": (10, 2), "cpp": (10, 2), "ctr": (7, 4), "cpc": (10, 2)}
NUMBER_COLUMNS = ["spend", "impressions", "clicks", "reach", "cpm", "cpp", "ctr", "cpc"]
RULES = ["missing_campaign_id", "bad_date", "bad_number", "bad_conversions", "repeated_key"]


def _typed_number(name: str, plain: Column) -> Column:
    if name in _DECIMAL_SPECS:
        p, s = _DECIMAL_SPECS[name]
        return parse_decimal(name, p, s, plain)
    return parse_int(name, plain)


def type_records(
    records: DataFrame,
    *,
    date_column: str = "date_start",
    conversions: str = "list",
    missing_conversions: int | None = 0,
    keep: list[str] | None = None,
) -> DataFrame:
    """Type wire records (or column-batch positions) into fact values plus check flags.

    ``conversions='list'`` sums an array of actions (a NULL list gives
    ``missing_conversions``); ``conversions='total'`` takes a text total that
    must be whole-number text in int range. ``keep`` names extra columns to
    carry through (batch_id, positions and so on). Output: ``keep``, the 17
    fact value columns, and the flags ``missing_campaign_id``, ``bad_date``,
    ``bad_number``, ``bad_conversions`` and ``valid``.

    Values are parsed once, in a first projection that notes beside them which
    texts were given; a text that was given but has no value is a bad one.
    """
    keep = keep or []
    if conversions == "list":
        conv_value = conversions_total("conversions", 0)
    elif conversions == "total":
        conv_value = parse_int("conversions")
    else:
        raise ValueError(f"conversions must be 'list' or 'total', not {conversions!r}")

    # A column of its own, so that it is computed once for all the numbers.
    parsed = records.withColumn("_plain", plain_numbers(*NUMBER_COLUMNS)).select(
        *keep,
        *[F.col(c) for c in ["campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name", "objective"]
          if c not in keep],
        parse_date(date_column).alias("date"),
        *[F.col(c).isNotNull().alias(f"_given_{c}") for c in NUMBER_COLUMNS],
        *[_typed_number(c, F.col("_plain")).alias(c) for c in NUMBER_COLUMNS],
        F.col("conversions").isNull().alias("_raw_conversions_null"),
        conv_value.alias("_typed_conversions"),
    )
    bad_number = F.lit(False)
    for c in NUMBER_COLUMNS:
        bad_number = bad_number | (F.col(f"_given_{c}") & F.col(c).isNull())
    flags = {
        "missing_campaign_id": F.col("campaign_id").isNull(),
        "bad_date": F.col("date").isNull(),
        "bad_number": bad_number,
        "bad_conversions": ~F.col("_raw_conversions_null") & F.col("_typed_conversions").isNull(),
    }
    typed = {c: F.col(c) for c in FACT_VALUE_COLUMNS}
    if conversions == "list":
        typed["conversions"] = F.when(F.col("_raw_conversions_null"), _missing(missing_conversions)).otherwise(
            F.col("_typed_conversions")
        )
    else:
        typed["conversions"] = F.col("_typed_conversions")
    out = parsed.select(
        *keep,
        *[typed[c].alias(c) for c in FACT_VALUE_COLUMNS],
        *[v.alias(k) for k, v in flags.items()],
    )
    return out.withColumn(
        "valid",
        ~(F.col("missing_campaign_id") | F.col("bad_date") | F.col("bad_number") | F.col("bad_conversions")),
    )


def _missing(value: int | None) -> Column:
    return F.lit(value).cast(T.IntegerType())


def normalize(records: DataFrame, missing_conversions: int | None = 0) -> DataFrame:
    """Landed wire records typed into fact columns with a ``valid`` flag, repeats kept."""
    typed = type_records(records, missing_conversions=missing_conversions, keep=["batch_id"])
    return typed.select("batch_id", *FACT_VALUE_COLUMNS, "valid")


def complete_key(cols: list[str] | None = None) -> Column:
    cond = F.lit(True)
    for c in cols or KEY:
        cond = cond & F.col(c).isNotNull()
    return cond


def violation_counts(typed: DataFrame, *, key_date: str = "date") -> DataFrame:
    """Per run and rule, the records breaking it (one record can break several rules).

    ``typed`` comes from :func:`type_records` with ``batch_id`` kept and, for
    the repeated-key rule, the key's date column named by ``key_date``. One
    aggregation per (run, key) counts every rule at once, so the landing is
    scanned once; a second, much smaller aggregation totals them per run.
    """
    key_cols = ["campaign_id", "adset_id", "ad_id", key_date]
    per_key = typed.groupBy("batch_id", *key_cols).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES[:-1]],
    )
    repeated = F.when((F.col("n") > 1) & complete_key(key_cols), F.col("n")).otherwise(F.lit(0))
    wide = per_key.groupBy("batch_id").agg(
        *[F.sum(r).alias(r) for r in RULES[:-1]],
        F.sum(repeated).alias("repeated_key"),
    )
    stacked = wide.select(
        "batch_id",
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows"))
            for r in RULES
        ])).alias("v"),
    )
    return stacked.select("batch_id", "v.rule", "v.rows").where(F.col("rows") > 0)


def run_checks(typed: DataFrame, *, null_safe: bool = False) -> DataFrame:
    """Per run: records, invalid records, repeated keys and whether the run is accepted.

    A run is rejected when any record is invalid or when a key repeats. With
    ``null_safe=False`` only keys without NULL parts count; with
    ``null_safe=True`` NULL parts compare equal, so any repeat counts. One
    aggregation per (run, key), then a small one per run.
    """
    per_key = typed.groupBy("batch_id", *KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((~F.col("valid")).cast("long")).alias("bad"),
    )
    repeats = F.col("n") > 1
    if not null_safe:
        repeats = repeats & complete_key()
    out = per_key.groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("records"),
        F.sum("bad").cast("long").alias("invalid"),
        F.sum(repeats.cast("long")).cast("long").alias("repeated_keys"),
    )
    return out.withColumn("accepted", (F.col("invalid") == 0) & (F.col("repeated_keys") == 0))
