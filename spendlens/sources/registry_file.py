"""The report registry seed file: entries in file order, creation dates as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.parsing import parse_date

SEED_JSON_SCHEMA = "slug string, title string, author string, description string, file string, created string"


def type_entries(entries: DataFrame) -> DataFrame:
    """Copy entries unchanged and turn ``created`` into the date ``created_at``.

    A real calendar date written yyyy-MM-dd becomes that date; anything else,
    NULL included, becomes NULL.
    """
    return entries.select(
        "entry_no", "slug", "title", "author", "description", "file",
        parse_date("created").alias("created_at"),
    )


def read_seed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of seed entries and number them in file order.

    The file is one JSON document; it is read whole by one task, which suits a
    registry seed (tens of entries) and nothing larger.
    """
    raw = spark.read.schema(SEED_JSON_SCHEMA).option("multiLine", "true").json(path)
    return raw.withColumn("entry_no", F.monotonically_increasing_id() + 1).select(
        "entry_no", "slug", "title", "author", "description", "file", "created"
    )
