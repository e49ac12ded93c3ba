"""The report registry: seeding from a seed file, listing, grouping and lookup.

Seeding follows the order of the seed file. The first invalid entry (a NULL
slug, title, author, description or file, or a creation date that is not a
real ``yyyy-MM-dd`` date) stops the seeding: it and every later entry are
ignored. Earlier valid entries are inserted unless their slug (compared
exactly) is already stored or was inserted by an earlier entry. Stored rows
never change. All of it is a minimum, a per-slug ``min_by`` and an anti join,
so no entry is processed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import parse_date
from spendlens.operators.keyed import collect_ordered, insert_if_absent, newest_first
from spendlens.schemas import REGISTRY_COLUMNS

REQUIRED = ["slug", "title", "author", "description", "file"]


def _broken_rules(entries: DataFrame) -> DataFrame:
    checks = [F.struct(F.lit(f"missing_{c}").alias("rule"), F.col(c).isNull().alias("broken")) for c in REQUIRED]
    checks.append(F.struct(F.lit("bad_created").alias("rule"), parse_date("created").isNull().alias("broken")))
    return entries.select("entry_no", F.explode(F.array(*checks)).alias("c")).where("c.broken").select(
        "entry_no", "c.rule"
    )


def _stop_entry(entries: DataFrame):
    """The lowest entry_no that breaks a rule, or None (one scalar from an aggregate)."""
    return _broken_rules(entries).agg(F.min("entry_no")).first()[0]


def seed_violations(entries: DataFrame) -> DataFrame:
    """One row per seed entry and rule it breaks; ``first_stop`` marks where seeding stops."""
    stop_no = _stop_entry(entries)
    return _broken_rules(entries).select(
        "entry_no", "rule", (F.col("entry_no") == F.lit(stop_no)).alias("first_stop")
    )


def seed_registry(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """The registry after seeding it from ``entries`` (entry_no, slug, ..., created)."""
    stop_no = _stop_entry(entries)
    candidates = entries if stop_no is None else entries.where(F.col("entry_no") < F.lit(stop_no))
    typed = candidates.select(
        "entry_no", *REGISTRY_COLUMNS[:-1], parse_date("created").alias("created_at")
    )
    seeded = insert_if_absent(registry.select(*REGISTRY_COLUMNS), typed, ["slug"], ["entry_no"])
    return seeded.select(*REGISTRY_COLUMNS)


def lookup(registry: DataFrame, slug: str) -> DataFrame:
    """The file registered under ``slug`` (exact match): one row, or none."""
    return registry.where(F.col("slug") == F.lit(slug)).select("file")


def listing(registry: DataFrame) -> DataFrame:
    """All entries, newest first, ties by slug."""
    return registry.select(*REGISTRY_COLUMNS).orderBy(F.col("created_at").desc(), F.col("slug").asc())


def by_author(registry: DataFrame) -> DataFrame:
    """One row per author: their entries newest first (ties by slug) and their newest date.

    Authors are sorted by newest date, then name. An author's entries are one
    array, which suits a registry (tens to thousands of reports per author).
    """
    fields = ["slug", "title", "description", "file", "created_at"]
    entries = collect_ordered(registry, ["author"], [newest_first("created_at"), F.col("slug")], fields)
    latest = registry.groupBy("author").agg(F.max("created_at").alias("latest"))
    return entries.join(latest, "author").select("author", "latest", "entries").orderBy(
        F.col("latest").desc(), F.col("author").asc()
    )
