"""Landed API pages: parse bodies, flatten records, and walk each run's page chain.

A page body is ``{"data": [records], "paging": {"cursors": {...}, "next": url}}``.
A page is usable when its status is 200, its body is well-formed JSON and it
holds a ``data`` array.

Where a body has a number that a plain JSON parse into a text field would write
differently, number tokens are quoted before parsing, so the field keeps the number
exactly as written (``1.50`` stays ``1.50``).

The chain walk starts at page 1 of a run and follows ``paging.next`` to the
page of the same run whose ``request_url`` equals it. Long chains are walked
with pointer doubling: level k knows each page's 2^k-th successor, so a chain
of L pages needs about log2(L) joins instead of L, and no run is ever gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import schemas
from spendlens.session import checkpoint_root
from spendlens.tables import broadcast_if_small, materialized

# A JSON string, with the colon after it if it is a key, and the well-formed number that
# follows, if one does. Every string is matched as a whole, so nothing inside one is changed.
_STRING_AND_NUMBER = (
    r'("[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*+:\s*+)?)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*[,}\]]))?'
)
# Stands for a quote around such a number; JSON allows it nowhere.
_MARK = "\x01"
# Found in every body with a bare number that parsing would write differently: one with a
# fraction or an exponent, or minus zero. It may also be found inside a string.
_REWRITTEN_NUMBER = r"[:\[,]\s*+-?(?:[0-9]++[.eE]|(?<=-)0)"


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Add ``page`` (the parsed body) and ``usable`` (status 200, well-formed, has data)."""
    marked = F.regexp_replace("body", _STRING_AND_NUMBER, f"$1{_MARK}$2{_MARK}")
    quoted = F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))
    quoted = F.when(F.col("body").rlike(_REWRITTEN_NUMBER), quoted).otherwise(F.col("body"))
    # As the only element of an array, so that text after the body makes it malformed.
    parsed = F.from_json(
        F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(schemas.PAGE), {"allowSingleQuotes": "false"}
    )
    # The array is a column of its own first, so that each body is parsed once.
    out = pages.withColumn("page", F.when(~F.contains("body", F.lit(_MARK)), parsed))
    out = out.withColumn("page", F.when(F.size("page") == 1, F.col("page")[0]))
    usable = (
        (F.col("http_status") == 200)
        & F.col("page").isNotNull()
        & F.col("page.data").isNotNull()
    )
    return out.withColumn("usable", F.coalesce(usable, F.lit(False)))


def _records(parsed: DataFrame) -> DataFrame:
    exploded = parsed.where("usable").select(
        "page_id", "batch_id", F.posexplode("page.data").alias("pos", "r")
    )
    return exploded.select(
        "page_id", "batch_id", (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("r")[f].alias(f) for f in schemas.WIRE_FIELDS],
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every usable page: page_id, batch_id, position and the wire fields."""
    return _records(parse_bodies(pages))


def _outlined(parsed: DataFrame) -> DataFrame:
    """Parsed pages with what the chain walk needs of them: ``next_url`` and the number of ``records``."""
    return parsed.select(
        "batch_id", "page_id", "page_no", "request_url", "usable", "page",
        F.when(F.col("usable"), F.get_json_object("page.paging", "$.next")).alias("next_url"),
        F.when(F.col("usable"), F.size("page.data")).otherwise(F.lit(0)).alias("records"),
    )


def _links(outlined: DataFrame) -> DataFrame:
    """One row per page: its successor on the chain (itself when the walk stops there) and its kind.

    kind is ``end`` (usable, no next link), ``bad`` (not usable), ``dangling``
    (the next link names no page of the run) or ``link``.
    """
    nodes = outlined.drop("page")
    targets = outlined.select(
        F.col("batch_id").alias("t_batch"), F.col("request_url").alias("t_url"),
        F.col("page_id").alias("t_page"), F.col("page_no").alias("t_no"),
    )
    # A repeated URL within a run resolves to its earliest page.
    first_target = targets.groupBy("t_batch", "t_url").agg(
        F.min_by("t_page", F.struct("t_no", "t_page")).alias("succ")
    )
    joined = nodes.join(
        first_target,
        (nodes.batch_id == first_target.t_batch) & (nodes.next_url == first_target.t_url),
        "left",
    )
    kind = (
        F.when(~F.col("usable"), "bad")
        .when(F.col("next_url").isNull(), "end")
        .when(F.col("succ").isNull(), "dangling")
        .otherwise("link")
    )
    return joined.select(
        "batch_id", "page_id", "page_no", "records", kind.alias("kind"),
        F.when(kind == "link", F.col("succ")).otherwise(F.col("page_id")).alias("nxt"),
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def walk_chains(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk every run's chain from page 1.

    Returns ``(visited, runs)``: ``visited`` has one row per (batch_id,
    page_id) the walk reaches, and ``runs`` one row per run that has pages,
    with ``completed`` (the walk ended at a usable last page) and ``records``
    (data elements of the visited pages, counted even when the walk fails).
    Each doubling level is checkpointed, which keeps plans small and lets a
    lost executor recompute one level instead of the whole walk.
    """
    return _walk(_outlined(parse_bodies(pages)))


def _walk(outlined: DataFrame) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(outlined.sparkSession)
    links = _checkpointed(_links(outlined))
    longest = links.groupBy("batch_id").count().agg(F.max("count")).first()[0] or 1
    levels = max(1, (int(longest) - 1).bit_length())

    jump = links.select("batch_id", F.col("page_id").alias("node"), F.col("nxt").alias("to"))
    reached = links.where(F.col("page_no") == 1).groupBy("batch_id").agg(F.min("page_id").alias("node"))
    for level in range(levels):
        stepped = reached.join(jump, ["batch_id", "node"]).select("batch_id", F.col("to").alias("node"))
        reached = _checkpointed(reached.unionByName(stepped).distinct())
        if level == levels - 1:
            break
        further = jump.alias("a").join(
            jump.alias("b"),
            (F.col("a.batch_id") == F.col("b.batch_id")) & (F.col("a.to") == F.col("b.node")),
        ).select(F.col("a.batch_id").alias("batch_id"), F.col("a.node").alias("node"), F.col("b.to").alias("to"))
        jump = _checkpointed(further)

    visited = reached.select("batch_id", F.col("node").alias("page_id")).join(links, ["batch_id", "page_id"])
    run_state = visited.groupBy("batch_id").agg(
        F.max(F.col("kind") == "end").alias("completed"),
        F.sum("records").cast("long").alias("records"),
    )
    all_runs = links.select("batch_id").distinct()
    runs = all_runs.join(run_state, "batch_id", "left").select(
        "batch_id",
        F.coalesce("completed", F.lit(False)).alias("completed"),
        F.coalesce("records", F.lit(0).cast("long")).alias("records"),
    )
    return visited.select("batch_id", "page_id"), runs


def chain_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of completed chains only, plus the per-run chain outcome.

    Returns ``(records, runs)`` where ``records`` has flatten_pages' columns for
    the pages visited by completed walks, and ``runs`` is as in
    :func:`walk_chains`. A failed run contributes no records. Bodies are parsed once and
    written, since the walk and every use of the records read them.
    """
    parsed = materialized(_outlined(parse_bodies(pages)), "parsed-pages")
    visited, runs = _walk(parsed)
    keep = visited.join(runs.where("completed").select("batch_id"), "batch_id", "left_semi")
    # One short row per page: copied to every task, so that parsed pages needn't be shuffled.
    keep = broadcast_if_small(keep.select("batch_id", "page_id"), materialize=True)
    return _records(parsed.join(keep, ["batch_id", "page_id"], "left_semi")), runs
