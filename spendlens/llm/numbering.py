"""Numbers rows within groups of any size, without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.components import written


def numbered(rows: DataFrame, group: str, order: list[str], name: str = "place") -> DataFrame:
    """``rows`` with their place from 0 within their group, in the order of some columns (nulls first).

    Rows are range-sorted by group and order, so a large group spreads over several
    partitions. Each partition numbers its own rows; one that starts amid a group adds the
    rows of that group before it. There is at most one such group per partition, so their
    table is small. The sorted rows are written, which keeps their places as they are when
    executors are lost.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = written(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbering")
    part = F.shiftright("_at", 33).alias("_part")
    sizes = ranged.groupBy(F.col(group).alias("_group"), part).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    amid = sizes.withColumn("_before", F.sum("_n").over(earlier)).where("_before is not null").drop("_n")
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_at")) - 1
    within = ranged.select("*", part).withColumn("_own", own)
    same = F.col(group).eqNullSafe(F.col("_group")) & (within["_part"] == amid["_part"])
    place = (F.col("_own") + F.coalesce("_before", F.lit(0))).cast("long").alias(name)
    return within.join(F.broadcast(amid), same, "left").select(*rows.columns, place)
