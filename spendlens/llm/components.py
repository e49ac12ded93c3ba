"""Connected components of a graph given as a DataFrame of links.

Alternating star contraction: every node hangs itself and its larger neighbours on
the smallest neighbour it knows, until nothing changes. That takes a number of
rounds that grows with the logarithm of the longest chain. Each round is written to
the checkpoint folder, so lost executors cost a round at most, and links never reach
the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder, and read from there."""
    path = f"{new_work_dir(df.sparkSession, purpose)}.parquet"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_cut(docs: DataFrame, key: list[Column], spans: DataFrame, cut: Callable[[Column], Column]) -> DataFrame:
    """``docs`` with a column ``cut``, made from the spans that ``spans(id, text_hash, spans)`` has for each row's key.

    Rows are carried as a struct ``doc``, so that their columns may have any names.
    """
    keyed, found = docs.select(F.struct("*").alias("doc"), *key).alias("k"), spans.alias("s")
    same = F.col("k.id").eqNullSafe(F.col("s.id")) & F.col("k.text_hash").eqNullSafe(F.col("s.text_hash"))
    joined = keyed.join(found, same, "left").select("doc", cut(F.col("s.spans")).alias("cut"))
    return joined.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "cut"], "cut")


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Links may repeat, be given in either direction or join a node to itself; rows with a
    null end are ignored. Nodes without links aren't in the result.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = written(edges.distinct(), purpose)
    while True:
        # Large star: larger neighbours of each node hang on the smallest node around it.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where(b > a).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: smaller neighbours and the node itself do the same.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(smallest, "a")
            .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where(a != b)
            .distinct()
        )
        contracted = written(small, purpose)
        # Done when every node hangs on one node that hangs on none.
        hung = contracted.groupBy("a").agg(F.count("*").alias("n"))
        stars = hung.where("n > 1").isEmpty() and contracted.join(hung.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        edges = contracted
        if stars:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def local_roots(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Labels of the nodes 0 to n-1 after joining a[i] with b[i]: each the smallest node it is joined to."""
    labels = np.arange(n) if labels is None else labels
    while len(a):
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            break
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
