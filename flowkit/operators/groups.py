"""Groups of things that are linked, however long the chain of links (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowkit.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``).

    The root is the smallest node of the component.  Each round first ties the
    larger neighbours of every node to its smallest one, then its smaller ones,
    until every node hangs directly from its root.  A node with very many links
    only ever needs the minimum of its neighbours, so no task gathers them.
    """

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` hold (a, b) with a > b; larger neighbours are seen from b, smaller ones from a."""
        seen = edges.select("a", "b")
        if larger:
            seen = seen.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("at"),
                                                                       F.least("a", "least").alias("least"))
        near = seen.join(least, seen["a"] == least["at"])
        if larger:
            out = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = near.select("b", "least").union(near.select("a", "least")).toDF("a", "b")
        return out.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b").distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = stored(tied(stored(tied(edges, True), "links"), False), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
