"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.sizing import materialize


def _to_least(edges: DataFrame, keep: str) -> DataFrame:
    """For each node ``a`` with least neighbour m (or itself): (b, m) for its neighbours that ``keep`` selects."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges(a, b)`` reaches, as (node, root).

    Edges are undirected; the roots themselves are not listed.  Neighbours are
    moved to the least node around them, first the larger and then the smaller
    ones, until only stars remain.  That takes about log(n) rounds and never
    more rows than edges.  Each round is written to the shared folder, so a
    lost executor costs at most one round.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_least(both, "b > a and b <> m").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
