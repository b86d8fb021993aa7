"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import stored


def _contract(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: what hangs on a node moves to the least node around it.

    Edges run from the larger node ``a`` to the smaller ``b``. ``both_ways``
    looks at all neighbours and moves the larger ones, otherwise at the smaller
    ones and moves these and the node itself.
    """
    around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = around.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a") if both_ways else F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if both_ways else moved.union(least)).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``) for every node with an edge to another; the component is its least node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond") until the edges no longer change, which
    takes a number of steps about logarithmic in the graph's diameter. A node
    with very many neighbours is pre-aggregated to their minimum and its edges
    are joined to that one row. Nulls and loops link nothing.
    """
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges, before = stored(edges.distinct(), "edges"), None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        edges, before = stored(_contract(_contract(edges, True), False), "edges"), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
