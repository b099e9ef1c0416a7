"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns a, b).

    Returns node and component (the smallest node of it). Alternates two
    steps until nothing changes: every node hands its smallest neighbour to
    the larger neighbours, then to the smaller ones. Each step at most keeps
    the number of links, and a long chain shrinks by half, so rounds grow with
    the logarithm of the longest path. Only counts reach the driver.
    """
    edges = written(_distinct(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_distinct(_hand_on(both).where("b < a")))
        edges = written(_distinct(_hand_on(edges, own=True).where("b < a")))
        now = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").distinct()


def _hand_on(edges: DataFrame, own: bool = False) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    Without ``own`` only the larger neighbours are linked anew; with it,
    ``edges`` lead to smaller nodes and the node itself is linked as well.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = edges.join(least, "a").select("a", "b", "m")
    handed = (near if own else near.where("b > a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.unionAll(least.select("a", F.col("m").alias("b"))) if own else handed
