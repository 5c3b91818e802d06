"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace


def _stars(edges: DataFrame, nodes: str, others: str, keep) -> DataFrame:
    """Link each chosen neighbour of a node to the smallest one, the node itself included."""
    least = edges.groupBy(nodes).agg(F.least(F.min(others), F.first(nodes)).alias("least"))
    return edges.join(least, nodes).filter(keep).select(F.col(others).alias("a"), F.col("least").alias("b"))


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node that each node is connected to: rows ``node``, ``root``.

    ``edges`` has two columns ``a`` and ``b`` of numbers. Alternating star
    steps replace links until every node hangs on its root; the number of
    links never grows, and each step is one grouping and one join.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = work.save(links, "links-0")
    state, step = None, 0
    while True:
        both = links.union(links.select("b", "a"))
        large = _stars(both, "a", "b", F.col("b") > F.col("a")).filter("a <> b").distinct()
        small = _stars(large, "a", "b", F.lit(True)).union(
            large.groupBy("a").agg(F.min("b").alias("b"))
        )
        step += 1
        links = work.save(small.filter("a <> b").distinct(), f"links-{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
