"""Loops, levels and chains of a directed graph of any size, as rounds of joins.

Links are rows ``up``, ``down`` of numbered nodes. Every function works in
rounds, each a few joins and groupings whose result is saved; the number of
rounds depends on how deep the graph is, not on how many nodes it has. Where
one node has very many links, adaptive execution splits its part of a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.sources.store import Scratch


def _between_loops(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The links on or between loops: loose ends are cut off until there are none."""
    n = links.count()
    while n:
        entered = links.select(F.col("down").alias("up")).distinct()
        left = links.select(F.col("up").alias("down")).distinct()
        links = scratch.save(links.join(entered, "up", "left_semi").join(left, "down", "left_semi"))
        before, n = n, links.count()
        if n == before:
            break
    return links


def _highest_before(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For each node the highest node from which a chain leads to it, itself included: ``node``, ``mark``."""
    nodes = links.select(F.col("up").alias("node")).union(links.select("down")).distinct()
    marks, state = nodes.withColumn("mark", F.col("node")), None
    while True:
        passed = links.join(marks.withColumnRenamed("node", "up"), "up").select("down", "mark")
        marks = scratch.save(marks.union(passed).groupBy("node").agg(F.max("mark").alias("mark")))
        # Marks only ever rise, so an equal sum means that none did.
        before, state = state, marks.agg(F.sum(F.col("mark").cast("decimal(38,0)"))).first()[0]
        if state == before:
            return marks


def loops(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The nodes that lead back to themselves through other nodes: ``node``, ``loop``.

    Nodes that lead to each other share ``loop``, the number of one of them.
    Every node takes the highest mark that reaches it; those with the same mark
    from which a chain leads back to the marked node form a loop with it. The
    rest is searched again until no link is left.
    """
    found = []
    left = _between_loops(links.filter("up <> down").distinct(), scratch)
    while not left.isEmpty():
        marks = _highest_before(left, scratch)
        above = marks.select(F.col("node").alias("up"), "mark")
        below = marks.select(F.col("node").alias("down"), "mark")
        same = scratch.save(left.join(above, "up").join(below, ["down", "mark"]).select("up", "down", "mark"))
        members, n = marks.filter("node = mark"), 0
        while True:
            back = same.join(members.select(F.col("node").alias("down")), "down", "left_semi")
            members = scratch.save(members.union(back.select(F.col("up").alias("node"), "mark")).distinct())
            before, n = n, members.count()
            if n == before:
                break
        found.append(members)
        rest = same.join(members.select(F.col("node").alias("up")), "up", "left_anti")
        rest = rest.join(members.select(F.col("node").alias("down")), "down", "left_anti")
        left = _between_loops(rest.select("up", "down"), scratch)
    if not found:
        return links.select(F.col("up").alias("node"), F.col("up").alias("loop")).limit(0)
    every = reduce(DataFrame.union, found)
    # A node between two loops is marked too, but is alone with its mark.
    several = every.groupBy("mark").count().filter("count > 1")
    return every.join(several, "mark", "left_semi").select("node", F.col("mark").alias("loop"))


def levels(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The length of the longest chain that ends at each node: ``node``, ``level``; others have level 0.

    ``links`` must be free of loops.
    """
    reached, level = [], 0
    left = links.select("up", "down").distinct()
    while True:
        level += 1
        below = scratch.save(left.select(F.col("down").alias("node")).distinct())
        reached.append(below.withColumn("level", F.lit(level)))
        if below.isEmpty():
            return reduce(DataFrame.union, reached).groupBy("node").agg(F.max("level").alias("level"))
        left = scratch.save(left.join(below.withColumnRenamed("node", "up"), "up", "left_semi"))


def chains(links: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs of nodes joined by chains: ``up``, ``down``, ``quantity``, ``unknown``.

    ``links`` carries ``quantity`` and ``unknown`` and must be free of loops.
    ``quantity`` of a pair sums, over all chains, the product of their links'
    quantities; ``unknown`` is true where any link of a chain has it.
    """

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("up", "down").agg(
            F.sum("quantity").alias("quantity"), F.bool_or("unknown").alias("unknown")
        )

    single = scratch.save(summed(links))
    lengths = [single]
    further = single.select(
        F.col("up").alias("middle"), "down", F.col("quantity").alias("_times"), F.col("unknown").alias("_unknown")
    )
    while not lengths[-1].isEmpty():
        longer = lengths[-1].withColumnRenamed("down", "middle").join(further, "middle")
        longer = longer.select(
            "up",
            "down",
            (F.col("quantity") * F.col("_times")).alias("quantity"),
            (F.col("unknown") | F.col("_unknown")).alias("unknown"),
        )
        lengths.append(scratch.save(summed(longer)))
    return summed(reduce(DataFrame.union, lengths))
