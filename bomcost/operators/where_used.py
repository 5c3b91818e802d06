"""Which assemblies use which: impact of a price, levels of the bill of materials, needed quantities.

An assembly is a pair of item code and assembly code, compared exactly. A link
names the assembly that a BOM line buys, so the line's own assembly uses it.
Links whose line is missing or lacks a code are ignored, repeated links count
once, and assemblies that use each other form a loop, which never fails a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.functions import graph
from bomcost.functions.rules import K2, all_not_null
from bomcost.sources.store import Scratch

BOUGHT = ["asp_id", "asp_vendormaterialno"]


class Structure:
    """The assemblies of a bill of materials, their uses of each other, and the loops among them.

    ``assemblies``: ``node``, ``item_id``, ``assy``. ``uses``: ``up`` (the
    user), ``down`` (the used one), ``quantity``, one row per buying line.
    ``members``: ``node``, ``part`` and ``loop_size``, where assemblies of one loop share
    ``part``; ``loop_size`` is 0 without a loop and 1 where an assembly uses only itself.
    """

    def __init__(self, lines: DataFrame, links: DataFrame):
        self.scratch = Scratch(lines.sparkSession, "where-used")
        buyers = lines.filter(all_not_null("pri_nbr", *K2)).select("pri_nbr", *K2, "pri_perqty")
        bought = links.filter(all_not_null(*BOUGHT)).select("pri_nbr", *BOUGHT).distinct()
        named = self.scratch.save(bought.join(buyers, "pri_nbr"))
        ends = named.select(*K2).union(named.select(*BOUGHT)).distinct().toDF("item_id", "assy")
        self.assemblies = self.scratch.save(ends.select(F.monotonically_increasing_id().alias("node"), "*"))
        up = self.assemblies.toDF("up", *K2)
        down = self.assemblies.toDF("down", *BOUGHT)
        quantity = F.col("pri_perqty").cast("double").alias("quantity")
        self.uses = self.scratch.save(named.join(up, K2).join(down, BOUGHT).select("up", "down", quantity))
        self.members = self.scratch.save(self._members())

    def _members(self) -> DataFrame:
        found = self.scratch.save(graph.loops(self.uses.select("up", "down"), self.scratch))
        sizes = found.groupBy("loop").agg(F.count(F.lit(1)).alias("_size"))
        own = self.uses.filter("up = down").select(F.col("up").alias("node")).distinct().withColumn("_own", F.lit(1))
        return (
            self.assemblies.select("node")
            .join(found.join(sizes, "loop"), "node", "left")
            .join(own, "node", "left")
            .select(
                "node",
                F.coalesce("loop", "node").alias("part"),
                F.coalesce("_size", "_own", F.lit(0)).cast("long").alias("loop_size"),
            )
        )

    def links(self) -> DataFrame:
        """The uses between parts, free of loops; ``unknown`` where the amounts they add up to can't be told."""
        up = self.members.toDF("up", "_up", "_up_size")
        down = self.members.toDF("down", "_down", "_down_size")
        unknown = F.col("quantity").isNull() | (F.col("_up_size") > 0) | (F.col("_down_size") > 0)
        return (
            self.uses.join(up, "up")
            .join(down, "down")
            .filter("_up <> _down")
            .select(F.col("_up").alias("up"), F.col("_down").alias("down"), "quantity", unknown.alias("unknown"))
        )


def where_used_impact(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Per bought assembly, how many assemblies and lines above it a new price would reach."""
    bom = Structure(lines, links)
    per_assembly = lines.filter(all_not_null(*K2)).groupBy(*K2).agg(F.count(F.lit(1)).alias("n_lines"))
    sizes = bom.assemblies.join(per_assembly.toDF("item_id", "assy", "n_lines"), ["item_id", "assy"], "left")
    parts = bom.scratch.save(
        sizes.join(bom.members, "node")
        .groupBy("part")
        .agg(
            F.count(F.lit(1)).alias("n_assemblies"),
            F.sum(F.coalesce("n_lines", F.lit(0))).alias("n_lines"),
            F.max("loop_size").alias("_loop"),
        )
    )
    above = graph.chains(bom.links(), bom.scratch).select(F.col("up").alias("part"), "down")
    # Assemblies in a loop are among their own users.
    above = above.union(parts.filter("_loop > 0").select("part", "part"))
    reached = above.join(parts, "part").groupBy("down").agg(
        F.sum("n_assemblies").alias("all_users"), F.sum("n_lines").alias("affected_lines")
    )
    direct = bom.uses.groupBy("down").agg(F.count_distinct("up").alias("direct_users")).withColumnRenamed("down", "node")
    return (
        direct.join(bom.members, "node")
        .join(reached.withColumnRenamed("down", "part"), "part")
        .join(bom.assemblies, "node")
        .select(
            F.col("item_id").alias("asp_id"),
            F.col("assy").alias("asp_vendormaterialno"),
            "direct_users",
            "all_users",
            "affected_lines",
            (F.col("loop_size") > 0).alias("in_cycle"),
        )
    )


def bom_levels(lines: DataFrame, links: DataFrame) -> DataFrame:
    """The lowest level at which each assembly is used, and the size of its loop.

    Costing from the highest level down to 0 costs every bought assembly
    before those that buy it. Assemblies of a loop share one level.
    """
    bom = Structure(lines, links)
    found = graph.levels(bom.links(), bom.scratch).withColumnRenamed("node", "part")
    level = F.coalesce("level", F.lit(0)).alias("level")
    return (
        bom.members.join(found, "part", "left")
        .join(bom.assemblies, "node")
        .select("item_id", "assy", level, "loop_size")
    )


def quantity_explosion(lines: DataFrame, links: DataFrame) -> DataFrame:
    """How much of each assembly below it one unit of every assembly needs, through all levels.

    NULL where a quantity on the way is missing or a loop makes the need endless.
    """
    bom = Structure(lines, links)
    members = bom.members.select("node", "part")
    pairs = graph.chains(bom.links(), bom.scratch)
    quantity = F.when(~F.col("unknown"), F.col("quantity")).alias("quantity")
    between = (
        pairs.join(members.toDF("user", "up"), "up")
        .join(members.toDF("used", "down"), "down")
        .select("user", "used", quantity)
    )
    looped = bom.members.filter("loop_size > 0").select("node", "part")
    within = looped.toDF("user", "part").join(looped.toDF("used", "part"), "part")
    within = within.select("user", "used", F.lit(None).cast("double").alias("quantity"))
    used = bom.uses.select(F.col("down").alias("user")).distinct().withColumn("_used", F.lit(True))
    return (
        between.union(within)
        .join(bom.assemblies.toDF("user", *K2), "user")
        .join(bom.assemblies.toDF("used", *BOUGHT), "used")
        .join(used, "user", "left")
        .select(*K2, *BOUGHT, "quantity", F.col("_used").isNull().alias("is_top"))
    )
