"""Keys of a price table that are one typing error away from a costed assembly without a price row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomcost.functions.rules import K2, MODE_Y1, MODE_Y2, all_not_null
from bomcost.operators.checks import PRICE_TABLES


def even(c: str | Column) -> Column:
    """A key value without outer spaces, with A-Z as a-z."""
    return F.translate(F.trim(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shortened(value: Column) -> Column:
    """``value`` and every text that leaves out one of its characters."""
    positions = F.filter(F.sequence(F.lit(0), F.length(value)), lambda i: i > 0)
    without = F.transform(positions, lambda i: F.concat(F.substr(value, F.lit(1), i - 1), F.substr(value, i + 1)))
    return F.array_distinct(F.concat(F.array(value), without))


def one_error_apart(a: Column, b: Column) -> Column:
    """One character added, left out or replaced, or two unequal neighbours swapped."""
    edits = F.levenshtein(a, b, 2)
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a)),
        lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))
        == b,
    )
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & swapped)


def _indexed(keys: DataFrame, first: str, second: str) -> DataFrame:
    """Each key once for every text that one of its values can become by losing a character.

    Two keys that are one error apart meet at one of these texts at least, so
    they are found by an equi-join. Only keys within two errors can meet.
    """
    keys = keys.withColumns({"_first": even(first), "_second": even(second)})

    def entries(kept: str, changed: str, side: int) -> Column:
        return F.transform(
            shortened(F.col(changed)),
            lambda text: F.struct(F.lit(side).alias("_side"), F.col(kept).alias("_kept"), text.alias("_text")),
        )

    every = F.concat(entries("_first", "_second", 1), entries("_second", "_first", 2))
    return keys.select("*", F.inline(every))


def mistyped_keys(lines: DataFrame, asp: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Costed assemblies without a row in a price table, with each key there that is one typing error away.

    Letter case and outer spaces are evened out first. ``in_use`` tells that
    some line has exactly the near key, which is then probably right as it stands.
    """
    keyed = lines.filter(all_not_null(*K2))
    assemblies = keyed.groupBy(*K2).agg(F.bool_or(F.coalesce(F.col("pri_newcostchk").isin(MODE_Y1, MODE_Y2), F.lit(False))).alias("costed"))

    def found(table: DataFrame, target: str) -> DataFrame:
        id_col, num_col, _ = PRICE_TABLES[target]
        keys = table.select(F.col(id_col).alias("near_id"), F.col(num_col).alias("near_assy")).distinct()
        exact = (F.col("pri_customerid") == F.col("near_id")) & (F.col("pri_assy") == F.col("near_assy"))
        absent = assemblies.filter("costed").select(*K2).join(keys, exact, "left_anti")
        near = _indexed(keys, "near_id", "near_assy").withColumnsRenamed({"_first": "_near_first", "_second": "_near_second"})
        pairs = _indexed(absent, *K2).join(near, ["_side", "_kept", "_text"])
        apart = F.when(F.col("_side") == 1, one_error_apart(F.col("_second"), F.col("_near_second"))).otherwise(
            one_error_apart(F.col("_first"), F.col("_near_first"))
        )
        return pairs.filter(apart).select(F.lit(target).alias("target_table"), *K2, "near_id", "near_assy").distinct()

    near = found(asp, "asp").unionByName(found(aspnum, "aspnum"))
    used = assemblies.select(F.col("pri_customerid").alias("near_id"), F.col("pri_assy").alias("near_assy"), F.lit(True).alias("_used"))
    return near.join(used, ["near_id", "near_assy"], "left").select(
        "target_table", *K2, "near_id", "near_assy", F.col("_used").isNotNull().alias("in_use")
    )
