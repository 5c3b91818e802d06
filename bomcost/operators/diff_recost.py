"""Re-cost only the assemblies that changed between two BOM snapshots.

The roll-up of an assembly depends only on that assembly's lines, so
restricting the lines to the changed keys with a semi-join before any costing
gives exactly the full-table result for those keys, at a fraction of the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.functions.joins import rows_of_keys
from bomcost.functions.rules import K2, MODE_Y1, all_not_null, mode_filter
from bomcost.operators import diff, y1


def changed_keys(new: DataFrame, old: DataFrame) -> DataFrame:
    """Changed keys with both values non-NULL."""
    return diff.changed_groups(new, old).filter(all_not_null(*K2))


def restrict(lines: DataFrame, keys: DataFrame) -> DataFrame:
    return rows_of_keys(lines, keys, K2, salt_from="pri_nbr")


def recost_changed_by_key(new: DataFrame, keys: DataFrame) -> DataFrame:
    """Per changed key: its current Y1 lines and Y1 roll-up drift (Y1 units)."""
    scoped = restrict(new, keys)
    drift = y1.rollup_drift_by_key(scoped, units_from_y1_only=True)
    rows = scoped.filter(mode_filter(MODE_Y1)).groupBy(*K2).agg(F.count(F.lit(1)).alias("new_y1_rows"))
    out = keys.select(*K2).join(rows, K2, "left").join(drift, K2, "left")
    return out.select(
        *K2,
        F.coalesce(F.col("new_y1_rows"), F.lit(0)).cast("bigint").alias("new_y1_rows"),
        F.coalesce(F.col("drift_rows"), F.lit(0)).cast("bigint").alias("drift_rows"),
    )


def recost_changed_summary(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row: number of changed keys and their total Y1 roll-up drift."""
    keys = changed_keys(new, old)
    drift = y1.rollup_drift(restrict(new, keys), units_from_y1_only=True)
    count = keys.agg(F.count(F.lit(1)).cast("bigint").alias("changed_groups"))
    # Two one-row results side by side: stack them and fold into one row (no join).
    stacked = count.select(F.lit("changed_groups").alias("_k"), F.col("changed_groups").alias("_v")).unionByName(
        drift.select(F.lit("drift_rows").alias("_k"), F.col("drift_rows").alias("_v"))
    )
    return stacked.agg(
        F.max(F.when(F.col("_k") == "changed_groups", F.col("_v"))).alias("changed_groups"),
        F.max(F.when(F.col("_k") == "drift_rows", F.col("_v"))).alias("drift_rows"),
    )


def scoped_drift_check(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per changed key: its Y1 drift costed from the changed keys alone, and from all lines.

    An assembly's cost depends on its own lines only, so both must agree.
    """
    keys = changed_keys(new, old)
    scoped = y1.rollup_drift_by_key(restrict(new, keys), units_from_y1_only=True)
    full = y1.rollup_drift_by_key(new, units_from_y1_only=True)
    both = (
        keys.select(*K2)
        .join(scoped.withColumnRenamed("drift_rows", "scoped"), K2, "left")
        .join(full.withColumnRenamed("drift_rows", "full"), K2, "left")
    )
    scoped_rows, full_rows = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("scoped", "full"))
    return both.select(
        *K2,
        scoped_rows.alias("scoped_drift_rows"),
        full_rows.alias("full_drift_rows"),
        (scoped_rows == full_rows).alias("agrees"),
    )
