"""Diagnostic reports on the Y1 roll-up: pending steps, skipped keys, stage sizes, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.functions.joins import top
from bomcost.functions.money import r6
from bomcost.functions.rules import DEFECT_RATE, K2, MODE_Y1, all_not_null, mode_filter
from bomcost.operators.diff import order_k2
from bomcost.operators import y1
from bomcost.operators.common import labelled_counts
from bomcost.sources.store import Scratch



def _count_row(df: DataFrame, name: str, col: str = "rows_count") -> DataFrame:
    return df.select(F.lit(name).alias("step_name"), F.col(col).cast("bigint").alias("rows_count"))


def pending_steps(pri: DataFrame, asp: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Rows each of the five Y1 update steps would change, all on the same unchanged input.

    The lines are read once: a narrow copy, with parts cut to the prefixes that
    the later steps test, serves all five counts.
    """
    marked = y1.line_cost(pri.withColumn("_cost", F.col("pri_cost")), MODE_Y1, "_m")
    kept = [*K2, "pri_newcostchk", "pri_um", "pri_tbprice", "pri_perqty", "pri_clcost", "_m"]
    cut = {"pri_cost": F.col("_cost"), "pri_part": F.substring("pri_part", 1, len(DEFECT_RATE))}
    pri = Scratch(pri.sparkSession, "pending-steps").save(
        marked.select(*kept, *(value.alias(name) for name, value in cut.items()))
    )
    step1 = labelled_counts(pri, {"step1_rows": F.col("_m")}, "step_name", "rows_count")
    step2 = _count_row(y1.defect_cost_drift(pri), "step2_rows")
    step3 = _count_row(y1.rollup_drift(pri, units_from_y1_only=False), "step3_rows", "drift_rows")
    step4 = _count_row(
        y1.price_table_drift(pri, asp, "asp_id", "asp_vendormaterialno", "asp_purprice"), "step4_rows", "drift_rows"
    )
    step5 = _count_row(
        y1.price_table_drift(pri, aspnum, "aspnum_id", "aspnum_num", "aspnum_price"), "step5_rows", "drift_rows"
    )
    return step1.unionByName(step2).unionByName(step3).unionByName(step4).unionByName(step5)


def skipped_keys(pri: DataFrame) -> DataFrame:
    """Y1 assemblies whose material-cost candidates are all NULL, with which terms exist."""
    agg = y1.term_aggregates(pri, units_from_y1_only=False).filter(
        all_not_null(*K2) & (F.col("y1_lines") > 0)
    )
    c1 = (
        y1.defect_term_rows(agg, y1.defect_pairs(pri))
        .groupBy(*K2)
        .agg(F.count_if(F.col("clsum").isNotNull()).alias("_c1_rows"))
    )
    cands = (
        y1.material_candidates(pri, units_from_y1_only=False)
        .groupBy(*K2)
        .agg(F.count_if(F.col("material_cost").isNotNull()).alias("_nonnull"))
    )
    skipped = agg.join(cands, K2, "inner").filter(F.col("_nonnull") == 0).join(c1, K2, "left")
    return skipped.select(
        *K2,
        F.col("y1_lines").cast("bigint").alias("y1_rows"),
        F.coalesce(F.col("_c1_rows") > 0, F.lit(False)).alias("has_c1"),
        ((F.col("mat_lines") > 0) & F.col("mat_cost").isNotNull() & F.col("mat_qty").isNotNull()).alias("has_c2"),
        ((F.col("proc_lines") > 0) & F.col("c3").isNotNull()).alias("has_c3"),
        ((F.col("braid_lines") > 0) & F.col("c4").isNotNull()).alias("has_c4"),
    )


def _stage(df: DataFrame, item: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct(F.col("pri_customerid"), F.col("pri_assy")).alias("group_count"),
    ).select(F.lit(item).alias("item"), "rows_count", "group_count")


def stage_cardinalities(pri: DataFrame) -> DataFrame:
    """Rows and keys in each of the six roll-up stages (Y1 units only, as the diagnostics do)."""
    agg = y1.term_aggregates(pri, units_from_y1_only=True)
    stages = [
        _stage(pri.filter(mode_filter(MODE_Y1)), "c_rows"),
        _stage(y1.defect_term_rows(agg, y1.defect_pairs(pri)), "c1_rows"),
        _stage(agg.filter(F.col("mat_lines") > 0), "c2_rows"),
        _stage(agg.filter(F.col("proc_lines") > 0), "c3_rows"),
        _stage(agg.filter(F.col("braid_lines") > 0), "c4_rows"),
        _stage(y1.material_candidates(pri, units_from_y1_only=True), "ab_rows"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out


def mixed_units(pri: DataFrame, n: int = 50) -> DataFrame:
    """Y1 assemblies using more than one unit, most lines first."""
    g = (
        pri.filter(mode_filter(MODE_Y1))
        .groupBy(*K2)
        .agg(F.count(F.lit(1)).alias("c_rows"), F.count_distinct("pri_um").alias("distinct_um"))
        .filter(F.col("distinct_um") > 1)
    )
    return top(g, n, [F.col("c_rows").desc(), *order_k2()])


def multiple_defect_rates(pri: DataFrame, n: int = 50) -> DataFrame:
    """Y1 assemblies with more than one defect-term row."""
    g = (
        y1.defect_term(pri)
        .groupBy(*K2)
        .agg(F.count(F.lit(1)).alias("c1_rows"), F.count_distinct(r6(F.col("clsum"))).alias("distinct_clsum"))
        .filter(F.col("c1_rows") > 1)
    )
    return top(g, n, [F.col("c1_rows").desc(), *order_k2()])


def ambiguous_material_cost(pri: DataFrame, n: int = 50) -> DataFrame:
    """Y1 assemblies with several material-cost candidates (Y1 units), with their range."""
    g = (
        y1.material_candidates(pri, units_from_y1_only=True)
        .groupBy(*K2)
        .agg(
            F.count(F.lit(1)).alias("ab_rows"),
            F.count_distinct(r6(F.col("material_cost"))).alias("distinct_material_cost"),
            F.min("material_cost").cast("double").alias("min_material_cost"),
            F.max("material_cost").cast("double").alias("max_material_cost"),
        )
        .filter((F.col("ab_rows") > 1) | (F.col("distinct_material_cost") > 1))
    )
    return top(g, n, [F.col("ab_rows").desc(), *order_k2()])
