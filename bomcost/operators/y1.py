"""Y1 costing: line costs, defect costs and the four-term material roll-up.

Everything is per price key K2 and all sums cover Y1 lines only. The roll-up
value of an assembly is ``c1 + c2 + c3 + c4``, divided by 3.28084 for lines
whose unit is ``Feet``:

* ``c1`` (defect term): the cost of the assembly's non-defect lines times each
  distinct defect (price, quantity) pair, times the number of defect lines
  sharing that pair;
* ``c2`` (material term): total cost over total quantity of plain material
  lines (not defect, processing or braiding);
* ``c3`` / ``c4``: total cost of processing / braiding lines.

A missing term makes the value NULL, so such an assembly is skipped. Several
defect pairs or several units give several candidates, which is a conflict.

The terms come from one grouped aggregation per assembly with conditional
sums (partial aggregation runs map-side, so a huge assembly is reduced before
the shuffle) and one aggregation of defect pairs. Nothing collects an
assembly's lines into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.functions.joins import attach_per_key
from bomcost.functions.money import AMOUNT, EXACT, TERM, checked_divide, exact_product, per_foot, r6
from bomcost.functions.rules import (
    BRAIDING,
    DEFECT,
    DEFECT_RATE,
    K2,
    MODE_Y1,
    PROCESSING,
    all_not_null,
    differs,
    is_feet,
    is_mode,
    mode_filter,
    part_starts,
    true,
)
from bomcost.operators.common import any_marker, update_where
from bomcost.operators.y2 import line_cost

LINE_ID = "pri_nbr"
STEP_LINE_COST = "step_line_cost"
STEP_DEFECT_COST = "step_defect_cost"
STEP_ROLLUP = "step_rollup"
CONFLICT_DEFECT = "conflict_defect"
CONFLICT_ROLLUP = "conflict_rollup"


def _part() -> F.Column:
    return F.col("pri_part")


def _k2_ok() -> F.Column:
    return all_not_null(*K2)


def _non_defect() -> F.Column:
    return true(_part().isNotNull() & ~_part().startswith(DEFECT))


def _material() -> F.Column:
    prefix = F.substring(_part(), 1, 2)
    return true(_part().isNotNull() & ~prefix.isin(DEFECT, PROCESSING, BRAIDING))


def term_aggregates(lines: DataFrame, units_from_y1_only: bool) -> DataFrame:
    """One row per K2 (NULL values form their own group) with every roll-up input.

    Columns: unit-bearing line count and Feet flags, Y1 line count, the
    non-defect base ``s`` and its line count, material cost and quantity sums,
    processing and braiding sums with their line counts, and the number of
    defect lines.
    """
    y1 = is_mode(MODE_Y1)
    unit_line = y1 if units_from_y1_only else F.lit(True)
    cost = F.col("pri_cost")

    def y1_sum(cond: F.Column, col: F.Column = cost) -> F.Column:
        return F.sum(F.when(y1 & cond, col))

    def y1_count(cond: F.Column) -> F.Column:
        return F.count_if(y1 & cond)

    return lines.groupBy(*K2).agg(
        F.count(F.lit(1)).alias("lines_total"),
        F.count_if(unit_line).alias("unit_lines"),
        F.count_if(unit_line & is_feet()).alias("feet_lines"),
        F.count_if(unit_line & ~is_feet()).alias("other_unit_lines"),
        F.count_if(y1).alias("y1_lines"),
        y1_sum(_non_defect()).alias("s"),
        y1_count(_non_defect()).alias("s_lines"),
        y1_sum(_material()).alias("mat_cost"),
        y1_sum(_material(), F.col("pri_perqty")).alias("mat_qty"),
        y1_count(_material()).alias("mat_lines"),
        y1_sum(part_starts(PROCESSING)).alias("c3"),
        y1_count(part_starts(PROCESSING)).alias("proc_lines"),
        y1_sum(part_starts(BRAIDING)).alias("c4"),
        y1_count(part_starts(BRAIDING)).alias("braid_lines"),
        y1_count(part_starts(DEFECT)).alias("defect_lines_total"),
    )


def defect_pairs(lines: DataFrame, prefix: str = DEFECT) -> DataFrame:
    """Distinct (K2, price, qty) of Y1 defect lines with non-NULL keys, and how many share each."""
    return (
        lines.filter(mode_filter(MODE_Y1) & part_starts(prefix) & _k2_ok())
        .groupBy(*K2, F.col("pri_tbprice").alias("defect_price"), F.col("pri_perqty").alias("defect_qty"))
        .agg(F.count(F.lit(1)).alias("defect_lines"))
    )


def _clsum(s: F.Column) -> F.Column:
    """``defect_lines x s x price x qty``, exact."""
    amount = (s * F.col("defect_lines")).cast(AMOUNT)
    return exact_product(amount, F.col("defect_price"), F.col("defect_qty")).cast(EXACT)


def defect_term_rows(agg: DataFrame, pairs: DataFrame) -> DataFrame:
    """Term c1: one row per group and defect pair; a group without pairs gets one NULL row.

    Groups are the K2 values that have non-defect Y1 lines. Pairs join only on
    non-NULL keys, so a group with a NULL key value gets the NULL row.
    """
    groups = agg.filter(F.col("s_lines") > 0).select(*K2, "s", "defect_lines_total")
    with_pairs = attach_per_key(
        pairs, groups.filter(F.col("defect_lines_total") > 0), K2, "defect_lines_total", how="inner"
    )
    with_pairs = with_pairs.select(*K2, "defect_price", "defect_qty", "defect_lines", _clsum(F.col("s")).alias("clsum"))
    no_pairs = groups.filter(~true(F.col("defect_lines_total") > 0) | ~_k2_ok()).select(
        *K2,
        F.lit(None).cast("decimal(18,6)").alias("defect_price"),
        F.lit(None).cast("decimal(18,6)").alias("defect_qty"),
        F.lit(0).cast("bigint").alias("defect_lines"),
        F.lit(None).cast(EXACT).alias("clsum"),
    )
    return with_pairs.unionByName(no_pairs)


def defect_term(lines: DataFrame) -> DataFrame:
    """Term c1 rows (see ``defect_term_rows``)."""
    return defect_term_rows(term_aggregates(lines, True), defect_pairs(lines))


def material_term(lines: DataFrame) -> DataFrame:
    """Term c2: total cost over total quantity of plain material lines, per K2."""
    agg = term_aggregates(lines, True).filter(F.col("mat_lines") > 0)
    # Reported as a double: a decimal quotient would lose the digits of tiny values.
    cost, qty = F.col("mat_cost").cast("double"), F.col("mat_qty").cast("double")
    return agg.select(*K2, checked_divide(cost, qty, "a material term (cost / quantity)").alias("a1"))


def _a1() -> F.Column:
    return checked_divide(
        F.col("mat_cost").cast(AMOUNT), F.col("mat_qty").cast(AMOUNT), "a material term (cost / quantity)"
    )


def process_term(lines: DataFrame) -> DataFrame:
    """Term c3: total cost of processing lines, per K2 having such a line."""
    agg = term_aggregates(lines, True).filter(F.col("proc_lines") > 0)
    return agg.select(*K2, F.col("c3").cast("decimal(38,6)").alias("cost"))


def braid_term(lines: DataFrame) -> DataFrame:
    """Term c4: total cost of braiding lines, per K2 having such a line."""
    agg = term_aggregates(lines, True).filter(F.col("braid_lines") > 0)
    return agg.select(*K2, F.col("c4").cast("decimal(38,6)").alias("cost"))


def material_candidates(lines: DataFrame, units_from_y1_only: bool = False) -> DataFrame:
    """Distinct exact material-cost candidates per K2 (``material_cost`` as ``decimal(38,18)``).

    Unit-bearing lines are lines of any mode, or only Y1 lines when
    ``units_from_y1_only``. Each K2 with unit-bearing lines yields one value per
    c1 row and per unit kind (Feet or other) present; NULL is a value. Also
    carries ``y1_lines`` for joining back.
    """
    base = term_aggregates(lines, units_from_y1_only).filter(F.col("unit_lines") > 0)
    # A key takes a c1 for each of its defect pairs, or a NULL c1. The lines are summed up once for all terms.
    with_c1 = base.join(defect_pairs(lines), K2, "left")
    c1 = F.when((F.col("s_lines") > 0) & F.col("defect_lines").isNotNull(), _clsum(F.col("s")))
    c2 = F.when(F.col("mat_lines") > 0, _a1())
    c3 = F.when(F.col("proc_lines") > 0, F.col("c3"))
    c4 = F.when(F.col("braid_lines") > 0, F.col("c4"))
    value = F.when(
        _k2_ok(),
        c1.cast(TERM) + c2.cast(TERM) + c3.cast(TERM) + c4.cast(TERM),
    )
    units = F.filter(
        F.array(
            F.when(F.col("feet_lines") > 0, F.lit(True)),
            F.when(F.col("other_unit_lines") > 0, F.lit(False)),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = with_c1.select(*K2, "y1_lines", "lines_total", value.alias("_v"), F.explode(units).alias("_feet"))
    material = F.when(F.col("_feet"), per_foot(F.col("_v"))).otherwise(F.col("_v")).cast(EXACT)
    return exploded.select(*K2, "y1_lines", "lines_total", material.alias("material_cost")).distinct()


def material_cost(lines: DataFrame, units_from_y1_only: bool = False) -> DataFrame:
    """The material-cost candidates reported as doubles."""
    return material_candidates(lines, units_from_y1_only).select(
        *K2, F.col("material_cost").cast("double").alias("material_cost")
    )


def rollup_candidates(lines: DataFrame) -> DataFrame:
    """Per non-NULL K2: number of distinct rounded candidates, the smallest, and the K2's line count."""
    cands = material_candidates(lines, False).filter(_k2_ok())
    rounded = F.when(F.col("material_cost").isNotNull(), r6(F.col("material_cost")))
    return cands.groupBy(*K2).agg(
        F.count_distinct(rounded).alias("_candidates"),
        F.min(rounded).alias("_candidate"),
        F.max("lines_total").alias("_rows"),
    )


def _rollup_step(j: DataFrame, marker: str, conflict: str) -> DataFrame:
    """Apply the roll-up to lines carrying ``_candidates`` and ``_candidate``."""
    target = is_mode(MODE_Y1) & _k2_ok()
    cond = target & true(F.col("_candidates") == 1) & differs(F.col("pri_clcost"), F.col("_candidate"))
    done = update_where(j, cond, {"pri_clcost": F.col("_candidate"), "pri_costflag": F.lit("N")}, marker)
    return done.withColumn(conflict, target & true(F.col("_candidates") > 1)).drop("_candidates", "_candidate")


def _defect_step(j: DataFrame, marker: str, conflict: str) -> DataFrame:
    """Apply the defect cost to lines carrying ``_pairs`` and ``_pair_candidate``."""
    is_defect = is_mode(MODE_Y1) & part_starts(DEFECT_RATE) & _k2_ok()
    cond = is_defect & true(F.col("_pairs") == 1) & differs(F.col("pri_cost"), F.col("_pair_candidate"))
    done = update_where(j, cond, {"pri_cost": F.col("_pair_candidate"), "pri_costflag": F.lit("Y")}, marker)
    return done.withColumn(conflict, is_defect & true(F.col("_pairs") > 1)).drop("_pairs", "_pair_candidate")


def rollup(lines: DataFrame, marker: str = STEP_ROLLUP, conflict: str = CONFLICT_ROLLUP) -> DataFrame:
    """Write each K2's single rounded candidate to its Y1 lines whose total differs; flag ``N``.

    Several candidates: the lines stay and are marked as a conflict. No
    candidate (a missing term): the lines stay, no conflict. Lines of other
    modes never change.
    """
    j = attach_per_key(lines, rollup_candidates(lines), K2, "_rows", salt_from=LINE_ID)
    return _rollup_step(j, marker, conflict)


def defect_cost(lines: DataFrame, marker: str = STEP_DEFECT_COST, conflict: str = CONFLICT_DEFECT) -> DataFrame:
    """Y1 defect-rate lines cost ``r6(m x S x price x qty)`` of their single defect pair.

    ``S`` sums the costs of the K2's other Y1 lines (non-NULL part not starting
    with the defect-rate prefix). Two or more distinct pairs: conflict, lines
    unchanged.
    """
    j = attach_per_key(lines, _defect_cost_inputs(lines), K2, "_rows", salt_from=LINE_ID)
    return _defect_step(j, marker, conflict)


def _defect_cost_inputs(lines: DataFrame) -> DataFrame:
    """Per K2 with defect-rate lines: pair count, the candidate of a single pair, and the K2's line count."""
    y1 = is_mode(MODE_Y1)
    other = true(_part().isNotNull() & ~_part().startswith(DEFECT_RATE))
    base = lines.filter(_k2_ok()).groupBy(*K2).agg(
        F.sum(F.when(y1 & other, F.col("pri_cost"))).alias("_s"),
        F.count_if(y1 & part_starts(DEFECT_RATE)).alias("_defect_lines_total"),
        F.count(F.lit(1)).alias("_rows"),
    ).filter(F.col("_defect_lines_total") > 0)
    pairs = defect_pairs(lines, DEFECT_RATE)
    per_pair = pairs.join(base, K2, "inner").select(
        *K2, _candidate_for_pair(F.col("_s")).alias("_c"), "_rows"
    )
    return per_pair.groupBy(*K2).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.min("_c").alias("_pair_candidate"),
        F.max("_rows").alias("_rows"),
    )


def _candidate_for_pair(s: F.Column) -> F.Column:
    return r6(_clsum(s))


def defect_cost_candidates(lines: DataFrame) -> DataFrame:
    """Every defect-cost candidate: one per K2 and distinct defect-rate pair."""
    y1 = is_mode(MODE_Y1) & _k2_ok()
    other = true(_part().isNotNull() & ~_part().startswith(DEFECT_RATE))
    base = lines.filter(y1).groupBy(*K2).agg(F.sum(F.when(other, F.col("pri_cost"))).alias("_s"))
    pairs = defect_pairs(lines, DEFECT_RATE)
    return pairs.join(base, K2, "inner").select(*K2, _candidate_for_pair(F.col("_s")).alias("candidate"))


def cost_update(lines: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Line cost, then defect cost, then roll-up, each on the previous output.

    The defect step and the roll-up both read only step-1 costs of lines they
    do not rewrite (the roll-up terms never read defect-line costs), so their
    per-assembly inputs come from the step-1 lines and are attached with one
    join. Adds ``changed`` (rewritten by any step) and ``conflict`` (refused by
    the defect step or the roll-up) to every line. The same join attaches the
    other columns of ``marks``, which holds at most one row per assembly.
    """
    step1 = line_cost(lines, MODE_Y1, STEP_LINE_COST)
    rollup_in = rollup_candidates(step1)
    defect_in = _defect_cost_inputs(step1).drop("_rows")
    per_k2 = rollup_in.join(defect_in, K2, "left")
    if marks is not None:
        per_k2 = per_k2.join(marks, K2, "left")
    j = attach_per_key(step1, per_k2, K2, "_rows", salt_from=LINE_ID)
    step3 = _rollup_step(_defect_step(j, STEP_DEFECT_COST, CONFLICT_DEFECT), STEP_ROLLUP, CONFLICT_ROLLUP)
    return step3.withColumns(
        {
            "changed": any_marker([STEP_LINE_COST, STEP_DEFECT_COST, STEP_ROLLUP]),
            "conflict": F.col(CONFLICT_DEFECT) | F.col(CONFLICT_ROLLUP),
        }
    )


def rollup_preview(lines: DataFrame) -> DataFrame:
    """Lines the Y1 roll-up would rewrite, with old and new totals; nothing is written."""
    after = rollup(lines.withColumn("old_clcost", F.col("pri_clcost")))
    return after.filter(F.col(STEP_ROLLUP)).select(
        "pri_nbr", "pri_customerid", "pri_assy", "old_clcost", F.col("pri_clcost").alias("new_clcost")
    )


def _differing_pairs(stored: DataFrame, value: str, cands: DataFrame, candidate: str) -> DataFrame:
    """Per K2 in both tables: ``pairs`` of a stored and a candidate value that differ, neither NULL.

    ``stored`` holds each distinct ``value`` of a K2 with its rows ``_n``.
    """
    mine = stored.groupBy(*K2).agg(F.sum(F.when(F.col(value).isNotNull(), F.col("_n")).otherwise(0)).alias("_lines"))
    theirs = cands.groupBy(*K2).agg(F.count(candidate).alias("_cands"))
    each = cands.groupBy(*K2, F.col(candidate).alias(value)).agg(F.count(F.lit(1)).alias("_same"))
    equal = stored.join(each, [*K2, value]).groupBy(*K2).agg(F.sum(F.col("_n") * F.col("_same")).alias("_equal"))
    both = mine.join(theirs, K2).join(equal, K2, "left")
    return both.select(*K2, (F.col("_lines") * F.col("_cands") - F.coalesce("_equal", F.lit(0))).alias("pairs"))


def rollup_drift_by_key(lines: DataFrame, units_from_y1_only: bool = False) -> DataFrame:
    """Per K2: Y1 lines and (line, candidate) pairs whose stored total differs from r6(candidate).

    Pairs are counted, not built: all pairs of an assembly less those whose
    values are equal.
    """
    totals = (
        lines.filter(mode_filter(MODE_Y1) & _k2_ok())
        .groupBy(*K2, "pri_clcost")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cands = material_candidates(lines, units_from_y1_only).filter(_k2_ok()).select(
        *K2, r6(F.col("material_cost")).alias("_r")
    )
    return _differing_pairs(totals, "pri_clcost", cands, "_r").withColumnRenamed("pairs", "drift_rows")


def rollup_drift(lines: DataFrame, units_from_y1_only: bool = False) -> DataFrame:
    """Count of (Y1 line, candidate) pairs whose stored total differs from the rounded candidate."""
    by_key = rollup_drift_by_key(lines, units_from_y1_only)
    return by_key.agg(F.coalesce(F.sum("drift_rows"), F.lit(0)).cast("bigint").alias("drift_rows"))


def price_table_drift(lines: DataFrame, table: DataFrame, id_col: str, num_col: str, price_col: str) -> DataFrame:
    """Unrounded, NULL-blind count of distinct Y1 totals that differ from a price table."""
    a = lines.filter(mode_filter(MODE_Y1)).select(*K2, "pri_clcost").distinct()
    t = table.select(F.col(id_col).alias("_id"), F.col(num_col).alias("_num"), F.col(price_col).alias("_price"))
    j = a.join(t, (F.col("pri_customerid") == F.col("_id")) & (F.col("pri_assy") == F.col("_num")), "inner")
    return j.agg(F.count_if(differs(F.col("_price"), F.col("pri_clcost"))).cast("bigint").alias("drift_rows"))


def defect_cost_drift(lines: DataFrame) -> DataFrame:
    """Pairs of (defect candidate, Y1 defect-rate line of its K2) whose cost differs."""
    costs = (
        lines.filter(mode_filter(MODE_Y1) & part_starts(DEFECT_RATE) & _k2_ok())
        .groupBy(*K2, "pri_cost")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cands = defect_cost_candidates(lines)
    pairs = _differing_pairs(costs, "pri_cost", cands, "candidate")
    return pairs.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("rows_count"))
