"""Y2 costing: line costs, defect costs, volume costs and the quote-group roll-up.

Each step takes BOM lines (the full ``pri`` columns) and returns them with the
step applied and a boolean marker column saying which lines it rewrote. The
steps chain: each reads the lines as the previous step left them.

Per-group values (the defect base and the roll-up total) come from grouped
aggregations, which combine partial sums on the map side, and are attached
to the lines with one hot-key-safe join. No window over the quote key is
used, so a quote group holding a large share of all lines never lands in a
single task.

:func:`recost` runs all four steps with a single join back to the lines: the
defect base depends only on step-1 costs, and the roll-up total can be
summed from step-1 and volume costs plus, for defect lines, the base times
their factor, grouped by (quote group, factor) before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomcost.functions.joins import attach_per_key
from bomcost.functions.money import AMOUNT, checked_divide, factor, per_foot, r6, times_factor
from bomcost.functions.rules import (
    DEFECT_RATE,
    K5,
    MODE_Y2,
    VOLUME_SUFFIX,
    all_not_null,
    differs,
    in_y2_defect_base,
    is_feet,
    is_mode,
    is_ordinary,
    part_ends,
    part_starts,
)
from bomcost.operators.common import any_marker, update_where

STEP_LINE_COST = "step_line_cost"
STEP_DEFECT_COST = "step_defect_cost"
STEP_VOLUME_COST = "step_volume_cost"
STEP_ROLLUP = "step_rollup"
Y2_STEPS = [STEP_LINE_COST, STEP_DEFECT_COST, STEP_VOLUME_COST, STEP_ROLLUP]

LINE_ID = "pri_nbr"


def _k5_ok() -> Column:
    return all_not_null(*K5)


def _is_defect() -> Column:
    return is_mode(MODE_Y2) & part_starts(DEFECT_RATE) & _k5_ok()


def _is_volume() -> Column:
    return is_mode(MODE_Y2) & part_ends(VOLUME_SUFFIX)


def flips_flag() -> Column:
    """Lines that both the defect and the volume step may price: a further re-cost can set their flag anew."""
    return _is_defect() & _is_volume()


def _volume_price(zero_quantity: str = "fail") -> Column:
    """``r6(price / qty)``, evaluated on volume lines only.

    A zero quantity fails the job (``zero_quantity="fail"``, the default) or
    gives NULL, which leaves the line unchanged (``zero_quantity="null"``).
    """
    if zero_quantity == "null":
        price = F.try_divide(F.col("pri_tbprice"), F.col("pri_perqty"))
    else:
        price = checked_divide(F.col("pri_tbprice"), F.col("pri_perqty"), "a volume line (price / qty)")
    return F.when(_is_volume(), r6(price))


def _changes(old: Column, new: Column, repair_nulls: bool) -> Column:
    """A step rewrites a value that differs; with ``repair_nulls`` also a NULL one."""
    cond = differs(old, new)
    if repair_nulls:
        cond = cond | (old.isNull() & new.isNotNull())
    return cond


def _rollup_total(total: Column) -> Column:
    t = total.cast(AMOUNT)
    return F.when(is_feet(), r6(per_foot(t))).otherwise(r6(t))


def _rollup_target(repair_nulls: bool = False) -> Column:
    target = is_mode(MODE_Y2) & _k5_ok()
    return target if repair_nulls else target & F.col("pri_clcost").isNotNull()


def line_cost(lines: DataFrame, mode: str, marker: str = STEP_LINE_COST, repair_nulls: bool = False) -> DataFrame:
    """Plain cost ``r6(price x qty)`` on ordinary lines of ``mode`` whose cost differs; flag ``Y``."""
    new = r6(F.col("pri_tbprice") * F.col("pri_perqty"))
    cond = is_mode(mode) & is_ordinary() & _changes(F.col("pri_cost"), new, repair_nulls)
    return update_where(lines, cond, {"pri_cost": new, "pri_costflag": F.lit("Y")}, marker)


def defect_cost(lines: DataFrame, marker: str = STEP_DEFECT_COST, repair_nulls: bool = False) -> DataFrame:
    """Defect-rate lines cost a share of their quote group's eligible sibling cost.

    ``base`` is the sum of costs of Y2 lines in the same quote group (all five
    key values non-NULL) that are not packing, loading, freight, defect or
    adjustment parts and not volume parts. A defect line's cost becomes
    ``r6(base x price x qty)`` where its rounded cost differs; flag ``Y``.
    """
    per_k5 = (
        lines.filter(_k5_ok())
        .groupBy(*K5)
        .agg(
            F.sum(F.when(is_mode(MODE_Y2) & in_y2_defect_base(), F.col("pri_cost"))).alias("_base"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    j = attach_per_key(lines, per_k5, K5, "_rows", salt_from=LINE_ID)
    new = F.when(_is_defect(), r6(times_factor(F.col("_base"), factor(F.col("pri_tbprice"), F.col("pri_perqty")))))
    cond = _is_defect() & _changes(r6(F.col("pri_cost")), new, repair_nulls)
    return update_where(j, cond, {"pri_cost": new, "pri_costflag": F.lit("Y")}, marker).drop("_base")


def volume_cost(
    lines: DataFrame, marker: str = STEP_VOLUME_COST, repair_nulls: bool = False, zero_quantity: str = "fail"
) -> DataFrame:
    """Volume lines (part ending 才) cost ``r6(price / qty)``; the flag is left alone.

    A zero quantity on such a line fails the job with a division error; the
    division is evaluated only on volume lines.
    """
    new = _volume_price(zero_quantity)
    cond = _is_volume() & _changes(F.col("pri_cost"), new, repair_nulls)
    return update_where(lines, cond, {"pri_cost": new}, marker)


def rollup(lines: DataFrame, marker: str = STEP_ROLLUP, repair_nulls: bool = False) -> DataFrame:
    """Store the quote-group total on each Y2 line; flag ``N``.

    ``T`` sums costs of lines of every mode in the same quote group (all five
    key values non-NULL). The new total is ``r6(T / 3.28084)`` on lines whose
    unit is exactly ``Feet``, else ``r6(T)``; a line changes where its stored
    total differs. NULL keys, NULL ``T`` or a NULL stored total never change.
    """
    per_k5 = (
        lines.filter(_k5_ok())
        .groupBy(*K5)
        .agg(F.sum("pri_cost").alias("_total"), F.count(F.lit(1)).alias("_rows"))
    )
    j = attach_per_key(lines, per_k5, K5, "_rows", salt_from=LINE_ID)
    new = F.when(_rollup_target(repair_nulls), _rollup_total(F.col("_total")))
    cond = _rollup_target(repair_nulls) & _changes(F.col("pri_clcost"), new, repair_nulls)
    return update_where(j, cond, {"pri_clcost": new, "pri_costflag": F.lit("N")}, marker).drop("_total")


def _group_values(step1: DataFrame, zero_quantity: str = "fail") -> DataFrame:
    """Per quote group: the defect base and the final roll-up total, from step-1 costs.

    Lines whose step-3 cost does not depend on the base (all but defect lines
    with a cost, unless a volume price overrides it) contribute their own
    cost; the others are grouped by (quote group, factor) and contribute
    ``r6(base x factor)`` each, or their own cost when the base or factor is
    NULL.
    """
    cost1 = F.col("pri_cost")
    volume = _volume_price(zero_quantity)
    overridden = _is_volume() & volume.isNotNull()
    dependent = _is_defect() & cost1.isNotNull() & ~overridden
    local = F.when(overridden & cost1.isNotNull(), volume).otherwise(cost1)
    lines = step1.filter(_k5_ok()).withColumns(
        {"_dependent": dependent, "_local": local, "_factor": factor(F.col("pri_tbprice"), F.col("pri_perqty"))}
    )
    per_k5 = lines.groupBy(*K5).agg(
        F.sum(F.when(is_mode(MODE_Y2) & in_y2_defect_base(), cost1)).alias("_base"),
        F.sum(F.when(~F.col("_dependent"), F.col("_local"))).alias("_local_sum"),
        F.count_if(~F.col("_dependent") & F.col("_local").isNotNull()).alias("_local_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_factor = (
        lines.filter(F.col("_dependent"))
        .groupBy(*K5, "_factor")
        .agg(F.count(F.lit(1)).alias("_m"), F.sum(cost1).alias("_own"))
    )
    bases = per_k5.select(*K5, "_base")
    contributions = per_factor.join(bases, K5, "inner").select(
        *K5,
        F.when(
            F.col("_base").isNotNull() & F.col("_factor").isNotNull(),
            F.col("_m") * r6(times_factor(F.col("_base"), F.col("_factor"))),
        )
        .otherwise(F.col("_own"))
        .alias("_c"),
        "_m",
    )
    dependent_sums = contributions.groupBy(*K5).agg(F.sum("_c").alias("_dep_sum"), F.sum("_m").alias("_dep_n"))
    out = per_k5.join(dependent_sums, K5, "left")
    has_value = (F.col("_local_n") + F.coalesce(F.col("_dep_n"), F.lit(0))) > 0
    total = F.coalesce(F.col("_local_sum"), F.lit(0)) + F.coalesce(F.col("_dep_sum"), F.lit(0))
    return out.select(*K5, "_base", F.when(has_value, total).alias("_total"), "_rows")


def recost(lines: DataFrame, repair_nulls: bool = False, zero_quantity: str = "fail") -> DataFrame:
    """The four Y2 steps in order, each on the previous output, plus ``changed``.

    Equivalent to ``rollup(volume_cost(defect_cost(line_cost(lines, 'Y2'))))``
    with a single join of the Y2 lines to their quote-group values. By default a
    NULL stored cost or total is never rewritten; ``repair_nulls=True`` fills
    them too and runs the steps one after another. ``zero_quantity="null"``
    leaves a volume line with a zero quantity unchanged instead of failing.
    """
    if repair_nulls:
        out = rollup(
            volume_cost(
                defect_cost(line_cost(lines, MODE_Y2, repair_nulls=True), repair_nulls=True),
                repair_nulls=True,
                zero_quantity=zero_quantity,
            ),
            repair_nulls=True,
        )
        return out.withColumn("changed", any_marker(Y2_STEPS))
    step1 = line_cost(lines, MODE_Y2)
    values = _group_values(step1, zero_quantity)
    j = attach_per_key(step1, values, K5, "_rows", salt_from=LINE_ID, only=is_mode(MODE_Y2) & _k5_ok())
    new2 = F.when(_is_defect(), r6(times_factor(F.col("_base"), factor(F.col("pri_tbprice"), F.col("pri_perqty")))))
    step2 = update_where(
        j, _is_defect() & differs(r6(F.col("pri_cost")), new2), {"pri_cost": new2, "pri_costflag": F.lit("Y")},
        STEP_DEFECT_COST,
    )
    step3 = volume_cost(step2, zero_quantity=zero_quantity)
    new4 = F.when(_rollup_target(), _rollup_total(F.col("_total")))
    step4 = update_where(
        step3, _rollup_target() & differs(F.col("pri_clcost"), new4),
        {"pri_clcost": new4, "pri_costflag": F.lit("N")}, STEP_ROLLUP,
    )
    return step4.drop("_base", "_total").withColumn("changed", any_marker(Y2_STEPS))


def rollup_preview(lines: DataFrame) -> DataFrame:
    """Lines the roll-up would rewrite, with old and new totals; nothing is written."""
    after = rollup(lines.withColumn("old_clcost", F.col("pri_clcost")))
    return after.filter(F.col(STEP_ROLLUP)).select(
        "pri_nbr", "pri_customerid", "pri_assy", "old_clcost", F.col("pri_clcost").alias("new_clcost")
    )
