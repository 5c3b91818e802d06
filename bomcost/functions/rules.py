"""Line classes and fixed labels of the costing rules.

The Chinese literals are data values that appear in the BOM tables and must
match exactly (code point by code point, case and spaces included). A test on
a NULL part or first name is never true, so such a line belongs to no class
that needs a positive match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Costing modes stored in pri_newcostchk.
MODE_Y1 = "Y1"
MODE_Y2 = "Y2"

# Part-name prefixes and suffix that select a cost rule:
# 不良率 defect rate, 不良 any defect, 佣金 commission, 加工 processing,
# 編織 braiding; suffix 才 a volume unit.
DEFECT_RATE = "不良率"
DEFECT = "不良"
COMMISSION = "佣金"
PROCESSING = "加工"
BRAIDING = "編織"
VOLUME_SUFFIX = "才"
# First-name prefix of "other" lines, which are never re-costed: 其.
OTHER_CATEGORY = "其"
# Part prefixes left out of the Y2 defect base: packing, loading, freight,
# defect, adjustment.
DEFECT_BASE_EXCLUDED = ("包", "裝", "運", "不", "調")

# Unit whose totals are stored per foot.
FEET = "Feet"

# Values every price writer sets: currency 臺幣 (New Taiwan dollar) and
# location S; the user is 系統更新 (system update) for regular publication and
# 成本恢復 (cost recovery) for repairs and overrides.
CURRENCY = "臺幣"
LOCATION = "S"
USER_SYSTEM = "系統更新"
USER_RECOVERY = "成本恢復"

K2 = ["pri_customerid", "pri_assy"]
K5 = ["pri_customerid", "pri_assy", "pri_customer", "pri_date", "pri_length"]


def true(c: Column) -> Column:
    """A predicate that is FALSE where ``c`` is NULL."""
    return F.coalesce(c, F.lit(False))


def differs(a: Column, b: Column) -> Column:
    """``a <> b`` that is FALSE when either side is NULL."""
    return true(a != b)


def differs_null_aware(a: Column, b: Column) -> Column:
    """``a <> b``, or exactly one side NULL; two NULLs are equal."""
    return ~a.eqNullSafe(b)


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def all_not_null(*cols: str) -> Column:
    return F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))


# The predicates below are built as one SQL expression each: a single call
# into the JVM instead of one per column reference.


def mode_filter(mode: str) -> Column:
    """Row filter for lines of ``mode``: a plain equality, so it reaches the Parquet scan."""
    return F.col("pri_newcostchk") == F.lit(mode)


def is_mode(mode: str) -> Column:
    return F.expr(f"coalesce(pri_newcostchk = {_sql_text(mode)}, false)")


def part_starts(prefix: str) -> Column:
    return F.expr(f"coalesce(startswith(pri_part, {_sql_text(prefix)}), false)")


def part_ends(suffix: str) -> Column:
    return F.expr(f"coalesce(endswith(pri_part, {_sql_text(suffix)}), false)")


def is_ordinary() -> Column:
    """Plain material line: its cost is price x quantity.

    Not a defect-rate or commission part, not a volume part, and not an
    "other" category; a NULL part or first name is not ordinary.
    """
    return F.expr(
        "coalesce(pri_part IS NOT NULL AND pri_firstname IS NOT NULL"
        f" AND NOT startswith(pri_part, {_sql_text(DEFECT_RATE)})"
        f" AND NOT startswith(pri_part, {_sql_text(COMMISSION)})"
        f" AND NOT endswith(pri_part, {_sql_text(VOLUME_SUFFIX)})"
        f" AND NOT startswith(pri_firstname, {_sql_text(OTHER_CATEGORY)}), false)"
    )


def in_y2_defect_base() -> Column:
    """Part counted in the Y2 defect base: none of the excluded prefixes, not a volume part."""
    excluded = " ".join(f"AND NOT startswith(pri_part, {_sql_text(p)})" for p in DEFECT_BASE_EXCLUDED)
    return F.expr(
        f"coalesce(pri_part IS NOT NULL AND NOT endswith(pri_part, {_sql_text(VOLUME_SUFFIX)}) {excluded}, false)"
    )


def is_feet() -> Column:
    return F.expr(f"coalesce(pri_um = {_sql_text(FEET)}, false)")
