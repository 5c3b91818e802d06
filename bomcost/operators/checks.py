"""Validation and reconciliation: ambiguity gates, stale-line counts, price-table sync.

All checks are aggregations; none collects rows to the driver. Gates are
answered with ``isEmpty()``, which stops at the first qualifying row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomcost.functions.money import checked_divide, r6
from bomcost.functions.rules import (
    K2,
    K5,
    MODE_Y1,
    MODE_Y2,
    VOLUME_SUFFIX,
    all_not_null,
    differs,
    differs_null_aware,
    is_feet,
    is_mode,
    mode_filter,
    is_ordinary,
    part_ends,
)
from bomcost.operators import y2
from bomcost.operators.common import labelled_counts
from bomcost.sources.store import Scratch


class AmbiguousPriceError(RuntimeError):
    """Raised when a gate finds keys with more than one price."""

    def __init__(self, message: str, conflicts: DataFrame | None = None):
        super().__init__(message)
        self.conflicts = conflicts


PRICE_TABLES = {
    # target name -> (id column, number column, price column)
    "asp": ("asp_id", "asp_vendormaterialno", "asp_purprice"),
    "aspnum": ("aspnum_id", "aspnum_num", "aspnum_price"),
}


def price_conflicts(lines: DataFrame, mode: str = MODE_Y2) -> DataFrame:
    """Keys whose lines of ``mode`` carry several rounded totals, or NULL mixed with non-NULL.

    NULL key values form their own group. Any row means the price source is
    ambiguous and nothing may be published.
    """
    priced = lines.filter(mode_filter(mode)).select(*K2, r6(F.col("pri_clcost")).alias("_p"))
    return (
        priced.groupBy(*K2)
        .agg(
            F.count(F.lit(1)).alias("pri_rows"),
            F.count_distinct("_p").alias("distinct_nonnull_prices"),
            F.count_if(F.col("_p").isNull()).alias("null_price_rows"),
            F.min("_p").alias("min_price"),
            F.max("_p").alias("max_price"),
        )
        .filter(
            (F.col("distinct_nonnull_prices") > 1)
            | ((F.col("null_price_rows") > 0) & (F.col("null_price_rows") < F.col("pri_rows")))
        )
    )


def price_conflict_sources(lines: DataFrame, work: Scratch) -> DataFrame:
    """Where each competing price of an ambiguous Y2 assembly comes from, after re-costing.

    One row per assembly, price, rest of the quote key and unit, with its
    lines and when one of them was last touched. ``kept_old`` marks prices that
    re-costing could not set: part of the quote key or the price itself is
    NULL, or no line of the quote group has a cost. The lines are grouped once;
    everything else comes from those groups.
    """
    touched = F.greatest("pri_newdate", "pri_confirmdate", "pri_verifydate")
    groups = work.save(
        y2.recost(lines)
        .groupBy(*K5, "pri_newcostchk", "pri_clcost", is_feet().alias("in_feet"))
        .agg(
            F.count(F.lit(1)).alias("pri_rows"),
            F.count("pri_cost").alias("_costs"),
            F.max(touched).alias("last_touched"),
        )
    )
    # A key is ambiguous by its different prices, so its groups show it as well as its lines.
    ambiguous = price_conflicts(groups).select(*(F.col(k).alias(f"_{k}") for k in K2))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in K2]
    costed = groups.filter(F.col("_costs") > 0).select(*K5, F.lit(True).alias("_costed")).distinct()
    found = groups.filter(mode_filter(MODE_Y2)).join(ambiguous, same, "left_semi").join(costed, K5, "left")
    return found.select(
        *K2,
        F.col("pri_clcost").alias("price"),
        *K5[2:],
        "in_feet",
        "pri_rows",
        (F.col("_costed").isNull() | F.col("pri_clcost").isNull()).alias("kept_old"),
        "last_touched",
    )


def assert_unambiguous(lines: DataFrame, mode: str = MODE_Y2, stage: str = "input") -> None:
    """Gate: raise before any write when some key has more than one price."""
    conflicts = price_conflicts(lines, mode)
    if not conflicts.isEmpty():
        raise AmbiguousPriceError(f"ambiguous {mode} prices in the {stage} lines; nothing was written", conflicts)


def published_prices(lines: DataFrame, mode: str = MODE_Y2) -> DataFrame:
    """Distinct ``(key, r6(total))`` over lines of ``mode``; NULL keys and prices are values."""
    return lines.filter(mode_filter(mode)).select(*K2, r6(F.col("pri_clcost")).alias("price")).distinct()


def _price_target(table: DataFrame, target: str) -> DataFrame:
    id_col, num_col, price_col = PRICE_TABLES[target]
    return table.select(
        F.col(id_col).alias("_t_id"),
        F.col(num_col).alias("_t_num"),
        r6(F.col(price_col)).alias("current_price"),
        F.lit(True).alias("_matched"),
    )


def _sync_join(prices: DataFrame, table: DataFrame, target: str) -> DataFrame:
    """Each expected price joined to every target row of its key; unmatched rows kept."""
    t = _price_target(table, target)
    cond = (F.col("pri_customerid") == F.col("_t_id")) & (F.col("pri_assy") == F.col("_t_num"))
    joined = prices.join(t, cond, "left")
    unsynced = F.col("_matched").isNull() | differs_null_aware(F.col("expected_price"), F.col("current_price"))
    return joined.withColumn("_unsynced", unsynced)


def sync_count(lines: DataFrame, table: DataFrame, target: str) -> DataFrame:
    """One row: expected Y2 prices missing from ``table`` or stored differently there."""
    return sync_count_from_prices(published_prices(lines), table, target)


def sync_count_from_prices(prices: DataFrame, table: DataFrame, target: str) -> DataFrame:
    """One row: rows of ``prices`` (key, price) missing from ``table`` or stored differently."""
    expected = prices.withColumnRenamed("price", "expected_price")
    j = _sync_join(expected, table, target)
    return j.agg(F.count_if(F.col("_unsynced")).cast("bigint").alias("not_synced_rows")).select(
        F.lit(target).alias("target_table"), "not_synced_rows"
    )


def sync_counts(lines: DataFrame, asp: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Per price table, the expected Y2 prices missing there or stored differently.

    Several target rows of one key count one by one. Always two rows.
    """
    return sync_count(lines, asp, "asp").unionByName(sync_count(lines, aspnum, "aspnum"))


def sync_detail(lines: DataFrame, asp: DataFrame) -> DataFrame:
    """The rows behind the ``asp`` sync count: expected, current and their difference."""
    expected = published_prices(lines).withColumnRenamed("price", "expected_price")
    j = _sync_join(expected, asp, "asp").filter(F.col("_unsynced"))
    return j.select(
        *K2,
        "expected_price",
        F.col("current_price"),
        (F.col("expected_price") - F.col("current_price")).cast("decimal(19,6)").alias("diff"),
    )


def sync_alerts(counts: DataFrame) -> DataFrame:
    """Alert rows: the sync counts that are not zero."""
    return counts.filter(F.col("not_synced_rows") > 0)


def remaining_checks(lines: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Y2 lines and inner prices still stale after a run, as four named counts."""
    line_new = r6(F.col("pri_tbprice") * F.col("pri_perqty"))
    volume = is_mode(MODE_Y2) & part_ends(VOLUME_SUFFIX)
    cai_new = F.when(volume, r6(checked_divide(F.col("pri_tbprice"), F.col("pri_perqty"), "a volume line")))
    marked = lines.withColumns(
        {
            "_pri_cost": is_mode(MODE_Y2) & is_ordinary() & differs(F.col("pri_cost"), line_new),
            "_cai": volume & differs(F.col("pri_cost"), cai_new),
        }
    )
    with_defect = y2.defect_cost(marked)
    line_counts = labelled_counts(
        with_defect,
        {
            "remaining_pri_cost": F.col("_pri_cost"),
            "remaining_bad_rate": F.col(y2.STEP_DEFECT_COST),
            "remaining_cai": F.col("_cai"),
        },
        "item",
        "rows_count",
    )
    stored = lines.filter(mode_filter(MODE_Y2)).select(*K2, "pri_clcost").distinct()
    expected = stored.select(*K2, r6(F.col("pri_clcost")).alias("expected_price"))
    inner = _sync_join(expected, aspnum, "aspnum").agg(
        F.count_if(F.col("_unsynced")).cast("bigint").alias("rows_count")
    )
    return line_counts.unionByName(inner.select(F.lit("remaining_aspnum").alias("item"), "rows_count"))


def mode_counts(lines: DataFrame) -> DataFrame:
    """Lines per costing mode, largest first; values compare exactly and NULL is one row."""
    return (
        lines.groupBy("pri_newcostchk")
        .agg(F.count(F.lit(1)).alias("rows_count"))
        .orderBy(F.col("rows_count").desc(), F.col("pri_newcostchk"))
    )


def missing_price_rows(lines: DataFrame, asp: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Y1 and Y2 assemblies without a row in a price table, with keys there that nearly match.

    A near key differs only in the case of A-Z or in spaces around its values;
    it is usually a mistyped key to correct. NULLs stand for no near key.
    """

    def even(c: str) -> Column:
        return F.translate(F.trim(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    costed = lines.filter(F.col("pri_newcostchk").isin(MODE_Y1, MODE_Y2) & all_not_null(*K2))
    assemblies = costed.groupBy(*K2).agg(F.count(F.lit(1)).alias("pri_rows"))

    def missing(table: DataFrame, target: str) -> DataFrame:
        id_col, num_col, _ = PRICE_TABLES[target]
        keys = table.select(F.col(id_col).alias("near_id"), F.col(num_col).alias("near_assy")).distinct()
        exact = (F.col("pri_customerid") == F.col("near_id")) & (F.col("pri_assy") == F.col("near_assy"))
        near = keys.withColumns({"_id": even("near_id"), "_assy": even("near_assy")})
        absent = assemblies.join(keys, exact, "left_anti")
        absent = absent.withColumns({"_id": even("pri_customerid"), "_assy": even("pri_assy")})
        return absent.join(near, ["_id", "_assy"], "left").select(
            F.lit(target).alias("target_table"), *K2, "near_id", "near_assy", "pri_rows"
        )

    return missing(asp, "asp").unionByName(missing(aspnum, "aspnum"))
