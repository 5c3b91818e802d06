"""Snapshot diff and change profiling of BOM lines.

Two snapshots of ``pri`` are compared as distinct row sets (``EXCEPT
DISTINCT``, where two NULLs compare equal) over the columns that define a
line's costing version. Profiles group by the price key; NULL key values form
their own group in reports but never match in joins.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomcost.functions.joins import ranked, rows_of_keys, top
from bomcost.functions.rules import K2, MODE_Y1, mode_filter
from bomcost.functions.text import quote_date, timestamp_text
from bomcost.sources.schemas import PRI

# The columns that define a line version in the diff.
DIFF_COLUMNS = [
    "pri_nbr", "pri_customerid", "pri_assy", "pri_part", "pri_um", "pri_newcostchk",
    "pri_tbprice", "pri_perqty", "pri_cost", "pri_clcost", "pri_date",
]
ALL_COLUMNS = [f.name for f in PRI.fields]

def order_k2() -> list:
    """Ascending key order, NULL first."""
    return [F.col("pri_customerid").asc_nulls_first(), F.col("pri_assy").asc_nulls_first()]


def y1_versions(lines: DataFrame, columns: list[str] = DIFF_COLUMNS, mode: str | None = MODE_Y1) -> DataFrame:
    """Line versions of ``mode`` (all lines when ``mode`` is None) over ``columns``."""
    return (lines if mode is None else lines.filter(mode_filter(mode))).select(*columns)


def _compare_versions(new: DataFrame, old: DataFrame, columns: list[str], mode: str | None = MODE_Y1) -> DataFrame:
    """Full outer join of the two snapshots' Y1 versions on the line id.

    Line ids are unique within a snapshot, so a version is in one snapshot but
    not the other exactly when its line is missing there or differs in some
    listed column (two NULLs equal). One join gives both directions, instead
    of two set differences that each shuffle both snapshots.
    """
    rest = [c for c in columns if c != "pri_nbr"]
    n = y1_versions(new, columns, mode).select("pri_nbr", *[F.col(c).alias(f"n_{c}") for c in rest], F.lit(True).alias("_n"))
    o = y1_versions(old, columns, mode).select("pri_nbr", *[F.col(c).alias(f"o_{c}") for c in rest], F.lit(True).alias("_o"))
    j = n.join(o, "pri_nbr", "full")
    same = F.lit(True)
    for c in rest:
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    both = F.col("_n").isNotNull() & F.col("_o").isNotNull()
    return j.withColumn("_same", both & same)


def _side(compared: DataFrame, prefix: str, flag: str, columns: list[str]) -> DataFrame:
    rest = [c for c in columns if c != "pri_nbr"]
    rows = compared.filter(F.col(flag).isNotNull() & ~F.col("_same"))
    return rows.select("pri_nbr", *[F.col(f"{prefix}{c}").alias(c) for c in rest]).select(*columns)


def diff_rows(new: DataFrame, old: DataFrame, columns: list[str] = DIFF_COLUMNS) -> DataFrame:
    """Distinct Y1 line versions in ``new`` but not in ``old`` (line ids unique per snapshot)."""
    return _side(_compare_versions(new, old, columns), "n_", "_n", columns)


def diff_both_ways(
    new: DataFrame, old: DataFrame, columns: list[str] = DIFF_COLUMNS, mode: str | None = MODE_Y1
) -> tuple[DataFrame, DataFrame]:
    """Versions only in ``new`` and versions only in ``old``, from one join."""
    compared = _compare_versions(new, old, columns, mode)
    return _side(compared, "n_", "_n", columns), _side(compared, "o_", "_o", columns)


def since_lines(lines: DataFrame, day: dt.date) -> DataFrame:
    """Y1 lines whose quote date parses and falls strictly after ``day``."""
    d = quote_date(F.col("pri_date"))
    return lines.filter(mode_filter(MODE_Y1)).withColumn("_quote_date", d).filter(F.col("_quote_date") > F.lit(day))


def since_summary(lines: DataFrame, day: dt.date) -> DataFrame:
    return since_lines(lines, day).agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct(F.col("pri_customerid"), F.col("pri_assy")).alias("group_count"),
    )


def since_top_groups(lines: DataFrame, day: dt.date, n: int = 100) -> DataFrame:
    g = since_lines(lines, day).groupBy(*K2).agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.min("_quote_date").alias("min_pri_date"),
        F.max("_quote_date").alias("max_pri_date"),
        F.count_distinct("pri_part").alias("distinct_part_count"),
    )
    return top(g, n, [F.col("rows_count").desc(), *order_k2()])


def snapshot_diff(new: DataFrame, old: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` new or changed Y1 line versions, by key and line, ranked."""
    order = [*order_k2(), F.col("pri_nbr").asc_nulls_first()]
    # pri_nbr is unique per snapshot, so the order is total within the diff.
    out = ranked(diff_rows(new, old), n, order + [F.col(c).asc_nulls_first() for c in DIFF_COLUMNS[3:]])
    return out.select("rank", *DIFF_COLUMNS)


def changed_groups(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keys with at least one new or changed Y1 line; NULL is a key value."""
    return diff_rows(new, old).select(*K2).distinct()


def changed_groups_symmetric(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keys whose Y1 lines differ in either direction, so deletions count too."""
    forward, backward = diff_both_ways(new, old)
    return forward.select(*K2).unionByName(backward.select(*K2)).distinct()


def changed_group_profile(new: DataFrame, keys: DataFrame, n: int = 100) -> DataFrame:
    """Per changed key: current Y1 lines, distinct parts and the raw quote-date range."""
    lines = rows_of_keys(new.filter(mode_filter(MODE_Y1)), keys, K2, salt_from="pri_nbr")
    g = lines.groupBy(*K2).agg(
        F.count(F.lit(1)).alias("new_y1_rows"),
        F.count_distinct("pri_part").alias("distinct_part_count"),
        F.min("pri_date").alias("min_pri_date"),
        F.max("pri_date").alias("max_pri_date"),
    )
    return top(g, n, [F.col("new_y1_rows").desc(), *order_k2()])


def touched_on(lines: DataFrame, day: dt.date, n: int = 100) -> DataFrame:
    """Keys with lines of any mode created, confirmed or verified on ``day``."""
    times = ["pri_newdate", "pri_confirmdate", "pri_verifydate"]
    # timestamp_ntz literals from text: no session time zone is involved.
    start = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    on_day = F.lit(False)
    for c in times:
        # A half-open range keeps the test a plain comparison that reaches the scan.
        on_day = on_day | F.coalesce((F.col(c) >= start) & (F.col(c) < end), F.lit(False))
    g = lines.filter(on_day).groupBy(*K2).agg(
        F.count(F.lit(1)).alias("pri_rows"),
        F.min("pri_newdate").alias("min_newdate"),
        F.max("pri_newdate").alias("max_newdate"),
        F.min("pri_confirmdate").alias("min_confirmdate"),
        F.max("pri_confirmdate").alias("max_confirmdate"),
        F.min("pri_verifydate").alias("min_verifydate"),
        F.max("pri_verifydate").alias("max_verifydate"),
        F.count_distinct("pri_part").alias("part_count"),
    )
    return top(g, n, [F.col("pri_rows").desc(), *order_k2()])


def snapshot_shape(new: DataFrame, old: DataFrame) -> DataFrame:
    """Y1 lines, keys, largest key and diff size in each snapshot, side by side."""

    def shape(lines: DataFrame, other: DataFrame, value: str) -> DataFrame:
        y1 = lines.filter(mode_filter(MODE_Y1))
        basic = y1.agg(
            F.count(F.lit(1)).alias("y1_rows"),
            F.count_distinct(F.col("pri_customerid"), F.col("pri_assy")).alias("y1_keys"),
        ).selectExpr(f"stack(2, 'y1_rows', CAST(y1_rows AS BIGINT), 'y1_keys', CAST(y1_keys AS BIGINT)) as (metric, {value})")
        largest = y1.groupBy(*K2).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias(value)
        ).select(F.lit("largest_group").alias("metric"), value)
        diff = diff_rows(lines, other).agg(F.count(F.lit(1)).cast("bigint").alias(value)).select(
            F.lit("diff_rows").alias("metric"), value
        )
        return basic.unionByName(largest).unionByName(diff)

    return shape(new, old, "new_value").join(shape(old, new, "old_value"), "metric")


def column_churn(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per column, matched line pairs whose values differ; plus added and deleted lines.

    Lines pair on ``pri_nbr`` with a full outer join (repeated ids pair every
    copy with every copy); two NULLs count as equal.
    """
    cols = [c for c in ALL_COLUMNS if c != "pri_nbr"]
    n = new.select(F.col("pri_nbr").alias("_k"), F.lit(True).alias("_in_new"), *[F.col(c).alias(f"n_{c}") for c in cols])
    o = old.select(F.col("pri_nbr").alias("_k"), F.lit(True).alias("_in_old"), *[F.col(c).alias(f"o_{c}") for c in cols])
    j = n.join(o, "_k", "full")
    matched = F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull()
    aggs = [F.count_if(matched).alias("compared_rows")]
    aggs += [F.count_if(matched & ~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))).alias(c) for c in cols]
    aggs += [
        F.count_if(F.col("_in_old").isNull()).alias("added_rows"),
        F.count_if(F.col("_in_new").isNull()).alias("deleted_rows"),
    ]
    counts = j.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(
        f"stack({len(cols)}, {stack}) as (column_name, changed_rows)",
        "compared_rows",
        "added_rows",
        "deleted_rows",
    ).select(
        "column_name",
        F.col("compared_rows").cast("bigint"),
        F.col("changed_rows").cast("bigint"),
        F.col("added_rows").cast("bigint"),
        F.col("deleted_rows").cast("bigint"),
    ).orderBy(F.col("changed_rows").desc(), "column_name")


AUDIT_WORDS = ("date", "time", "create", "modify", "update", "user")


def audit_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(name, type) of columns whose lower-cased name mentions an audit word."""
    out = []
    for f in df.schema.fields:
        if any(w in f.name.lower() for w in AUDIT_WORDS):
            out.append((f.name, f.dataType.simpleString()))
    return out


def audit_column_profile(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Nulls and range of every audit-like column; each table is read once."""
    parts = []
    for table_name, df in tables.items():
        cols = audit_columns(df)
        if not cols:
            continue
        aggs, rows = [F.count(F.lit(1)).alias("_rows")], []
        for name, dtype in cols:
            render = timestamp_text if dtype.startswith("timestamp") else (lambda c: c.cast("string"))
            aggs += [
                F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"),
                F.min(name).alias(f"{name}__min"),
                F.max(name).alias(f"{name}__max"),
            ]
            rows.append(
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(name).alias("column_name"),
                    F.lit(dtype).alias("data_type"),
                    F.col("_rows").alias("rows_count"),
                    F.col(f"{name}__nulls").alias("null_rows"),
                    render(F.col(f"{name}__min")).alias("min_value"),
                    render(F.col(f"{name}__max")).alias("max_value"),
                )
            )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts) if parts else None


def cost_change_bridge(new: DataFrame, old: DataFrame) -> DataFrame:
    """How each assembly's line cost moved between snapshots, split by cause.

    Lines are matched by number and assembly, so a moved line is removed from
    one assembly and added to the other. NULL is a key value, and a NULL cost
    counts as 0. ``cost_before + added - removed + repriced + other_change``
    is always ``cost_after``.
    """
    cost, now = F.coalesce("pri_cost", F.lit(0)), F.col("now")
    both = new.withColumn("now", F.lit(True)).unionByName(old.withColumn("now", F.lit(False)), allowMissingColumns=True)
    sides = both.groupBy(*K2, "pri_nbr").agg(
        F.sum(F.when(now, cost)).alias("after"),
        F.sum(F.when(~now, cost)).alias("before"),
        F.max(F.when(now, F.col("pri_tbprice"))).alias("price_after"),
        F.max(F.when(~now, F.col("pri_tbprice"))).alias("price_before"),
    )
    after, before = F.col("after"), F.col("before")
    repriced = ~F.col("price_after").eqNullSafe(F.col("price_before"))

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,6)").alias(name)

    # A missing side is NULL, and so is a difference with it.
    return sides.groupBy(*K2).agg(
        total(before, "cost_before"),
        total(F.when(before.isNull(), after), "added"),
        total(F.when(after.isNull(), before), "removed"),
        total(F.when(repriced, after - before), "repriced"),
        total(F.when(~repriced, after - before), "other_change"),
        total(after, "cost_after"),
    )
