"""Small building blocks shared by the operators: keyed updates and step markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, values: dict[str, Column], marker: str) -> DataFrame:
    """Conditional rewrite: set ``values`` where ``cond`` is TRUE and mark those rows.

    All new values and the marker are computed from the input row, so the
    condition sees the values as they were before the step.
    """
    cond = F.coalesce(cond, F.lit(False))
    cols = {name: F.when(cond, value).otherwise(F.col(name)) for name, value in values.items()}
    cols[marker] = cond
    return df.withColumns(cols)


def any_marker(markers: Sequence[str]) -> Column:
    out = F.lit(False)
    for m in markers:
        out = out | F.coalesce(F.col(m), F.lit(False))
    return out


def step_log(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Known counts as rows of a run log, in their order."""
    return spark.createDataFrame([*counts.items()], "step_name string, affected_rows bigint")


def labelled_counts(df: DataFrame, items: dict[str, Column], label_col: str, count_col: str) -> DataFrame:
    """One aggregation producing a named count per item, returned as rows.

    Every item becomes one output row, including those with a zero count.
    """
    agg = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in items.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in items)
    return agg.selectExpr(f"stack({len(items)}, {stack}) as ({label_col}, {count_col})").select(
        F.col(label_col), F.col(count_col).cast("bigint")
    )
