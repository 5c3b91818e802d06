"""Keyed joins that survive hot keys, and ordered top-k reports.

A BOM can hold one assembly with a large share of all lines. Attaching a
per-assembly value (a group total, a candidate price) to every line with a
plain shuffle join sends all of that assembly's lines to one task. Here the
join key is salted for hot keys only:

* the hot keys are those with at least a set number of rows, found from the
  row counts the aggregation already produced; there are at most as many as
  that number goes into all rows, so the list is small and broadcast;
* each row of a hot key gets a deterministic salt in ``[0, s)`` computed
  from a row id (so a retried task recomputes the same salt), and the single
  per-key row is replicated ``s`` times, once per salt;
* one shuffle join on (key, salt) then spreads a hot key over ``s`` tasks.

Cold keys use salt 0, so for them this is a plain equi-join. Rows whose key
has a NULL value never match. Adaptive execution may still turn the join into
a broadcast join at run time when the per-key side turns out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "bomcost.skew.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
# So many keys take about 10 MB when broadcast.
FEW_KEYS = 100_000


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def hot_keys(per_key: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Every key with at least the hot-row threshold of rows, and its salt count.

    A key gets a salt for each such number of its rows, so no task gets many more.
    """
    min_rows = _conf_int(per_key.sparkSession, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)
    salts = F.ceil(F.col(weight) / F.lit(min_rows)).cast("int")
    return per_key.filter(F.col(weight) >= min_rows).select(*keys, salts.alias("_salts"))


def attach_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "left",
    salt_from: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Join per-key values onto ``rows`` on equal, non-NULL ``keys``, salting hot keys.

    ``per_key`` holds one row per key and a column ``weight`` counting the
    ``rows`` that carry the key (it is dropped from the result). ``salt_from``
    names a column of ``rows`` that varies between rows of one key (a row id);
    without it all columns are hashed. ``how`` is ``left`` or ``inner``. Rows
    outside the condition ``only`` (never NULL) get NULL values and are not shuffled.
    """
    if only is not None:
        joined = attach_per_key(rows.filter(only), per_key, keys, weight, how, salt_from)
        return joined.unionByName(rows.filter(~only), allowMissingColumns=True)
    keys = list(keys)
    hot = F.broadcast(hot_keys(per_key, keys, weight))
    source = F.xxhash64(F.col(salt_from)) if salt_from else F.xxhash64(*[F.col(c) for c in rows.columns])
    tagged = rows.join(hot, keys, "left")
    tagged = tagged.withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(source, F.col("_salts")).cast("int"))
    ).drop("_salts")
    values = per_key.drop(weight).join(hot, keys, "left")
    values = values.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return tagged.join(values, [*keys, "_salt"], how).drop("_salt")


def _sized(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys of ``wanted`` that ``rows`` hold, with the number of those rows."""
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return sizes.join(wanted.select(*keys).distinct(), list(keys), "left_semi")


def rows_of_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], salt_from: str | None = None, n_wanted: int | None = None
) -> DataFrame:
    """The ``rows`` whose key is in ``wanted``: a semi-join that spreads hot keys over tasks.

    If ``wanted`` is known to have few rows, ``n_wanted``, they go to the ``rows``, which are not shuffled.
    """
    if n_wanted is not None and n_wanted <= FEW_KEYS:
        return rows.join(F.broadcast(wanted.select(*keys)), list(keys), "left_semi").select(*rows.columns)
    found = attach_per_key(rows, _sized(rows, wanted, keys), keys, "_rows", "inner", salt_from)
    return found.select(*rows.columns)


def with_key_found(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], found: str, salt_from: str | None = None
) -> DataFrame:
    """All ``rows`` with a boolean column ``found``: whether their key is in ``wanted``; a NULL key never is."""
    marked = _sized(rows, wanted, keys).withColumn(found, F.lit(True))
    out = attach_per_key(rows, marked, keys, "_rows", "left", salt_from)
    return out.select(*rows.columns, F.coalesce(found, F.lit(False)).alias(found))


def rows_of_other_keys(
    rows: DataFrame, unwanted: DataFrame, keys: Sequence[str], salt_from: str | None = None, n_unwanted: int | None = None
) -> DataFrame:
    """The ``rows`` whose key is not in ``unwanted``, NULL keys included: an anti-join that spreads hot keys.

    If ``unwanted`` is known to have few rows, ``n_unwanted``, they go to the ``rows``, which are not shuffled.
    """
    if n_unwanted is not None and n_unwanted <= FEW_KEYS:
        return rows.join(F.broadcast(unwanted.select(*keys)), list(keys), "left_anti").select(*rows.columns)
    return with_key_found(rows, unwanted, keys, "_unwanted", salt_from).filter("not _unwanted").drop("_unwanted")


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by shuffling both sides, never by a broadcast.

    For tables that grow with the input but are small as files, such as samples
    with repeated text: the planner takes file sizes for row sizes, and a
    broadcast passes through the driver's memory.
    """
    return df.hint("merge")


def ranked(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank; ``order`` must be total.

    The window runs over at most ``n`` rows, after the take-ordered limit.
    """
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(n)
