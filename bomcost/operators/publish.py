"""Price publication and repair: writing assembly prices to the two price tables.

Price tables are never updated in place. Each writer returns the whole table
with the new values and a ``changed`` marker; the caller writes that as a new
version. Keys match exactly and NULL key values never match. No writer ever
inserts or deletes a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomcost.functions.joins import ranked, rows_of_keys
from bomcost.functions.money import price_text, r6
from bomcost.functions.rules import (
    CURRENCY,
    K2,
    LOCATION,
    MODE_Y1,
    MODE_Y2,
    USER_RECOVERY,
    USER_SYSTEM,
    all_not_null,
    differs,
    differs_null_aware,
    mode_filter,
    true,
)
from bomcost.operators.checks import published_prices

ASP_COLUMNS = [
    "asp_id", "asp_vendormaterialno", "asp_purprice", "asp_pricecal", "asp_currency", "asp_location", "asp_user",
]
ASPNUM_COLUMNS = ["aspnum_id", "aspnum_num", "aspnum_price", "aspnum_pricecal", "aspnum_currency"]
CANDIDATE_COLUMNS = ["pri_customerid", "pri_assy", "new_price", "impact_pri_rows"]


def _keyed(prices: DataFrame, id_col: str, num_col: str) -> DataFrame:
    return prices.withColumnRenamed("pri_customerid", f"_{id_col}").withColumnRenamed("pri_assy", f"_{num_col}")


def _join_on_key(table: DataFrame, keyed: DataFrame, id_col: str, num_col: str) -> DataFrame:
    cond = (F.col(id_col) == F.col(f"_{id_col}")) & (F.col(num_col) == F.col(f"_{num_col}"))
    return table.join(keyed, cond, "left")


def _asp_write(cond: Column, price: Column, user: str) -> dict[str, Column]:
    return {
        "asp_purprice": F.when(cond, price).otherwise(F.col("asp_purprice")),
        "asp_pricecal": F.when(cond, price_text(price)).otherwise(F.col("asp_pricecal")),
        "asp_currency": F.when(cond, F.lit(CURRENCY)).otherwise(F.col("asp_currency")),
        "asp_location": F.when(cond, F.lit(LOCATION)).otherwise(F.col("asp_location")),
        "asp_user": F.when(cond, F.lit(user)).otherwise(F.col("asp_user")),
        "changed": cond,
    }


def _aspnum_write(cond: Column, price: Column) -> dict[str, Column]:
    return {
        "aspnum_price": F.when(cond, price).otherwise(F.col("aspnum_price")),
        "aspnum_pricecal": F.when(cond, price_text(price)).otherwise(F.col("aspnum_pricecal")),
        "aspnum_currency": F.when(cond, F.lit(CURRENCY)).otherwise(F.col("aspnum_currency")),
        "changed": cond,
    }


def price_ambiguity(prices: DataFrame, price_col: str = "price", nulls_count: bool = True) -> DataFrame:
    """Per key: how many prices it has; NULL counts as a price when ``nulls_count``."""
    p = F.col(price_col)
    n = F.count_distinct(p) + (F.max(p.isNull().cast("int")) if nulls_count else F.lit(0))
    return prices.groupBy(*K2).agg(n.alias("prices"), F.min(p).alias("price"))


def sync_aspnum(aspnum: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish each unambiguous Y2 price to the inner price table, NULL-aware.

    Returns ``(aspnum after, withheld keys)``. A key with two or more prices
    (NULL counting as one) is withheld and its rows stay unchanged.
    """
    per_key = price_ambiguity(published_prices(lines, MODE_Y2))
    withheld = per_key.filter(F.col("prices") > 1).select(*K2, "prices")
    usable = per_key.filter((F.col("prices") == 1) & all_not_null(*K2)).select(*K2, F.col("price").alias("_p"))
    j = _join_on_key(aspnum, _keyed(usable, "aspnum_id", "aspnum_num"), "aspnum_id", "aspnum_num")
    cond = F.col("_aspnum_id").isNotNull() & differs_null_aware(r6(F.col("aspnum_price")), F.col("_p"))
    out = j.withColumns(_aspnum_write(cond, F.col("_p")))
    return out.select(*ASPNUM_COLUMNS, "changed"), withheld


def sync_asp(asp: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regular publication to the price master: unrounded, NULL-blind change test.

    Returns ``(asp after, withheld keys)``. A key with two distinct non-NULL
    totals is withheld. A row changes when its price differs from the key's
    non-NULL total; a NULL on either side never changes it.
    """
    totals = lines.filter(mode_filter(MODE_Y2)).select(*K2, "pri_clcost").distinct()
    per_key = totals.groupBy(*K2).agg(
        F.count_distinct("pri_clcost").alias("prices"), F.min("pri_clcost").alias("price")
    )
    withheld = per_key.filter(F.col("prices") > 1).select(*K2, "prices")
    usable = per_key.filter((F.col("prices") == 1) & all_not_null(*K2)).select(*K2, F.col("price").alias("_p"))
    j = _join_on_key(asp, _keyed(usable, "asp_id", "asp_vendormaterialno"), "asp_id", "asp_vendormaterialno")
    cond = differs(F.col("asp_purprice"), F.col("_p"))
    out = j.withColumns(_asp_write(cond, r6(F.col("_p")), USER_SYSTEM))
    return out.select(*ASP_COLUMNS, "changed"), withheld


def assembly_totals(lines: DataFrame) -> DataFrame:
    """What the Y1 and Y2 lines of each assembly say it costs.

    Per key: ``totals`` (distinct stored totals, NULL counting as one),
    ``price`` (the total, where there is one) and whether it ``has_y1`` and
    ``has_y2`` lines. A key with several totals is withheld from publication.
    """
    total = F.col("pri_clcost")
    priced = lines.filter(F.col("pri_newcostchk").isin(MODE_Y1, MODE_Y2) & all_not_null(*K2))
    # Grouped by total first, so that an assembly with very many lines is a few rows.
    each = priced.groupBy(*K2, "pri_clcost").agg(
        *(F.max(F.col("pri_newcostchk") == m).alias(c) for m, c in ((MODE_Y1, "has_y1"), (MODE_Y2, "has_y2")))
    )
    return each.groupBy(*K2).agg(
        F.count(F.lit(1)).alias("totals"),
        F.min(total).alias("price"),
        F.max("has_y1").alias("has_y1"),
        F.max("has_y2").alias("has_y2"),
    )


def publish_asp(asp: DataFrame, totals: DataFrame) -> DataFrame:
    """Master prices after publishing each single total; NULL on either side changes nothing."""
    usable = totals.filter("totals = 1").select(*K2, F.col("price").alias("_p"))
    j = _join_on_key(asp, _keyed(usable, "asp_id", "asp_vendormaterialno"), "asp_id", "asp_vendormaterialno")
    cond = differs(F.col("asp_purprice"), F.col("_p"))
    return j.withColumns(_asp_write(cond, F.col("_p"), USER_SYSTEM)).select(*ASP_COLUMNS, "changed")


def publish_aspnum(aspnum: DataFrame, totals: DataFrame, nulls: Column) -> DataFrame:
    """Inner prices after publishing each single total; a NULL on one side counts where ``nulls`` holds."""
    usable = totals.filter("totals = 1").select(*K2, F.col("price").alias("_p"), nulls.alias("_nulls"))
    j = _join_on_key(aspnum, _keyed(usable, "aspnum_id", "aspnum_num"), "aspnum_id", "aspnum_num")
    old, new = F.col("aspnum_price"), F.col("_p")
    cond = differs(old, new) | (true(F.col("_nulls")) & differs_null_aware(old, new))
    return j.withColumns(_aspnum_write(cond, new)).select(*ASPNUM_COLUMNS, "changed")


def fix_candidates(lines: DataFrame, asp: DataFrame) -> DataFrame:
    """Repair queue: existing master-price keys whose price disagrees with the Y2 total.

    One row per (key, new price) with ``k`` mismatching master rows;
    ``impact_pri_rows`` is ``k`` times the key's number of Y2 lines.
    """
    y2 = lines.filter(mode_filter(MODE_Y2) & all_not_null(*K2))
    per_price = y2.groupBy(*K2, r6(F.col("pri_clcost")).alias("new_price")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_price.groupBy(*K2).agg(F.sum("_n").alias("_lines"))
    prices = per_price.join(per_key, K2, "inner")
    masters = asp.groupBy("asp_id", "asp_vendormaterialno", r6(F.col("asp_purprice")).alias("_cur")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    cond = (F.col("pri_customerid") == F.col("asp_id")) & (F.col("pri_assy") == F.col("asp_vendormaterialno"))
    j = prices.join(masters, cond, "inner").filter(differs_null_aware(F.col("_cur"), F.col("new_price")))
    k = j.groupBy(*K2, "new_price").agg(F.sum("_rows").alias("_k"), F.max("_lines").alias("_lines"))
    return k.select(*K2, "new_price", (F.col("_k") * F.col("_lines")).cast("bigint").alias("impact_pri_rows"))


def candidate_order(largest_first: bool) -> list[Column]:
    """Impact order (largest or smallest first), ties by key and price ascending, NULL first."""
    impact = F.col("impact_pri_rows")
    return [
        impact.desc() if largest_first else impact.asc(),
        F.col("pri_customerid").asc_nulls_first(),
        F.col("pri_assy").asc_nulls_first(),
        F.col("new_price").asc_nulls_first(),
    ]


def top_impact(candidates: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` candidates with the largest line impact, ranked."""
    out = ranked(candidates, n, candidate_order(True))
    return out.select("rank", *CANDIDATE_COLUMNS)


def next_batch(candidates: DataFrame, size: int = 50) -> DataFrame:
    """The ``size`` lowest-impact candidates (ties by key and price)."""
    return candidates.orderBy(*candidate_order(False)).limit(size)


def numbered(candidates: DataFrame, size: int) -> DataFrame:
    """Give saved candidates, sorted and numbered by ``in_order``, their ``batch`` of ``size``, from 1."""
    # The upper bits of a row's number are its partition, the lower 33 its place there.
    placed = candidates.withColumns({"_part": F.shiftright("row", 33), "_at": F.col("row").bitwiseAND((1 << 33) - 1)})
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    bases = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    at = F.col("_base") + F.col("_at")
    return placed.join(F.broadcast(bases), "_part").select(
        *CANDIDATE_COLUMNS, (F.floor(at / size) + 1).cast("bigint").alias("batch")
    )


def in_order(candidates: DataFrame) -> DataFrame:
    """Candidates from the lowest impact up, each with an increasing number ``row``."""
    return candidates.orderBy(*candidate_order(False)).withColumn("row", F.monotonically_increasing_id())


def apply_prices(
    asp: DataFrame, prices: DataFrame, user: str = USER_RECOVERY, carry: list[str] | None = None
) -> DataFrame:
    """Write given (key, new_price) rows to matching master rows whose rounded price differs.

    ``prices`` must hold one price per key; the result is every asp row with
    ``changed``, plus the ``carry`` columns of its price.
    """
    keyed = prices.select(
        F.col("pri_customerid").alias("_asp_id"),
        F.col("pri_assy").alias("_asp_vendormaterialno"),
        F.col("new_price").alias("_p"),
        F.lit(True).alias("_hit"),
        *(carry or []),
    )
    j = _join_on_key(asp, keyed, "asp_id", "asp_vendormaterialno")
    cond = true(F.col("_hit")) & differs_null_aware(r6(F.col("asp_purprice")), F.col("_p"))
    return j.withColumns(_asp_write(cond, F.col("_p"), user)).select(*ASP_COLUMNS, "changed", *(carry or []))


def apply_fix_batch(asp: DataFrame, candidates: DataFrame, size: int = 50) -> DataFrame:
    """Apply one repair batch: the ``size`` lowest-impact candidates, with the recovery user.

    The batch has at most ``size`` rows, so it is broadcast.
    """
    return apply_prices(asp, F.broadcast(next_batch(candidates, size)), USER_RECOVERY)


def prune_candidates(candidates: DataFrame, asp_after: DataFrame) -> DataFrame:
    """Drop candidates whose key now has a master row at the new price (NULL equal to NULL)."""
    current = asp_after.select(
        F.col("asp_id").alias("_id"),
        F.col("asp_vendormaterialno").alias("_num"),
        r6(F.col("asp_purprice")).alias("_cur"),
    ).distinct()
    cond = (
        (F.col("pri_customerid") == F.col("_id"))
        & (F.col("pri_assy") == F.col("_num"))
        & F.col("new_price").eqNullSafe(F.col("_cur"))
    )
    return candidates.join(current, cond, "left_anti")


def override_prices(asp: DataFrame, overrides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set operator-given prices; keys given two or more prices are refused.

    Returns ``(asp after, refused keys)``.
    """
    per_key = overrides.groupBy(
        F.col("asp_id").alias("pri_customerid"), F.col("asp_vendormaterialno").alias("pri_assy")
    ).agg(
        (F.count_distinct(r6(F.col("new_price"))) + F.max(F.col("new_price").isNull().cast("int"))).alias("prices"),
        F.min(r6(F.col("new_price"))).alias("new_price"),
    )
    refused = per_key.filter(F.col("prices") > 1).select(*K2, "prices")
    accepted = per_key.filter(F.col("prices") == 1).select(*K2, "new_price")
    return apply_prices(asp, accepted, USER_RECOVERY), refused


def price_trace(lines: DataFrame, asp: DataFrame, aspnum: DataFrame, keys: DataFrame) -> DataFrame:
    """One key's price in the Y2 lines and both price tables, with row counts.

    ``keys`` holds ``pri_customerid, pri_assy``; NULL is a price value.
    """
    keys = keys.select(*K2).distinct()

    def counted(df: DataFrame, src: str, id_col: str, num_col: str, price: Column) -> DataFrame:
        d = df.select(F.col(id_col).alias("pri_customerid"), F.col(num_col).alias("pri_assy"), r6(price).alias("price"))
        d = rows_of_keys(d, keys, K2)
        return d.groupBy(*K2, "price").agg(F.count(F.lit(1)).alias("rows_count")).select(
            *K2, F.lit(src).alias("src"), "price", "rows_count"
        )

    pri_part = counted(lines.filter(mode_filter(MODE_Y2)), "pri", "pri_customerid", "pri_assy", F.col("pri_clcost"))
    asp_part = counted(asp, "asp", "asp_id", "asp_vendormaterialno", F.col("asp_purprice"))
    aspnum_part = counted(aspnum, "aspnum", "aspnum_id", "aspnum_num", F.col("aspnum_price"))
    return pri_part.unionByName(asp_part).unionByName(aspnum_part)


def override_keys(overrides: DataFrame) -> DataFrame:
    return overrides.select(
        F.col("asp_id").alias("pri_customerid"), F.col("asp_vendormaterialno").alias("pri_assy")
    ).distinct()
