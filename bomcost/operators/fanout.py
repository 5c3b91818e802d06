"""Downstream repricing: fan-out of the three customer rules, and the price changes they make.

Downstream rows (``odi``) pair with price-source rows (``pri_aspupdate1``) on
the item code alone, so a popular item code with many source rows can turn
the join into billions of pairs. Nothing here builds that join. Both sides
are first reduced to counts per (item code, price); for a target row with
price ``q`` and a rule whose sources of that item code number ``N`` (non-NULL
prices), of which ``n(q)`` carry exactly ``q``, the qualifying pairs are
``N - n(q)``. Every statistic follows from these per-(item, price) counts.

Rules (``odi_4`` and ``odi_4_dash`` test the source customer, ``odi_other``
the target customer; a pair may qualify under several rules):

* ``odi_4``: source customer is ``4``; compares ``pri_convcost``;
* ``odi_4_dash``: source customer starts with ``4-``; compares ``pri_convcost``;
* ``odi_other``: target customer is neither ``4`` nor starts with ``4-``
  (NULL fails); compares ``pri_pricost``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomcost.functions.joins import attach_per_key, top
from bomcost.functions.rules import true

RULES = ["odi_4", "odi_4_dash", "odi_other"]


def _source_rule_rows(source: DataFrame) -> DataFrame:
    """(rule, id, assy, price) for every source row that a rule uses, non-NULL id and price."""
    cust = F.col("pri_customer")
    specs = [
        ("odi_4", true(cust == F.lit("4")), "pri_convcost"),
        ("odi_4_dash", true(cust.startswith("4-")), "pri_convcost"),
        ("odi_other", F.lit(True), "pri_pricost"),
    ]
    s = source.filter(F.col("pri_customerid").isNotNull())
    parts = [
        s.filter(cond & F.col(price).isNotNull()).select(
            F.lit(rule).alias("rule"),
            F.col("pri_customerid").alias("id"),
            "pri_assy",
            F.col(price).alias("price"),
        )
        for rule, cond, price in specs
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _other_customer() -> Column:
    cust = F.col("odi_customer")
    return true(cust.isNotNull() & (cust != F.lit("4")) & ~cust.startswith("4-"))


def _target_counts(odi: DataFrame) -> DataFrame:
    """Downstream rows with non-NULL id and price, counted per (id, price, customer class)."""
    return (
        odi.filter(F.col("odi_customerid").isNotNull() & F.col("odi_price").isNotNull())
        .groupBy(F.col("odi_customerid").alias("id"), F.col("odi_price").alias("q"), _other_customer().alias("other"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def rule_outcomes(odi: DataFrame, source: DataFrame) -> DataFrame:
    """Per (id, price, customer class, rule): target rows, pairs per row and candidate prices."""
    rows = _source_rule_rows(source)
    per_id = rows.groupBy("rule", "id").agg(
        F.count(F.lit(1)).alias("src_rows"),
        F.count_distinct("price").alias("src_prices"),
        F.min("price").alias("pmin"),
        F.max("price").alias("pmax"),
    )
    per_price = rows.groupBy("rule", "id", F.col("price").alias("q")).agg(F.count(F.lit(1)).alias("src_at_price"))
    targets = _target_counts(odi)
    t = targets.withColumn("rule", F.explode(F.array(*[F.lit(r) for r in RULES]))).filter(
        (F.col("rule") != "odi_other") | F.col("other")
    )
    j = t.join(per_id, ["rule", "id"], "inner").join(per_price, ["rule", "id", "q"], "left")
    at_price = F.coalesce(F.col("src_at_price"), F.lit(0))
    candidates = F.col("src_prices") - F.when(at_price > 0, 1).otherwise(0)
    single = F.when(F.col("pmin") != F.col("q"), F.col("pmin")).otherwise(F.col("pmax"))
    return j.select(
        "rule", "id", "q", "other", "cnt",
        (F.col("src_rows") - at_price).alias("pairs"),
        candidates.alias("candidate_prices"),
        F.when(candidates == 1, single).alias("new_price"),
    ).filter(F.col("pairs") > 0)


def fanout_summary(odi: DataFrame, source: DataFrame) -> DataFrame:
    """Per rule: qualifying pairs, distinct target rows and distinct item codes."""
    o = rule_outcomes(odi, source)
    agg = o.groupBy("rule").agg(
        F.sum(F.col("cnt") * F.col("pairs")).alias("join_rows"),
        F.sum("cnt").alias("distinct_odi_rows"),
        F.count_distinct("id").alias("distinct_customerid"),
    )
    rules = odi.sparkSession.createDataFrame([(r,) for r in RULES], "rule string")
    out = rules.join(agg, "rule", "left")
    return out.select(
        F.col("rule").alias("step_name"),
        F.coalesce(F.col("join_rows"), F.lit(0)).cast("bigint").alias("join_rows"),
        F.coalesce(F.col("distinct_odi_rows"), F.lit(0)).cast("bigint").alias("distinct_odi_rows"),
        F.coalesce(F.col("distinct_customerid"), F.lit(0)).cast("bigint").alias("distinct_customerid"),
    )


def fanout_top(odi: DataFrame, source: DataFrame, n: int = 50) -> DataFrame:
    """Per rule, the ``n`` item codes with the most qualifying pairs, with source statistics."""
    o = rule_outcomes(odi, source)
    target_stats = o.groupBy("rule", "id").agg(
        F.sum(F.col("cnt") * F.col("pairs")).alias("join_rows"),
        F.sum("cnt").alias("odi_rows"),
    )
    # A source row takes part when some target row of its id (and class) has another price.
    targets = _target_counts(odi)
    t_rule = targets.select(
        "id", "q", "cnt", F.when(F.col("other"), F.col("cnt")).otherwise(0).alias("cnt_other")
    )
    t_id = t_rule.groupBy("id").agg(F.sum("cnt").alias("tgt_all"), F.sum("cnt_other").alias("tgt_other"))
    t_idq = t_rule.groupBy("id", F.col("q").alias("price")).agg(
        F.sum("cnt").alias("tgt_all_at_price"), F.sum("cnt_other").alias("tgt_other_at_price")
    )
    src = _source_rule_rows(source).distinct()
    s = src.join(t_id, "id", "inner").join(t_idq, ["id", "price"], "left")
    is_other = F.col("rule") == "odi_other"
    remaining = F.when(
        is_other, F.col("tgt_other") - F.coalesce(F.col("tgt_other_at_price"), F.lit(0))
    ).otherwise(F.col("tgt_all") - F.coalesce(F.col("tgt_all_at_price"), F.lit(0)))
    source_stats = s.filter(remaining > 0).groupBy("rule", "id").agg(
        F.count_distinct("pri_assy").alias("pri_assy_count"),
        F.count_distinct("price").alias("distinct_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    stats = target_stats.join(source_stats, ["rule", "id"], "inner").select(
        F.col("rule").alias("step_name"),
        F.col("id").alias("pri_customerid"),
        F.col("join_rows").cast("bigint"),
        F.col("odi_rows").cast("bigint"),
        F.col("pri_assy_count").cast("bigint"),
        F.col("distinct_price").cast("bigint"),
        "min_price",
        "max_price",
    )
    parts = [
        top(stats.filter(F.col("step_name") == r), n, [F.col("join_rows").desc(), F.col("pri_customerid").asc()])
        for r in RULES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def source_ambiguity(source: DataFrame, n: int = 100) -> DataFrame:
    """Item codes with several price-source rows or prices, worst first."""
    g = source.groupBy("pri_customerid").agg(
        F.count(F.lit(1)).alias("view_rows"),
        F.count_distinct("pri_assy").alias("assy_count"),
        F.count_distinct("pri_convcost").alias("distinct_convcost"),
        F.count_distinct("pri_pricost").alias("distinct_pricost"),
        F.min("pri_convcost").alias("min_convcost"),
        F.max("pri_convcost").alias("max_convcost"),
        F.min("pri_pricost").alias("min_pricost"),
        F.max("pri_pricost").alias("max_pricost"),
    ).filter((F.col("view_rows") > 1) | (F.col("distinct_convcost") > 1) | (F.col("distinct_pricost") > 1))
    order = [
        F.col("view_rows").desc(),
        F.col("distinct_convcost").desc(),
        F.col("distinct_pricost").desc(),
        F.col("pri_customerid").asc_nulls_first(),
    ]
    return top(g, n, order)


def odi_price_changes(odi: DataFrame, source: DataFrame) -> DataFrame:
    """Per downstream row and qualifying rule: candidate prices, the new price, and conflicts.

    The per-(id, price, class) outcomes are attached to the downstream rows
    with a hot-key-safe join, then each row's rules are listed; a row under
    several rules, or with several candidate prices, is a conflict.
    """
    o = rule_outcomes(odi, source)
    per_key = o.groupBy("id", "q", "other").agg(
        F.max("cnt").alias("_rows"),
        F.collect_list(F.struct("rule", "candidate_prices", "new_price")).alias("_rules"),
    )
    rows = odi.filter(F.col("odi_customerid").isNotNull() & F.col("odi_price").isNotNull()).select(
        "odi_nbr",
        F.col("odi_customerid").alias("id"),
        F.col("odi_price").alias("q"),
        _other_customer().alias("other"),
    )
    j = attach_per_key(rows, per_key, ["id", "q", "other"], "_rows", how="inner")
    e = j.select("odi_nbr", F.size("_rules").alias("_n_rules"), F.explode("_rules").alias("r"))
    return e.select(
        "odi_nbr",
        F.col("r.rule").alias("rule"),
        F.col("r.candidate_prices").cast("bigint").alias("candidate_prices"),
        F.col("r.new_price").alias("new_price"),
        ((F.col("r.candidate_prices") > 1) | (F.col("_n_rules") > 1)).alias("conflict"),
    )
