"""Exact products of amounts and defect factors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bomcost.functions.money import exact_product


def test_products_are_exact_for_small_and_large_factors(spark):
    rows = [
        ("1.234567", "0.5", "200000"),
        ("99999999.999999", "0.000001", "0.000001"),
        ("-3.333333", "0.7", "1.000001"),
        ("2.000001", "-0.999999", "123456.654321"),
        ("7.000000", "1000", "1000000"),
    ]
    df = spark.createDataFrame([tuple(map(Decimal, r)) for r in rows], "a decimal(18,6), p decimal(18,6), q decimal(18,6)")
    found = [r[0] for r in df.select(exact_product(F.col("a"), F.col("p"), F.col("q"))).collect()]
    assert found == [Decimal(a) * Decimal(p) * Decimal(q) for a, p, q in rows]
