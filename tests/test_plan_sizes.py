"""Joins of tables that grow with the input go through a shuffle, however small their files are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost import queries
from bomcost.functions.joins import attach_per_key
from bomcost.operators import y1
from bomcost.plans.costing_runs import changed_keys_all_columns
from bomcost.plans.nightly import Lines
from bomcost.sources.schemas import PRI, REQUESTS, SESSIONS
from tests import golden


@pytest.fixture()
def samples(spark, scratch) -> str:
    """Made-up samples: many rows of equal text, which take little space as files."""
    rows = spark.range(2000).withColumn("sample_ts", F.lit(dt.datetime(2026, 7, 1)).cast("timestamp_ntz"))
    rows = rows.withColumns({"session_id": F.col("id") + 1, "blocking_session_id": F.col("id"), "dbname": F.lit("costing")})
    rows = rows.withColumn("batch_text", F.lit("select 1 " * 50))
    for name, schema in (("requests", REQUESTS), ("sessions", SESSIONS)):
        columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        rows.select(*columns).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_changed_keys_see_moved_nulls_and_deleted_lines(spark):
    names = [f.name for f in PRI.fields]

    def lines(*rows: dict):
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PRI)

    def line(nbr: int, assy: str | None, **rest: str) -> dict:
        return {"pri_nbr": nbr, "pri_customerid": "C", "pri_assy": assy} | rest

    same, lost = line(1, "same", pri_um="M"), line(2, "lost")
    new = lines(same, line(3, "null", pri_part="x"), line(4, "to"), line(5, None, pri_um="M"))
    old = lines(same, lost, line(3, "null", pri_firstname="x"), line(4, "from"), line(5, None))
    found = changed_keys_all_columns(new, old)
    assert sorted(r.pri_assy for r in found.collect()) == ["from", "lost", "null", "to"]


def test_values_are_joined_only_to_the_rows_that_take_them(spark):
    rows = spark.range(6).select("id", (F.col("id") % 2).alias("k"))
    values = spark.createDataFrame([(0, "a", 3), (1, "b", 3)], "k bigint, value string, n bigint")
    found = attach_per_key(rows, values, ["k"], "n", salt_from="id", only=F.col("id") < 2)
    assert sorted((r.id, r.k, r.value) for r in found.collect()) == [
        (0, 0, "a"), (1, 1, "b"), (2, 0, None), (3, 1, None), (4, 0, None), (5, 1, None),
    ]


def test_few_assemblies_are_found_without_shuffling_the_lines(spark):
    def lines(*rows: tuple) -> DataFrame:
        return spark.createDataFrame(rows, "pri_nbr bigint, pri_customerid string, pri_assy string, cost int")

    def keys(*assemblies: str) -> DataFrame:
        return spark.createDataFrame([("C", a) for a in assemblies], "pri_customerid string, pri_assy string")

    current = Lines(lines((1, "C", "a", 1), (2, "C", "b", 1), (3, "C", "c", 1), (4, None, "a", 1)))
    current.add(lines((1, "C", "a", 2), (2, "C", "b", 2), (4, None, "a", 2)), keys("a", "b"), 2)
    current.add(lines((2, "C", "b", 3), (4, None, "a", 3)), keys("b"), 1)
    found, every = current.of(keys("a", "c"), 2), current.every()
    assert sorted((r.pri_nbr, r.cost) for r in found.collect()) == [(1, 2), (3, 1), (4, 3)]
    assert sorted((r.pri_nbr, r.cost) for r in every.collect()) == [(1, 2), (2, 3), (3, 1), (4, 3)]
    for df in (found, every):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "_salt" not in plan


def test_material_terms_sum_up_the_lines_once(spark, scratch):
    golden.lines(spark).write.parquet(f"{scratch}/pri")
    plan = y1.material_candidates(spark.read.parquet(f"{scratch}/pri"))._jdf.queryExecution().sparkPlan().toString()
    # Once for all terms and once for the defect pairs.
    assert plan.count("FileScan") == 2
