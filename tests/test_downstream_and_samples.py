"""Downstream fan-out on hand-worked rows, and workload-sample expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bomcost.functions.text import collated_keys, quote_date, statement_text, timestamp_text
from bomcost.operators import checks, fanout
from bomcost.sources.schemas import ODI, PRICE_SOURCE
from tests import golden

D = Decimal


def _fanout_tables(spark):
    source = spark.createDataFrame(
        [("C1", "A1", "4", D(10), D(12)), ("C1", "A2", "4", D(11), D(12)), ("C2", "A3", "4-A", D(5), D(6))],
        PRICE_SOURCE,
    )
    odi = spark.createDataFrame(
        [(1, "C1", "4", D(10)), (2, "C1", "K", D(9)), (3, "C2", "4-A", D(4)), (4, None, "K", D(1)), (5, "C1", None, None)],
        ODI,
    )
    return odi, source


def test_fanout_summary_counts_pairs_without_the_join(spark):
    odi, source = _fanout_tables(spark)
    got = {r["step_name"]: tuple(r)[1:] for r in fanout.fanout_summary(odi, source).collect()}
    assert got == {"odi_4": (3, 2, 1), "odi_4_dash": (1, 1, 1), "odi_other": (2, 1, 1)}


def test_odi_row_under_two_rules_is_a_conflict(spark):
    odi, source = _fanout_tables(spark)
    rows = {(r["odi_nbr"], r["rule"]): (r["candidate_prices"], r["new_price"], r["conflict"])
            for r in fanout.odi_price_changes(odi, source).collect()}
    assert rows == {
        (1, "odi_4"): (1, D("11"), False),
        (2, "odi_4"): (2, None, True),
        (2, "odi_other"): (1, D("12"), True),
        (3, "odi_4_dash"): (1, D("5"), False),
    }


def test_fanout_top_reports_source_statistics(spark):
    odi, source = _fanout_tables(spark)
    top = {(r["step_name"], r["pri_customerid"]): tuple(r)[2:] for r in fanout.fanout_top(odi, source, 50).collect()}
    assert top[("odi_4", "C1")] == (3, 2, 2, 2, D("10"), D("11"))
    assert top[("odi_other", "C1")] == (2, 1, 2, 1, D("12"), D("12"))


def test_statement_text_halves_byte_offsets(spark):
    batch = "SELECT 1;UPDATE pri SET x = 1;SELECT 2"
    rows = [(batch, 18, 58), (batch, 18, -1), (batch, 200, -1), (batch, 40, 10), (None, 0, -1)]
    df = spark.createDataFrame(rows, "b string, s int, e int")
    got = [r[0] for r in df.select(statement_text("b", "s", "e")).collect()]
    assert got == ["UPDATE pri SET x = 1;", "UPDATE pri SET x = 1;SELECT 2", "", "", None]


def test_quote_dates(spark):
    texts = ["2026-06-02", "2026/6/2", "20260602", " 2026-06-30 ", "2026-02-30", "n/a", "", None, "2026-6-2"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(quote_date(F.col("s"))).collect()]
    day = dt.date(2026, 6, 2)
    assert got == [day, day, day, dt.date(2026, 6, 30), None, None, None, None, None]


def test_timestamp_text(spark):
    ts = [dt.datetime(2026, 6, 30, 1, 2, 3), dt.datetime(2026, 6, 30, 1, 2, 3, 120000), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [r[0] for r in df.select(timestamp_text(F.col("t"))).collect()]
    assert got == ["2026-06-30 01:02:03", "2026-06-30 01:02:03.12", None]


def _sample(ts, session, wait=None, blocking=0, cpu=0, reads=0):
    return (ts, session, "costing", "running", "SELECT", wait, 0, blocking, cpu, 0, 0, 0, reads, "x", 0, -1)


def test_collated_keys_match_case_and_trailing_spaces(spark):
    pri = golden.lines(spark)
    asp = golden.asp(spark).withColumn("asp_id", F.lower(F.col("asp_id"))).withColumn(
        "asp_vendormaterialno", F.concat(F.col("asp_vendormaterialno"), F.lit(" "))
    )
    exact = checks.sync_count(pri, asp, "asp").first()["not_synced_rows"]
    keys = ["pri_customerid", "pri_assy"]
    relaxed = checks.sync_count(
        collated_keys(pri, keys), collated_keys(asp, ["asp_id", "asp_vendormaterialno"]), "asp"
    ).first()["not_synced_rows"]
    assert exact == 3
    assert relaxed == checks.sync_count(pri, golden.asp(spark), "asp").first()["not_synced_rows"]
