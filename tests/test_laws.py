"""Laws the jobs must keep: skew handling, partitioning, scoping and batching change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bomcost import queries
from bomcost.functions.joins import HOT_KEY_ROWS_CONF, rows_of_keys, rows_of_other_keys
from bomcost.operators import checks, diff, diff_recost, publish, y1, y2
from bomcost.plans import costing_runs, nightly
from bomcost.sources.schemas import ASP, ASPNUM, ODI, PRICE_OVERRIDES, PRICE_SOURCE
from bomcost.sources.store import VersionStore, files_id
from bomcost.sources.tables import Tables
from tests import golden
from tests.oracle import data_dir

D = Decimal
LINE_COLS = ["pri_nbr", "pri_cost", "pri_clcost", "pri_costflag", "changed"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_salting_hot_keys_changes_nothing(spark, data_root):
    pri = Tables(spark, data_dir("sf0.001")).pri
    plain_y2 = _rows(y2.recost(pri), LINE_COLS)
    plain_y1 = _rows(y1.cost_update(pri), LINE_COLS + ["conflict"])
    spark.conf.set(HOT_KEY_ROWS_CONF, "3")
    try:
        assert _rows(y2.recost(pri), LINE_COLS) == plain_y2
        assert _rows(y1.cost_update(pri), LINE_COLS + ["conflict"]) == plain_y1
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)


def test_partition_count_changes_nothing(spark, data_root):
    pri = Tables(spark, data_dir("sf0.001")).pri
    before = _rows(y2.recost(pri), LINE_COLS)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert _rows(y2.recost(pri.repartition(7)), LINE_COLS) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_incremental_recost_equals_full_recost(spark, data_root, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = VersionStore(spark, scratch)
    scoped = costing_runs.incremental_y2_recost(store, t.pri, t.pri_prev, "v1").main
    full = y2.recost(t.pri).select(*LINE_COLS)
    joined = scoped.join(full.select([F.col(c).alias(f"f_{c}") for c in LINE_COLS]),
                         F.col("pri_nbr") == F.col("f_pri_nbr"), "left")
    assert scoped.count() > 0
    mismatched = joined.filter(
        ~F.col("pri_cost").eqNullSafe(F.col("f_pri_cost"))
        | ~F.col("pri_clcost").eqNullSafe(F.col("f_pri_clcost"))
        | ~F.col("pri_costflag").eqNullSafe(F.col("f_pri_costflag"))
        | ~F.col("changed").eqNullSafe(F.col("f_changed"))
    )
    assert mismatched.count() == 0
    merged = store.current("pri")
    assert merged.count() == t.pri.count()


def test_scoped_y1_drift_equals_full_table_drift(spark, data_root):
    t = Tables(spark, data_dir("sf0.001"))
    summary = queries.y1_recost_changed(spark, data_dir("sf0.001")).first()
    keys = diff_recost.changed_keys(t.pri, t.pri_prev)
    full = y1.rollup_drift_by_key(t.pri, units_from_y1_only=True).join(keys, ["pri_customerid", "pri_assy"], "left_semi")
    total = full.agg(F.coalesce(F.sum("drift_rows"), F.lit(0))).first()[0]
    assert summary["drift_rows"] == total
    assert summary["changed_groups"] == keys.count()


def test_recovery_run_and_rerun(spark, scratch):
    store = VersionStore(spark, scratch)
    pri, aspnum = golden.lines(spark), golden.aspnum(spark)
    first = costing_runs.y2_recovery_run(store, pri, aspnum, "v1")
    remaining = {r["item"]: r["rows_count"] for r in first.outputs["remaining_checks"].collect()}
    assert remaining == {"remaining_pri_cost": 0, "remaining_bad_rate": 0, "remaining_cai": 0, "remaining_aspnum": 1}
    log = {r["step_name"]: r["affected_rows"] for r in first.outputs["run_log"].collect()}
    assert log == {"step1_pri_cost": 2, "step2_bad_rate": 1, "step3_cai": 1, "step4_pri_clcost": 8,
                   "step5_asp_skipped": 0, "step6_aspnum": 2}
    again = costing_runs.y2_recovery_run(VersionStore(spark, scratch), pri, aspnum, "v1")
    assert _rows(again.main, LINE_COLS) == _rows(first.main, LINE_COLS)
    rerun_on_output = y2.recost(store.current("pri"))
    assert rerun_on_output.filter(F.col("changed")).count() == 0


def test_failed_gate_writes_nothing(spark, scratch):
    rows = [r if r[0] != 2 else (*r[:8], {"pri_clcost": "1"}) for r in golden.LINES]
    store = VersionStore(spark, scratch)
    with pytest.raises(checks.AmbiguousPriceError):
        costing_runs.y2_recovery_run(store, golden.lines(spark, rows), golden.aspnum(spark), "v1")
    assert store.manifest() is None


def test_y1_update_twice_changes_nothing(spark):
    once = y1.cost_update(golden.lines(spark)).select(*golden.lines(spark).columns)
    assert y1.cost_update(once).filter(F.col("changed")).count() == 0


class _Stopped(Exception):
    pass


class _StoppingStore(VersionStore):
    """Fails where the given table would be written, like a job that is killed there."""

    stop_at = ""

    def write(self, table, df, version):
        if table == self.stop_at:
            raise _Stopped(table)
        return super().write(table, df, version)


def test_changed_files_give_another_version(spark, scratch):
    spark.range(3).write.parquet(scratch + "/t")
    first = files_id(spark, scratch + "/t")
    assert files_id(spark, scratch + "/t") == first
    spark.range(1).write.mode("append").parquet(scratch + "/t")
    assert files_id(spark, scratch + "/t") != first


def test_key_joins_keep_the_same_rows_when_all_keys_are_hot(spark):
    rows = spark.createDataFrame([(i, k) for i, k in enumerate("aaaabbc")] + [(9, None)], "n int, k string")
    keys = spark.createDataFrame([("a",), ("c",), ("d",), (None,)], "k string")
    spark.conf.set(HOT_KEY_ROWS_CONF, "1")
    try:
        assert sorted(r.n for r in rows_of_keys(rows, keys, ["k"]).collect()) == [0, 1, 2, 3, 6]
        assert sorted(r.n for r in rows_of_other_keys(rows, keys, ["k"]).collect()) == [4, 5, 9]
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)


def test_nightly_run_publishes_both_modes_and_all_tables_together(spark, scratch):
    # Made-up lines: a Y1 and a Y2 assembly, and one whose Y1 and Y2 lines disagree.
    rows = [
        (1, "C1", "A1", "Y1", "線材", "2", "3", "0", {"pri_clcost": "7"}),
        (2, "C2", "A2", "Y2", "線材", "2", "4", "0", {}),
        (3, "C3", "A3", "Y2", "線材", "1", "5", "0", {}),
        (4, "C3", "A3", "Y1", "線材", "1", "9", "0", {"pri_clcost": "1"}),
    ]
    keys = [("C1", "A1"), ("C2", "A2"), ("C3", "A3")]
    asp = spark.createDataFrame([(*k, D("0"), "0", "USD", "S", "u1") for k in keys], ASP)
    aspnum = spark.createDataFrame([(*k, None, None, "USD") for k in keys], ASPNUM)
    odi = spark.createDataFrame([(1, "C1", "4", D("1"))], ODI)
    source = spark.createDataFrame([("C1", "A1", "4", D("3"), D("3")), ("C2", "A2", "4", D("8"), D("8"))], PRICE_SOURCE)
    store = VersionStore(spark, scratch)
    run = nightly.nightly_cost_update(store, golden.lines(spark, rows), asp, aspnum, odi, source, "v")
    log = {r.step_name: r.affected_rows for r in run.main.collect()}
    assert (log["asp"], log["aspnum"], log["withheld_keys"], log["old_sources"]) == (2, 1, 1, 1)
    prices = {r.asp_id: r.asp_purprice for r in store.current("asp").collect()}
    assert prices == {"C1": D("7"), "C2": D("8"), "C3": D("0")}
    inner = {r.aspnum_id: r.aspnum_price for r in store.current("aspnum").collect()}
    assert inner == {"C1": None, "C2": D("8"), "C3": None}
    assert {t: store.current(t).count() for t in ("pri", "odi")} == {"pri": 4, "odi": 1}


def test_cost_bridge_explains_every_change(spark):
    def snapshot(rows):
        return spark.createDataFrame(
            [(n, k, "A", D(p), None if c is None else D(c)) for n, k, p, c in rows],
            "pri_nbr bigint, pri_customerid string, pri_assy string, pri_tbprice decimal(18,6), pri_cost decimal(18,6)",
        )

    old = snapshot([(1, "C1", 1, 10), (2, "C1", 1, 20), (3, "C1", 1, None), (4, "C1", 1, 5)])
    new = snapshot([(1, "C1", 2, 15), (2, "C1", 1, 21), (3, "C1", 1, 4), (4, "C2", 1, 5), (5, "C1", 1, 7)])
    found = {r[0]: [int(x) for x in r[2:]] for r in diff.cost_change_bridge(new, old).collect()}
    assert found == {"C1": [35, 7, 5, 5, 5, 47], "C2": [0, 5, 0, 0, 0, 5]}


def test_near_keys_are_listed_for_missing_prices(spark):
    asp = golden.asp(spark).limit(0).unionByName(
        spark.createDataFrame([(" c1", "A1 ", D("1"), "1", "USD", "S", "u")], golden.asp(spark).schema)
    )
    lines = golden.lines(spark, [(1, "C1", "A1", "Y2", "線材", "1", "1", "0", {}), (2, "C2", "A2", "Y1", "線材", "1", "1", "0", {})])
    found = checks.missing_price_rows(lines, asp, golden.aspnum(spark).limit(0)).filter("target_table = 'asp'")
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("C1", "A1", " c1", "A1 ", 1), ("C2", "A2", None, None, 1)]


def _three_levels(spark, cycle: bool):
    # Made-up BOM: C7/A7 buys C8/A8 on line 3, C8/A8 buys C9/A9 on line 2.
    rows = [
        (1, "C9", "A9", "Y2", "線材", "2", "3", "0", {}),
        (2, "C8", "A8", "Y2", "組件", "1", "1", "0", {}),
        (3, "C7", "A7", "Y2", "組件", "1", "2", "0", {}),
    ]
    links = [(2, "C9", "A9"), (3, "C8", "A8")] + ([(1, "C7", "A7")] if cycle else [])
    asp = spark.createDataFrame(
        [(k, a, D("0"), "0.000000", "臺幣", "S", "u1") for k, a in (("C9", "A9"), ("C8", "A8"), ("C7", "A7"))],
        "asp_id string, asp_vendormaterialno string, asp_purprice decimal(18,6), asp_pricecal string, "
        "asp_currency string, asp_location string, asp_user string",
    )
    link_df = spark.createDataFrame(links, "pri_nbr bigint, asp_id string, asp_vendormaterialno string")
    return golden.lines(spark, rows), asp, link_df


def test_three_level_bom_converges(spark, scratch):
    pri, asp, links = _three_levels(spark, cycle=False)
    result = nightly.cost_propagation(VersionStore(spark, scratch), pri, asp, links, "v", max_rounds=6)
    log = [(r["round"], r["lines_fed"], r["moving_keys"]) for r in result.main.orderBy("round").collect()]
    assert log == [(1, 1, 1), (2, 1, 1), (3, 0, 0)]
    totals = {r["pri_customerid"]: r["pri_clcost"] for r in result.outputs["pri"].collect()}
    assert totals == {"C9": D("6"), "C8": D("6"), "C7": D("12")}


def test_price_cycle_stops_at_the_round_limit(spark, scratch):
    pri, asp, links = _three_levels(spark, cycle=True)
    result = nightly.cost_propagation(VersionStore(spark, scratch), pri, asp, links, "v", max_rounds=4)
    log = result.main.orderBy("round").collect()
    assert len(log) == 4
    assert log[-1]["moving_keys"] > 0 and log[-1]["lines_fed"] == 0
    assert result.outputs["moving_keys"].count() > 0


def test_rounds_write_only_lines_that_fed_prices_reach(spark, scratch):
    pri, asp, links = _three_levels(spark, cycle=False)
    store = VersionStore(spark, scratch)
    nightly.cost_propagation(store, pri, asp, links, "v")
    fed = {n: spark.read.parquet(store.path("fed_lines", f"v/round={n}")).collect() for n in (2, 3)}
    assert {n: [r.pri_nbr for r in rows] for n, rows in fed.items()} == {2: [2], 3: [3]}


def test_propagation_equals_recosting_all_lines_every_round(spark, scratch):
    pri, asp, links = _three_levels(spark, cycle=False)
    # Made-up lines: C6 buys nothing and has a defect line priced by volume, C5 a defect line, one line has no assembly.
    more = [
        (4, "C6", "A6", "Y2", "線材", "2", "3", "0", {}),
        (5, "C6", "A6", "Y2", "不良率才", "1", "2", "0", {}),
        (6, "C5", "A5", "Y1", "線材", "2", "3", "0", {}),
        (7, "C5", "A5", "Y1", "不良率", "1", "0.5", "0", {}),
        (8, None, "A5", "Y2", "組件", "1", "4", "0", {}),
        (9, "C7", "A7", "N", "組件", "1", "4", "5", {}),
        (10, "C7", "A7", "Y2", "不良率", "1", "0.1", "0", {}),
    ]
    pri = pri.union(golden.lines(spark, more))
    links = links.union(spark.createDataFrame([(8, "C9", "A9"), (9, "C9", "A9")], links.schema))
    store = VersionStore(spark, scratch)
    found = nightly.cost_propagation(store, pri, asp, links, "v")
    lines, prices, log = pri, asp, []
    for n in range(1, 11):
        lines = store.write("all_y1", y1.cost_update(lines).select(*pri.columns), f"{n}")
        lines = store.write("all_y2", y2.recost(lines).select(*pri.columns), f"{n}")
        prices = store.write("all_asp", publish.publish_asp(prices, publish.assembly_totals(lines)), f"{n}")
        log.append(prices.filter("changed").count())
        bought = prices.join(links, ["asp_id", "asp_vendormaterialno"]).select("pri_nbr", F.col("asp_purprice").alias("due"))
        fed = lines.join(bought, "pri_nbr", "left").withColumn("due", F.coalesce("due", "pri_tbprice"))
        if fed.filter("not pri_tbprice <=> due").isEmpty():
            break
        lines = fed.withColumn("pri_tbprice", F.col("due")).select(*pri.columns)
    assert [r.master_rows for r in found.main.orderBy("round").collect()] == log
    assert _rows(found.outputs["pri"].orderBy("pri_nbr"), ["pri_nbr"]) == _rows(pri, ["pri_nbr"])
    assert golden.by_nbr(found.outputs["pri"], *pri.columns) == golden.by_nbr(lines, *pri.columns)


def test_requested_prices_reach_all_buyers(spark, scratch):
    """Requests made up for the test: C9 gets one price, C8 is refused, C0 is unknown."""
    pri, asp, links = _three_levels(spark, cycle=False)
    at = dt.datetime(2026, 7, 2, 9, 0)
    rows = [(1, "C9", "A9", "10"), (2, "C8", "A8", "1"), (3, "C8", "A8", "2"), (4, "C0", "A0", "3")]
    requests = spark.createDataFrame([(n, k, a, D(p), at, "ask") for n, k, a, p in rows], PRICE_OVERRIDES)
    store = VersionStore(spark, scratch)
    run = nightly.price_request_what_if(store, pri, asp, links, requests, "v")
    # C9's own lines still cost 6; its buyers pay the requested 10.
    assert {tuple(r) for r in run.main.collect()} == {("C8", "A8", D("6"), D("10")), ("C7", "A7", D("12"), D("20"))}
    assert [tuple(r) for r in run.outputs["refused_keys"].collect()] == [("C8", "A8", 2)]
    assert {r.run: r.settled for r in run.outputs["run_ends"].collect()} == {"without": True, "with": True}
    assert store.current("pri") is None and store.current("asp") is None
    recosted = spark.read.parquet(store.path("recosted", "v"))
    assert not {"pri_newdate", "pri_confirmdate", "pri_verifydate"} & {*recosted.columns}


def test_no_requests_change_no_price_even_in_a_cycle(spark, scratch):
    pri, asp, links = _three_levels(spark, cycle=True)
    none = spark.createDataFrame([], PRICE_OVERRIDES)
    run = nightly.price_request_what_if(VersionStore(spark, scratch), pri, asp, links, none, "v", max_rounds=2)
    assert run.main.count() == 0
    assert {r.run: r.settled for r in run.outputs["run_ends"].collect()} == {"without": False, "with": False}


def test_scoped_recost_finds_the_same_drift(spark, data_root):
    found = queries.y1_recost_scoped_check(spark, data_dir("sf0.001")).collect()
    (total,) = queries.y1_recost_changed(spark, data_dir("sf0.001")).collect()
    assert len({(r.pri_customerid, r.pri_assy) for r in found}) == len(found) == total.changed_groups
    assert all(r.agrees for r in found)
    assert sum(r.scoped_drift_rows for r in found) == total.drift_rows
