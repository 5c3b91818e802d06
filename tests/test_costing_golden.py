"""Cost steps on hand-worked lines with known results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bomcost.operators import checks, publish, y1, y2
from tests import golden

D = Decimal


def _count(df, col):
    return df.filter(F.col(col)).count()


def test_y2_steps_change_expected_rows(spark):
    out = y2.recost(golden.lines(spark))
    assert [_count(out, s) for s in y2.Y2_STEPS] == [2, 1, 1, 8]


def test_y2_final_costs_and_totals(spark):
    got = golden.by_nbr(y2.recost(golden.lines(spark)), "pri_cost", "pri_clcost")
    total = D("20.633333")
    expected = {
        1: (D("10"), total), 2: (D("3"), total), 3: (D("2"), total), 4: (D("1"), total),
        5: (D("0.5"), total), 6: (D("3.333333"), total), 7: (D("0.8"), total),
        8: (D("10"), D("3.3528")), 9: (D("1"), D("0")), 10: (None, None),
    }
    for nbr, (cost, clcost) in expected.items():
        assert got[nbr] == (cost, clcost), nbr


def test_y2_fused_chain_equals_step_by_step(spark):
    pri = golden.lines(spark)
    chained = y2.rollup(y2.volume_cost(y2.defect_cost(y2.line_cost(pri, "Y2"))))
    fused = y2.recost(pri)
    cols = ["pri_cost", "pri_clcost", "pri_costflag", *y2.Y2_STEPS]
    assert golden.by_nbr(chained, *cols) == golden.by_nbr(fused, *cols)


def test_second_y2_run_changes_nothing(spark):
    once = y2.recost(golden.lines(spark)).select(*golden.lines(spark).columns)
    twice = y2.recost(once)
    assert _count(twice, "changed") == 0


def test_publication_and_sync_counts(spark):
    pri = y2.recost(golden.lines(spark))
    aspnum_after, withheld = publish.sync_aspnum(golden.aspnum(spark), pri)
    assert _count(aspnum_after, "changed") == 2
    assert withheld.count() == 0
    remaining = {r["item"]: r["rows_count"] for r in checks.remaining_checks(pri, aspnum_after).collect()}
    assert remaining == {"remaining_pri_cost": 0, "remaining_bad_rate": 0, "remaining_cai": 0, "remaining_aspnum": 1}
    counts = {r["target_table"]: r["not_synced_rows"] for r in
              checks.sync_counts(pri, golden.asp(spark), aspnum_after.drop("changed")).collect()}
    assert counts == {"asp": 2, "aspnum": 1}


def test_fix_candidates_in_batch_order(spark):
    pri = y2.recost(golden.lines(spark))
    cands = publish.fix_candidates(pri, golden.asp(spark))
    batch = [tuple(r) for r in publish.next_batch(cands, 50).collect()]
    assert batch == [("C3", "A3", None, 1), ("C1", "A1", D("20.633333"), 7)]
    after = publish.apply_fix_batch(golden.asp(spark), cands, 50)
    assert checks.sync_count(pri, after.drop("changed"), "asp").first()["not_synced_rows"] == 0
    assert publish.prune_candidates(cands, after).count() == 0


def test_y1_steps_and_drift(spark):
    pri = golden.lines(spark)
    out = y1.cost_update(pri)
    assert [_count(out, s) for s in (y1.STEP_LINE_COST, y1.STEP_DEFECT_COST, y1.STEP_ROLLUP)] == [0, 1, 5]
    got = golden.by_nbr(out, "pri_cost", "pri_clcost")
    assert got[15] == (D("1.2"), D("5.7"))
    assert got[16][1] == D("0")
    updated = out.select(*pri.columns)
    asp_drift = y1.price_table_drift(updated, golden.asp(spark), "asp_id", "asp_vendormaterialno", "asp_purprice")
    aspnum_drift = y1.price_table_drift(updated, golden.aspnum(spark), "aspnum_id", "aspnum_num", "aspnum_price")
    assert asp_drift.first()["drift_rows"] == 1
    assert aspnum_drift.first()["drift_rows"] == 0


def test_y1_fused_update_equals_step_by_step(spark):
    pri = golden.lines(spark, extra=[(19, "C4", "A4", "Y1", "不良率", "0.2", "1", "0", {})])
    chained = y1.rollup(y1.defect_cost(y1.line_cost(pri, "Y1", y1.STEP_LINE_COST)))
    fused = y1.cost_update(pri)
    cols = ["pri_cost", "pri_clcost", "pri_costflag", y1.CONFLICT_DEFECT, y1.CONFLICT_ROLLUP]
    assert golden.by_nbr(chained, *cols) == golden.by_nbr(fused, *cols)


def test_copied_defect_line_multiplies_the_base(spark):
    pri = golden.lines(spark, extra=[(19, "C4", "A4", "Y1", "不良率", "0.1", "1", "0", {})])
    cands = y1.material_cost(pri).filter((F.col("pri_customerid") == "C4")).collect()
    assert [round(r["material_cost"], 9) for r in cands] == [6.9]
    terms = y1.defect_term(pri).filter(F.col("pri_customerid") == "C4").collect()
    assert [(r["defect_lines"], r["clsum"]) for r in terms] == [(2, D("2.4"))]


def test_two_defect_rates_conflict(spark):
    pri = golden.lines(spark, extra=[(19, "C4", "A4", "Y1", "不良率", "0.2", "1", "0", {})])
    out = y1.cost_update(pri).filter(F.col("pri_customerid") == "C4")
    assert out.filter(F.col("conflict")).count() == 6
    assert _count(out, y1.STEP_ROLLUP) == 0
    values = sorted(round(r["material_cost"], 9) for r in y1.material_cost(pri).filter(F.col("pri_customerid") == "C4").collect())
    assert values == [5.7, 6.9]


def test_units_of_other_modes_add_candidates(spark):
    extra = [(19, "C4", "A4", "N", "線材", "1", "1", "0", {"pri_um": "Feet"})]
    pri = golden.lines(spark, extra=extra)
    any_mode = sorted(round(r["material_cost"], 6) for r in y1.material_cost(pri).filter(F.col("pri_customerid") == "C4").collect())
    y1_only = [round(r["material_cost"], 6) for r in y1.material_cost(pri, True).filter(F.col("pri_customerid") == "C4").collect()]
    assert any_mode == [round(5.7 / 3.28084, 6), 5.7]
    assert y1_only == [5.7]


def test_missing_braiding_term_skips_the_assembly(spark):
    cands = y1.material_cost(golden.lines(spark)).filter(F.col("pri_customerid") == "C5").collect()
    assert [r["material_cost"] for r in cands] == [None]


def test_first_gate_aborts_on_two_totals(spark):
    rows = [r if r[0] != 2 else (*r[:8], {"pri_clcost": "1"}) for r in golden.LINES]
    with pytest.raises(checks.AmbiguousPriceError):
        checks.assert_unambiguous(golden.lines(spark, rows))


def test_second_gate_sees_new_quote_groups(spark):
    rows = [r if r[0] != 2 else (*r[:8], {"pri_length": "2"}) for r in golden.LINES]
    pri = golden.lines(spark, rows)
    checks.assert_unambiguous(pri)
    after = y2.recost(pri)
    conflicts = checks.price_conflicts(after).collect()
    assert [(r["pri_customerid"], r["min_price"], r["max_price"]) for r in conflicts] == [
        ("C1", D("3"), D("17.483333"))
    ]


def test_null_firstname_is_not_ordinary(spark):
    rows = [r if r[0] != 1 else (*r[:8], {"pri_firstname": None}) for r in golden.LINES]
    got = golden.by_nbr(y2.line_cost(golden.lines(spark, rows), "Y2"), "pri_cost")
    assert got[1] == (D("0"),)


def test_null_quote_key_never_rolls_up(spark):
    rows = [r if r[0] != 8 else (*r[:8], {"pri_um": "Feet", "pri_date": None}) for r in golden.LINES]
    got = golden.by_nbr(y2.recost(golden.lines(spark, rows)), "pri_clcost")
    assert got[8] == (D("0"),)


def test_zero_quantity_volume_line_fails(spark):
    rows = [r if r[0] != 6 else (6, "C1", "A1", "Y2", "紙箱才", "10", "0", "0", {}) for r in golden.LINES]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|divide"):
        y2.recost(golden.lines(spark, rows)).collect()


def test_zero_quantity_elsewhere_is_fine(spark):
    rows = [r if r[0] != 1 else (1, "C1", "A1", "Y2", "線材", "2.5", "0", "0", {}) for r in golden.LINES]
    assert y2.recost(golden.lines(spark, rows)).count() == 18


def test_defect_cost_rounds_once(spark):
    rows = [
        (1, "C9", "A9", "Y2", "線材", "10.000033", "1", "10.000033", {}),
        (2, "C9", "A9", "Y2", "不良率", "0.015", "3", "0", {}),
    ]
    got = golden.by_nbr(y2.defect_cost(golden.lines(spark, rows)), "pri_cost")
    assert got[2] == (D("0.450001"),)


def test_volume_part_that_is_also_a_defect_rate(spark):
    rows = list(golden.LINES) + [(19, "C1", "A1", "Y2", "不良率才", "6", "2", "0", {})]
    first = y2.recost(golden.lines(spark, rows))
    got = golden.by_nbr(first, "pri_cost")
    assert got[19] == (D("3"),)
    again = y2.recost(first.select(*golden.lines(spark).columns))
    changed = [r["pri_nbr"] for r in again.filter(F.col(y2.STEP_DEFECT_COST)).collect()]
    assert changed == [19]


def test_repair_nulls_fills_null_costs_and_totals(spark):
    default = golden.by_nbr(y2.recost(golden.lines(spark)), "pri_cost", "pri_clcost")
    repaired = golden.by_nbr(y2.recost(golden.lines(spark), repair_nulls=True), "pri_cost", "pri_clcost")
    assert default[10] == (None, None)
    assert repaired[10] == (D("4"), D("4"))
    assert {k: v for k, v in repaired.items() if k != 10} == {k: v for k, v in default.items() if k != 10}


def test_zero_quantity_can_leave_the_line_unchanged(spark):
    rows = [r if r[0] != 6 else (6, "C1", "A1", "Y2", "紙箱才", "10", "0", "0", {}) for r in golden.LINES]
    got = golden.by_nbr(y2.recost(golden.lines(spark, rows), zero_quantity="null"), "pri_cost")
    assert got[6] == (D("0"),)
