"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Every query reads whole tables with fixed schemas and leaves all heavy work
to Spark; reports that are a top-k by nature keep their limit, nothing else
is capped or sampled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomcost.functions.rules import MODE_Y1, MODE_Y2
from bomcost.operators import (
    checks,
    diff,
    diff_recost,
    fanout,
    near_keys,
    publish,
    where_used,
    y1,
    y1_reports,
    y2,
)
from bomcost.plans import costing_runs, nightly, reporting_runs
from bomcost.sources.store import Scratch, VersionStore, files_id, fingerprint
from bomcost.sources.tables import Tables


def _pri(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).pri


# --- Y2 costing -------------------------------------------------------------


def line_cost_y2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain cost of ordinary Y2 lines, flagging the lines whose stored cost changes."""
    out = y2.line_cost(_pri(spark, data_dir), MODE_Y2)
    return out.select("pri_nbr", "pri_cost", "pri_costflag", F.col(y2.STEP_LINE_COST).alias("changed"))


def y2_defect_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y2 defect-rate lines costed as a share of their quote group's eligible cost."""
    out = y2.defect_cost(_pri(spark, data_dir))
    return out.select("pri_nbr", "pri_cost", "pri_costflag", F.col(y2.STEP_DEFECT_COST).alias("changed"))


def y2_volume_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y2 volume-unit lines costed as price divided by quantity."""
    out = y2.volume_cost(_pri(spark, data_dir))
    return out.select("pri_nbr", "pri_cost", "pri_costflag", F.col(y2.STEP_VOLUME_COST).alias("changed"))


def y2_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-group totals stored on each Y2 line, per foot where the unit is Feet."""
    out = y2.rollup(_pri(spark, data_dir))
    return out.select("pri_nbr", "pri_clcost", "pri_costflag", F.col(y2.STEP_ROLLUP).alias("changed"))


def y2_recost(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four Y2 steps in order; every line's final cost, total, flag and change marker."""
    out = y2.recost(_pri(spark, data_dir))
    return out.select("pri_nbr", "pri_cost", "pri_clcost", "pri_costflag", "changed")


def y2_rollup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the Y2 roll-up would rewrite, old and new totals; writes nothing."""
    return y2.rollup_preview(_pri(spark, data_dir))


def y2_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each Y2 assembly costs after re-costing, and which master prices disagree."""
    t = Tables(spark, data_dir)
    return checks.sync_detail(y2.recost(t.pri), t.asp)


# --- Gates and reconciliation ----------------------------------------------


def price_conflicts_y2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y2 keys with several rounded totals or NULL mixed with non-NULL."""
    return checks.price_conflicts(_pri(spark, data_dir), MODE_Y2)


def price_conflicts_after_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same conflict test on the lines after the four Y2 cost steps."""
    return checks.price_conflicts(y2.recost(_pri(spark, data_dir)), MODE_Y2)


def price_conflict_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each competing price of an ambiguous Y2 assembly comes from, so that someone can settle it."""
    return checks.price_conflict_sources(_pri(spark, data_dir), Scratch(spark, "conflict-sources"))


def source_prices_y2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rounded assembly prices the Y2 lines would publish."""
    return checks.published_prices(_pri(spark, data_dir), MODE_Y2)


def sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y2 prices missing from, or different in, each price table."""
    t = Tables(spark, data_dir)
    return checks.sync_counts(t.pri, t.asp, t.aspnum)


def sync_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master-price rows behind the asp sync count."""
    t = Tables(spark, data_dir)
    return checks.sync_detail(t.pri, t.asp)


def missing_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costed assemblies without a row in a price table, with keys there that nearly match."""
    t = Tables(spark, data_dir)
    return checks.missing_price_rows(t.pri, t.asp, t.aspnum)


def mistyped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows that a costed assembly probably misses only because of a typing error in its key."""
    t = Tables(spark, data_dir)
    return near_keys.mistyped_keys(t.pri, t.asp, t.aspnum)


def remaining_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y2 lines and inner prices still stale, as four named counts."""
    t = Tables(spark, data_dir)
    return checks.remaining_checks(t.pri, t.aspnum)


def mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per costing mode, largest first."""
    return checks.mode_counts(_pri(spark, data_dir))



# --- Y1 costing -------------------------------------------------------------


def line_cost_y1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain cost of ordinary Y1 lines, flagging the lines whose stored cost changes."""
    out = y2.line_cost(_pri(spark, data_dir), MODE_Y1)
    return out.select("pri_nbr", "pri_cost", "pri_costflag", F.col(y2.STEP_LINE_COST).alias("changed"))


def y1_defect_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y1 defect-rate lines costed as a share of the assembly's other Y1 cost."""
    out = y1.defect_cost(_pri(spark, data_dir))
    return out.select(
        "pri_nbr", "pri_cost", "pri_costflag",
        F.col(y1.STEP_DEFECT_COST).alias("changed"), F.col(y1.CONFLICT_DEFECT).alias("conflict"),
    )


def y1_defect_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up term c1 per Y1 assembly and distinct defect pair."""
    return y1.defect_term(_pri(spark, data_dir))


def y1_material_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up term c2: quantity-weighted material cost per Y1 assembly."""
    return y1.material_term(_pri(spark, data_dir))


def y1_process_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up term c3: processing cost per Y1 assembly."""
    return y1.process_term(_pri(spark, data_dir))


def y1_braid_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up term c4: braiding cost per Y1 assembly."""
    return y1.braid_term(_pri(spark, data_dir))


def y1_material_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material-cost candidates per assembly, units taken from lines of any mode."""
    return y1.material_cost(_pri(spark, data_dir), units_from_y1_only=False)


def y1_material_cost_y1_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material-cost candidates with units taken only from Y1 lines."""
    return y1.material_cost(_pri(spark, data_dir), units_from_y1_only=True)


def y1_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded material cost written to Y1 lines whose total differs; conflicts refused."""
    out = y1.rollup(_pri(spark, data_dir))
    return out.select(
        "pri_nbr", "pri_clcost", "pri_costflag",
        F.col(y1.STEP_ROLLUP).alias("changed"), F.col(y1.CONFLICT_ROLLUP).alias("conflict"),
    )


def y1_rollup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the Y1 roll-up would rewrite, old and new totals; writes nothing."""
    return y1.rollup_preview(_pri(spark, data_dir))


def y1_rollup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Y1 line, candidate) pairs whose stored total differs from the rounded material cost."""
    return y1.rollup_drift(_pri(spark, data_dir), units_from_y1_only=False)


def y1_asp_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded, NULL-blind Y1 totals that differ from the master price."""
    t = Tables(spark, data_dir)
    return y1.price_table_drift(t.pri, t.asp, "asp_id", "asp_vendormaterialno", "asp_purprice")


def y1_aspnum_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded, NULL-blind Y1 totals that differ from the inner price table."""
    t = Tables(spark, data_dir)
    return y1.price_table_drift(t.pri, t.aspnum, "aspnum_id", "aspnum_num", "aspnum_price")


def y1_pending_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each of the five Y1 update steps would change, on the same unchanged input."""
    t = Tables(spark, data_dir)
    return y1_reports.pending_steps(t.pri, t.asp, t.aspnum)


def y1_skipped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y1 assemblies the roll-up skips because a term is missing."""
    return y1_reports.skipped_keys(_pri(spark, data_dir))


def stage_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and assemblies in each of the six stages of the Y1 roll-up."""
    return y1_reports.stage_cardinalities(_pri(spark, data_dir))


def mixed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y1 assemblies whose lines use more than one unit (top 50)."""
    return y1_reports.mixed_units(_pri(spark, data_dir))


def multiple_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y1 assemblies with more than one defect-term row (top 50)."""
    return y1_reports.multiple_defect_rates(_pri(spark, data_dir))


def ambiguous_material_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y1 assemblies with several material-cost candidates (top 50)."""
    return y1_reports.ambiguous_material_cost(_pri(spark, data_dir))


# --- Publication and repair -------------------------------------------------


def _gated_candidates(t: Tables) -> DataFrame:
    pri = t.pri
    checks.assert_unambiguous(pri, MODE_Y2, "input")
    return publish.fix_candidates(pri, t.asp)


def top_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 repair candidates with the largest line impact."""
    return publish.top_impact(_gated_candidates(Tables(spark, data_dir)), 200)


def price_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each override key's price in the Y2 lines and both price tables."""
    t = Tables(spark, data_dir)
    return publish.price_trace(t.pri, t.asp, t.aspnum, publish.override_keys(t.price_overrides))


# --- Snapshot diff and change profiling -------------------------------------

SINCE_DAY = dt.date(2026, 6, 1)
TOUCHED_DAY = dt.date(2026, 6, 30)


def since_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y1 lines quoted strictly after 2026-06-01 and their assemblies."""
    return diff.since_summary(_pri(spark, data_dir), SINCE_DAY)


def since_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assembly, Y1 lines quoted after 2026-06-01, largest first (top 100)."""
    return diff.since_top_groups(_pri(spark, data_dir), SINCE_DAY, 100)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 200 Y1 line versions in the current snapshot but not the previous one."""
    t = Tables(spark, data_dir)
    return diff.snapshot_diff(t.pri, t.pri_prev, 200)


def changed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All assemblies with a new or changed Y1 line since the previous snapshot."""
    t = Tables(spark, data_dir)
    return diff.changed_groups(t.pri, t.pri_prev)


def changed_groups_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemblies whose Y1 lines differ in either direction between snapshots."""
    t = Tables(spark, data_dir)
    return diff.changed_groups_symmetric(t.pri, t.pri_prev)


def changed_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each changed assembly in the current snapshot (top 100)."""
    t = Tables(spark, data_dir)
    return diff.changed_group_profile(t.pri, diff.changed_groups(t.pri, t.pri_prev), 100)


def cost_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each assembly's line cost moved since the previous snapshot."""
    t = Tables(spark, data_dir)
    return diff.cost_change_bridge(t.pri, t.pri_prev)


def touched_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemblies with lines created, confirmed or verified on 2026-06-30 (top 100)."""
    return diff.touched_on(_pri(spark, data_dir), TOUCHED_DAY, 100)


def snapshot_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y1 lines, assemblies, largest assembly and diff size, current against previous."""
    t = Tables(spark, data_dir)
    return diff.snapshot_shape(t.pri, t.pri_prev)


def column_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed values per BOM column between snapshots, most changed first."""
    t = Tables(spark, data_dir)
    return diff.column_churn(t.pri, t.pri_prev)


def audit_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and range of audit-like columns in the BOM and price tables."""
    t = Tables(spark, data_dir)
    names = ["pri", "pri_prev", "asp", "aspnum", "odi", "pri_aspupdate1", "price_overrides"]
    return diff.audit_column_profile({n: getattr(t, n) for n in names})


def y1_recost_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-cost only the changed assemblies and count their Y1 roll-up drift."""
    t = Tables(spark, data_dir)
    return diff_recost.recost_changed_summary(t.pri, t.pri_prev)


def y1_recost_scoped_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that costing only the changed assemblies finds the same Y1 drift as costing all."""
    t = Tables(spark, data_dir)
    return diff_recost.scoped_drift_check(t.pri, t.pri_prev)


# --- Downstream repricing ---------------------------------------------------


def fanout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each of the three downstream repricing joins, without building them."""
    t = Tables(spark, data_dir)
    return fanout.fanout_summary(t.odi, t.pri_aspupdate1)


def fanout_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repricing rule, the 50 item codes with the worst join fan-out."""
    t = Tables(spark, data_dir)
    return fanout.fanout_top(t.odi, t.pri_aspupdate1, 50)


def source_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes with several downstream price-source rows or prices (top 100)."""
    return fanout.source_ambiguity(Tables(spark, data_dir).pri_aspupdate1, 100)


def odi_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downstream rows each rule would reprice, with the new price or a conflict."""
    t = Tables(spark, data_dir)
    return fanout.odi_price_changes(t.odi, t.pri_aspupdate1)


# --- Workload samples -------------------------------------------------------


# --- Assemblies that use each other -----------------------------------------


def where_used_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bought assembly, the assemblies and lines above it that a new price would reach."""
    t = Tables(spark, data_dir)
    return where_used.where_used_impact(t.pri, t.links)


def bom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest level at which each assembly is used, and the loops that break the order."""
    t = Tables(spark, data_dir)
    return where_used.bom_levels(t.pri, t.links)


def quantity_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each bought assembly one unit of every assembly needs, through all levels."""
    t = Tables(spark, data_dir)
    return where_used.quantity_explosion(t.pri, t.links)


# --- Runs that write new versions -------------------------------------------
# Each run writes its outputs below the session's shared checkpoint folder,
# in a version named after the run and its input folder, and publishes them
# together at the end. Rerunning on the same inputs rewrites the same version.


def _store(spark: SparkSession, run: str, data_dir: str) -> tuple[VersionStore, str]:
    return VersionStore.under_checkpoint(spark, run), fingerprint(run, data_dir)


def _resumable(spark: SparkSession, run: str, data_dir: str, *tables: str) -> tuple[VersionStore, str]:
    """A store and a version that stays the same as long as the files of the tables do."""
    state = files_id(spark, *(f"{data_dir}/{t}.parquet" for t in tables))
    return VersionStore.under_checkpoint(spark, run), fingerprint(run, data_dir, state)


def y2_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows changed by each step of a Y2 recovery run, in step order."""
    t = Tables(spark, data_dir)
    recosted = y2.recost(t.pri)
    aspnum_after, _ = publish.sync_aspnum(t.aspnum, recosted)
    return costing_runs.y2_run_log(recosted, aspnum_after)


def y2_recovery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip-master recovery; returns every line after the run and writes the new versions."""
    t = Tables(spark, data_dir)
    store, version = _store(spark, "y2_recovery_run", data_dir)
    return costing_runs.y2_recovery_run(store, t.pri, t.aspnum, version).main


def y1_cost_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Y1 cost update written as a new version of the BOM lines."""
    t = Tables(spark, data_dir)
    store, version = _store(spark, "y1_cost_update", data_dir)
    return costing_runs.y1_cost_update(store, t.pri, version).main


def incremental_y2_recost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-cost only the assemblies changed since the previous snapshot."""
    t = Tables(spark, data_dir)
    store, version = _store(spark, "incremental_y2_recost", data_dir)
    return costing_runs.incremental_y2_recost(store, t.pri, t.pri_prev, version).main


def odi_repricing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice downstream rows by the three customer rules, refusing conflicts."""
    t = Tables(spark, data_dir)
    store, version = _store(spark, "odi_repricing_run", data_dir)
    return reporting_runs.odi_repricing_run(store, t.odi, t.pri_aspupdate1, version).main


def post_run_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ambiguity, stale lines and both sync counts in one report with alerts."""
    t = Tables(spark, data_dir)
    store, version = _store(spark, "post_run_verification", data_dir)
    return reporting_runs.post_run_verification(store, t.pri, t.asp, t.aspnum, version).main


def snapshot_recost_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the snapshots and re-cost only the changed assemblies, reporting their drift."""
    t = Tables(spark, data_dir)
    store, version = _store(spark, "snapshot_recost_run", data_dir)
    return reporting_runs.snapshot_recost_run(store, t.pri, t.pri_prev, version).main


def _nightly(spark: SparkSession, data_dir: str) -> costing_runs.RunResult:
    t = Tables(spark, data_dir)
    store, version = _store(spark, "nightly_cost_update", data_dir)
    return nightly.nightly_cost_update(store, t.pri, t.asp, t.aspnum, t.odi, t.pri_aspupdate1, version)


def nightly_cost_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled full update of lines, prices and downstream rows; returns its final verification."""
    return _nightly(spark, data_dir).outputs["verification"]


def nightly_cost_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled full update; returns how many rows each step changed or withheld."""
    return _nightly(spark, data_dir).main


def y1_full_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-cost the Y1 lines and publish their totals; every row of both price tables with ``changed``."""
    t = Tables(spark, data_dir)
    store, version = _store(spark, "y1_full_update_run", data_dir)
    return nightly.y1_full_update_run(store, t.pri, t.asp, t.aspnum, version).main


def _propagation(spark: SparkSession, data_dir: str) -> costing_runs.RunResult:
    t = Tables(spark, data_dir)
    store, version = _store(spark, "cost_propagation", data_dir)
    return nightly.cost_propagation(store, t.pri, t.asp, t.links, version, max_rounds=10)


def cost_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed new prices into parent lines until they settle; returns the lines' final costs."""
    return _propagation(spark, data_dir).outputs["pri"].select("pri_nbr", "pri_tbprice", "pri_cost", "pri_clcost")


def cost_propagation_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed new prices into parent lines until they settle; returns what each round changed."""
    return _propagation(spark, data_dir).main


def price_request_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the operators' price requests would do to every assembly's price, before anything is published."""
    t = Tables(spark, data_dir)
    store, version = _store(spark, "price_request_what_if", data_dir)
    return nightly.price_request_what_if(store, t.pri, t.asp, t.links, t.price_overrides, version).main
