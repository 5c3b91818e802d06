"""Runs around the costing core: downstream repricing, verification and snapshot re-costing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.functions.rules import MODE_Y2
from bomcost.operators import checks, diff, diff_recost, fanout
from bomcost.plans.costing_runs import RunResult
from bomcost.sources.store import VersionStore


class VerificationFailed(RuntimeError):
    """Raised for the scheduler when a post-run check has a non-zero count."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def odi_repricing_run(store: VersionStore, odi: DataFrame, source: DataFrame, version: str) -> RunResult:
    """Reprice downstream rows by the three customer rules, and publish them."""
    result = reprice_odi(store, odi, source, version)
    store.publish(version, list(result.outputs))
    return result


def reprice_odi(store: VersionStore, odi: DataFrame, source: DataFrame, version: str) -> RunResult:
    """Write repriced downstream rows, to be published by the caller; rows in conflict keep their price.

    The fan-out summary is written before anything is repriced. Per-row
    outcomes join back to ``odi`` on its unique row id.
    """
    summary = store.write("fanout_summary", fanout.fanout_summary(odi, source), version)
    changes = store.write("price_changes", fanout.odi_price_changes(odi, source), version)
    conflicts = store.write("conflicts", changes.filter(F.col("conflict")), version)
    per_row = changes.groupBy("odi_nbr").agg(
        F.max(F.col("conflict").cast("int")).cast("boolean").alias("_conflict"),
        F.min("new_price").alias("_new_price"),
    )
    j = odi.join(per_row, "odi_nbr", "left")
    apply = F.col("_conflict").isNotNull() & ~F.col("_conflict") & F.col("_new_price").isNotNull()
    repriced = j.select(
        "odi_nbr",
        "odi_customerid",
        "odi_customer",
        F.when(apply, F.col("_new_price")).otherwise(F.col("odi_price")).alias("odi_price"),
        apply.alias("changed"),
        F.coalesce(F.col("_conflict"), F.lit(False)).alias("conflict"),
    )
    repriced = store.write("odi", repriced, version)
    main = repriced.select("odi_nbr", "odi_price", "changed", "conflict")
    return RunResult(version, main, {"fanout_summary": summary, "price_changes": changes, "conflicts": conflicts, "odi": repriced})


def verification_report(pri: DataFrame, asp: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Ambiguity, the four stale-line counts and both sync counts, with an alert flag each."""
    conflicts = checks.price_conflicts(pri, MODE_Y2).agg(F.count(F.lit(1)).alias("rows_count")).select(
        F.lit("price_conflicts").alias("check_name"), F.col("rows_count").cast("bigint")
    )
    remaining = checks.remaining_checks(pri, aspnum).select(F.col("item").alias("check_name"), "rows_count")
    sync = checks.sync_counts(pri, asp, aspnum).select(
        F.col("target_table").alias("check_name"), F.col("not_synced_rows").alias("rows_count")
    )
    report = conflicts.unionByName(remaining).unionByName(sync)
    return report.withColumn("alert", F.col("rows_count") > 0)


def post_run_verification(
    store: VersionStore, pri: DataFrame, asp: DataFrame, aspnum: DataFrame, version: str
) -> RunResult:
    """Write the verification report; ``RunResult.outputs['alerts']`` holds the alerting rows."""
    report = store.write("verification", verification_report(pri, asp, aspnum), version)
    alerts = store.write("alerts", report.filter(F.col("alert")), version)
    store.publish(version, ["verification", "alerts"])
    return RunResult(version, report, {"alerts": alerts})


def raise_on_alerts(result: RunResult) -> None:
    """Signal failure to a scheduler: raise when any check alerted."""
    alerts = result.outputs["alerts"]
    if not alerts.isEmpty():
        raise VerificationFailed("post-run verification found non-zero checks", alerts)


def snapshot_recost_run(store: VersionStore, new: DataFrame, old: DataFrame, version: str) -> RunResult:
    """Diff the snapshots, keep the changed keys and their profile, and report per-key drift."""
    keys = store.write("changed_keys", diff_recost.changed_keys(new, old), version)
    profile = store.write("changed_group_profile", diff.changed_group_profile(new, keys, 100), version)
    drift = store.write("drift_by_key", diff_recost.recost_changed_by_key(new, keys), version)
    store.publish(version, ["changed_keys", "changed_group_profile", "drift_by_key"])
    return RunResult(version, drift, {"changed_keys": keys, "changed_group_profile": profile})
