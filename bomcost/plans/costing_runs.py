"""Costing runs: Y2 recovery, the Y1 cost update and incremental re-costing.

Each run gates its input, computes every output lazily, writes the outputs
as new versions and publishes them together at the end. Rewritten tables keep
their step markers as further columns, so they are written once. Reading them back cuts the lineage before the several reports that use them.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.functions.joins import with_key_found
from bomcost.functions.rules import K2, MODE_Y2, all_not_null
from bomcost.operators import checks, publish, y1, y2
from bomcost.operators.common import labelled_counts, step_log
from bomcost.sources.schemas import PRI
from bomcost.sources.store import VersionStore

PRI_COLUMNS = [f.name for f in PRI.fields]


@dataclass
class RunResult:
    """What a run returns: its main table and every side output, all read back from the store."""

    version: str
    main: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    timings: dict[str, float] = field(default_factory=dict)


Y2_STEPS = {
    "step1_pri_cost": y2.STEP_LINE_COST,
    "step2_bad_rate": y2.STEP_DEFECT_COST,
    "step3_cai": y2.STEP_VOLUME_COST,
    "step4_pri_clcost": y2.STEP_ROLLUP,
}


def y2_run_log(recosted: DataFrame, aspnum_after: DataFrame) -> DataFrame:
    """Rows changed by each step of a Y2 recovery run, in step order, without writing anything."""
    steps = labelled_counts(recosted, {name: F.col(marker) for name, marker in Y2_STEPS.items()}, "step_name", "affected_rows")
    skipped = step_log(recosted.sparkSession, {"step5_asp_skipped": 0})
    aspnum = labelled_counts(aspnum_after, {"step6_aspnum": F.col("changed")}, "step_name", "affected_rows")
    return steps.unionByName(skipped).unionByName(aspnum)


def y2_recovery_run(store: VersionStore, pri: DataFrame, aspnum: DataFrame, version: str) -> RunResult:
    """Skip-master recovery: gate, re-cost, gate again, publish to the inner price table, report.

    The master price table is neither read nor written. Keys that become
    ambiguous after the roll-up are withheld from publication and reported.
    """
    checks.assert_unambiguous(pri, MODE_Y2, "input")
    t0 = time.time()
    recosted, line_counts = store.write_counted("pri", y2.recost(pri), version, Y2_STEPS)
    new_pri = recosted.select(*PRI_COLUMNS)
    withheld = store.write("withheld_keys", checks.price_conflicts(new_pri, MODE_Y2), version)
    aspnum_after, _ = publish.sync_aspnum(aspnum, new_pri)
    aspnum_after, counts = store.write_counted("aspnum", aspnum_after, version, {"step6_aspnum": "changed"})
    new_aspnum = aspnum_after.drop("changed")
    steps = {**line_counts, "step5_asp_skipped": 0, **counts}
    run_log = store.write("run_log", step_log(store.spark, steps), version)
    remaining = store.write("remaining_checks", checks.remaining_checks(new_pri, new_aspnum), version)
    tables = ["pri", "withheld_keys", "aspnum", "run_log", "remaining_checks"]
    store.publish(version, tables)
    main = recosted.select("pri_nbr", "pri_cost", "pri_clcost", "pri_costflag", "changed")
    return RunResult(
        version,
        main,
        {"pri": new_pri, "aspnum": new_aspnum, "withheld_keys": withheld, "run_log": run_log, "remaining_checks": remaining},
        {"total_sec": time.time() - t0},
    )


def y1_cost_update(store: VersionStore, pri: DataFrame, version: str) -> RunResult:
    """Y1 line costs, defect costs and roll-up, written as a new version of the BOM lines."""
    updated = store.write("updated_lines", y1.cost_update(pri.select(*PRI_COLUMNS)), version)
    refused = store.write(
        "refused_assemblies",
        updated.filter(F.col("conflict"))
        .groupBy(*K2)
        .agg(
            F.max(F.col(y1.CONFLICT_DEFECT).cast("int")).cast("boolean").alias("defect_conflict"),
            F.max(F.col(y1.CONFLICT_ROLLUP).cast("int")).cast("boolean").alias("rollup_conflict"),
            F.count(F.lit(1)).alias("lines"),
        ),
        version,
    )
    steps = store.write(
        "step_counts",
        labelled_counts(
            updated,
            {
                "step1_line_cost": F.col(y1.STEP_LINE_COST),
                "step2_defect_cost": F.col(y1.STEP_DEFECT_COST),
                "step3_rollup": F.col(y1.STEP_ROLLUP),
            },
            "step_name",
            "affected_rows",
        ),
        version,
    )
    new_pri = store.write("pri", updated.select(*PRI_COLUMNS), version)
    store.publish(version, ["updated_lines", "refused_assemblies", "step_counts", "pri"])
    main = updated.select("pri_nbr", "pri_cost", "pri_clcost", "pri_costflag", "changed", "conflict")
    return RunResult(version, main, {"pri": new_pri, "refused_assemblies": refused, "step_counts": steps})


def changed_keys_all_columns(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keys (both values non-NULL) of lines that differ in either direction over all columns.

    Lines are compared by 128 bits of hashes over all columns, so that only
    these and the key are shuffled. NULLs are hashed by their place, as a hash skips them.
    """
    nulls = F.array(*(F.col(c).isNull() for c in PRI_COLUMNS))

    def hashed(lines: DataFrame, is_new: bool) -> DataFrame:
        return lines.filter(all_not_null(*K2)).select(
            *K2,
            F.xxhash64(nulls, *PRI_COLUMNS).alias("_hash"),
            F.xxhash64(F.lit(1), nulls, *PRI_COLUMNS).alias("_hash2"),
            F.lit(is_new).alias("_new"),
        )

    versions = hashed(new, True).union(hashed(old, False)).groupBy(*K2, "_hash", "_hash2")
    in_one = versions.agg(F.min("_new").alias("_least"), F.max("_new").alias("_most")).filter("_least = _most")
    return in_one.select(*K2).distinct()


def incremental_y2_recost(store: VersionStore, new: DataFrame, old: DataFrame, version: str) -> RunResult:
    """Re-cost only the keys whose lines changed since the previous snapshot.

    Quote groups lie inside a key, so re-costing a key's lines alone gives
    exactly the full re-cost for them. The re-costed lines are merged into a
    new version of the BOM lines. All lines are joined with the changed keys
    once and written with the outcome, from which both parts are read.
    """
    keys = store.write("changed_keys", changed_keys_all_columns(new, old), version)
    marked = with_key_found(new.select(*PRI_COLUMNS), keys, K2, "in_scope", salt_from="pri_nbr")
    marked = store.write("marked_lines", marked, version)
    recosted = store.write("recosted_lines", y2.recost(marked.filter("in_scope").drop("in_scope")), version)
    untouched = marked.filter("not in_scope")
    merged = recosted.select(*PRI_COLUMNS).unionByName(untouched.select(*PRI_COLUMNS))
    new_pri = store.write("pri", merged, version)
    store.publish(version, ["changed_keys", "recosted_lines", "pri"])
    main = recosted.select("pri_nbr", "pri_cost", "pri_clcost", "pri_costflag", "changed")
    return RunResult(version, main, {"changed_keys": keys, "pri": new_pri})
