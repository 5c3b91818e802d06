"""The scheduled full cost update, and price propagation through the BOM levels."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.functions.joins import rows_of_keys, rows_of_other_keys
from bomcost.functions.rules import K2, all_not_null, differs, differs_null_aware
from bomcost.operators import publish, y1, y2
from bomcost.operators.common import step_log
from bomcost.plans.costing_runs import PRI_COLUMNS, RunResult
from bomcost.plans.reporting_runs import reprice_odi, verification_report
from bomcost.sources.store import VersionStore

# Columns that no cost depends on.
AUDIT_COLUMNS = ["pri_newdate", "pri_confirmdate", "pri_verifydate"]
COSTING_COLUMNS = [c for c in PRI_COLUMNS if c not in AUDIT_COLUMNS]


def recost_all(store: VersionStore, pri: DataFrame, version: str, marks: DataFrame | None = None) -> DataFrame:
    """Y1 cost update, then the Y2 re-cost on its output (Y2 totals see fresh Y1 costs).

    The Y1 result is written and read back before the Y2 pass, which reads it
    several times. Keeps the step markers of the Y2 pass, ``y1_changed``,
    ``y1_conflict``, ``y2_changed`` and ``changed`` for any rewrite, and attaches
    ``marks`` as ``y1.cost_update`` does.
    """
    after_y1 = y1.cost_update(pri, marks).select(
        *pri.columns,
        F.col("changed").alias("y1_changed"),
        F.col("conflict").alias("y1_conflict"),
        *(c for c in (marks.columns if marks else []) if c not in K2),
    )
    after_y1 = store.write("y1_lines", after_y1, version)
    after_y2 = y2.recost(after_y1)
    return after_y2.withColumns(
        {"y2_changed": F.col("changed"), "changed": F.col("changed") | F.col("y1_changed")}
    )


def nightly_cost_update(
    store: VersionStore,
    pri: DataFrame,
    asp: DataFrame,
    aspnum: DataFrame,
    odi: DataFrame,
    source: DataFrame,
    version: str,
) -> RunResult:
    """Re-cost Y1 and Y2 lines, publish to both price tables, reprice downstream rows, verify.

    An assembly whose Y1 and Y2 lines hold several totals is withheld from the
    price tables and reported. Downstream rows are repriced from ``source`` as
    given; the log counts the source rows that are older than the new totals.
    Rows of the log are counted while the tables are written. All tables are
    published together at the end.
    """
    modes = {"y1_lines": "y1_changed", "y2_lines": "y2_changed"}
    lines, steps = store.write_counted(
        "pri", recost_all(store, pri.select(*PRI_COLUMNS), version), version, modes
    )
    totals = store.write("assembly_totals", publish.assembly_totals(lines), version)
    withheld, n_withheld = store.write_counted(
        "withheld_keys", totals.filter("totals > 1"), version, {"withheld_keys": "true"}
    )
    new_asp, n_asp = store.write_counted("asp", publish.publish_asp(asp, totals), version, {"asp": "changed"})
    new_aspnum, n_aspnum = store.write_counted(
        "aspnum", publish.publish_aspnum(aspnum, totals, F.col("has_y2")), version, {"aspnum": "changed"}
    )
    downstream = reprice_odi(store, odi, source, version)
    prices = totals.filter("totals = 1").select(*K2, "price")
    old = source.join(prices, K2).filter(differs(F.col("pri_pricost"), F.col("price")))
    steps = {**steps, **n_asp, **n_aspnum, **n_withheld}
    steps |= {"odi": downstream.main.filter("changed").count(), "old_sources": old.count()}
    log = store.write("run_log", step_log(store.spark, steps), version)
    report = store.write("verification", verification_report(lines, new_asp, new_aspnum), version)
    store.publish(
        version,
        ["pri", "assembly_totals", "withheld_keys", "asp", "aspnum", *downstream.outputs, "run_log", "verification"],
    )
    outputs = {"pri": lines, "asp": new_asp, "aspnum": new_aspnum, "withheld_keys": withheld, "verification": report}
    return RunResult(version, log, downstream.outputs | outputs)


def y1_full_update_run(store: VersionStore, pri: DataFrame, asp: DataFrame, aspnum: DataFrame, version: str) -> RunResult:
    """Re-cost the Y1 lines and publish their totals to both price tables.

    An assembly whose Y1 and Y2 lines hold several totals is withheld and
    reported; a NULL total or price changes nothing. Returns the rows of both
    price tables after the run.
    """
    steps = {
        "line_cost": y1.STEP_LINE_COST,
        "defect_cost": y1.STEP_DEFECT_COST,
        "rollup": y1.STEP_ROLLUP,
    }
    lines, counts = store.write_counted("pri", y1.cost_update(pri.select(*PRI_COLUMNS)), version, steps)
    totals = store.write("assembly_totals", publish.assembly_totals(lines).filter("has_y1"), version)
    withheld = store.write("withheld_keys", totals.filter("totals > 1"), version)
    new_asp, n_asp = store.write_counted("asp", publish.publish_asp(asp, totals), version, {"asp": "changed"})
    new_aspnum, n_aspnum = store.write_counted(
        "aspnum", publish.publish_aspnum(aspnum, totals, F.lit(False)), version, {"aspnum": "changed"}
    )
    log = store.write("run_log", step_log(store.spark, {**counts, **n_asp, **n_aspnum}), version)
    store.publish(version, ["pri", "assembly_totals", "withheld_keys", "asp", "aspnum", "run_log"])

    def rows(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
        names = ("item_id", "assy", "price", "price_text", "currency")
        return table.select(
            F.lit(name).alias("target_table"), *(F.col(c).alias(n) for c, n in zip(columns, names, strict=True)), "changed"
        )

    main = rows(new_asp, "asp", publish.ASP_COLUMNS[:5]).unionByName(rows(new_aspnum, "aspnum", publish.ASPNUM_COLUMNS))
    return RunResult(version, main, {"pri": lines, "withheld_keys": withheld, "run_log": log})


class Lines:
    """BOM lines re-costed in rounds, of which each writes only the assemblies that it re-costs.

    An assembly's lines are those of the last round that wrote it. Lines
    without a full key belong to no assembly and are written in every round;
    there are few.
    """

    def __init__(self, first: DataFrame):
        self.written = [first]
        self.keys: list[DataFrame] = []
        self.n_keys: list[int] = []

    def add(self, lines: DataFrame, keys: DataFrame, n_keys: int) -> None:
        """Let ``lines`` replace those of the ``n_keys`` assemblies ``keys``."""
        self.written.append(lines)
        self.keys.append(keys)
        self.n_keys.append(n_keys)

    def _loose(self) -> DataFrame:
        return self.written[-1].filter(~all_not_null(*K2))

    def of(self, keys: DataFrame, n_keys: int) -> DataFrame:
        """The current lines of the ``n_keys`` assemblies ``keys``, and those without a full key."""
        rounds = keys.select(*K2, F.lit(0).alias("_round"))
        for n, later in enumerate(self.keys, 1):
            rounds = rounds.union(later.join(keys, K2, "left_semi").select(*K2, F.lit(n)))
        last = rounds.groupBy(*K2).agg(F.max("_round").alias("_round"))
        keyed = (df.filter(all_not_null(*K2)).withColumn("_round", F.lit(n)) for n, df in enumerate(self.written))
        rows = reduce(DataFrame.unionByName, keyed)
        found = rows_of_keys(rows, last, [*K2, "_round"], salt_from="pri_nbr", n_wanted=n_keys)
        return found.drop("_round").unionByName(self._loose())

    def every(self) -> DataFrame:
        """All current lines."""
        current = self.written[-1]
        for n, lines in enumerate(self.written[:-1]):
            replaced = reduce(DataFrame.union, (keys.select(*K2) for keys in self.keys[n:]))
            keyed = lines.filter(all_not_null(*K2))
            kept = rows_of_other_keys(keyed, replaced, K2, salt_from="pri_nbr", n_unwanted=sum(self.n_keys[n:]))
            current = current.unionByName(kept)
        return current


def due_prices(buying: DataFrame, asp: DataFrame) -> DataFrame:
    """The buying lines whose price is not the master price of what they buy, with that price as ``due``.

    ``buying`` holds one row per line and assembly that it buys. An assembly
    has a price if its master rows hold one distinct price and no NULL. Of
    several assemblies that one line buys, the lowest price counts.
    """
    price = F.col("asp_purprice")
    prices = (
        asp.groupBy("asp_id", "asp_vendormaterialno")
        .agg(F.min(price).alias("_price"), F.max(price).alias("_most"), F.count_if(price.isNull()).alias("_nulls"))
        .filter("_nulls = 0 and _price = _most")
    )
    bought = buying.join(prices, ["asp_id", "asp_vendormaterialno"])
    due = bought.groupBy("pri_nbr", *K2, "pri_tbprice").agg(F.min("_price").alias("due"))
    return due.filter(~F.col("pri_tbprice").eqNullSafe(F.col("due"))).select("pri_nbr", *K2, "due")


def _fed(lines: DataFrame, due: DataFrame) -> DataFrame:
    """``lines`` with the due prices as their own."""
    fed = lines.join(due.select("pri_nbr", "due"), "pri_nbr", "left")
    return fed.withColumn("pri_tbprice", F.coalesce("due", "pri_tbprice")).select(*lines.columns)


@dataclass
class Started:
    """All lines after their first re-cost, with ``movable``, and what the lines buy.

    ``movable`` lines are those of the assemblies that a later round may re-cost, and
    those without a full key. All others have their final costs.
    """

    lines: DataFrame
    buying: DataFrame


@dataclass
class Settled:
    """Where price propagation ended: movable lines, master prices, rounds, and what still moves at the limit."""

    lines: Lines
    asp: DataFrame
    rounds: list[tuple[int, int, int, int]]
    moving: DataFrame
    settled: bool


def start_propagation(store: VersionStore, pri: DataFrame, links: DataFrame, version: str) -> Started:
    """Re-cost all lines once and mark those that fed prices can reach.

    Costs depend on an assembly's own lines and stay as they are when it is
    re-costed at the same prices. So only assemblies with a line that buys
    another are re-costed again, and those where this may still set a flag.
    """
    bought = links.select("pri_nbr", "asp_id", "asp_vendormaterialno").distinct()
    buying = pri.select("pri_nbr", *K2, "pri_tbprice").join(bought, "pri_nbr")
    buying = store.write("buying_lines", buying, version)
    keys = buying.select(*K2).union(pri.filter(y2.flips_flag()).select(*K2)).filter(all_not_null(*K2)).distinct()
    recosted = recost_all(store, pri, version, keys.withColumn("movable", F.lit(True)))
    movable = F.coalesce("movable", ~all_not_null(*K2)).alias("movable")
    return Started(store.write("recosted", recosted.select(*pri.columns, "changed", movable), version), buying)


def settle_prices(
    store: VersionStore,
    start: Started,
    asp: DataFrame,
    version: str,
    max_rounds: int,
    held: DataFrame | None = None,
) -> Settled:
    """Publish, feed prices into parent lines and re-cost until none is due or ``max_rounds`` is reached.

    The master rows of the assemblies ``held`` keep their prices. Publishes no version.
    """
    recosted, buying, rounds = start.lines, start.buying, []
    lines = Lines(recosted.filter("movable").drop("movable"))
    for n in range(1, max_rounds + 1):
        tag = f"{version}/round={n}"
        if n > 1:
            # Written first, as costing reads its lines many times.
            target = store.write("fed_lines", _fed(lines.of(scope, n_scope["keys"]).drop("changed"), due), tag)
            buying = store.write("buying_lines", _fed(buying, due), tag)
            recosted = recost_all(store, target, tag).select(*target.columns, "changed")
            recosted = store.write("recosted", recosted, tag)
            lines.add(recosted, scope, n_scope["keys"])
        totals = publish.assembly_totals(recosted)
        if held is not None:
            totals = totals.join(held, K2, "left_anti")
        asp, counts = store.write_counted("asp", publish.publish_asp(asp, totals), tag, {"master_rows": "changed"})
        due, n_due = store.write_counted("due_lines", due_prices(buying, asp), tag, {"lines": "true"})
        due_keys = due.filter(all_not_null(*K2)).select(*K2).distinct()
        moving, n_moving = store.write_counted("moving_keys", due_keys, tag, {"keys": "true"})
        last = n == max_rounds
        rounds.append((n, counts["master_rows"], 0 if last else n_due["lines"], n_moving["keys"]))
        if last or n_due["lines"] == 0:
            break
        flagged = recosted.filter(F.col("changed") & y2.flips_flag()).select(*K2)
        scope, n_scope = store.write_counted("scope", flagged.union(moving).distinct(), tag, {"keys": "true"})
    return Settled(lines, asp, rounds, moving, n_due["lines"] == 0)


def cost_propagation(
    store: VersionStore, pri: DataFrame, asp: DataFrame, links: DataFrame, version: str, max_rounds: int = 10
) -> RunResult:
    """Re-cost, publish and feed prices into parent lines until none is due or ``max_rounds`` is reached.

    After the first round only assemblies that the last one fed are re-costed
    and written; all lines are merged once at the end. The last round feeds
    none, so all lines end with costs that fit their prices. Returns per round
    the master rows changed, the lines fed and the assemblies with due lines;
    ``moving_keys`` lists those that remain at the limit.
    """
    start = start_propagation(store, pri.select(*PRI_COLUMNS), links, version)
    end = settle_prices(store, start, asp, version, max_rounds)
    log = store.spark.createDataFrame(end.rounds, "round int, master_rows bigint, lines_fed bigint, moving_keys bigint")
    log = store.write("round_log", log, version)
    merged = start.lines.filter("not movable").select(*PRI_COLUMNS).union(end.lines.every().select(*PRI_COLUMNS))
    final = store.write("pri", merged, version)
    store.write("asp", end.asp, version)
    store.write("moving_keys", end.moving, version)
    store.publish(version, ["round_log", "pri", "asp", "moving_keys"])
    return RunResult(version, log, {"pri": final, "moving_keys": end.moving})


def price_request_what_if(
    store: VersionStore,
    pri: DataFrame,
    asp: DataFrame,
    links: DataFrame,
    requests: DataFrame,
    version: str,
    max_rounds: int = 10,
) -> RunResult:
    """The assemblies whose price would change if the requested master prices were set, with both prices.

    Prices are propagated twice from the same re-costed lines: as they are, and
    with the requested prices set and kept. A key given several prices is
    refused and treated as if not requested. An assembly has a price if its
    Y1 and Y2 lines hold one total and no NULL. Only movable lines are compared, as
    all others cost the same in both runs. Neither the lines nor the
    master prices get a new version; ``refused_keys`` and ``run_ends`` (for each
    run, whether prices settled before the limit) are published with the result.
    """
    requested, refused = publish.override_prices(asp, requests)
    refused = store.write("refused_keys", refused, version)
    held = publish.override_keys(requests).join(refused, K2, "left_anti")
    start = start_propagation(store, pri.select(*COSTING_COLUMNS), links, version)
    without = settle_prices(store, start, asp, f"{version}/without", max_rounds)
    asked = settle_prices(store, start, requested.drop("changed"), f"{version}/with", max_rounds, held)

    def prices(end: Settled, name: str) -> DataFrame:
        totals = publish.assembly_totals(end.lines.every())
        return totals.select(*K2, F.when(F.col("totals") == 1, F.col("price")).alias(name))

    both = prices(without, "price_without").join(prices(asked, "price_with"), K2)
    changes = both.filter(differs_null_aware(F.col("price_without"), F.col("price_with")))
    main = store.write("price_changes", changes, version)
    ends = [(name, len(end.rounds), end.settled) for name, end in (("without", without), ("with", asked))]
    ends = store.write("run_ends", store.spark.createDataFrame(ends, "run string, rounds int, settled boolean"), version)
    store.publish(version, ["price_changes", "refused_keys", "run_ends"])
    return RunResult(version, main, {"refused_keys": refused, "run_ends": ends})
