"""Repair of conversation structure by a Viterbi search that runs on all parts of a conversation at once.

A repaired conversation may begin with a system message and then alternates
between user and assistant, ending with the assistant. The cheapest edits are
found from the costs that remain after each message, computed backwards.

Long conversations are cut into chunks that start from guessed costs. A chunk
is run again when the one after it arrives at other costs than guessed, until
they differ by constants only, which no decision depends on. That soon happens,
because after a few messages the best way is the same whatever follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace

BLANKS = " \t\n\x0b\f\r"
# Costs of edits: deleting, inserting or giving another role; leaving a message cut off.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
# What was said so far: nothing, a system message, last the user, last the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SAYS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The role that an inserted or corrected message takes after each of these, and what follows.
DUE = {before: ("assistant", ASSISTANT) if before == USER else ("user", USER) for before in SAYS}
AT_END = (0, 2 * INSERT, INSERT, 0)
CHUNK_CHARACTERS = 4_000_000

Costs = tuple[int, int, int, int]

CHUNKS = (
    "conv_id long, part int, nth int, kinds string, cut_off array<boolean>, deleted array<long>,"
    " roles array<string>, texts array<string>, first string, last string, illegal long"
)


def _edits(kind: str, cut_off: bool, after: Costs, before: int) -> list[tuple[str, int, int]]:
    """What can be done with a message: the edit's letter, the cost from here on, and what was said then."""
    kept = CUT_OFF * cut_off
    found = [("D", DELETE + after[before], before)]
    if kind in SAYS[before]:
        found.append(("K", kept + after[SAYS[before][kind]], SAYS[before][kind]))
    return [*found, ("R", REROLE + kept + after[DUE[before][1]], DUE[before][1])]


@cache
def _costs(kind: str, cut_off: bool, after: Costs) -> Costs:
    """The costs that remain before a message, from those after it."""
    costs = [min(cost for _, cost, _ in _edits(kind, cut_off, after, before)) for before in SAYS]
    for _ in SAYS:
        costs = [min(costs[b], INSERT + costs[DUE[b][1]]) for b in SAYS]
    return tuple(costs)


@cache
def _level(costs: Costs) -> Costs:
    """The costs less their smallest."""
    return tuple(c - min(costs) for c in costs)


@cache
def _next_edit(kind: str, cut_off: bool, after: Costs, before: int) -> tuple[str, int]:
    """The first letter among the cheapest edits: delete, insert before the message, keep, give another role."""
    costs = _costs(kind, cut_off, after)
    edits = [*_edits(kind, cut_off, after, before), ("I", INSERT + costs[DUE[before][1]], DUE[before][1])]
    return min((letter, then) for letter, cost, then in edits if cost == costs[before])


def _backwards(kinds: str, cut_off: list[bool], after: Costs) -> list[Costs]:
    """The levelled costs after each message, with those before the first one in front."""
    found = [after]
    for kind, cut in zip(reversed(kinds), reversed(cut_off), strict=True):
        found.append(_level(_costs(kind, cut, found[-1])))
    return found[::-1]


def _trace(row: dict, before: int, write: bool = True) -> tuple[int, str, list[tuple[str, str]], int]:
    """What was said at a chunk's end, the letters of its edits, the repaired messages and the cost."""
    costs = _backwards(row["kinds"], row["cut_off"], tuple(row["after"]))
    letters, messages, cost = ["D" * row["deleted"][0]] if write else [], [], 0
    for i, (kind, cut) in enumerate(zip(row["kinds"], row["cut_off"], strict=True)):
        letter = "I"
        while letter == "I":
            role, _ = DUE[before]
            letter, before = _next_edit(kind, cut, costs[i + 1], before)
            if write:
                letters.append(letter)
                cost += {"D": DELETE, "I": INSERT, "K": CUT_OFF * cut, "R": REROLE + CUT_OFF * cut}[letter]
                if letter != "D":
                    messages.append(
                        (row["roles"][i] if letter == "K" else role, "" if letter == "I" else row["texts"][i])
                    )
        if write:
            letters.append("D" * row["deleted"][i + 1])
    while write and row["is_last"] and AT_END[before]:
        role, before = DUE[before]
        letters.append("I")
        messages.append((role, ""))
        cost += INSERT
    return before, "".join(letters), messages, cost + DELETE * sum(row["deleted"]) * write


def _chunks(most: int):
    """Cut ordered messages into chunks; messages that must go are only counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, size, made = TaskContext.get().partitionId(), None, 0, []
        schema = _arrow_schema()

        def begin(conv_id: int | None, nth: int) -> dict:
            lists = {name: [] for name in ("cut_off", "roles", "texts")}
            return {"conv_id": conv_id, "part": part, "nth": nth, "kinds": "", "deleted": [0], "last": None, "illegal": 0} | lists

        for batch in batches:
            for m in batch.to_pylist():
                full = row and (len(row["kinds"]) >= most or size >= CHUNK_CHARACTERS)
                if row is None or full or row["conv_id"] != m["conv_id"]:
                    nth = row["nth"] + 1 if row and row["conv_id"] == m["conv_id"] else 0
                    if row:
                        made.append(row)
                    row, size = begin(m["conv_id"], nth), 0
                initial = m["role"][:1]
                if row["last"] is None:
                    row["first"] = initial
                else:
                    row["illegal"] += row["last"] + initial not in ("su", "ua", "au")
                # Equal messages of one turn come as one row.
                row["illegal"] += m["copies"] - 1
                row["last"] = initial
                if m["fault"] in ("blank", "duplicate"):
                    row["deleted"][-1] += m["copies"]
                else:
                    row["kinds"] += initial if initial in ("s", "u", "a") else "-"
                    row["cut_off"].append(m["fault"] == "truncated")
                    row["roles"].append(m["role"])
                    row["texts"].append(m["text"])
                    row["deleted"].append(m["copies"] - 1)
                    size += len(m["text"])
            # Chunks leave memory with the batch that completed them.
            if made:
                yield pa.RecordBatch.from_pylist(made, schema)
                made = []
        if row:
            yield pa.RecordBatch.from_pylist([row], schema)

    return run


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    fields = (f.split() for f in CHUNKS.split(","))
    return pa.schema([(n, pa.list_(kinds[t[6:-1]]) if t.startswith("array") else kinds[t]) for n, t in fields])


def _run_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("kinds", "cut_off", "after")), strict=True)
        costs = pa.array([list(_backwards(k, c, tuple(after))[0]) for k, c, after in rows], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("k"), costs], ["conv_id", "k", "costs"])


def _run_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each thing that may have been said before a chunk, what was said after it."""
    for batch in batches:
        ends = [[_trace(row, before, write=False)[0] for before in SAYS] for row in batch.to_pylist()]
        columns = [batch.column("conv_id"), batch.column("k"), pa.array(ends, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "k", "ends"])


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        found = [_trace(row, row["before"]) for row in batch.to_pylist()]
        messages = [[{"role": role, "text": text} for role, text in m] for _, _, m, _ in found]
        columns = [
            batch.column("conv_id"),
            batch.column("k"),
            pa.array([audit for _, audit, _, _ in found], pa.string()),
            pa.array([cost for *_, cost in found], pa.int64()),
            pa.array(messages, pa.list_(message)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "k", "audit", "cost", "messages"])


def _judged(messages: DataFrame) -> DataFrame:
    """Equal messages of a turn as one row with their number and first fault, the text only where it may stay."""
    text = F.coalesce("text", F.lit(" "))
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", F.md5("text").alias("key")).agg(
        F.any_value("text").alias("text"), F.count(F.lit(1)).alias("copies")
    )
    turn = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    same = ["conv_id", "role", "key"]
    repeated = rows.groupBy(*same).agg(F.min(turn).alias("_first"), F.count(F.lit(1)).alias("_turns"))
    repeated = repeated.filter("_turns > 1").drop("_turns").toDF("_conv_id", "_role", "_key", "_first")
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    bare = F.btrim(F.col("text"), F.lit(BLANKS))
    fault = (
        F.when(bare == "", "blank")
        .when(F.col("_first").isNotNull() & (F.col("_first") != turn), "duplicate")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    judged = rows.join(repeated, match, "left").select("conv_id", "turn", "role", "key", "text", "copies", fault.alias("fault"))
    gone = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    return judged.withColumn("text", F.when(~gone, F.col("text")))


def repair(messages: DataFrame, chunk_messages: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Repair conversations; returns a report on each and the repaired messages.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. They are ordered
    by turn, missing turns first, and within a turn by role and a hash of the
    text. A missing role or text counts as one space. Blank messages and those
    that repeat an earlier one of the conversation are deleted.

    The report holds ``gaps`` (turns missing between the first and the last),
    the numbers of ``blank``, ``duplicate`` and ``truncated`` messages (by their
    first fault) and of ``illegal`` neighbours, the ``cost`` of the edits and
    their letters as ``audit``: Delete, Insert, Keep, Rerole. Of equally cheap
    ways the first by alphabet counts. Repaired messages come in chunks ``k`` of a
    conversation, as lists ``messages``. An empty table gives two empty ones.
    """
    work = Workspace(messages.sparkSession, "conversations")
    judged = work.save(_judged(messages.select("conv_id", "turn", "role", "text")), "judged")
    order = ["conv_id", "turn", "role", "key"]
    chunks = judged.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text", "copies", "fault")
    chunks = work.save(chunks.mapInArrow(_chunks(chunk_messages), CHUNKS), "chunks")

    # Number the chunks of a conversation: one row for each part of the range that it reaches into.
    parts = chunks.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    by_part = Window.partitionBy("conv_id").orderBy("part")
    offsets = parts.select(
        F.col("conv_id").alias("_conv_id"),
        F.col("part").alias("_part"),
        (F.sum("n").over(by_part) - F.col("n")).alias("_offset"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("_n"),
    )
    here = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("part") == F.col("_part"))
    k = F.col("_offset") + F.col("nth")
    chunks = work.save(
        chunks.join(offsets, here).select(*chunks.columns, k.alias("k"), (k == F.col("_n") - 1).alias("is_last")), "numbered"
    )

    def beside(column: str, other: DataFrame, step: int) -> DataFrame:
        """``column`` of the chunk ``step`` further on, under the keys of this one."""
        return other.select(F.col("conv_id").alias("_conv_id"), (F.col("k") - step).alias("_k"), F.col(column).alias(f"_{column}"))

    near = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("k") == F.col("_k"))
    end, guess = (F.array(*(F.lit(c) for c in costs)) for costs in (AT_END, (0, 0, 0, 0)))
    narrow = chunks.select("conv_id", "k", "is_last", "kinds", "cut_off", F.when(F.col("is_last"), end).otherwise(guess).alias("after"))
    n = 0
    costs = work.save(narrow.mapInArrow(_run_back, "conv_id long, k long, costs array<int>"), "costs-0")
    while True:
        n += 1
        found = narrow.join(beside("costs", costs, 1), near, "left")
        found = found.withColumn("_changed", ~F.col("is_last") & (F.col("_costs") != F.col("after")))
        found = found.withColumn("after", F.when(F.col("is_last"), F.col("after")).otherwise(F.col("_costs")))
        found = work.save(found.select(*narrow.columns, "_changed"), f"after-{n}")
        changed = found.filter("_changed")
        narrow = found.drop("_changed")
        if changed.isEmpty():
            break
        again = changed.mapInArrow(_run_back, "conv_id long, k long, costs array<int>")
        kept = found.filter("not _changed").select("conv_id", "k").toDF("_conv_id", "_k")
        costs = work.save(costs.join(kept, near, "left_semi").union(again), f"costs-{n}")

    # What was said before each chunk follows from the one before it; again from guesses.
    traced = narrow.withColumn("deleted", F.array(F.lit(0)))
    ends = work.save(traced.mapInArrow(_run_through, "conv_id long, k long, ends array<int>"), "ends")
    states = ends.select("conv_id", "k", "ends", F.lit(NOTHING).alias("before"))
    while True:
        n += 1
        then = states.withColumn("then", F.get("ends", F.col("before")))
        found = states.join(beside("then", then, -1), near, "left")
        before = F.coalesce("_then", F.lit(NOTHING))
        found = found.select(
            "conv_id", "k", "ends", before.alias("before"), (before != F.col("before")).alias("_changed")
        )
        found = work.save(found, f"before-{n}")
        states = found.drop("_changed")
        if found.filter("_changed").isEmpty():
            break

    known = narrow.select("conv_id", "k", "after").join(states.select(F.col("conv_id").alias("_conv_id"), F.col("k").alias("_k"), "before"), near)
    known = known.select(F.col("conv_id").alias("_conv_id"), F.col("k").alias("_k"), "after", "before")
    written = chunks.join(known, near).select("conv_id", "k", "is_last", "kinds", "cut_off", "deleted", "roles", "texts", "after", "before")
    repaired = work.save(
        written.mapInArrow(_write, "conv_id long, k long, audit string, cost long, messages array<struct<role: string, text: string>>"),
        "repaired",
    )
    return _report(judged, chunks.join(beside("first", chunks, 1), near, "left"), repaired), repaired.select("conv_id", "k", "messages")


def _report(judged: DataFrame, chunks: DataFrame, repaired: DataFrame) -> DataFrame:
    gone = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    # Further copies of a message that may stay are duplicates.
    further = F.when(~gone, F.col("copies") - 1).otherwise(0)

    def count(fault: str):
        return F.sum(F.when(F.col("fault") == fault, F.when(gone, F.col("copies")).otherwise(1)).otherwise(0))

    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count("blank").alias("blank"),
        (count("duplicate") + F.sum(further)).alias("duplicate"),
        count("truncated").alias("truncated"),
    )
    border = F.concat("last", "_first")
    illegal = chunks.groupBy(F.col("conv_id").alias("_i")).agg(
        (F.sum("illegal") + F.count_if(~border.isin("su", "ua", "au"))).alias("illegal")
    )
    parts = F.array_sort(F.collect_list(F.struct("k", "audit")))
    edits = repaired.groupBy(F.col("conv_id").alias("_e")).agg(
        F.sum("cost").alias("cost"), F.array_join(F.transform(parts, lambda x: x["audit"]), "").alias("audit")
    )
    return (
        faults.join(illegal, F.col("conv_id").eqNullSafe(F.col("_i")))
        .join(edits, F.col("conv_id").eqNullSafe(F.col("_e")))
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, started = None, None, False
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, started = row["conv_id"], hashlib.sha256(), False
            for m in row["messages"]:
                digest.update(("\n" * started + f"{m['role']}:{m['text']}").encode())
                started = True
        yield _digests(done)
    if digest is not None:
        yield _digests([(current, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "sha256"])


def checksums(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines ``role:text``.

    Such a sum needs all text of a conversation in order, so one task reads it, chunk by chunk.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "k")
    return ordered.mapInArrow(_digest, "conv_id long, sha256 string")
