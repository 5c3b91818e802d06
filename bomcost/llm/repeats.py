"""Removal of long passages that occur earlier in the corpus, byte for byte.

A passage is repeated if some string of ``SIZE`` bytes covers it that also
starts earlier. Comparing all such windows would shuffle many times the text,
so each window is filed under its anchor: the smallest hash of the ``CORE``
byte strings in it. Equal windows have equal anchors. Neighbouring windows
mostly share theirs and form a range, which is compared as a whole first; only
ranges whose anchor occurs with different surroundings are taken apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace, slices

# A longer core is less often shared by chance, but makes for more ranges.
SIZE, CORE = 100, 48
SPAN = SIZE - CORE + 1  # anchors to choose from in a window
PART_BYTES = 4_000_000  # longer documents are hashed in overlapping parts
PLACE_BITS = np.uint64(24)
PLACES = np.uint64((1 << 24) - 1)
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


BYTE_HASH = _mix(np.arange(1, 257, dtype="u8") * ODD[0])


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of ``CORE`` and of 64 bytes from each position on."""
    h, of = BYTE_HASH[data], {}
    for k in (1, 2, 4, 8, 16, 32):
        h = of[2 * k] = h[:-k] * (ODD[3] + np.uint64(2 * k)) + h[k:]
    return of[32][: len(data) - CORE + 1] * ODD[2] + of[16][32 : 32 + len(data) - CORE + 1], of[64]


def ranges(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of windows of a text with one anchor: start, number, anchor and hash of all their bytes."""
    found = []
    for base in range(0, len(data) - SIZE + 1, PART_BYTES):
        core, wide = _hashes(data[base : base + PART_BYTES + SIZE - 1])
        core = _mix(core)
        # The place in the low bits makes the last one win among equal hashes.
        low = (core & ~PLACES) | (PLACES - np.arange(len(core), dtype="u8"))
        width = 1
        while 2 * width <= SPAN:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: len(low) - (SPAN - width)], low[SPAN - width :])
        start = np.r_[0, np.flatnonzero(np.diff(low)) + 1]
        n = np.diff(np.r_[start, len(low)])
        anchor = core[(PLACES - (low[start] & PLACES)).astype(np.int64)]
        # Three strings of 64 bytes cover a whole range.
        last = start + n + SIZE - 1 - 64
        whole = _mix(_mix(_mix(wide[start]) + wide[(start + last) // 2]) + wide[last]) + n.astype("u8")
        found.append((start + base, n, anchor.view("i8"), whole.view("i8")))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _later(*keys: np.ndarray) -> np.ndarray:
    """Which entries have the same keys as an earlier one."""
    order = np.lexsort(keys[::-1])
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in keys:
        same &= k[order][1:] == k[order][:-1]
    out = np.zeros(len(order), bool)
    out[order[1:][same]] = True
    return out


RANGES = "doc long, anchor long, whole long, start long, n long, own boolean"
WINDOWS = "doc long, anchor int, whole long, start long, own boolean"


def _batch(doc: list[int], columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    sizes = [len(x) for x in next(iter(columns.values()))]
    arrays = [np.repeat(np.array(doc, np.int64), sizes), *(np.concatenate(x) for x in columns.values())]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["doc", *columns])


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        docs, rows = [], []
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if len(text) >= SIZE:
                start, n, anchor, whole = ranges(np.frombuffer(text, "u1"))
                docs.append(doc)
                rows.append((anchor, whole, start, n, _later(anchor, whole)))
        if docs:
            names = ("anchor", "whole", "start", "n", "own")
            yield _batch(docs, dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        docs, rows = [], []
        columns = (batch.column(c).to_pylist() for c in ("doc", "text", "parts"))
        for doc, text, parts in zip(*columns, strict=True):
            data = np.frombuffer(text, "u1")
            found = []
            for part in sorted(parts, key=lambda p: p["start"]):
                start, n = part["start"], part["n"]
                wide = _hashes(data[start : start + n + SIZE - 1])[1]
                whole = _mix(_mix(wide[:n]) + wide[SIZE - 64 : SIZE - 64 + n])
                found.append((np.full(n, part["anchor"] >> 32, np.int32), whole.view("i8"), np.arange(start, start + n)))
            anchor, whole, start = (np.concatenate(x) for x in zip(*found, strict=True))
            docs.append(doc)
            rows.append((anchor, whole, start, _later(anchor, whole)))
        if docs:
            names = ("anchor", "whole", "start", "own")
            yield _batch(docs, dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("doc_id", "text", "parts"))
        for doc_id, text, parts in zip(*columns, strict=True):
            spans: list[list[int]] = []
            for start, end in sorted((p["start"], p["start"] + p["n"] + SIZE - 1) for p in parts or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            edges = [0, *(x for s in spans for x in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc_id, len(text), spans, kept, hashlib.sha256(kept).hexdigest()))
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of 100 bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in
    the same one. Texts are UTF-8 bytes, matches never cross documents, and
    strings are judged on the input. Of rows with equal ids, which of them
    comes first depends on a hash of the text; rows without an id come first of
    all. NULL texts are empty.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (runs ``[start, end)``),
    ``kept`` (the other bytes, joined) and ``kept_sha256``.
    """
    work = Workspace(docs.sparkSession, "repeats")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    source = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    unique = source.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty()
    if unique:
        source = source.withColumn("doc", F.col("doc_id"))
    else:
        # Numbers in the order of the ids, one for each row.
        ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
        source = work.save(ordered.withColumn("doc", F.monotonically_increasing_id()), "numbered")

    # Anchors that occur once can't be part of a repeated window.
    rows = source.select("doc", "text").mapInArrow(_ranges, RANGES)
    often = rows.groupBy("anchor").agg(F.count("*").alias("n_rows")).filter("n_rows > 1").select("anchor")
    often = work.save(often, "anchors")
    shared = work.save(rows.join(often, "anchor", "left_semi"), "ranges")

    # Of equal ranges all but the first go. Ranges that a document repeats itself are marked as its own.
    first = shared.filter("not own").groupBy("anchor", "whole").agg(F.min("doc").alias("first"))
    first = work.save(first, "first")
    mixed = first.groupBy("anchor").agg(F.count("*").alias("n_ranges")).filter("n_ranges > 1")
    marked = first.join(mixed.select("anchor", F.lit(True).alias("mixed")), "anchor", "left")
    marked = work.save(marked, "marked")
    placed = shared.join(marked, ["anchor", "whole"])
    placed = placed.select("doc", "anchor", "start", "n", (F.col("own") | (F.col("doc") > F.col("first"))).alias("gone"), "mixed")
    placed = work.save(placed.filter("gone or mixed"), "placed")
    work.drop("anchors", "ranges", "first", "marked")

    # The remaining ranges are compared window by window.
    part = F.struct("start", "n", "anchor")
    open_ranges = placed.filter("not gone").groupBy("doc").agg(F.collect_list(part).alias("parts"))
    windows = work.save(source.join(open_ranges, "doc").select("doc", "text", "parts").mapInArrow(_windows, WINDOWS), "windows")
    earliest = windows.filter("not own").groupBy("anchor", "whole").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    earliest = work.save(earliest.filter("n > 1").drop("n"), "earliest")
    repeated = windows.filter("not own").join(earliest, ["anchor", "whole"]).filter("doc > first")
    single = windows.filter("own").select("doc", "start").union(repeated.select("doc", "start"))

    gone = placed.filter("gone").select("doc", "start", "n").union(single.select("doc", "start", F.lit(1).cast("long")))
    parts = work.save(gone.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("parts")), "gone")
    work.drop("placed", "windows", "earliest")
    kinds = "doc_id long, n_bytes long, removed array<array<long>>, kept binary, kept_sha256 string"
    return source.join(parts, "doc", "left").select("doc_id", "text", "parts").mapInArrow(_cut, kinds)
