"""Near copies of documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace, slices
from bomcost.llm.components import components

SEED = 42
BLOCKS, BLOCK_BITS = 8, 8
# Fingerprints of one grid cell compared in one task; a larger cell is linked through midpoints.
CELL_ROWS = 100_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text: bits set in over half the hashes of its word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)], "<u8")
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), found], ["doc_id", "text_hash", "fp"]
            )

    return run


def _differing(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view("u8"))


def _forest(cell: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of a cell within ``most`` bits, one less than each group has."""
    left = np.unique(cell)
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            node = waiting.pop()
            near = _differing(left, node) <= most
            if near.any():
                yield np.full(near.sum(), node), left[near]
                waiting.extend(left[near])
                left = left[~near]


def _links(most: int, cell_rows: int):
    def marks(fps: np.ndarray) -> pa.RecordBatch:
        """Links to themselves: they mark the fingerprints of a large cell."""
        return pa.RecordBatch.from_arrays([pa.array(fps, pa.int64())] * 2, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cell, held_fp, large = np.empty(0, np.int64), np.empty(0, np.int64), None

        def linked(cells: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
            found = []
            edges = np.flatnonzero(np.diff(cells)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(cells)]
            sizes = ends - starts
            two = starts[sizes == 2]
            near = _differing(fps[two], fps[two + 1]) <= most
            found.append((fps[two[near]], fps[two[near] + 1]))
            for a, b in zip(starts[sizes > 2].tolist(), ends[sizes > 2].tolist(), strict=True):
                found.extend(_forest(fps[a:b], most))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            cells = np.r_[held_cell, batch.column("cell").to_numpy()]
            fps = np.r_[held_fp, batch.column("fp").to_numpy()]
            if large is not None and len(cells):
                more = int(np.searchsorted(cells, large, "right"))
                yield marks(fps[:more])
                cells, fps = cells[more:], fps[more:]
            if not len(cells):
                continue
            large, last = None, int(np.searchsorted(cells, cells[-1]))
            yield from linked(cells[:last], fps[:last]) if last else ()
            held_cell, held_fp = cells[last:], fps[last:]
            if len(held_fp) > cell_rows:
                large = held_cell[0]
                yield marks(held_fp)
                held_cell, held_fp = held_cell[:0], held_fp[:0]
        if len(held_cell):
            yield from linked(held_cell, held_fp)

    return run


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _midpoint_links(fps: DataFrame, most: int) -> DataFrame:
    """Links of fingerprints through the values half way between them.

    Two values differ in at most ``most`` bits exactly if one value lies within
    half of that from either. Each value is tied to the smallest that reaches
    the same midpoint, so the rows grow with the values and not with the pairs.
    """
    reach = [(most + 1) // 2, most // 2]
    flips = [_signed(sum(1 << b for b in bits)) for k in range(reach[0] + 1) for bits in combinations(range(64), k)]
    n_near = sum(1 for x in flips if (x & (1 << 64) - 1).bit_count() <= reach[1])
    near = fps.select("fp", F.posexplode(F.array(*map(F.lit, flips)))).select(
        "fp", F.col("fp").bitwiseXOR(F.col("col")).alias("mid"), (F.col("pos") < n_near).alias("inner")
    )
    # With an odd distance one of the two is closer to the midpoint than the other.
    least = near.filter("inner").groupBy("mid").agg(F.min("fp").alias("b"))
    return near.join(least, "mid").select(F.col("fp").alias("a"), "b").distinct()


def near_links(fps: DataFrame, most: int, work: Workspace, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``most`` bits.

    A fingerprint is seen as 32 counts: the set bits of its two-bit segments.
    The Manhattan distance of two such points is at most the number of bits in
    which the fingerprints differ. Of eight blocks of coordinates, ``most``
    differences leave at least ``8 - most`` blocks equal, so near points share
    a grid cell for one choice of as many blocks. Only rows of one cell meet,
    and their fingerprints are compared exactly.
    """
    if not 0 <= most < BLOCKS:
        raise ValueError(f"the distance must be from 0 to {BLOCKS - 1} bits")
    low, high = F.col("fp"), F.shiftrightunsigned("fp", 1)
    even = F.lit(0x5555555555555555)
    # Each two-bit segment gets its count: the low bit if one is set, the high bit if both are.
    point = F.shiftleft(low.bitwiseAND(high).bitwiseAND(even), 1).bitwiseOR(low.bitwiseXOR(high).bitwiseAND(even))
    choices = [
        _signed(sum(((1 << BLOCK_BITS) - 1) << BLOCK_BITS * b for b in chosen))
        for chosen in combinations(range(BLOCKS), BLOCKS - most)
    ]
    cells = (
        fps.select("fp", point.alias("point"))
        .select("fp", "point", F.explode(F.array(*map(F.lit, choices))).alias("blocks"))
        .select(F.xxhash64("blocks", F.col("point").bitwiseAND(F.col("blocks"))).alias("cell"), "fp")
    )
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(most, cell_rows), "a long, b long")
    found = work.save(found, "near")
    large = found.filter("a = b").select(F.col("a").alias("fp")).distinct()
    if large.isEmpty():
        return found
    return found.union(_midpoint_links(large, most))


def near_copies(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked at ``most`` or fewer differing bits.

    Returns one row per document: ``doc_id``, ``text_hash``, ``fp`` (the
    fingerprint as a signed number) and ``component_id``, the smallest
    ``doc_id`` in the group. Texts without words have fingerprint zero and are
    linked like others. Rows without an id belong to groups too; a group of
    such rows alone has no ``component_id``. Repeated rows are all returned.
    """
    work = Workspace(docs.sparkSession, "simhash")
    source = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash")
    )
    rows = work.save(source.mapInArrow(_fingerprints(shingle), "doc_id long, text_hash long, fp long"), "fingerprints")
    distinct = work.save(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    roots = components(near_links(distinct.select("fp"), most, work), work)
    placed = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    members = work.save(placed.join(groups, "root").select("fp", "root", "component_id"), "groups")
    return rows.join(members, "fp").select("doc_id", "text_hash", "fp", "root", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest ``doc_id``.

    Rows without an id stay only where no row of their group has one. All
    columns stay as they are.
    """
    work = Workspace(docs.sparkSession, "simhash-kept")
    found = near_copies(docs, shingle, most)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    copies = found.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    kept = copies.groupBy("root").agg(F.min(F.struct(order.alias("order"), "n")).alias("kept"))
    kept = work.save(
        kept.select(
            F.col("kept.order.doc_id").alias("_kept_id"), F.col("kept.order.text_hash").alias("_kept_hash"), "kept.n"
        ),
        "kept",
    )
    same = docs["doc_id"].eqNullSafe(kept["_kept_id"]) & (F.xxhash64(docs["text"]) == kept["_kept_hash"])
    repeated = kept.filter("n > 1")
    if repeated.isEmpty():
        return docs.join(kept, same, "left_semi")
    once = docs.join(kept.filter("n = 1"), same, "left_semi")
    return once.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
