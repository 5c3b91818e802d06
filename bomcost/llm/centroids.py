"""Centroid clustering with a vector approximation file.

Every vector is also kept as a few bits for each dimension, which tell the
cell of a grid that it lies in. From a cell follow a least and a greatest
distance to each centroid. Full vectors are only read where these intervals
overlap, or where a vector changes its cluster and so moves a centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace

CELLS = 16
# Vectors that the inner borders of the grid are drawn from; they decide on speed, never on results.
BORDER_SAMPLE = 4096


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind).reshape(len(column), -1)


@dataclass
class Grid:
    """For each dimension the least and greatest whole number of every cell."""

    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def over(cls, vectors: DataFrame, size: int) -> Grid:
        """Inner borders from a bounded sample, outer ones from all vectors."""
        sample = vectors.orderBy(F.xxhash64("row")).limit(BORDER_SAMPLE).select("vector").collect()
        sample = np.array([np.frombuffer(r.vector, "<i8") for r in sample]).reshape(-1, size)
        inner = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0, method="lower").astype("i8").T
        ends = vectors.mapInArrow(_ends, "dimension int, least long, greatest long").groupBy("dimension")
        ends = ends.agg(F.min("least"), F.max("greatest")).orderBy("dimension").collect()
        low, high = (np.array([r[i] for r in ends], "i8")[:, None] for i in (1, 2))
        return cls(np.hstack([low, inner]), np.hstack([inner - 1, high]))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Two cells to a byte."""
        found = np.empty(vectors.shape, "u1")
        for d in range(vectors.shape[1]):
            found[:, d] = np.searchsorted(self.least[d, 1:], vectors[:, d], side="right")
        found = np.pad(found, ((0, 0), (0, vectors.shape[1] % 2)))
        return found[:, ::2] << 4 | found[:, 1::2]

    def intervals(self, cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance of every vector to every centroid, by lookup tables."""
        cells = np.stack([cells >> 4, cells & 15], axis=2).reshape(len(cells), -1)
        least = np.zeros((len(cells), len(centroids)), "i8")
        greatest = least.copy()
        for d in range(centroids.shape[1]):
            below, above = centroids[:, d] - self.greatest[d][:, None], self.least[d][:, None] - centroids[:, d]
            nearest = np.maximum(np.maximum(below, above), 0) ** 2
            farthest = np.maximum(np.abs(below), np.abs(above)) ** 2
            least += nearest[cells[:, d]]
            greatest += farthest[cells[:, d]]
        return least, greatest


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("vector"), "<i8")
            columns = [np.arange(vectors.shape[1], dtype="i4"), vectors.min(axis=0), vectors.max(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dimension", "least", "greatest"])


def _approximate(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = [c.tobytes() for c in grid.cells(_matrix(batch.column("vector"), "<i8"))]
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(cells, pa.binary())], ["row", "cells"])

    return run


def _narrow_down(grid: Grid, centroids: np.ndarray):
    """Which centroids can be the nearest of each vector, as bytes of 0 and 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                least, greatest = grid.intervals(_matrix(batch.column("cells"), "u1"), centroids)
                near = least <= greatest.min(axis=1)[:, None]
                only = np.where(near.sum(axis=1) == 1, near.argmax(axis=1), -1).astype("i4")
                columns = [batch.column("row"), batch.column("cluster"), pa.array(only)]
                near = pa.array([x.tobytes() for x in near], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, near], ["row", "old", "only", "near"])

    return run


def _settle(centroids: np.ndarray):
    """The nearest of the centroids left for each vector, the first one of equals, and its squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, near = _matrix(batch.column("vector"), "<i8"), _matrix(batch.column("near"), "?")
                distances = np.full(near.shape, np.iinfo("i8").max)
                for c in range(len(centroids)):
                    rows = near[:, c]
                    distances[rows, c] = ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
                columns = [pa.array(distances.argmin(axis=1).astype("i4")), pa.array(distances.min(axis=1))]
                kept = [batch.column(c) for c in ("row", "old", "vector")]
                yield pa.RecordBatch.from_arrays([*kept, *columns], ["row", "old", "vector", "cluster", "distance"])

    return run


SETTLED = "row long, old int, vector binary, cluster int, distance long"


def _moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What vectors that changed their cluster take from the sums of the old one and add to the new."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("vector"), "<i8")
            vectors = np.hstack([vectors, np.ones((len(vectors), 1), "i8")])
            for column, sign in (("old", -1), ("cluster", 1)):
                clusters = batch.column(column).to_numpy()
                for c in np.unique(clusters[clusters >= 0]).tolist():
                    totals[c] = totals.get(c, 0) + sign * vectors[clusters == c].sum(axis=0)
    for c, sums in totals.items():
        columns = [np.full(len(sums), c, "i4"), np.arange(len(sums), dtype="i4"), sums]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["cluster", "dimension", "total"])


def cluster_vectors(vectors: DataFrame, first: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to the nearest centroid, after moving the centroids ``rounds`` times.

    ``vectors`` has a column ``vector`` of equally many whole numbers each, up
    to 2**27 in size so that squared distances are exact; ``first`` holds the
    first centroids as rows. In each round, centroids become the mean of their
    vectors, rounded down; one without any stays. Of equally near centroids the
    first one counts. Returns all rows with ``cluster`` and the squared
    ``distance``, and the final centroids. Repeated rows count each time; an
    empty table gives an empty one. Columns named ``cluster``, ``distance`` or
    ``row`` are replaced.
    """
    work, size = Workspace(vectors.sparkSession, "centroids"), first.shape[1]
    others = [c for c in vectors.columns if c not in ("vector", "cluster", "distance", "row")]
    rows = work.save(vectors.select(F.monotonically_increasing_id().alias("row"), *others, "vector"), "rows")
    full = work.save(rows.select("row", "vector").mapInArrow(_pack, "row long, vector binary"), "vectors")
    if full.isEmpty():
        empty = rows.select(*others, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return empty, first
    grid, centroids = Grid.over(full, size), first.astype("i8")
    cells = work.save(full.mapInArrow(_approximate(grid), "row long, cells binary"), "cells")
    state = cells.select("row", F.lit(-1).alias("cluster"))
    sums = np.zeros((len(centroids), size + 1), object)
    for n in range(rounds):
        known = cells.join(state, "row")
        near = work.save(known.mapInArrow(_narrow_down(grid, centroids), "row long, old int, only int, near binary"), f"near-{n}")
        open_rows = near.filter("only < 0 or only <> old").join(full, "row")
        settled = work.save(open_rows.mapInArrow(_settle(centroids), SETTLED).filter("cluster <> old or old < 0"), f"moved-{n}")
        moves = settled.mapInArrow(_moves, "cluster int, dimension int, total long").groupBy("cluster", "dimension")
        for r in moves.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            sums[r.cluster, r.dimension] += int(r.total)
        state = near.join(settled.select("row", F.col("cluster").alias("new")), "row", "left")
        state = work.save(state.select("row", F.coalesce("new", "old").alias("cluster")), f"state-{n}")
        for c in np.flatnonzero(sums[:, -1]):
            centroids[c] = sums[c, :-1] // sums[c, -1]
    last = cells.join(state, "row").mapInArrow(_narrow_down(grid, centroids), "row long, old int, only int, near binary")
    found = last.join(full, "row").mapInArrow(_settle(centroids), SETTLED).select("row", "cluster", "distance")
    return work.save(rows.drop("vector").join(found, "row").drop("row"), "clusters"), centroids


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of whole numbers as binary values, which are cheaper to move and to read."""
    for batch in batches:
        if batch.num_rows:
            numbers = batch.column("vector").flatten().to_numpy().astype("<i8").reshape(batch.num_rows, -1)
            if np.abs(numbers).max() > 1 << 27:
                raise ValueError("a vector holds numbers beyond 2**27, for which distances aren't exact")
            packed = pa.array([x.tobytes() for x in numbers], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), packed], ["row", "vector"])


def whole_numbers(vectors: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """The rows whose ``column`` has ``size`` finite numbers, with ``vector``: these times ``scale``, rounded down."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter((F.size(column) == size) & finite)
    return kept.withColumn("vector", F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def chosen_by_hash(vectors: DataFrame, key: str, seed: int, k: int) -> np.ndarray:
    """``k`` vectors to start with: those whose seeded key has the smallest SHA-256, in this order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    rows = vectors.select(order.alias("order"), "vector").orderBy("order", "vector").limit(k).collect()
    return np.array([r.vector for r in sorted(rows, key=lambda r: (r.order, r.vector))], "i8").reshape(len(rows), -1)


def checksum(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
