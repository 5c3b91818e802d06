"""Clusters found through approximated vectors, against a plain search over whole vectors."""

from __future__ import annotations

import numpy as np
import pytest

from bomcost.llm import centroids


def plain(vectors: np.ndarray, centres: np.ndarray, rounds: int):
    centres = centres.copy()
    for n in range(rounds + 1):
        distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if n < rounds:
            for c in np.unique(nearest):
                centres[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, distances.min(axis=1), centres


@pytest.mark.parametrize("spread", [1, 40, 1 << 26])
def test_clusters_equal_a_plain_search(spark, spread):
    chance = np.random.default_rng(spread)
    vectors = chance.integers(-spread, spread, (300, 5), endpoint=True)
    vectors[:100] = vectors[0]  # a third of all rows are copies
    first = vectors[[0, 1, 150, 151, 250, 299]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster string").repartition(3)
    found, last = centroids.cluster_vectors(table, first, rounds=3)
    nearest, distances, centres = plain(vectors, first, 3)
    assert found.columns == ["vec_id", "cluster", "distance"]
    assert sorted(map(tuple, found.collect())) == list(zip(range(300), nearest.tolist(), distances.tolist()))
    assert (last == centres).all()


def test_only_whole_finite_vectors_take_part(spark):
    rows = [(1, [0.5, -0.1]), (2, [1.0, None]), (3, [1.0]), (4, None), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]), (7, [0.5, -0.1])]
    table = spark.createDataFrame(rows, "vec_id long, e array<float>")
    kept = centroids.whole_numbers(table, "e", size=2, scale=64)
    assert sorted((r.vec_id, r.vector) for r in kept.collect()) == [(1, [32, -7]), (7, [32, -7])]
    first = centroids.chosen_by_hash(kept, "vec_id", seed=1, k=16)
    found, _ = centroids.cluster_vectors(kept, first, rounds=2)
    assert [(r["cluster"], r.distance) for r in found.collect()] == [(0, 0), (0, 0)]
    assert centroids.cluster_vectors(kept.limit(0), first, rounds=2)[0].isEmpty()
