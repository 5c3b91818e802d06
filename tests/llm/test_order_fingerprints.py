"""Order MinHash on made-up texts: equal texts, moved passages, and a plain version of the sketches' likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bomcost.llm.order_fingerprints import as_text, fingerprint, likeness


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    made = fingerprint(docs, ["doc_id"], ["a", "b"], **options)
    return made.select("doc_id", "a_fingerprint", likeness("a_fingerprint", "b_fingerprint").alias("near"))


def test_odd_texts(spark):
    rows = [(1, None, " \n"), (2, "", "x"), (3, "x", " x "), (4, "a b", "a b"), (5, "日本語の文", "日本語 の文"), (5, "a", "b"), (6, "a " * 50_000, "a " * 50_000)]
    near = sorted((r.doc_id, r.near) for r in found(spark, rows).collect())
    assert near == [(1, 1.0), (2, 0.0), (3, 1.0), (4, 1.0), (5, 0.0), (5, 1.0), (6, 1.0)]
    assert found(spark, rows).limit(0).isEmpty()
    assert found(spark, rows).filter("doc_id = 4").select(F.length(as_text("a_fingerprint"))).first()[0] == 16 * 8


def test_likeness_estimates_shared_runs_in_order(spark):
    chance = random.Random(4)
    words = [str(chance.random()) for _ in range(400)]
    edited = words[:300] + [str(chance.random()) for _ in range(100)]
    moved = words[200:] + words[:200]
    repeated = words[:40] * 10
    rows = [(1, " ".join(words), " ".join(edited)), (2, " ".join(words), " ".join(moved)), (3, " ".join(repeated), " ".join(words[:40]))]
    near = {r.doc_id: r.near for r in found(spark, rows, sketches=200, k=1).collect()}
    # Both runs of a sketch must be shared: 300 of 500 twice.
    assert abs(near[1] - 0.6**2) < 0.12
    # All runs are shared, and half of the pairs keep their order.
    assert abs(near[2] - 0.5) < 0.12
    # Numbered by occurrence, only a tenth of the runs is shared.
    assert near[3] < 0.06
