"""The quality classifier on made-up texts of known quality, held out by construction."""

from __future__ import annotations

import random

from bomcost.llm import quality


def test_scores_separate_good_from_bad(spark):
    chance = random.Random(4)
    syllables = ["ta", "ri", "mo", "ne", "sul", "ka", "ve", "lo", "pin", "dra"]

    def words(n: int) -> list[str]:
        return ["".join(chance.choices(syllables, k=chance.randrange(1, 4))) for _ in range(n)]

    def prose() -> str:
        return " ".join(" ".join(words(chance.randrange(5, 12))).capitalize() + "." for _ in range(12))

    faults = [
        lambda: " ".join(w.upper() + "!!" for w in words(80)),
        lambda: " ".join(w + chance.choice(["***", "$$$", "##"]) for w in words(80)),
        lambda: " | ".join(words(60)),
        lambda: " ".join(words(1) * 90),
    ]
    rows = [(i, prose(), 1, "x") for i in range(400)] + [(i, chance.choice(faults)(), 0, "x") for i in range(400, 480)]
    docs = spark.createDataFrame([*rows, (None, None, 0, None), (1, "", 0, "y")], "doc_id long, text string, good int, quality string")
    found = quality.score_quality(docs, training_docs=250).collect()
    assert len(found) == len(rows) + 2
    right = [(r.quality >= 0.5) == bool(r.good) for r in found if r.text]
    assert sum(right) >= 0.97 * len(rows)
    assert all(r.quality >= 0.5 for r in found if r.good)
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_copies_and_missing_texts_train_once(spark):
    """Made-up texts: a third is missing, a third are copies of a few, the rest differ."""
    texts = [None] * 2000 + [f"copy {i % 20}" for i in range(2000)] + [f"text number {i}" for i in range(2000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    voted = quality.cast_votes(docs, 200).cache()
    chosen = quality.training_texts(voted, 200).collect()
    assert voted.count() == len(texts)
    assert 120 < len(chosen) <= 200
    assert len({r.hash for r in chosen}) == len(chosen)
