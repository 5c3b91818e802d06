"""Fingerprints, links and groups of near copies against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from bomcost.llm import simhash
from bomcost.llm.common import Workspace
from bomcost.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int], most: int) -> dict[int, int]:
    """The smallest value connected to each one, by comparing all pairs."""
    root: dict[int, int] = {}
    for v in sorted(set(values)):
        if v in root:
            continue
        root[v], waiting = v, [v]
        while waiting:
            x = waiting.pop()
            for y in set(values) - root.keys():
                if ((x ^ y) & (1 << 64) - 1).bit_count() <= most:
                    root[y] = v
                    waiting.append(y)
    return root


def test_near_copies(spark):
    chance = random.Random(1)
    texts = [None, "", " \n", "One two", "one TWO", "Éa b c d"]
    for _ in range(12):
        base = [f"w{chance.randrange(500)}" for _ in range(chance.randrange(3, 300))]
        for _ in range(4):
            texts.append(" ".join(base))
            base[chance.randrange(len(base))] = "new"
    rows = [(100 - i if i != 9 else None, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[8], "y", 2)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, root int").repartition(3)
    found = simhash.near_copies(docs).collect()
    assert len(found) == len(rows)
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    roots = groups(prints, 4)
    least = {}
    for (doc_id, *_), p in zip(rows, prints, strict=True):
        if doc_id is not None:
            least[roots[p]] = min(doc_id, least.get(roots[p], doc_id))
    expected = Counter((doc_id or -1, p, least.get(roots[p])) for (doc_id, *_), p in zip(rows, prints, strict=True))
    assert Counter((r.doc_id or -1, r.fp & (1 << 64) - 1, r.component_id) for r in found) == expected

    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(least.get(r) for r in set(roots.values()))
    assert simhash.without_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("most", "cell_rows"), [(4, 100_000), (4, 3), (3, 3), (1, 100_000)])
def test_links_connect_what_all_pairs_connect(spark, most, cell_rows):
    chance = random.Random(most)
    values = [0, -1]
    for _ in range(30):
        v = chance.getrandbits(64)
        for _ in range(8):
            values.append(v - (1 << 64) if v >> 63 else v)
            for _ in range(chance.randrange(1, 7)):
                v ^= 1 << chance.randrange(64)
    work = Workspace(spark, "test")
    fps = spark.createDataFrame([(v,) for v in set(values)], "fp long").repartition(2)
    found = components(simhash.near_links(fps, most, work, cell_rows), work).collect()
    roots = {v: r for v, r in groups(values, most).items()}
    linked = {v: r for v, r in roots.items() if sum(x == r for x in roots.values()) > 1 and v != r}
    assert {r.node: r.root for r in found} == linked


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}
