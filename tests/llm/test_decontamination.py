"""Benchmark search against a plain search for every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from bomcost.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lower)


def plain(text: str | None, items: list[tuple], window: int) -> tuple[int, set[int], list[str]]:
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        size = min(window, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(own), hit, sorted(found - {"None"})


@pytest.fixture(scope="module")
def tables() -> tuple[list[tuple], list[tuple]]:
    """Made-up texts from few words, so that many windows nearly match."""
    chance = random.Random(3)
    vocabulary = ["a", "B", "c", "É", "7", "on", "the"]

    def text(n: int) -> str:
        return chance.choice([" ", ", "]).join(chance.choices(vocabulary, k=n))

    items = [(i, text(chance.randrange(1, 30))) for i in range(2, 12)] + [(12, ""), (13, None), (None, "q z"), (14, "K!")]
    items += [(15, items[0][1]), items[1]]
    docs = [(i, text(chance.randrange(0, 60)), f"x{i}", i) for i in range(60)]
    docs += [(None, None, None, None), (60, "", "y", 1), (61, items[4][1].upper(), "y", 1), (61, "q Z " * 300, "y", 1)]
    docs += [(62, "İ K " * 3 + "k", "z", 2)]
    return docs, items


@pytest.mark.parametrize(("window", "part"), [(10, 4_000_000), (3, 4_000_000), (4, 60)])
def test_search_equals_plain_search(spark, monkeypatch, tables, window, part):
    docs, items = tables
    monkeypatch.setattr(decontamination, "PART_BYTES", part)
    found = decontamination.find_benchmark(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string, found long"),
        spark.createDataFrame(items, "item_id long, text string"),
        window,
    ).collect()
    assert len(found) == len(docs)
    by_text = {r.text: r for r in found}
    for _, text, item_id, _ in docs:
        r = by_text[text].found
        n, hit, names = plain(text, items, window)
        assert (r["n_words"], r["items"]) == (n, names)
        assert {i for a, b in r["hits"] for i in range(a, b)} == hit
        assert item_id in {x.item_id for x in found if x.text == text}


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string, item_id string, found long")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark(docs, items).filter("size(found.hits) > 0").count() == 0
    assert decontamination.find_benchmark(docs.limit(0), items).count() == 0
