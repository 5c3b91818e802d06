"""Removal of repeated passages against a search for every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random

from bomcost.llm import repeats


def plain(docs: list[tuple[int, bytes]]) -> dict[int, tuple]:
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted(docs):
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            window = text[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def found(rows: list) -> dict[int, tuple]:
    return {r.doc_id: (r.n_bytes, sum(b - a for a, b in r.removed), len(r.removed), r.kept_sha256) for r in rows}


def test_equals_plain_search(spark):
    """Made-up texts: passages of many lengths around the limit, copies, periods, and long runs of one letter."""
    chance = random.Random(8)

    def word(n: int) -> str:
        return "".join(chance.choices("abcdeé ", k=n))

    passages = [word(n) for n in (60, 95, 99, 100, 101, 130, 300, 900)] + ["a" * 260, "ab" * 120, "xyz" * 90]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101]
    texts += ["".join(chance.choice([word(chance.randrange(1, 80)), *passages]) for _ in range(chance.randrange(1, 9))) for _ in range(70)]
    texts += texts[20:26]
    rows = [(i * 3 % 1000, t, "x", 1) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, doc string, n int"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    assert found(repeats.remove_repeats(docs).collect()) == plain([(i, (t or "").encode()) for i, t, *_ in rows])


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    rows = [(1, text), (1, text), (None, text), (2, "new"), (None, None)]
    out = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r.doc_id or 0, len(r.kept)) for r in out)
    assert left == [(0, 0), (0, 150), (1, 0), (1, 0), (2, 3)]
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
