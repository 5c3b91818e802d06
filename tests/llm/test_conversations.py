"""Repaired conversations, all made up here, against a search over all ways to edit them."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from bomcost.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def plain(rows):
    """``rows``: (role, text) in order. The faults, and the cheapest edits by trying them in order of cost."""
    faults, seen = [], set()
    for role, text in rows:
        bare = text.strip(conversations.BLANKS)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        faults.append(fault)
        seen.add((role, text))
    waiting = [(0, "", 0, ())]
    done = set()
    while waiting:
        cost, audit, at, said = heapq.heappop(waiting)
        initials = "".join(role[:1] for role, _ in said)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            text = "\n".join(f"{r}:{t}" for r, t in said)
            return faults, cost, audit, hashlib.sha256(text.encode()).hexdigest()
        state = (at, initials[-1:], len(initials) > 0)
        if state in done or not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", at, (*said, (role, ""))))
        if at < len(rows):
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, said))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                heapq.heappush(waiting, (more, audit + "K", at + 1, (*said, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(waiting, (more + 2, audit + "R", at + 1, (*said, (role, rows[at][1]))))


@pytest.mark.parametrize("most", [4096, 2])
def test_repairs_equal_a_search_over_all_edits(spark, most):
    chooser = random.Random(most)
    talks = {
        n: [(chooser.choice(["user", "assistant", "system", "user", "assistant", "tool", " "]), chooser.choice(["a.", "b", "c!", "", " ", f"{i}.", f"{i}?"])) for i in range(chooser.randrange(1, 12))]
        for n in range(40)
    }
    talks[90] = [("user", "same.")] * 30 + [("assistant", "x.")]
    talks[91] = [("ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"{i}.") for i in range(41)]
    rows = [(n, 2 * i + 1, role, text, "x") for n, talk in talks.items() for i, (role, text) in enumerate(talk)]
    chooser.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    report, repaired = conversations.repair(table, most)
    found = {r.conv_id: r for r in report.collect()}
    sums = dict(map(tuple, conversations.checksums(repaired).collect()))
    assert found.keys() == talks.keys() == sums.keys()
    for n, talk in talks.items():
        faults, cost, audit, digest = plain(talk)
        assert (found[n].cost, found[n].audit, sums[n]) == (cost, audit, digest), talk
        assert [found[n][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in talk]
        assert found[n].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert found[n].gaps == len(talk) - 1


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, "user", "a.", "x"), (1, None, "user", "a.", "x"), (1, 3, "assistant", "b.", "x"), (1, 3, None, None, "x"), (None, 5, "user", "c.", "x")]
    report, repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (0, 1, 1, 0, 3, 6, "KDDK"), None: (0, 0, 0, 0, 0, 2, "KI")}
    report, repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert report.isEmpty() and repaired.isEmpty() and conversations.checksums(repaired).isEmpty()
