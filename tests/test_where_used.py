"""Loops, levels, impact and quantities of made-up bills of materials, against plain searches."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from bomcost.operators import where_used

LINES = "pri_nbr long, pri_customerid string, pri_assy string, pri_perqty decimal(18,6)"
LINKS = "pri_nbr long, asp_id string, asp_vendormaterialno string"


def tables(spark, uses):
    """``uses``: (user, used, quantity) as names of two letters, item code and assembly."""
    from decimal import Decimal

    lines = [(n, u and u[0], u and u[1], None if q is None else Decimal(q)) for n, (u, _, q) in enumerate(uses)]
    links = [(n, d[0], d[1]) for n, (_, d, _) in enumerate(uses)]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame(links, LINKS)


def below(uses):
    """Every pair of assemblies joined by a chain."""
    down = defaultdict(set)
    for u, d, _ in uses:
        down[u].add(d)
    pairs = set()
    for start in list(down):
        waiting = [start]
        while waiting:
            for d in down[waiting.pop()] if waiting else ():
                if (start, d) not in pairs:
                    pairs.add((start, d))
                    waiting.append(d)
    return pairs


def shapes():
    chooser = random.Random(5)
    names = [a + b for a in "abc" for b in "xyz"]
    yield "chain", [(names[i], names[i + 1], 2) for i in range(8)]
    yield "two loops in a row", [("ax", "ay", 1), ("ay", "ax", 1), ("ay", "az", 3), ("az", "bx", 1), ("bx", "by", 1), ("by", "bx", 2)]
    yield "own user and a repeat", [("ax", "ax", 1), ("ax", "by", 2), ("ax", "by", 3), ("by", "cz", None), ("by", "cx", 0)]
    yield "one loop of all", [(names[i], names[(i + 1) % 9], 1) for i in range(9)]
    for n in (8, 14):
        yield f"{n} by chance", [(*chooser.choices(names, k=2), chooser.randint(-2, 4)) for _ in range(n)]


@pytest.mark.parametrize("uses", [pytest.param(u, id=name) for name, u in shapes()])
def test_structure_equals_a_plain_search(spark, uses):
    lines, links = tables(spark, uses)
    links = links.union(links)
    pairs, nodes = below(uses), {n for u, d, _ in uses for n in (u, d)}
    n_lines = {n: sum(u == n for u, _, _ in uses) for n in nodes}

    impact = {r[0] + r[1]: tuple(r[2:]) for r in where_used.where_used_impact(lines, links).collect()}
    for node in {d for _, d, _ in uses}:
        users = {u for u, d in pairs if d == node}
        direct = {u for u, d, _ in uses if d == node}
        assert impact.pop(node) == (len(direct), len(users), sum(n_lines[u] for u in users), node in users)
    assert not impact

    levels = {r[0] + r[1]: (r[2], r[3]) for r in where_used.bom_levels(lines, links).collect()}
    loop = {n: {m for m in nodes if (n, m) in pairs and (m, n) in pairs} for n in nodes}
    assert {n: size for n, (_, size) in levels.items()} == {n: len(loop[n]) for n in nodes}
    for node, (level, _) in levels.items():
        above = [levels[u][0] for u, d, _ in uses if (d == node or d in loop[node]) and u != node and u not in loop[node]]
        assert level == max(above, default=-1) + 1

    direct = defaultdict(list)
    for u, d, q in uses:
        direct[u].append((d, q))

    def need(top, part):
        """The sum over all chains, NULL where it is endless or a quantity is missing."""
        way = {n for n in nodes if n in (top, part) or ((top, n) in pairs and (n, part) in pairs)}
        if any(loop[n] for n in way):
            return None
        amounts = [(q, 1 if d == part else need(d, part)) for d, q in direct[top] if d == part or (d, part) in pairs]
        return None if any(None in a for a in amounts) else sum(q * more for q, more in amounts)

    found = {(r[0] + r[1], r[2] + r[3]): (r[4], r[5]) for r in where_used.quantity_explosion(lines, links).collect()}
    assert found.keys() == pairs
    for (top, part), (quantity, is_top) in found.items():
        expected = need(top, part)
        assert quantity is None if expected is None else math.isclose(quantity, expected), (top, part)
        assert is_top == (top not in {d for _, d, _ in uses})


def test_links_without_a_full_line_and_empty_tables(spark):
    lines, links = tables(spark, [("ax", "by", 1), (None, "by", 1)])
    links = links.union(spark.createDataFrame([(99, "c", "z")], LINKS))
    assert [tuple(r) for r in where_used.where_used_impact(lines, links).collect()] == [("b", "y", 1, 1, 1, False)]
    for query in (where_used.where_used_impact, where_used.bom_levels, where_used.quantity_explosion):
        assert query(lines.limit(0), links).isEmpty()
        assert query(lines, links.limit(0)).isEmpty()
