"""Mistyped keys found through shortened texts, against a comparison of all pairs."""

from __future__ import annotations

import random

from bomcost.operators.near_keys import mistyped_keys

LINES = "pri_customerid string, pri_assy string, pri_newcostchk string"
ASP = "asp_id string, asp_vendormaterialno string"
ASPNUM = "aspnum_id string, aspnum_num string"


def one_error(a: str, b: str) -> bool:
    if a == b:
        return False
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        i = wrong[0]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == i + 1 and a[i : i + 2] == b[i : i + 2][::-1])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_keys_equal_a_comparison_of_all_pairs(spark):
    chooser = random.Random(11)

    def text() -> str:
        return "".join(chooser.choices("aAb 不", k=chooser.randint(0, 4)))

    costed = {(text(), text()) for _ in range(60)}
    stored = {(text(), text()) for _ in range(90)} | set(list(costed)[:10])
    other = {(a, b) for a, b in list(stored)[:15] if (a, b) not in costed}
    lines = spark.createDataFrame([(*k, "Y1") for k in costed] + [(*k, "N") for k in other] + [(None, "a", "Y2")], LINES)
    asp = spark.createDataFrame([*stored, *stored], ASP)
    found = mistyped_keys(lines, asp, spark.createDataFrame([("zz", "zz")], ASPNUM)).collect()

    def even(value: str) -> str:
        return value.strip(" ").lower()

    expected = set()
    for i, a in costed - stored:
        for near_i, near_a in stored:
            same_i, same_a = even(i) == even(near_i), even(a) == even(near_a)
            if (same_i and one_error(even(a), even(near_a))) or (same_a and one_error(even(i), even(near_i))):
                expected.add(("asp", i, a, near_i, near_a, (near_i, near_a) in costed | other))
    assert expected and len(found) == len(expected)
    assert {tuple(r) for r in found} == expected
