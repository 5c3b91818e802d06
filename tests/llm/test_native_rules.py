"""Page, licence and line rules against plain Python over the same rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from bomcost.llm import licenses, line_rules, url_filter
from bomcost.llm.common import Workspace

PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with phrases, repeated runs, symbols and odd white space."""
    chance = random.Random(2)
    pieces = ["under the MIT license", "Apache License, Version 2", "cc-by-nc", "a", "b", "ÉÀ", "x#*", "ok.\n", "\n", "\t"]
    found = [None, "", " \n\t", "one", "a b", "a a a", "a a a a", "cc by", "İ K", "under the mit license"]
    found += [" ".join(chance.choices(pieces, k=chance.randrange(1, 60))) for _ in range(60)]
    return found + ["a b c d " * 4000, "same line.\n" * 30, "\x1ca\x85b\xa0c"]


def test_licenses(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, PHRASES).collect()}
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        hits = [
            (at, label)
            for phrase, label in PHRASES
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        r = found[i]
        assert (r.n_words, r.n_phrases) == (len(words), len(hits))
        assert (r.first_word, r.last_word) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert r.phrase_labels == sorted({x for _, x in hits})
        assert set(r.phrase_labels) <= set(r.labels) and r.labels == sorted(set(r.labels)) and 0 <= r.score <= 1
    assert licenses.find_licenses(docs.limit(0), PHRASES).count() == 0


def test_license_rules_prefer_specific_names(spark):
    cases = {
        "Licensed under the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "Released under the MPL 2.0 and distributed under the terms of the GPL": ["gpl", "mpl-2"],
        "We walked under the bridge to the notice board.": [],
        "This text is in the public domain": ["public-domain"],
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.text: r.licenses.labels for r in licenses.find_licenses(docs, PHRASES).collect()} == cases


def test_line_counts(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.cleaning for r in line_rules.clean_lines(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {j + k for j, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert line_rules.clean_lines(docs.limit(0)).count() == 0


def test_line_rules_remove_boilerplate(spark):
    """Made-up page text: two paragraphs between a menu and a notice."""
    prose = [" ".join(f"{w}{i}" for i in range(40)) + "." for w in ("word", "other")]
    page = "\n".join(["Home | News | Sport | Mail", prose[0], "This site uses cookies.", prose[1], "Sign in"])
    junk = "\n".join(f"buy{i} now{i} get{i} it{i}" for i in range(40))
    docs = spark.createDataFrame([(page,), (junk,)], "text string")
    good, bad = (r.cleaning for r in line_rules.clean_lines(docs).collect())
    assert good.text == "\n".join(prose) and good.kept
    assert bad.text == "" and not bad.kept and not bad.base_failed


def test_pages(spark):
    link = '<a href="https://{}/x">x</a>'
    rows = [
        (1, "http://A.example.COM/en/1?x", ""),
        (2, "http://www.example.com/en/1", link.format("Good.org")),
        (3, "http://site.com", ""),
        (4, "http://shop.net/es/?a", ""),
        (5, "http://good.org/a", ""),
        (6, "http://bad.info#x", link.format("shop.net") * 3),
        (7, None, None),
        (8, "no address", link.format("shop.net")),
        (9, "x://mynet/es/", None),
        (9, "x://mynet/es/", None),
    ]
    rules = (
        url_filter.Rule("allow", "com"),
        url_filter.Rule("block", "example.com", "/en/"),
        url_filter.Rule("allow", "www.example.com", "/en/"),
        url_filter.Rule("block", "net", "/es/"),
    )
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = sorted(tuple(r)[:5] for r in url_filter.judge(pages, rules).fillna("-").collect())
    assert found == [
        (1, "a.example.com", "/en/1", "example.com/en/", "block"),
        (2, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (3, "site.com", "", "-", "allow"),
        (4, "shop.net", "/es/", "net/es/", "block"),
        (5, "good.org", "/a", "-", "allow"),
        (6, "bad.info", "", "-", "block"),
        (7, "", "", "-", "allow"),
        (8, "", "", "-", "allow"),
        (9, "mynet", "/es/", "-", "allow"),
        (9, "mynet", "/es/", "-", "allow"),
    ]
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_few_blocked_pages_leave_their_host_alone(spark):
    """Made-up hosts: one blocked page among many, mostly blocked pages, and many hosts that link to those."""
    link = '<a href="http://bad.net/">x</a>'
    urls = [("http://clean.net/es/1", "")] + [(f"http://clean.net/en/{i}", "") for i in range(40)]
    urls += [(f"http://bad.net/es/{i}", "") for i in range(9)] + [("http://bad.net/en/1", "")]
    urls += [(f"http://farm{i}.org/", link) for i in range(30)]
    pages = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "page_id long, url string, html string")
    judged = url_filter.judge(pages, [url_filter.Rule("block", "net", "/es/")]).filter("rule is null").collect()
    assert {r.verdict for r in judged if r.host == "clean.net"} == {"allow"}
    assert {r.verdict for r in judged if r.host != "clean.net"} == {"block"}


def test_trust_reaches_the_end_of_a_long_chain(spark):
    n = 10
    rows = [(f"h{i}", f'<a href="//h{i + 1}">x</a>' if i < n else "", {0: "allow", n: "block"}.get(i)) for i in range(n + 1)]
    pages = spark.createDataFrame(rows, "host string, html string, ruled string")
    found = {r.host: r for r in url_filter.host_trust(pages, Workspace(spark, "chain")).collect()}
    for i in range(n + 1):
        r = found[f"h{i}"]
        assert r.trust == pytest.approx(0.85**i)
        assert r.distrust == pytest.approx(0.85 ** (n - i)) and r.exposure == pytest.approx(r.distrust)


MIT = """MIT License. Copyright (c) 2020 A. Writer
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_license_texts_titles_and_lists(spark):
    texts = Path(__file__).parent / "texts"
    cases = {
        MIT: ["mit"],
        (texts / "bsd-3-clause.txt").read_text(): ["all-rights-reserved", "bsd-3-clause"],
        (texts / "gpl-3.txt").read_text(): ["gpl-3"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3": ["gpl-3"],
        "It is under the MIT license or the Apache License 2.0.": ["apache-2", "mit"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2", "mit"],
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT": ["gpl-2", "mit"],
        "Licensed under MIT, Zlib, BSD-2-Clause, ISC and GPL-2.0": ["bsd-2-clause", "gpl-2", "isc", "mit", "zlib"],
        "She studied at MIT and wrote about zlib.": [],
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    found = {r.text: r.licenses for r in licenses.find_licenses(docs, ()).collect()}
    assert {t: r.labels for t, r in found.items()} == cases
    assert found[MIT].score == 1


@pytest.mark.parametrize(
    "text",
    [
        "licensed under " + "the " * 100_000,
        "licensed under MIT " + "and " * 100_000 + "GPL",
        "apache license version 2.0, january 2004 x end of terms and conditions " + "to apply the apache license to your work " * 20_000,
        "MIT license " * 100_000,
    ],
    ids=["articles", "conjunctions", "titles", "names"],
)
def test_long_repeats_in_licence_statements_end_with_a_result(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.find_licenses(docs, ()).first().licenses.n_words == len(text.replace("2.0", "2 0").split())
