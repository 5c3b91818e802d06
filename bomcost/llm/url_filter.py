"""Judging of web pages by host rules and by trust that spreads over links between hosts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Absolute or protocol-relative addresses in links of a page.
LINKED_HOST = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
# Ranks are final once a round adds no more than this part of the seeds' sum to
# them, nor this much to the exposure of any host. Both shrink by DAMPING a round.
TOLERANCE = 1e-4


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def _first_rule(rules: Sequence[Rule], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits; of equally long ones, that with the longer host."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.lit(value(r))).otherwise(found)
    return found


def _edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts with the share that each has of its source's and target's links.

    A host also counts as linked to its parent domain.
    """
    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("target"),
    ).withColumn("target", F.translate("target", CAPITALS, SMALL))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    above = pages.select(F.col("host").alias("source"), parent.alias("target")).distinct()
    links = linked.union(above).filter("source <> target and source <> '' and target <> ''")
    counts = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    given = counts.groupBy("source").agg(F.sum("n").alias("given"))
    taken = counts.groupBy("target").agg(F.sum("n").alias("taken"))
    return (
        counts.join(given, "source")
        .join(taken, "target")
        .select("source", "target", (F.col("n") / F.col("given")).alias("out"), (F.col("n") / F.col("taken")).alias("into"))
    )


def host_trust(pages: DataFrame, work: Workspace) -> DataFrame:
    """Personalised PageRank of ``trust`` and reversed ``distrust`` for each ``host``.

    ``pages`` has ``host``, ``html`` and the rules' ``ruled`` verdict. A host's
    own part is the share of its pages that rules allow or block. Trust flows
    along links, distrust back from a host to those that link to it.

    ``exposure`` is the chance that a reader who starts on any page of the host,
    and goes on over a link with a chance of ``DAMPING``, comes upon a blocked
    page. Unlike distrust it depends neither on how many pages a host has nor on
    how many others link to the same places.
    """

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))

    seeds = pages.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = work.save(seeds.withColumn("exposure", F.col("distrust")), "seeds")
    edges = work.save(_edges(pages), "edges")
    ranks = seeds
    if edges.isEmpty():
        return ranks
    none = F.lit(0.0)
    own = seeds.select(
        "host", "trust", "distrust", F.col("exposure").alias("own"), none.alias("met"), none.alias("before")
    )
    met = F.sum("own") + (1 - F.sum("own")) * F.sum("met")
    total = start = seeds.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0]
    for i in count():
        forward = edges.join(ranks, edges.source == ranks.host).select(
            F.col("target").alias("host"), DAMPING * F.col("trust") * F.col("out"), none, none, none, none
        )
        back = edges.join(ranks, edges.target == ranks.host).select(
            F.col("source").alias("host"),
            none,
            DAMPING * F.col("distrust") * F.col("into"),
            none,
            DAMPING * F.col("exposure") * F.col("out"),
            none,
        )
        before = ranks.select("host", none, none, none, none, "exposure")
        parts = reduce(DataFrame.union, [own, forward, back, before])
        ranks = work.save(
            parts.groupBy("host").agg(
                F.sum("trust").alias("trust"),
                F.sum("distrust").alias("distrust"),
                met.alias("exposure"),
                (met - F.sum("before")).alias("gain"),
            ),
            f"ranks-{i}",
        )
        if i:
            work.drop(f"ranks-{i - 1}")
        # No rank ever falls, so the sums show the whole change.
        last, (total, gain) = total, ranks.agg(F.sum(F.col("trust") + F.col("distrust")), F.max("gain")).first()
        if total - last <= TOLERANCE * start and gain <= TOLERANCE:
            return ranks.drop("gain")


def judge(pages: DataFrame, rules: Sequence[Rule], threshold: float = 1.0, exposed: float = 0.5) -> DataFrame:
    """Allow or block every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    The longest rule that fits decides. Where none does, the host is blocked if
    its distrust exceeds ``threshold`` times its trust and its exposure to
    blocked pages exceeds ``exposed``, so a few blocked pages do not take the
    others of their host with them. Hosts that no rule reaches over links are
    allowed. ``rule`` is host and path of the rule, or NULL. Pages without a
    host are allowed; repeated rows are all judged.
    """
    work = Workspace(pages.sparkSession, "url-filter")
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("html").cast("string").alias("html"))
    at = F.col("host"), F.col("path")
    ruled = split.withColumn("ruled", _first_rule(rules, *at, lambda r: r.verdict)).withColumn(
        "rule", _first_rule(rules, *at, lambda r: r.host + r.path)
    )
    ranks = host_trust(ruled.select("host", "html", "ruled"), work)
    distrusted = (F.col("distrust") > threshold * F.col("trust")) & (F.col("exposure") > exposed)
    blocked = ranks.filter(distrusted).select("host", F.lit("block").alias("spread"))
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict")
    )
