"""A quality classifier trained without labels, from rules of thumb that overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace, slices

# Different texts used to fit the scorer, at most; chosen by their hash.
TRAINING_DOCS = 8_000
FEATURES = 1_024
ABSTAIN, BAD, GOOD = 0, 1, 2
RULES = 9
# Byte classes: letters by case, digits and white space; punctuation and symbols stay apart.
CLASS = np.array(
    [1 if 97 <= b < 123 or b > 127 else 2 if 65 <= b < 91 else 3 if 48 <= b < 58 else 4 if b in (9, 10, 13, 32)
     else 5 + b % 27 for b in range(256)], np.int64,
)


def _measures(text: bytes) -> dict[str, float]:
    words = text.split()
    n = max(len(words), 1)
    count = np.bincount(np.frombuffer(text, "u1"), minlength=256)
    upper, lower = count[65:91].sum(), count[97:123].sum()
    return {
        "words": len(words),
        "distinct": len(set(words)) / n**0.8,
        "symbols": count[list(b"#*$%&|<>{}~^\\")].sum() / n,
        "bars": count[124] / n,
        "upper": upper / max(upper + lower, 1),
        "exclaims": count[33] / n,
        "stops": (count[46] + count[63]) / n,
        "length": len(text) / n,
    }


def votes(text: bytes) -> list[int]:
    """What each rule of thumb says about a text: good, bad or nothing.

    A rule that looks for one kind of fault never calls a text good, as other
    faults escape it. Only the two rules that look at several measures do.
    """
    m = _measures(text)
    enough = m["words"] >= 20
    plain = m["symbols"] < 0.05 and m["exclaims"] < 0.05 and m["upper"] < 0.3 and m["distinct"] > 0.7
    bad = [
        enough and m["distinct"] < 0.6,
        m["symbols"] > 0.2,
        m["bars"] > 0.1,
        m["upper"] > 0.4,
        m["exclaims"] > 0.15,
        enough and m["stops"] < 0.005,
        m["length"] > 20 or m["length"] < 3,
    ]
    good = [plain and m["stops"] > 0.03, plain and m["distinct"] > 1 and 4 < m["length"] < 14]
    return [BAD if x else ABSTAIN for x in bad] + [GOOD if x else ABSTAIN for x in good]


def vector(text: bytes) -> np.ndarray:
    """Hashed features of a text: its runs of three byte classes, and its measures in steps."""
    kinds = CLASS[np.frombuffer(text, "u1")]
    out = np.zeros(FEATURES, np.float32)
    if len(kinds) > 2:
        runs = (kinds[:-2] * 1024 + kinds[1:-1] * 32 + kinds[2:]) * 2654435761 % 2**32 % FEATURES
        out += np.sqrt(np.bincount(runs, minlength=FEATURES) / len(runs))
    for i, value in enumerate(_measures(text).values()):
        step = int(np.clip(np.log2(value + 0.01) * 2, -14, 16)) + 14
        out[(i * 31 + step) * 2654435761 % 2**32 % FEATURES] += 0.5
    return out


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely a text with each pattern of votes is good, by expectation-maximisation.

    Starts from the majority and learns how often each rule is right when it
    speaks. Rules count as independent, silence says nothing, and neither
    quality is taken to be likelier beforehand.
    """
    says_good, voted = patterns == GOOD, patterns != ABSTAIN
    balance = says_good.sum(axis=1) - (patterns == BAD).sum(axis=1)
    good = 1 / (1 + np.exp(-2.0 * balance))
    for _ in range(rounds):
        agrees = np.where(says_good, good[:, None], 1 - good[:, None]) * voted * counts[:, None]
        right = (agrees.sum(axis=0) + 4) / ((voted * counts[:, None]).sum(axis=0) + 5)
        weight = np.log(right / (1 - right))
        score = np.where(says_good, weight, -weight * voted).sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return good


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, the last one its constant. Both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w, mean, square = np.zeros((3, x.shape[1]), x.dtype)
    share = np.clip(y.mean(), 0.01, 0.99)
    y, weight = y.astype(x.dtype), (y / share + (1 - y) / (1 - share)).astype(x.dtype)
    for t in range(1, rounds + 1):
        slope = x.T @ (weight * (1 / (1 + np.exp(-(x @ w))) - y)) / len(x) + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w


def _vote(share: float):
    limit = int(share * 2**32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            codes = [int("".join(map(str, votes(t))), 3) for t in texts]
            hashes, found = [], []
            for text, h in zip(texts, batch.column("hash").to_pylist(), strict=True):
                chosen = h % 2**32 < limit and h not in seen
                if chosen:
                    seen.add(h)
                hashes.append(h if chosen else None)
                found.append(vector(text).tobytes() if chosen else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes, pa.int32()), pa.array(hashes, pa.int64()), pa.array(found, pa.binary())],
                ["pattern", "hash", "x"],
            )

    return run


def cast_votes(docs: DataFrame, training_docs: int) -> DataFrame:
    """The ``pattern`` of votes on every document, with ``hash`` and features ``x`` of texts to train on.

    About ``training_docs`` different texts are chosen; copies in one partition
    get their features once. NULL counts as the empty text.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    source = docs.select(text.alias("text"), F.xxhash64(text).alias("hash"))
    different = source.agg(F.approx_count_distinct("hash")).first()[0]
    return source.mapInArrow(_vote(min(1.0, training_docs / max(different, 1))), "pattern int, hash long, x binary")


def training_texts(voted: DataFrame, training_docs: int) -> DataFrame:
    """At most ``training_docs`` of the chosen texts, each of them once however many copies it has."""
    return voted.filter("x is not null").dropDuplicates(["hash"]).orderBy("hash").limit(training_docs)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    x, y = [], []
    for batch in batches:
        x += [np.frombuffer(v, np.float32) for v in batch.column("x").to_pylist()]
        y += batch.column("good").to_pylist()
    if x:
        yield pa.RecordBatch.from_arrays([pa.array(fit(np.stack(x), np.array(y)).astype(float))], ["w"])


def _score(weights: np.ndarray, into: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            score = np.stack([vector(t) for t in texts]) @ weights[:-1] + weights[-1]
            found = pa.array(1 / (1 + np.exp(-score)), pa.float64())
            yield batch.set_column(batch.schema.get_field_index(into), into, found)

    return run


def score_quality(docs: DataFrame, training_docs: int = TRAINING_DOCS, into: str = "quality") -> DataFrame:
    """Add the probability that each document is of good quality; all rows and columns stay.

    The rules of thumb vote on every document. The patterns of votes are
    counted over all of them: at most 3 to the power of the rules, whatever the
    input. Expectation-maximisation turns the counts into a belief for each
    pattern, and the beliefs are the labels of the scorer, which is fitted on
    at most ``training_docs`` different texts chosen by a hash and applied to all.

    NULL and empty texts are scored as empty; an empty table stays empty.
    ``into`` replaces a column of that name.
    """
    work = Workspace(docs.sparkSession, "quality")
    out = docs.withColumn(into, F.lit(None).cast("double"))
    if docs.isEmpty():
        return out
    voted = work.save(cast_votes(docs, training_docs), "votes")
    counts = voted.groupBy("pattern").count().toPandas()
    patterns = np.array([[p // 3**i % 3 for i in range(RULES - 1, -1, -1)] for p in counts["pattern"]])
    good = posteriors(patterns, counts["count"].to_numpy())
    beliefs = docs.sparkSession.createDataFrame(
        list(zip(counts["pattern"].tolist(), good.tolist(), strict=True)), "pattern int, good double"
    )
    chosen = training_texts(voted, training_docs).join(F.broadcast(beliefs), "pattern").select("x", "good")
    rows = chosen.repartition(1).mapInArrow(_fit, "w double").collect()
    weights = np.array([r.w for r in rows]) if rows else np.zeros(FEATURES + 1)
    return out.mapInArrow(_score(weights, into), out.schema)
