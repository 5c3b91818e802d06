"""Search for benchmark passages in documents, by Wu-Manber multi-pattern matching over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bomcost.llm.common import slices

# Benchmark text whose tables are held by each worker at once; more is searched for in further passes.
PART_BYTES = 4_000_000
# Maps A-Z to a-z, and whatever isn't a digit, a letter or beyond ASCII to a space.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(
    range(128, 256)
)

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text: runs of digits, letters and characters beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


class Patterns:
    """The Wu-Manber tables for windows of one length."""

    def __init__(self, windows: dict[tuple[int, ...], set[int]], n_symbols: int) -> None:
        self.windows = np.array(list(windows), np.int64)
        self.owners = [sorted(x) for x in windows.values()]
        self.length = self.windows.shape[1]
        self.block = min(2, self.length)
        self.base = n_symbols + 1
        self.bits = max(10, int(np.ceil(np.log2(4 * self.windows.size))))
        # How far the end of a window can move on without passing an occurrence, by hash of the block there.
        self.most = self.length - self.block + 1
        self.shift = np.full(1 << self.bits, self.most, np.int64)
        for end in range(self.block - 1, self.length):
            at = self._slot(self._code(self.windows, end))
            np.minimum.at(self.shift, at, self.length - 1 - end)
        # Windows in order of their last and first blocks: the buckets to compare with.
        keys = self._bucket(self.windows, 0, self.length - 1)
        order = np.argsort(keys, kind="stable")
        self.keys, self.windows = keys[order], self.windows[order]
        self.owners = [self.owners[i] for i in order]

    def _code(self, rows: np.ndarray, end: int) -> np.ndarray:
        last = rows[:, end]
        return last if self.block == 1 else rows[:, end - 1] * self.base + last

    def _slot(self, code: np.ndarray) -> np.ndarray:
        return ((code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _bucket(self, rows: np.ndarray, first: int, last: int) -> np.ndarray:
        head, tail = self._code(rows, first + self.block - 1), self._code(rows, last)
        return head.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + tail.astype(np.uint64)

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where windows start in ``text``, and which ones."""

        def code(ends: np.ndarray) -> np.ndarray:
            return text[ends] if self.block == 1 else text[ends - 1] * self.base + text[ends]

        # Each lane looks at the window ends up to the next lane, and skips as the table allows.
        ends = np.arange(self.length - 1, len(text), self.most)
        limits = np.minimum(ends + self.most, len(text))
        while len(ends):
            shift = self.shift[self._slot(code(ends))]
            yield from self._compare(text, ends[shift == 0])
            ends = ends + np.maximum(shift, 1)
            more = ends < limits
            ends, limits = ends[more], limits[more]

    def _compare(self, text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(0, len(ends), 50_000):
            starts = ends[i : i + 50_000] - self.length + 1
            rows = text[starts[:, None] + np.arange(self.length)]
            keys = self._bucket(rows, 0, self.length - 1)
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            while (left := low < high).any():
                at = np.flatnonzero(left)
                same = (rows[at] == self.windows[low[at]]).all(axis=1)
                yield starts[at[same]], low[at[same]]
                low[at[same]] = high[at[same]]  # windows are distinct: no other one can match here
                low[at[~same]] += 1


class Matcher:
    """Finds the windows of some benchmark items in documents."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int) -> None:
        self.names = [name for name, _ in items]
        self.symbols: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple[int, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, (_, text) in enumerate(items):
            ids = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in words(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                by_length[size][tuple(ids[i : i + size])].add(item)
        self.patterns = [Patterns(dict(x), len(self.symbols)) for x in by_length.values()]

    def find(self, texts: list[bytes | None]) -> Iterator[tuple[int, list[list[int]], set[str]]]:
        """For each text its number of words, the runs of words inside windows, and the items found."""
        split = [words(t) for t in texts]
        sizes = np.array([len(x) + 1 for x in split], np.int64)
        starts = np.cumsum(sizes) - sizes
        # Words that no item has are 0; so is the gap after each text, which no window can span.
        text = np.zeros(int(sizes.sum()), np.int64)
        for start, own in zip(starts.tolist(), split, strict=True):
            text[start : start + len(own)] = np.fromiter(map(self.symbols.get, own, repeat(0)), np.int64, len(own))
        edge = np.zeros(len(text) + 1, np.int64)
        items: list[set[str]] = [set() for _ in texts]
        for p in self.patterns:
            for at, which in p.search(text):
                np.add.at(edge, at, 1)
                np.add.at(edge, at + p.length, -1)
                doc = np.searchsorted(starts, at, "right") - 1
                for d, w in np.unique(np.stack([doc, which], 1), axis=0).tolist():
                    items[d].update(self.names[i] for i in p.owners[w] if self.names[i] is not None)
        inside = np.concatenate([[0], (np.cumsum(edge) > 0).astype(np.int64)])
        change = np.flatnonzero(np.diff(inside))
        runs = np.stack([change[::2], change[1::2]], 1)
        owner = np.searchsorted(starts, runs[:, 0], "right") - 1
        hits: list[list[list[int]]] = [[] for _ in texts]
        for d, run in zip(owner.tolist(), (runs - starts[owner][:, None]).tolist(), strict=True):
            hits[d].append(run)
        for own, h, i in zip(split, hits, items, strict=True):
            yield len(own), h, i


def _union(runs: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _search(shared, column: str, into: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = shared.value
        for batch in slices(batches, column):
            found = matcher.find(batch.column(column).cast(pa.binary()).to_pylist())
            rows = []
            for (n, hits, items), old in zip(found, batch.column(into).to_pylist(), strict=True):
                if old:
                    hits, items = _union(hits + old["hits"]), items | set(old["items"])
                rows.append({"n_words": n, "hits": hits, "items": sorted(items)})
            at = batch.schema.get_field_index(into)
            kind = pa.struct(
                [("n_words", pa.int64()), ("hits", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]
            )
            yield batch.set_column(at, into, pa.array(rows, kind))

    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, into: str = "found") -> DataFrame:
    """Add what each document shares with the benchmark, in a column of its own.

    Any ``window`` consecutive words of an item count, or all words of a
    shorter item. ``into`` gets a struct: ``n_words`` of the document, ``hits``
    (runs ``[start, end)`` of its words that lie inside occurrences) and
    ``items`` (ids of the items found, as sorted strings). It replaces a column
    of that name; all other columns and rows stay.

    The tables of windows go to every worker. A benchmark too large for that is
    cut into parts by a hash of its rows, searched for one after another in the
    same pass over the documents.

    A NULL or empty document has no words, and an empty benchmark matches
    nothing. Items without an id are searched for, but can't be listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    out = docs.withColumn(into, F.lit(None).cast(FOUND))
    for i in range(parts):
        # Bounded by PART_BYTES: the rows of one part.
        matcher = Matcher([tuple(r) for r in items.filter(part == i).collect()], window)
        out = out.mapInArrow(_search(spark.sparkContext.broadcast(matcher), "text", into), out.schema)
    return out
