"""Binary files of token ids in word-aligned Simple-8b blocks.

A file is a run of blocks, an index and a footer, all little-endian. A block
starts with its numbers of ids, words and escapes (32-bit each), followed by
its 64-bit words and escaped values. The top four bits of a word select how
many ids the other sixty bits hold; selector 0 points to an escaped value too
large for them. The index holds the documents' ids, a byte for each that is
set where the document id is NULL, the documents' ends in ids, and the byte
offsets of the blocks. The footer holds the numbers of documents and blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace, slices
from bomcost.llm.tokens import TEXT_BYTES, encoder

# Selectors 1 to 14: ids in a word and bits of each.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK_IDS = 65_536

SHARDS = "shard int, path string, n_docs long, n_ids long"
DOCUMENTS = "shard int, doc_id long, before long, n_tokens long, ids binary"


def encode_block(ids: np.ndarray) -> bytes:
    """The bytes of one block: each word takes as many ids as fit."""
    ids = ids.astype("<u8")
    n, at = len(ids), np.arange(len(ids))
    step, selector = np.ones(n, np.int64), np.zeros(n, np.int64)
    for s in range(len(COUNTS), 0, -1):
        # The next id, from each position on, that is too large for this selector.
        large = np.where(ids >> np.uint64(BITS[s - 1]) != 0, at, n)
        room = np.minimum.accumulate(large[::-1])[::-1] - at >= COUNTS[s - 1]
        step[room], selector[room] = COUNTS[s - 1], s
    starts, i, steps = [], 0, step.tolist()
    while i < n:
        starts.append(i)
        i += steps[i]
    first = np.array(starts, np.int64)
    chosen = selector[first]
    words = np.zeros(len(first), "<u8")
    for s in np.unique(chosen):
        rows = chosen == s
        if s == 0:
            words[rows] = np.arange(rows.sum())
            continue
        k = np.arange(COUNTS[s - 1])
        values = ids[first[rows][:, None] + k] << (k * BITS[s - 1]).astype("<u8")
        words[rows] = np.bitwise_or.reduce(values, axis=1) | np.uint64(int(s) << 60)
    escapes = ids[first[chosen == 0]]
    return np.array([n, len(words), len(escapes)], "<u4").tobytes() + words.tobytes() + escapes.tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    n, n_words, n_escapes = np.frombuffer(data, "<u4", 3)
    words = np.frombuffer(data, "<u8", int(n_words), 12)
    escapes = np.frombuffer(data, "<u8", int(n_escapes), 12 + 8 * int(n_words))
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array((1, *COUNTS))[selector]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(n), "<u8")
    for s in np.unique(selector):
        rows = selector == s
        if s == 0:
            ids[starts[rows]] = escapes[words[rows].astype(np.int64)]
            continue
        k = np.arange(COUNTS[s - 1])
        values = words[rows][:, None] >> (k * BITS[s - 1]).astype("<u8")
        ids[starts[rows][:, None] + k] = values & np.uint64((1 << BITS[s - 1]) - 1)
    return ids


class ShardWriter:
    """Writes one file; blocks leave memory as soon as they are full."""

    def __init__(self, out) -> None:
        self.out, self.at, self.waiting, self.n_waiting = out, 0, [], 0
        self.docs: list[int | None] = []
        self.ends: list[int] = []
        self.blocks: list[int] = []
        self.n_ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.n_ids += len(ids)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        end = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for i in range(0, end, BLOCK_IDS):
            self.blocks.append(self.at)
            self._put(encode_block(ids[i : min(i + BLOCK_IDS, end)]))
        self.waiting, self.n_waiting = [ids[end:]], len(ids) - end

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def close(self) -> None:
        self._write(last=True)
        self._put(np.array([x or 0 for x in self.docs], "<i8").tobytes())
        self._put(np.array([x is None for x in self.docs], "u1").tobytes())
        self._put(np.array(self.ends, "<i8").tobytes())
        self._put(np.array([*self.blocks], "<i8").tobytes())
        self._put(np.array([len(self.docs), len(self.blocks)], "<i8").tobytes())
        self.out.close()


def read_shard(file) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its id, the ids before it in the file, and its ids."""
    size = file.size()
    n_docs, n_blocks = (int(x) for x in np.frombuffer(file.read_at(16, size - 16), "<i8"))
    index = size - 16 - 17 * n_docs - 8 * n_blocks
    data = file.read_at(17 * n_docs + 8 * n_blocks, index)
    doc_ids = np.frombuffer(data, "<i8", n_docs)
    missing = np.frombuffer(data, "u1", n_docs, 8 * n_docs)
    ends = np.frombuffer(data, "<i8", n_docs, 9 * n_docs)
    offsets = [*np.frombuffer(data, "<i8", n_blocks, 17 * n_docs).tolist(), index]
    held, start, block = np.empty(0, "<u8"), 0, 0
    for doc_id, null, end in zip(doc_ids.tolist(), missing.tolist(), ends.tolist(), strict=True):
        more = [held]
        n = len(held)
        while n < end - start:
            more.append(decode_block(file.read_at(offsets[block + 1] - offsets[block], offsets[block])))
            n, block = n + len(more[-1]), block + 1
        held = np.concatenate(more) if len(more) > 1 else held
        yield None if null else doc_id, start, held[: end - start]
        held, start = held[end - start :], end


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, words, shard = None, encoder(tokenizer), TaskContext.get().partitionId()
        for batch in slices(batches, "text", TEXT_BYTES):
            if writer is None:
                store, root = FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"{shard:06d}-{uuid.uuid4().hex}.s8b"
                writer = ShardWriter(store.open_output_stream(f"{root}/{name}"))
            ids, ends = words.encode(batch.column("text"), end_id)
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), np.split(ids, ends[:-1]), strict=True):
                writer.add(doc_id, own)
        if writer is not None:
            writer.close()
            row = {"shard": shard, "path": f"{folder}/{name}", "n_docs": len(writer.docs), "n_ids": writer.n_ids}
            kinds = [("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]
            yield pa.RecordBatch.from_pylist([row], pa.schema(kinds))

    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of all documents, in ascending ``doc_id`` order, and return the table of files.

    Each task writes one file for its range of document ids, under a name of
    its own. The returned table, saved through Spark, lists the files of the
    attempts that succeeded; files of lost or repeated attempts are not in it.
    The shared folder must be one that ``pyarrow.fs`` can open.

    NULL ids come first; rows with equal ids are ordered by a hash of their
    text. A NULL or empty text is the end id alone, an empty table gives no
    files, and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "token-files")
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    return work.save(ordered.mapInArrow(_write(f"{work.path}/files", tokenizer, end_id), SHARDS), "shards")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["shard", "doc_id", "before", "n_tokens", "ids"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for shard, path in zip(batch.column("shard").to_pylist(), batch.column("path").to_pylist(), strict=True):
            store, name = FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_file(name) as file:
                for doc_id, before, ids in read_shard(file):
                    rows.append((shard, doc_id, before, len(ids), ids.astype("<u4").tobytes()))
                    held += 4 * len(ids)
                    if held > 4_000_000:
                        yield made(rows)
                        rows, held = [], 0
            if rows:
                yield made(rows)


def read_token_files(shards: DataFrame) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    bases = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    files = shards.select("shard", "path").repartitionByRange(max(1, shards.count()), "shard")
    read = files.mapInArrow(_read, DOCUMENTS).join(F.broadcast(bases), "shard")
    return read.select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")
