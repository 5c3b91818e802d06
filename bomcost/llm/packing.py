"""Packing of documents into training sequences by concatenation and cutting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomcost.llm.common import Workspace, slices
from bomcost.llm.tokens import TEXT_BYTES, encoder

ENCODED = "doc_id long, chunk long, ids binary, doc_tokens long, part int, before long"
# Ids of a document in one row of the saved table: a very long document takes several.
CHUNK = 1 << 16


def _encode(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, ends = words.encode(batch.column("text"), end_id)
            sizes = np.diff(ends, prepend=0)
            chunks = -(-sizes // CHUNK)
            doc = np.repeat(np.arange(len(sizes)), chunks)
            within = (np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * CHUNK
            first = (ends - sizes)[doc] + within
            offsets = pa.py_buffer(np.append(first, len(ids)).astype("<i8") * 4)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(within),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, offsets, pa.py_buffer(ids)]).cast(
                        pa.binary()
                    ),
                    pa.array(sizes[doc]),
                    pa.array(np.full(len(doc), part, "i4")),
                    pa.array(before + first),
                ],
                ["doc_id", "chunk", "ids", "doc_tokens", "part", "before"],
            )
            before += len(ids)

    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Cut the concatenated ids of all documents into sequences of ``length`` tokens.

    The first pass encodes each document, ends it with ``end_id`` and saves its
    ids, in chunks of bounded size, with the tokens before them in the partition. Prefix sums over the partition
    totals then give every document its place in the whole stream, and the
    second pass cuts it at the sequence borders. Only the last sequence may be
    shorter, so at most one is padded. Neither pass shuffles the texts.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids`` (little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    A NULL or empty text is the end id alone; a repeated row or ``doc_id`` is
    packed each time; an empty table gives no rows. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "packing")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = work.save(source.mapInArrow(_encode(tokenizer, end_id), ENCODED), "ids")

    # One row per partition of the first pass, however many documents there are.
    totals = encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    # A chunk covers the ids from ``begin`` on in the stream of all documents.
    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id",
        "chunk",
        "ids",
        "doc_tokens",
        (F.col("base") + F.col("before")).alias("begin"),
        (F.octet_length("ids") / 4).cast("long").alias("n"),
    )
    begin, end = F.col("begin"), F.col("begin") + F.col("n")

    def piece(window):
        first = F.greatest(begin, window * length)
        return F.struct(
            (first - begin).alias("within"),
            (F.least(end, (window + 1) * length) - first).alias("length"),
            window.alias("sequence_id"),
            (first - window * length).alias("offset"),
        )

    windows = F.sequence(F.expr(f"begin div {length}"), F.expr(f"(begin + n - 1) div {length}"))
    pieces = placed.select("doc_id", "chunk", "ids", "doc_tokens", F.inline(F.transform(windows, piece)))
    cut = F.substring(F.col("ids"), (F.col("within") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    start = (F.col("chunk") + F.col("within")).alias("start")
    return pieces.select("doc_id", start, "length", cut.alias("ids"), "doc_tokens", "sequence_id", "offset")
