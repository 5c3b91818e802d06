"""Packing and token files against plain encoding of the same texts."""

from __future__ import annotations

import os
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bomcost.llm import packing, token_files, tokens
from bomcost.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, ids string, part string"
# Made up for the test: white space of all kinds, control characters, markup of special tokens.
TEXTS = [
    None,
    "",
    " ",
    "one",
    " lead and trail ",
    "a\nb c\n\nd  e\t f",
    "x\x1cy z\x85q　w  v",
    "it's <|endoftext|> we'll 12345 !!! ?!",
    "Σίσυφος ΟΔΟΣ Éa é ﬁ İ",
    "same text here",
    "same text here",
    "word " * 3000,
    "0 ! 0",
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer(name))


def plain(name: str, text: str | None, end: int) -> list[int]:
    return [*loaded(name).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name):
    chance = random.Random(7)
    pieces = ["a", "Bc", "1", "!", "'s", "'", "é", "ß.", " ", " ", " ", "  ", "\n", "\n\n", "\t", "Σ", "\u0301", "…", "²", "ª"]
    rare = ["\x1d", "\xa0", "\u2003", "\u3000", "<|endoftext|>", "<|"]
    encoder = Encoder(tokenizer(name))
    for i in range(1500):
        some = pieces + rare * (i % 2)
        texts = [chance.choice(TEXTS)] + ["".join(chance.choices(some, k=chance.randrange(30))) for _ in range(3)]
        ids, ends = encoder.encode(pa.array(texts), 1)
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [plain(name, t, 1) for t in texts]
    assert [len(x) for x in encoder.encode(pa.array([], pa.string()), 1)] == [0, 0]


def test_encoder_keeps_pieces_in_use(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_PIECES", 3)
    encoder = Encoder(tokenizer("byte_bpe_50k.json"))
    for text in ("one two three four", "one five", "six", "one seven eight nine ten"):
        ids, _ = encoder.encode(pa.array([text]), 0)
        assert ids.tolist() == plain("byte_bpe_50k.json", text, 0)


def test_a_long_document_is_saved_in_chunks(spark):
    docs = spark.createDataFrame([(1, "a b " * 100_000), (2, "c")], "doc_id long, text string")
    found = packing.pack(docs, tokenizer("word_bpe_49k.json"), end_id=1).collect()
    own = sorted((r for r in found if r.doc_id == 1), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
    assert ids == plain("word_bpe_49k.json", "a b " * 100_000, 1)
    assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]


def test_packing_is_gapless_and_whole(spark):
    rows = [(i if i else None, t, "x", "y") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = packing.pack(docs, tokenizer("word_bpe_49k.json"), end_id=1, length=64).collect()
    stream = sorted(found, key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in stream:
        assert r.sequence_id * 64 + r.offset == at and 0 < r.length <= 64 - r.offset
        at += r.length
    for doc_id, text, *_ in rows:
        pieces = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == plain("word_bpe_49k.json", text, 1)
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert packing.pack(docs.limit(0), tokenizer("word_bpe_49k.json"), end_id=1).count() == 0


def test_blocks_round_trip():
    chance = np.random.default_rng(5)
    for n in (0, 1, 2, 59, 60, 61, 5000):
        for top in (1, 2, 300, 50_000, 2**31, 2**60, 2**64 - 1):
            ids = chance.integers(0, top, n, dtype=np.uint64, endpoint=True)
            ids[: n // 2] %= 7
            assert (token_files.decode_block(token_files.encode_block(ids)) == ids).all()


def test_files_hold_all_documents_in_order(spark):
    rows = [(i if i else None, t, "x", "y") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = token_files.read_token_files(
        token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), end_id=0)
    ).collect()
    start = 0
    for row, (doc_id, text, *_) in zip(sorted(found, key=lambda r: r.start), rows, strict=True):
        ids = plain("byte_bpe_50k.json", text, 0)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.write_token_files(docs.limit(0), tokenizer("byte_bpe_50k.json"), end_id=0).count() == 0
