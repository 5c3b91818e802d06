"""Token ids of whole texts, by files of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text encoded at a time: enough for most words to occur several times.
TEXT_BYTES = 8_000_000
# Pieces whose ids a Python worker remembers: those used lately, and as many used before.
KEPT_PIECES = 400_000
# White space outside ASCII, and the separators that count as white space.
RARE_SPACES = r"\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# A word of Latin letters, with the space before it.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _borders(careful: bool) -> np.ndarray:
    """For each pair of bytes, whether a text can be cut between them without changing its ids.

    The split patterns of these vocabularies never let a token reach from a
    word into the white space after it, nor from letters to digits or marks,
    except that an apostrophe may take letters along. ``careful`` cuts only
    between visible ASCII characters and white space.
    """
    kinds = np.full(256, "x")
    for kind, characters in {
        "s": " \t\n\r\x0b\x0c",
        "l": string.ascii_letters,
        "d": string.digits,
        "m": string.punctuation,
        "'": "'",
    }.items():
        kinds[[ord(c) for c in characters]] = kind
    before, after = kinds[:, None], kinds[None, :]
    visible = np.isin(before, ["l", "d", "m", "'"])
    if careful:
        return (visible & (after == "s")).ravel()
    marks = np.isin(after, ["l", "d", "m", "'"]) & (np.where(after == "'", "m", after) != before)
    return ((before != "s") & (after == "s") | (np.isin(before, ["l", "d", "m"]) & marks)).ravel()


class Prepared(dict):
    """Each letter as the tokenizer's model reads it, that is after normalising and splitting."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = self.tokenizer.normalizer.normalize_str(chr(code)) if self.tokenizer.normalizer else chr(code)
        self[code] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return self[code]


class Encoder:
    """Encodes texts piece by piece, remembering the ids of pieces seen before."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.rare = "|".join([f"[{RARE_SPACES}]", *special])
        self.prepared = Prepared(self.tokenizer)
        self.borders = {careful: _borders(careful) for careful in (False, True)}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _keep(self, pieces: list[str], found: list[list[int]]) -> None:
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = [0, *accumulate(4 * len(x) for x in found)]
        self.recent.update((p, data[a:b]) for p, (a, b) in zip(pieces, pairwise(ends), strict=True))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words by the model alone, which skips most of the work, others by the whole tokenizer."""
        model, words = self.tokenizer.model, [p for p in pieces if WORD.fullmatch(p)]
        self._keep(words, [[t.id for t in model.tokenize(w.translate(self.prepared))] for w in words])
        others = [p for p in pieces if p not in self.recent]
        self._keep(others, [x.ids for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)])

    def _known(self, pieces: list[str]) -> list[bytes]:
        if len(self.recent) > KEPT_PIECES:
            self.older, self.recent = self.recent, {}
        new = []
        for piece in pieces:
            if piece not in self.recent:
                ids = self.older.get(piece)
                if ids is None:
                    new.append(piece)
                else:
                    self.recent[piece] = ids
        self._learn(new)
        return [self.recent[p] for p in pieces]

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All pieces of the texts in order, and for each text the number of pieces up to its end."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("i8"))
        data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), "u1")
        careful = bool(pc.any(pc.match_substring_regex(texts, self.rare)).as_py())
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.borders[careful][data[:-1].astype("u2") << 8 | data[1:]]
        cut[0] = True
        cut[ends] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return pieces.dictionary_encode(), np.searchsorted(starts, ends)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text ends; NULL counts as empty."""
        pieces, ends = self._pieces(texts.cast(pa.large_string()).fill_null(""))
        known = [*self._known(pieces.dictionary.to_pylist()), np.array([end_id], "<u4").tobytes()]
        order = np.insert(pieces.indices.to_numpy(), ends, len(known) - 1)
        joined = pa.array(known, pa.large_binary()).take(pa.array(order))
        upto = np.frombuffer(joined.buffers()[1], "<i8")[: len(order) + 1] // 4
        return np.frombuffer(joined.buffers()[2] or b"", "<u4")[: upto[-1]], upto[ends + np.arange(1, len(ends) + 1)]


@cache
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    return Encoder(path)
