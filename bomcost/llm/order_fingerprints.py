"""Document fingerprints that reflect edit distance: Order MinHash on DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
# Kana and Han, which are written without spaces: each character is a word.
UNSPACED = "[぀-ヿ㐀-鿿]"


def _words(text: Column) -> Column:
    """The words of a text; a text without any has one empty word."""
    text = F.coalesce(text, F.lit(""))
    text = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.split(F.btrim(text, F.lit(BLANKS)), f"[{BLANKS}]+")


def _packed(number: Column, at: Column) -> Column:
    """A 32-bit hash above a position, in one number that sorts like the pair."""
    return F.shiftleft(number.cast("long"), 32).bitwiseOR(at.cast("long"))


def fingerprint(
    docs: DataFrame, keys: Sequence[str], texts: Sequence[str], sketches: int = 16, k: int = 3, l: int = 2
) -> DataFrame:
    """Fingerprints of the text columns ``texts``: ``keys`` and, for each text, an array ``<text>_fingerprint``.

    Every run of ``k`` words is numbered by how often it occurred before in its
    text. Each sketch selects ``l`` of these runs, the minimal ones in ``l`` random
    orders, and hashes them in the order of the text. Two texts agree in a sketch
    only if they share the runs and their order, so the share of equal sketches
    falls with the edit distance, also where passages are only moved.

    ``keys`` name a row, and the first of them decides which task works on it; a
    table that is dealt by it already isn't shuffled. Rows with equal keys
    are told apart. A text of fewer than ``k`` words is one run; NULL, empty and
    blank texts share one fingerprint. An empty table gives no rows, and other
    columns are left out.
    """
    # Rows of single words are many, so they carry little: one number tells the row and the text.
    slot, n_texts = F.monotonically_increasing_id() * len(texts), len(texts)
    rows = docs.select(*keys, *texts, slot.alias("_slot"))
    pairs = F.array(
        *(F.struct((F.col("_slot") + i).alias("_text"), _words(F.col(t)).alias("_words")) for i, t in enumerate(texts))
    )
    words = rows.select(*keys, F.inline(pairs)).select(
        *keys, "_text", "_words", F.posexplode("_words").alias("_at", "_word")
    )
    whole = [F.get("_words", F.col("_at") + n) for n in range(1, k)]
    runs = words.filter((F.col("_at") <= F.size("_words") - k) | (F.col("_at") == 0)).select(
        *keys, "_text", "_at", F.xxhash64("_word", *whole).alias("_run")
    )
    text = [*keys, "_text"]
    # The hash comes first, as sorting by its bits alone settles nearly all rows.
    before = F.row_number().over(Window.partitionBy("_run", *text).orderBy("_at"))
    numbered = runs.withColumn("_id", F.xxhash64("_run", before))
    least = [
        F.min(_packed(F.hash("_id", F.lit(seed)), F.col("_at"))).alias(f"_{seed}") for seed in range(sketches * l)
    ]

    def sketch(first: int) -> Column:
        # Position above hash, so that sorting restores the order of the text.
        chosen = [F.shiftleft(f"_{i}", 32).bitwiseOR(F.shiftrightunsigned(f"_{i}", 32)) for i in range(first, first + l)]
        ordered = F.array_sort(F.array(*chosen))
        return F.hash(*(F.get(ordered, F.lit(i)).bitwiseAND(0xFFFFFFFF) for i in range(l)))

    made = numbered.groupBy(*text).agg(*least)
    made = made.select(*text, F.array(*(sketch(i * l) for i in range(sketches))).alias("_sketches"))
    of_text = [F.when(F.col("_text") % n_texts == i, F.col("_sketches")) for i in range(n_texts)]
    return (
        made.groupBy(*keys, F.expr(f"_text div {n_texts}").alias("_row"))
        .agg(*(F.max(sketches).alias(f"{t}_fingerprint") for t, sketches in zip(texts, of_text, strict=True)))
        .drop("_row")
    )


def likeness(a: str, b: str) -> Column:
    """The share of equal sketches of two fingerprints, from 0 to 1."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, eight for each sketch."""
    digits = F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.lower(F.array_join(digits, ""))
