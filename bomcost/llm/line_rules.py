"""Cleaning of documents line by line, and rejection of those that lose too much."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# A line ends a sentence, a quotation or an item of a list.
LINE_END = r"""[.!?:;,…。！？)\]"'”’»*]\s*$"""
NAVIGATION = (
    r"(?i)^\s*(?:home|menu|search|next|previous|back to top|log ?in|sign (?:in|up)|register|share|contact(?: us)?|"
    r"about(?: us)?|read more|skip to (?:main )?content)\s*[.!:»>]*\s*$|(?:\s[|»>•·]\s[^|»>•·]*+){3}"
)
BOILERPLATE = (
    r"(?i)\b(?:enable javascript|uses? cookies|cookie policy|privacy policy|terms of (?:use|service)|lorem ipsum|"
    r"subscribe to our newsletter|all rights reserved|click here to|page not found)\b"
)
# Possessive repeats keep these linear in the length of a line, and most lines fail at their first letters.
SHOUTING = (
    r"^(?=[^a-zß-öø-ÿ]*+$)(?:[^A-ZÀ-ÖØ-Þ]*+[A-ZÀ-ÖØ-Þ]){20}|!!\s++(?:[^\s!]++!!++\s++){4}"
)
# Five words in a row that each end in symbols.
DECORATED = r"[#*$%&|<>]{2}\s++(?:[^\s#*$%&|<>]*+[#*$%&|<>]{2,}+\s++){4}"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where inner functions read it for each element."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that occur more than once."""

    def positions(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            near = F.coalesce(F.get(ordered, i - 1)["hash"] == x["hash"], F.lit(False))
            return near | F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False))

        return F.array_sort(F.transform(F.filter(ordered, same), lambda x: x["at"]))

    def hashes(w: Column) -> Column:
        runs = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda first, i: F.struct(
                F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")
            ),
        )
        return F.sort_array(runs)

    def cover(state: Column, at: Column) -> Column:
        return F.struct(
            (state["n"] + at + 3 - F.greatest(at, state["end"])).alias("n"), (at + 3).alias("end")
        )

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(_with(_with(words, hashes), positions), start, cover, lambda s: s["n"]).cast("long")


def clean_lines(docs: DataFrame, most_lost: float = 0.5, into: str = "cleaning") -> DataFrame:
    """Add each document's line-by-line cleaning as a struct column; all rows and columns stay.

    A line stays if it ends in punctuation and isn't navigation, boilerplate,
    shouting or decoration; lines without a word are left out silently. The
    struct holds ``text`` (the lines that stay), counts over the whole text
    (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``: lines equal
    to an earlier one, ``n_repeat_words``: words in runs of three that occur
    more than once), ``base_failed`` (fewer than 50 words, or more than half
    of them repeated) and ``kept``. A document is kept unless it fails those
    limits or the lines removed hold more than ``most_lost`` of its characters.

    NULL and empty texts have no words and are not kept. ``into`` replaces a
    column of that name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD)))

    def stays(x: Column) -> Column:
        bad = (F.rlike(x, F.lit(p)) for p in (NAVIGATION, BOILERPLATE, SHOUTING, DECORATED))
        found = F.rlike(x, F.lit(LINE_END))
        for b in bad:
            found = found & ~b
        return found

    columns = [c for c in docs.columns if c != into]
    counted = docs.select(
        *columns,
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("_n_symbols"),
        _with(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("_w"),
        _with(
            lines,
            lambda x: F.struct(
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                F.length(F.array_join(x, "")).alias("chars"),
                F.array_join(F.filter(x, stays), "\n").alias("text"),
            ),
        ).alias("_l"),
    )
    failed = (F.col("_w.n_words") < 50) | (100 * F.col("_w.n_repeat_words") > 50 * F.col("_w.n_words"))
    lost = F.col("_l.chars") - F.length("_l.text") > most_lost * F.col("_l.chars")
    result = F.struct(
        F.col("_l.text").alias("text"),
        F.col("_w.n_words").alias("n_words"),
        F.col("_w.word_chars").alias("word_chars"),
        F.col("_n_symbols").alias("n_symbols"),
        F.col("_l.n_dup_lines").alias("n_dup_lines"),
        F.col("_w.n_repeat_words").alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & ~lost).alias("kept"),
    )
    return counted.select(*columns, result.alias(into))
