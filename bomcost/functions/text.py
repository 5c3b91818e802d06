"""Text and date expressions: quote dates, statement slices, timestamp text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_date(c: Column) -> Column:
    """Parse a quote date, or NULL when it is no date.

    After trimming spaces the text must read ``YYYY-MM-DD``, ``YYYY/M/D``
    (one or two digit month and day) or ``YYYYMMDD`` and name a real day.
    """
    s = F.trim(c)
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_date(s, "yyyy/M/d"))
        .when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))
    )


def collated_keys(df: DataFrame, columns: list[str], collation: str = "UTF8_LCASE_RTRIM") -> DataFrame:
    """Give key columns a collation, so joins and grouping on them use it.

    Keys compare exactly by default. With the default collation here, item
    and assembly codes that differ only in letter case or trailing spaces
    match; apply it to the same key columns of every table a query reads.
    """
    return df.withColumns({c: F.collate(F.col(c), collation) for c in columns})


def int_div(column: str, divisor: int) -> Column:
    """Integer division truncating toward zero, e.g. milliseconds to whole seconds."""
    return F.expr(f"CAST(`{column}` DIV {int(divisor)} AS BIGINT)")


def statement_text(batch: str, start: str, end: str) -> Column:
    """The running statement cut from its batch.

    Offsets count bytes of two-byte text, so they are halved: the statement
    starts at character ``start div 2 + 1`` and runs to the end when the end
    offset is -1, else for ``(end - start) div 2 + 1`` characters. A start past
    the end gives empty text; a NULL batch gives NULL.
    """
    return F.expr(
        f"CASE WHEN `{end}` = -1 "
        f"THEN substr(`{batch}`, `{start}` DIV 2 + 1) "
        f"ELSE substr(`{batch}`, `{start}` DIV 2 + 1, "
        f"GREATEST((`{end}` - `{start}`) DIV 2 + 1, 0)) END"
    )


def timestamp_text(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.`` and the fraction without trailing zeros when non-zero."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        frac == "", base
    ).otherwise(F.concat(base, F.lit("."), frac))
