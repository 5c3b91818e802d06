"""Exact decimal money arithmetic.

Spark cuts the scale of a decimal result that would need more than 38 digits,
so an unguarded triple product or quotient can round twice. The helpers here
cast operands to bounded types first so every product is exact and every
quotient keeps enough digits that the final 6-place rounding is correct:

* amounts (sums of costs) are held as ``decimal(20,6)``, i.e. below 10^14;
* a defect factor ``price x qty`` is held as ``decimal(29,12)``, below 10^17;
* its whole and fractional parts are multiplied apart, so that their sum is an
  exact ``decimal(38,18)``.

Values outside these bounds raise an overflow error under ANSI mode rather
than produce a wrong price.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 6)
AMOUNT = DecimalType(20, 6)
FACTOR = DecimalType(29, 12)
EXACT = DecimalType(38, 18)
TERM = DecimalType(30, 18)
SUM_TYPE = DecimalType(38, 6)

# Metres per foot divisor used when a line's unit is Feet: totals are stored
# per foot as total / 3.28084.
FEET_DIVISOR = Decimal("3.28084")


def checked_divide(numerator: Column, denominator: Column, what: str) -> Column:
    """``numerator / denominator`` that fails the job on a zero denominator.

    The failure does not depend on the session's ANSI setting: a zero
    quantity is a data error, never a NULL cost.
    """
    return F.when(
        denominator == 0, F.raise_error(F.lit(f"DIVIDE_BY_ZERO: zero denominator in {what}"))
    ).otherwise(numerator / denominator)


def r6(c: Column) -> Column:
    """Round half away from zero to 6 places, as ``decimal(18,6)``."""
    return F.round(c, 6).cast(MONEY)


def exact_product(amount: Column, price: Column, qty: Column) -> Column:
    """``amount x price x qty`` without intermediate rounding (``decimal(38,18)``)."""
    return times_factor(amount, factor(price, qty))


def factor(price: Column, qty: Column) -> Column:
    """The defect factor ``price x qty`` as ``decimal(29,12)``."""
    return (price.cast(MONEY) * qty.cast(MONEY)).cast(FACTOR)


def times_factor(amount: Column, f: Column) -> Column:
    """``amount x f`` for a factor from :func:`factor`, exact (``decimal(38,18)``)."""
    whole = F.floor(f.cast(FACTOR)).cast(DecimalType(17, 0))
    rest = (f.cast(FACTOR) - whole).cast(DecimalType(13, 12))
    return (amount.cast(AMOUNT) * whole).cast(DecimalType(37, 18)) + amount.cast(AMOUNT) * rest


def per_foot(total: Column) -> Column:
    """``total / 3.28084`` with enough scale for an exact 6-place rounding."""
    return total / F.lit(FEET_DIVISOR)


def price_text(price: Column) -> Column:
    """The price as plain text with exactly six decimals; NULL stays NULL.

    ``decimal(18,6)`` renders without grouping or exponent, with a leading
    ``0`` below 1 and ``-`` when negative.
    """
    return price.cast(MONEY).cast("string")
