"""Exact money arithmetic and the text forms of numbers.

The store keeps money as doubles with at most two decimals. Every operator
turns them into ``decimal(15,2)`` (half-up on the shortest decimal form)
before summing, so totals do not depend on partition or row order. Ratios are
rounded with integer arithmetic, so no intermediate rounding step can move a
value across a half boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(15, 2)
BIG_MONEY = DecimalType(18, 2)
PRICE4 = DecimalType(18, 4)
PRICE6 = DecimalType(18, 6)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_YEAR = 31_557_600_000_000  # 365.25 days


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c) -> Column:
    """A stored double as exact money, rounded half-up to cents; NULL beyond thirteen digits, so that one absurd
    amount counts nowhere instead of stopping a job."""
    return col(c).try_cast(MONEY)


def idiv(a, b) -> Column:
    """Exact integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", col(a), col(b))


def div_half_up(num, den, scale: int, factor: int = 1, precision: int = 18) -> Column:
    """``factor * num / den`` rounded half-up (away from zero) to ``scale`` places.

    Computed as ``(2|n| + |d|) div 2|d|`` on exact decimals; NULL when ``den``
    is 0 or NULL.
    """
    n = col(num).cast(DecimalType(38, 6)) * F.lit(factor * 10 ** scale)
    d = col(den).cast(DecimalType(38, 6))
    q = idiv(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast(DecimalType(38, 0)) / F.lit(10 ** scale)
    return F.when(d != 0, value.cast(DecimalType(precision, scale)))


def plain_number(c) -> Column:
    """Decimal text without grouping, trailing zeros removed, at least one decimal digit.

    1500.00 -> '1500.0', 404.26 -> '404.26', 12.50 -> '12.5'.
    """
    text = col(c).cast("string")
    trimmed = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def grouped(c, places: int = 2) -> Column:
    """Comma-grouped text with exactly ``places`` decimals, rounded half-up first."""
    return F.format_number(F.round(col(c).cast(DecimalType(38, 10)), places), places)


def dollars(c, places: int = 2) -> Column:
    """'$' and comma-grouped value: 1234.5 -> '$1,234.50', -8399.5 -> '$-8,399.50'."""
    return F.concat(F.lit("$"), grouped(c, places))


def fixed(c, places: int = 2) -> Column:
    """Half-up to ``places`` decimals, no grouping: 101.5 -> '101.50'."""
    return F.round(col(c).cast(DecimalType(38, 10)), places).cast(DecimalType(38, places)).cast("string")


def dec_literal(value) -> Column:
    return F.lit(Decimal(str(value)))
