"""Exact percentage changes and half-away-from-zero rounding.

Prices are ``decimal(12,2)``.  Rounded percentages are computed in integer
units of the last kept place so that rounding is exact: no binary floating
point and no intermediate decimal rounding can move a value across a rounding
boundary.  For a close ``c`` and a base ``p`` (both in cents) the change
rounded to ``k`` places, in units of ``10^-k`` percent, is::

    sign(c - p) * floor((2 * |100 * 10^k * (c - p)| + p) / (2 * p))

which is ``round_half_away(100 * 10^k * (c - p) / p)``.  The arithmetic runs
on ``decimal(38,0)`` values and divides only exact multiples, so Spark's
decimal division never has to round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT = DecimalType(38, 0)


def _int(c: Column | int) -> Column:
    """An integral column or Python int as ``decimal(38,0)``."""
    if isinstance(c, Column):
        return c.cast(INT)
    # Through a string: literals beyond the bigint range cannot be passed as numbers.
    return F.lit(str(int(c))).cast(INT)


dec_int = _int


def cents(price: Column) -> Column:
    """A ``decimal(12,2)`` price as a whole number of cents (``decimal(38,0)``)."""
    return (price * 100).cast(INT)


def int_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for integral ``a >= 0`` and ``b > 0``."""
    a, b = _int(a), _int(b)
    return ((a - F.pmod(a, b)) / b).cast(INT)


def half_away_div(num: Column, den: Column) -> Column:
    """Exact ``round_half_away(num / den)`` for integral ``num`` and ``den > 0``."""
    num, den = _int(num), _int(den)
    q = int_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def pct_change_units(new: Column, old: Column, places: int) -> Column:
    """Rounded ``(new / old - 1) * 100`` in units of ``10^-places`` percent.

    ``new`` and ``old`` are ``decimal(12,2)`` prices; ``old`` must be
    positive.  Returns ``decimal(38,0)``.
    """
    c, p = cents(new), cents(old)
    return half_away_div((c - p) * _int(100 * 10**places), p)


def units_to_double(units: Column, places: int) -> Column:
    """Integer units of ``10^-places`` as a double."""
    return units.cast("double") / float(10**places)


def units_to_decimal(units: Column, places: int, dtype: DecimalType) -> Column:
    """Integer units of ``10^-places`` as ``dtype``; NULL when it does not fit."""
    return (_int(units) / _int(10**places)).try_cast(dtype)


def pct_change_rounded(new: Column, old: Column, places: int) -> Column:
    """``(new / old - 1) * 100`` rounded half away from zero, as a double."""
    return units_to_double(pct_change_units(new, old, places), places)


def pct_change_double(new: Column, old: Column) -> Column:
    """Unrounded ``(new / old - 1) * 100`` as a double.

    Whole cents are exact as doubles, so prices in equal proportion give the same
    result to the last bit and ties can be found by comparing.
    """
    return (cents(new).cast("double") / cents(old).cast("double") - 1.0) * 100.0


def ratio_rounded(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` must be exact integral values; NULL when ``den`` is
    NULL or not positive.
    """
    units = half_away_div(_int(num) * _int(10**places), den)
    return F.when(_int(den) > 0, units_to_double(units, places))
