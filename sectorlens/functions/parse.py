"""Strict parsing of raw bar fields into typed values.

Anything that does not have one of the accepted shapes becomes NULL; rows are
never dropped here.  The accepted shapes are checked with a regular
expression before Spark's own parser runs, so lenient parser behaviour (ISO
``T`` separators, exponents, single-digit months) cannot slip through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sectorlens.functions.text import trim_ws

PRICE_TYPE = DecimalType(12, 2)

# Accepted date shapes and the Spark datetime pattern that parses each one:
# ISO date, ISO date with a time of day (the time is dropped), and day,
# English month abbreviation and year separated by '-' or by a space.
DATE_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}-[A-Za-z]{3}-\d{4}$", "dd-MMM-yyyy"),
    (r"^\d{2} [A-Za-z]{3} \d{4}$", "dd MMM yyyy"),
)

_PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"
_WHOLE_NUMBER = r"^[+-]?\d+(\.0+)?$"


def parse_date(c: Column, formats=DATE_FORMATS) -> Column:
    """Parse a date written in one of ``formats``; NULL otherwise."""
    v = trim_ws(c)
    return F.coalesce(
        *[F.when(v.rlike(rx), F.try_to_date(v, fmt)) for rx, fmt in formats]
    )


def parse_price(c: Column, dtype: DecimalType = PRICE_TYPE) -> Column:
    """Plain decimal number rounded half away from zero to ``dtype``'s scale.

    NULL for other text ('NaN', '-', '', '1,234', exponents) and for values
    that do not fit ``dtype`` after rounding.
    """
    v = trim_ws(c)
    return F.when(v.rlike(_PLAIN_NUMBER), v.try_cast(dtype))


def parse_volume(c: Column) -> Column:
    """Whole number as bigint ('1523400.0' gives 1523400); NULL otherwise."""
    v = trim_ws(c)
    return F.when(
        v.rlike(_WHOLE_NUMBER), F.regexp_extract(v, r"^([+-]?\d+)", 1).try_cast("bigint")
    )
