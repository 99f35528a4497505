"""Text expressions: line clean-up, CSV field splitting and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field and the comma before it, read from left to right without going back.
# A field that opens with a quote runs to its closing quote, or to the end of the
# line when that is missing; what follows the closing quote belongs to it.
_FIELD = ',("(?:[^"]++|"")*+"?+[^,]*+|[^,]*+)'

# The inside of a quoted field, and what follows its closing quote.
_QUOTED = '(?s)^"((?:[^"]++|"")*+)"?+(.*)$'


def strip_line_end(c: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF endings)."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_bom(c: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.when(c.startswith("﻿"), c.substr(F.lit(2), F.length(c))).otherwise(c)


# Whitespace trimmed around names and values: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing whitespace of any kind (not only spaces)."""
    return F.trim(c, F.lit(WHITESPACE))


def csv_fields(c: Column) -> Column:
    """Split one CSV line into its fields as ``array<string>``.

    Commas inside double-quoted fields do not split; a field that opens with a
    quote loses its quotes and doubled quotes inside it become one.  A quote that
    is never closed takes the rest of the line.  Empty fields stay empty strings.
    Lines without quotes use a literal split.
    """
    unquoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1),
        lambda x: F.when(
            x.startswith('"'),
            F.concat(F.replace(F.regexp_extract(x, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(x, _QUOTED, 2)),
        ).otherwise(x),
    )
    # Most lines carry no quote and take the plain split, which stays in generated code.
    return F.when(F.instr(c, '"') > 0, unquoted).otherwise(F.split(c, ",", -1))


def normalize_header_name(c: Column) -> Column:
    """Header name as the cleaners match it: trimmed, upper-cased, spaces to ``_``."""
    return F.regexp_replace(F.upper(trim_ws(c)), " ", "_")


def file_key(file_name: Column, prefix: str, underscore_to_space: bool = False) -> Column:
    """Series key from a landed file name ``<prefix><key>.csv``.

    Returns NULL for names that do not have that shape.  With
    ``underscore_to_space`` every ``_`` in the key becomes a space (index files
    write spaces as underscores).
    """
    key = F.regexp_extract(file_name, "^" + prefix + r"(.+)\.csv$", 1)
    key = F.when(key != "", key)
    if underscore_to_space:
        key = F.translate(key, "_", " ")
    return key
