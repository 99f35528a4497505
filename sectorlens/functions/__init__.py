"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation; none of them is a UDF.
"""

from sectorlens.functions.text import (
    csv_fields,
    file_key,
    normalize_header_name,
    strip_line_end,
    strip_bom,
    trim_ws,
)
from sectorlens.functions.parse import parse_date, parse_price, parse_volume
from sectorlens.functions.numeric import (
    cents,
    half_away_div,
    int_div,
    pct_change_double,
    pct_change_rounded,
    pct_change_units,
    ratio_rounded,
    units_to_decimal,
    units_to_double,
)

__all__ = [
    "cents",
    "int_div",
    "pct_change_units",
    "units_to_decimal",
    "csv_fields",
    "file_key",
    "half_away_div",
    "normalize_header_name",
    "parse_date",
    "parse_price",
    "parse_volume",
    "pct_change_double",
    "pct_change_rounded",
    "ratio_rounded",
    "strip_bom",
    "strip_line_end",
    "trim_ws",
    "units_to_double",
]
