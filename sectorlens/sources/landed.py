"""Readers of landed CSV files kept as one row per line.

A landed-lines table has the columns ``file_name``, ``landed_at``,
``line_no`` and ``line_text``.  One copy of a file is one
``(file_name, landed_at)``; line 1 of a copy is its header.  Every copy is
read under its own header: the header is split and normalised once per copy,
the positions of the wanted columns are looked up by name, and each data
line picks its fields by those positions.  This honours per-file column
order, case, extra columns and byte-order marks in a single pass over the
lines, without one read per header layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens.functions.text import (
    csv_fields,
    file_key,
    normalize_header_name,
    strip_bom,
    strip_line_end,
)
from sectorlens.operators.joins import join_small
from sectorlens.schemas import LANDED_LINES

LINE_COLUMNS = ("file_name", "landed_at", "line_no", "line_text")

# Headers of this total size are sent to every executor, so that the lines stay where they are.
HEADER_BYTES = 256 << 20

# Name standing for a missing date column in reports of missing columns.
DATE_MARKER = "TRADE_DATE"


@dataclass(frozen=True)
class SeriesLayout:
    """How one family of landed files (stocks or indices) is read."""

    kind: str
    prefix: str
    key: str
    underscore_to_space: bool
    date_names: tuple[str, ...]
    value_names: tuple[str, ...]
    excluded_files: tuple[str, ...] = ()

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(n.lower() for n in self.value_names)

    @property
    def has_volume(self) -> bool:
        return "VOLUME" in self.value_names


STOCKS = SeriesLayout(
    kind="stock",
    prefix="stock_",
    key="symbol",
    underscore_to_space=False,
    date_names=("DATE",),
    value_names=("OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"),
    excluded_files=("stock_master.csv",),
)

INDICES = SeriesLayout(
    kind="index",
    prefix="index_",
    key="index_name",
    underscore_to_space=True,
    date_names=("DATE", "HISTORICALDATE"),
    value_names=("OPEN", "HIGH", "LOW", "CLOSE"),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed-lines table stored as Parquet at ``path``, read with its declared schema."""
    return spark.read.schema(LANDED_LINES).parquet(path).select(*LINE_COLUMNS)


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread lines over the cluster when the input has fewer splits than cores.

    Parsing is the heaviest per-line work and runs in the scan's tasks.  A
    large input already has many splits and is left alone; a small one read
    from a few big row groups is dealt round-robin over the default
    parallelism so parsing is not held to a handful of tasks.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target)
    return lines


def header_columns(line_text: Column) -> Column:
    """Normalised header names of a header line, in file order."""
    fields = csv_fields(strip_line_end(strip_bom(line_text)))
    return F.transform(fields, normalize_header_name)


def copy_headers(lines: DataFrame) -> DataFrame:
    """One row per file copy: ``file_name, landed_at, columns``.

    ``columns`` is the copy's first line split as CSV with each name
    normalised.  Copies without a first line do not appear.  A line is unique
    per ``(file_name, landed_at, line_no)``, so this needs no shuffle.
    """
    # Filters don't move below an explode; elsewhere they would normalise the header once
    # for every name that they look up.
    return lines.where(F.col("line_no") == 1).select(
        "file_name", "landed_at", F.explode(F.array(header_columns(F.col("line_text")))).alias("columns")
    )


def _date_position(cols: Column, names: tuple[str, ...]) -> Column:
    pos = F.lit(0)
    for name in reversed(names):
        p = F.array_position(cols, name).cast("int")
        pos = F.when(p > 0, p).otherwise(pos)
    return pos


def layout_positions(headers: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Per copy of ``layout``'s files: key, column positions and missing names.

    Positions are 1-based and 0 when absent.  ``missing_columns`` lists the
    absent required names in the order date, then values (the date as
    ``TRADE_DATE``).  Files whose name does not have the layout's shape, or
    that are excluded by name, are left out.
    """
    cols = F.col("columns")
    key = file_key(F.col("file_name"), layout.prefix, layout.underscore_to_space)
    positions = [_date_position(cols, layout.date_names).alias("pos_trade_date")] + [
        F.array_position(cols, n).cast("int").alias("pos_" + n.lower()) for n in layout.value_names
    ]
    out = headers.select("file_name", "landed_at", key.alias(layout.key), *positions)
    missing = [F.when(F.col("pos_trade_date") == 0, F.lit(DATE_MARKER))] + [
        F.when(F.col("pos_" + n.lower()) == 0, F.lit(n)) for n in layout.value_names
    ]
    out = out.withColumn("missing_columns", F.filter(F.array(*missing), lambda x: x.isNotNull()))
    out = out.where(F.col(layout.key).isNotNull())
    if layout.excluded_files:
        out = out.where(~F.col("file_name").isin(*layout.excluded_files))
    return out


def skipped_copies(lines: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Copies whose header lacks a required column: ``file_name, landed_at, missing_columns``."""
    pos = layout_positions(copy_headers(lines), layout)
    return pos.where(F.size("missing_columns") > 0).select(
        "file_name", "landed_at", "missing_columns"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank once a trailing CR is dropped."""
    text = strip_line_end(F.col("line_text"))
    return lines.where((F.col("line_no") > 1) & (text != "")).withColumn("text", text)


def read_series_files(
    lines: DataFrame, layout: SeriesLayout, on_missing: str = "skip"
) -> DataFrame:
    """Every data line of ``layout``'s files under its own copy's header.

    Returns ``key, landed_at, line_no, trade_date, <values>..., line_text``
    with all values as the field text after CSV unquoting (NULL where a short
    line lacks the field).  ``on_missing`` decides what happens to a copy
    whose header lacks a required column: ``"skip"`` drops its lines,
    ``"error"`` fails the job, ``"keep"`` reads it with NULL for the absent
    fields.
    """
    headers = layout_positions(copy_headers(lines), layout)
    if on_missing == "skip":
        headers = headers.where(F.size("missing_columns") == 0)
    elif on_missing == "error":
        failure = F.raise_error(
            F.concat(
                F.lit(layout.kind + " file "),
                F.col("file_name"),
                F.lit(" landed at "),
                F.col("landed_at").cast("string"),
                F.lit(" lacks required columns: "),
                F.array_join("missing_columns", ", "),
            )
        )
        headers = headers.where(
            F.when(F.size("missing_columns") > 0, failure).otherwise(F.lit(True))
        )
    elif on_missing != "keep":
        raise ValueError(f"on_missing must be 'skip', 'error' or 'keep', not {on_missing!r}")

    pos_cols = ["pos_trade_date"] + ["pos_" + c for c in layout.value_columns]
    headers = headers.select("file_name", "landed_at", layout.key, *pos_cols)
    # One row per copy: small next to the lines, broadcast when its size allows.
    # Header lines bound the number of copies; counting them reads one column.
    # Lines are split once, before the join: a filter on the values below moves into the
    # join's condition, which would split the text again for every mention of a value.
    joined = join_small(
        data_lines(spread_lines(lines)).withColumn("_fields", csv_fields(F.col("text"))).drop("text"),
        headers,
        ["file_name", "landed_at"],
        row_bytes=128,
        bound=lines.where(F.col("line_no") == 1),
        most_bytes=HEADER_BYTES,
    )

    def pick(pos: str) -> Column:
        return F.when(F.col(pos) > 0, F.try_element_at(F.col("_fields"), F.col(pos)))

    return joined.select(
        layout.key,
        "landed_at",
        "line_no",
        pick("pos_trade_date").alias("trade_date"),
        *[pick("pos_" + c).alias(c) for c in layout.value_columns],
        "line_text",
    )


def file_headers(stock_lines: DataFrame, index_lines: DataFrame) -> DataFrame:
    """Normalised header layout of every landed file copy of both families."""
    stocks = copy_headers(stock_lines).select(F.lit("stock").alias("kind"), "*")
    indices = copy_headers(index_lines).select(F.lit("index").alias("kind"), "*")
    return stocks.unionByName(indices)
