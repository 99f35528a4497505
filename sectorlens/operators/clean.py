"""Cleaning: typed bars, validity, last-arrival dedupe and masked daily returns.

The pipeline from landed lines to a bar table is::

    read_series_files -> coerce_bar_types -> valid rows -> dedupe_latest
                      -> with_daily_returns

Dedupe runs before returns, so a repeated row cannot hide a real move.
``clean_bars_dedupe_after`` keeps the older order (returns per landed copy,
then dedupe) for comparison.

Scale notes: dedupe is an aggregate on ``(key, trade_date)``, so a series that is
re-delivered many times is spread over many tasks.  Lines are dealt by that key first:
sorting them where they are read would hold a whole file split in memory.  The winner is taken with
``max_by`` over a ``(landed_at, line_no)`` struct, a sort-based aggregate that
spills gracefully and measured faster than a hash aggregate over a wide
decimal ordering key.
Returns use one window per series, whose size is bounded by the number of
trading days once duplicates are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sectorlens.functions.numeric import cents, pct_change_units, units_to_decimal
from sectorlens.functions.parse import parse_date, parse_price, parse_volume
from sectorlens.sources.landed import INDICES, STOCKS, SeriesLayout, read_series_files

RETURN_TYPE = DecimalType(8, 4)
RAW_RETURN_TYPE = DecimalType(10, 4)
MAX_ABS_RETURN_PCT = 50

def arrival_order() -> Column:
    """Order of a line among all landed lines: by landing time, then line number."""
    return F.struct("landed_at", "line_no")


def coerce_bar_types(raw: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Type raw bar fields; anything unparsable becomes NULL and no row is dropped."""
    typed = [
        parse_date(F.col("trade_date")).alias("trade_date"),
        *[parse_price(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
    ]
    if layout.has_volume:
        typed.append(parse_volume(F.col("volume")).alias("volume"))
    return raw.select(layout.key, "landed_at", "line_no", *typed, "line_text")


def is_valid_bar() -> Column:
    """A bar is kept when it has a date and a positive close."""
    return F.col("trade_date").isNotNull() & (F.col("close") > 0)


def invalid_bar_lines(typed: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Typed lines that fail validity, with ``reason`` ``no_date`` or ``bad_close``."""
    reason = F.when(F.col("trade_date").isNull(), "no_date").otherwise("bad_close")
    return typed.where(~F.coalesce(is_valid_bar(), F.lit(False))).select(
        layout.key, "landed_at", "line_no", "line_text", reason.alias("reason")
    )


def bar_values(layout: SeriesLayout) -> list[str]:
    return ["open", "high", "low", "close"] + (["volume"] if layout.has_volume else [])


def dedupe_latest(valid: DataFrame, layout: SeriesLayout, extra: list[str] | None = None) -> DataFrame:
    """One row per ``(key, trade_date)``: the values of the last arrival.

    Returns ``key, trade_date, <values>, <extra>, landed_at, line_no,
    candidates`` where ``candidates`` counts the valid rows of that key,
    identical repeats included.  Rows tied on ``(landed_at, line_no)`` are
    copies of one line, so which of them wins does not matter.
    """
    cols = bar_values(layout) + list(extra or [])
    winner = F.max_by(
        F.struct(*cols, "landed_at", "line_no"), F.struct("landed_at", "line_no")
    ).alias("_w")
    dealt = valid.repartition(layout.key, "trade_date")
    agg = dealt.groupBy(layout.key, "trade_date").agg(winner, F.count(F.lit(1)).alias("candidates"))
    return agg.select(
        layout.key,
        "trade_date",
        *[F.col("_w." + c).alias(c) for c in cols],
        "_w.landed_at",
        "_w.line_no",
        "candidates",
    )


def masked_return(close: Column, prev: Column, max_abs: int = MAX_ABS_RETURN_PCT) -> Column:
    """``(close / prev - 1) * 100`` rounded half away from zero to 4 places.

    NULL without a previous close, or when the unrounded move exceeds
    ``max_abs`` percent in absolute value (exactly ``max_abs`` stays).
    """
    within = F.abs(cents(close) - cents(prev)) * 100 <= cents(prev) * max_abs
    units = pct_change_units(close, prev, 4)
    return units_to_decimal(F.when(prev.isNotNull() & within, units), 4, RETURN_TYPE)


def with_previous_close(bars: DataFrame, key: str | list[str]) -> DataFrame:
    """Add ``prev_close``: the close of the previous bar of the same series by date.

    ``key`` may name a column by which the bars are dealt already, ahead of the series;
    they then stay where they are.
    """
    w = Window.partitionBy(key).orderBy("trade_date")
    return bars.withColumn("prev_close", F.lag("close").over(w))


def with_daily_returns(bars: DataFrame, key: str | list[str], max_abs: int = MAX_ABS_RETURN_PCT) -> DataFrame:
    """Add ``daily_return_pct`` against the previous surviving bar (no calendar)."""
    return (
        with_previous_close(bars, key)
        .withColumn("daily_return_pct", masked_return(F.col("close"), F.col("prev_close"), max_abs))
        .drop("prev_close")
    )


def typed_lines(lines: DataFrame, layout: SeriesLayout, on_missing: str) -> DataFrame:
    """Landed lines of ``layout`` read under their headers and typed."""
    return coerce_bar_types(read_series_files(lines, layout, on_missing), layout)


def valid_bars(lines: DataFrame, layout: SeriesLayout, on_missing: str) -> DataFrame:
    return typed_lines(lines, layout, on_missing).where(is_valid_bar())


def deduped_bars(lines: DataFrame, layout: SeriesLayout, on_missing: str) -> DataFrame:
    """Valid bars after last-arrival dedupe, before returns."""
    return dedupe_latest(valid_bars(lines, layout, on_missing), layout)


def bar_columns(layout: SeriesLayout) -> list[str]:
    return [layout.key, "trade_date"] + bar_values(layout) + ["daily_return_pct"]


def clean_bars(lines: DataFrame, layout: SeriesLayout, on_missing: str) -> DataFrame:
    """Typed, validated, deduplicated bars with masked daily returns."""
    bars = deduped_bars(lines, layout, on_missing)
    return with_daily_returns(bars, layout.key).select(*bar_columns(layout))


def clean_stock_bars(stock_lines: DataFrame) -> DataFrame:
    """The ``daily_prices`` table from landed stock lines.

    A stock file copy whose header lacks a required column fails the job;
    ``stock_master.csv`` is not a price file and is ignored.
    """
    return clean_bars(stock_lines, STOCKS, on_missing="error")


def clean_index_bars(index_lines: DataFrame) -> DataFrame:
    """The ``sector_index_prices`` table from landed index lines.

    Copies whose header lacks a required column contribute nothing; see
    :func:`sectorlens.sources.landed.skipped_copies` for the report.
    """
    return clean_bars(index_lines, INDICES, on_missing="skip")


def clean_bars_dedupe_after(lines: DataFrame, layout: SeriesLayout, on_missing: str) -> DataFrame:
    """Returns computed within each landed copy first, duplicates dropped after.

    Within a copy, valid rows are ordered by date (ties by line number) and
    measured against the row before; then the last arrival per
    ``(key, trade_date)`` is kept with its own return.  A repeated date thus
    usually shows 0, and a copy's first row is NULL.
    """
    valid = valid_bars(lines, layout, on_missing)
    w = Window.partitionBy(layout.key, "landed_at").orderBy("trade_date", "line_no")
    with_ret = valid.withColumn(
        "daily_return_pct", masked_return(F.col("close"), F.lag("close").over(w))
    )
    return dedupe_latest(with_ret, layout, extra=["daily_return_pct"]).select(*bar_columns(layout))


def clean_stock_bars_dedupe_after(stock_lines: DataFrame) -> DataFrame:
    return clean_bars_dedupe_after(stock_lines, STOCKS, on_missing="error")


def revised_bars(valid: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Bars whose valid deliveries disagree on any value (NULL equals NULL).

    ``versions`` counts distinct value tuples; ``first_close`` and
    ``last_close`` are the closes of the first and last arrival.
    """
    values = F.struct(*bar_values(layout))
    return (
        valid.groupBy(layout.key, "trade_date")
        .agg(
            F.count_distinct(values).alias("versions"),
            F.min_by("close", arrival_order()).alias("first_close"),
            F.max_by("close", arrival_order()).alias("last_close"),
        )
        .where(F.col("versions") > 1)
    )


def masked_moves(bars: DataFrame, key: str, max_abs: int = MAX_ABS_RETURN_PCT) -> DataFrame:
    """Bars whose unrounded move from the previous bar exceeds ``max_abs`` percent."""
    prev = with_previous_close(bars, key)
    beyond = F.abs(cents(F.col("close")) - cents(F.col("prev_close"))) * 100 > cents(
        F.col("prev_close")
    ) * max_abs
    raw = units_to_decimal(pct_change_units(F.col("close"), F.col("prev_close"), 4), 4, RAW_RETURN_TYPE)
    return prev.where(F.col("prev_close").isNotNull() & beyond).select(
        key, "trade_date", "prev_close", "close", raw.alias("raw_return_pct")
    )


def daily_return_steps(bars: DataFrame, key: str) -> DataFrame:
    """Each bar with its previous close and masked daily return."""
    prev = with_previous_close(bars, key)
    return prev.select(
        key,
        "trade_date",
        "close",
        "prev_close",
        masked_return(F.col("close"), F.col("prev_close")).alias("daily_return_pct"),
    )


__all__ = [
    "INDICES",
    "STOCKS",
    "clean_bars",
    "clean_bars_dedupe_after",
    "clean_index_bars",
    "clean_stock_bars",
    "clean_stock_bars_dedupe_after",
    "coerce_bar_types",
    "daily_return_steps",
    "dedupe_latest",
    "deduped_bars",
    "invalid_bar_lines",
    "masked_moves",
    "revised_bars",
    "typed_lines",
    "valid_bars",
    "with_daily_returns",
]
