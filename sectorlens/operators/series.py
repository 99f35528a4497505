"""Series helpers: sector tagging, date and benchmark filters, endpoints, counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DateLike = str | dt.date


def date_lit(d: DateLike):
    """A date literal from a ``datetime.date`` or an ISO ``yyyy-MM-dd`` string."""
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def series_pieces(lines: DataFrame, most: int = 500_000) -> int:
    """How many pieces whole series must be dealt to so that each has the bars of about ``most`` landed lines.

    Spark cuts shuffled data by its compressed size, and a hundred megabytes of closes can hold
    gigabytes of rows.  Counting lines reads no column.
    """
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // most))


def with_sector(stock_bars: DataFrame, master: DataFrame) -> DataFrame:
    """Bars of listed stocks with their sector: ``symbol, sector, trade_date, close, daily_return_pct``.

    Inner equi-join on the exact symbol; the master side is a dimension and
    is broadcast by the planner when its size allows.
    """
    return stock_bars.join(master.select("symbol", "sector"), "symbol", "inner").select(
        "symbol", "sector", "trade_date", "close", "daily_return_pct"
    )


def filter_dates(df: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Rows with ``trade_date`` in ``[start, end]``; stored returns are kept as they are."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("trade_date") >= date_lit(start))
    if end is not None:
        cond = cond & (F.col("trade_date") <= date_lit(end))
    return df.where(cond)


def benchmark_series(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Bars of the benchmark index (exact, case-sensitive name)."""
    return index_bars.where(F.col("index_name") == benchmark)


def sector_indices(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Bars of every index except the benchmark."""
    return index_bars.where(F.col("index_name") != benchmark)


def benchmark_trend(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """The benchmark's close series: ``trade_date, close``."""
    return benchmark_series(index_bars, benchmark).select("trade_date", "close")


def sector_index_series(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Non-benchmark index bars: ``index_name, trade_date, close, daily_return_pct``."""
    return index_prices(sector_indices(index_bars, benchmark))


def sector_prices(prices: DataFrame, sector: str) -> DataFrame:
    """Close series of every stock of one sector (exact label)."""
    return prices.where(F.col("sector") == sector).select("symbol", "trade_date", "close")


def index_prices(index_bars: DataFrame) -> DataFrame:
    """``index_name, trade_date, close, daily_return_pct`` of every index bar."""
    return index_bars.select("index_name", "trade_date", "close", "daily_return_pct")


def align_to_benchmark(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Each sector-index bar with the benchmark's return on the same date.

    Dates the benchmark lacks drop; there is no nearest-date matching.  A window over
    the bars of each date (one per index) brings the two together, so the bars are computed once.
    """
    own = F.when(F.col("index_name") == benchmark, F.struct("daily_return_pct"))
    found = F.max(own).over(Window.partitionBy("trade_date"))
    bars = index_bars.select("index_name", "trade_date", "daily_return_pct").withColumn("_benchmark", found)
    return sector_indices(bars, benchmark).where(F.col("_benchmark").isNotNull()).select(
        "index_name", "trade_date", "daily_return_pct", F.col("_benchmark.daily_return_pct").alias("benchmark_return_pct")
    )


def endpoint_closes(bars: DataFrame, keys: list[str]) -> DataFrame:
    """First and last date and close of each group (dates are unique per series)."""
    return bars.groupBy(*keys).agg(
        F.min("trade_date").alias("first_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close", "trade_date").alias("last_close"),
    )


def dataset_counts(prices: DataFrame) -> DataFrame:
    """Exact number of distinct symbols and of rows."""
    return prices.agg(
        F.count_distinct("symbol").alias("stocks"), F.count(F.lit(1)).alias("rows")
    )


def approx_dataset_counts(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct symbols and exact row count, in one pass.

    ``rsd`` is the estimator's relative standard deviation; 1% keeps the
    error well inside 5% while the sketch stays a few kilobytes per task.
    """
    return prices.agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("stocks_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def date_bounds(index_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """First and last date of the index bars, or of the stock prices when there are none.

    The prices are only read in the second case.
    """
    bounds = F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date")
    found = index_bars.agg(*bounds).first()
    if found["min_date"] is None:
        return prices.agg(*bounds).where(F.col("min_date").isNotNull())
    return index_bars.sparkSession.createDataFrame([tuple(found)], "min_date date, max_date date")


def list_sectors(prices: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Distinct non-NULL sectors with at least one bar in ``[start, end]``."""
    return (
        filter_dates(prices, start, end)
        .where(F.col("sector").isNotNull())
        .select("sector")
        .distinct()
    )
