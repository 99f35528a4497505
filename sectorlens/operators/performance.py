"""Price performance: rolling and total returns, best and worst, period returns.

Ranking within a sector (or month) never gathers a group into one task: the
extremes are found with a grouped aggregate (partial aggregation before the
shuffle, one row per group after it) and joined back, so a sector holding a
third of all stocks costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorlens import TRADING_DAYS_PER_YEAR
from sectorlens.functions.numeric import pct_change_double, pct_change_rounded
from sectorlens.operators.series import (
    DateLike,
    benchmark_series,
    endpoint_closes,
    filter_dates,
)


def rolling_returns(bars: DataFrame, key: str, lags: tuple[int, ...] = (30, 90)) -> DataFrame:
    """``(close / close n bars earlier - 1) * 100`` for each lag, unrounded.

    Lags count bars, not calendar days; NULL until enough earlier bars exist.
    All lags share one window specification, hence one shuffle and sort.
    """
    w = Window.partitionBy(key).orderBy("trade_date")
    cols = [
        pct_change_double(F.col("close"), F.lag("close", n).over(w)).alias(f"rolling_{n}d_return_pct")
        for n in lags
    ]
    return bars.select(key, "trade_date", "close", *cols)


def total_return_frame(prices: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: first and last close, unrounded and rounded total return."""
    ends = endpoint_closes(prices, keys)
    return ends.select(
        *keys,
        "first_close",
        "last_close",
        pct_change_double(F.col("last_close"), F.col("first_close")).alias("total_return_pct"),
        pct_change_rounded(F.col("last_close"), F.col("first_close"), 2).alias("total_return_pct_2"),
    )


def total_returns(prices: DataFrame) -> DataFrame:
    """Total price return of every stock from its first to its last bar, per sector."""
    return total_return_frame(prices, ["sector", "symbol"]).select(
        "sector", "symbol", "total_return_pct"
    )


def _flag_extremes(returns: DataFrame, group: list[str]) -> DataFrame:
    """Keep rows holding the highest or lowest ``total_return_pct`` of their group, ties kept."""
    ext = returns.groupBy(*group).agg(
        F.max("total_return_pct").alias("_hi"), F.min("total_return_pct").alias("_lo")
    )
    if group:
        joined = returns.join(ext, group, "inner")
    else:
        # One row, proven by the global aggregate: safe to broadcast.
        joined = returns.crossJoin(F.broadcast(ext))
    ret = F.col("total_return_pct")
    return joined.where((ret == F.col("_hi")) | (ret == F.col("_lo"))).withColumn(
        "flag", F.when(ret == F.col("_hi"), "BEST").otherwise("WORST")
    )


def best_worst_in_sector(prices: DataFrame) -> DataFrame:
    """Per sector, the stocks with the highest and lowest total return, ties kept.

    ``flag`` is ``BEST`` when a stock is both (a one-stock sector gives one
    row); ranking uses unrounded returns, the output is rounded to 2 places.
    """
    tr = total_return_frame(prices, ["sector", "symbol"])
    return _flag_extremes(tr, ["sector"]).select(
        "sector", "symbol", F.col("total_return_pct_2").alias("total_return_pct"), "flag"
    )


def basket_best_worst_stock(prices: DataFrame) -> DataFrame:
    """The best and worst stocks by total return across all sectors, ties kept."""
    tr = total_return_frame(prices, ["sector", "symbol"])
    return _flag_extremes(tr, []).select(
        "symbol", "sector", F.col("total_return_pct_2").alias("total_return_pct"), "flag"
    )


def stock_performance(
    prices: DataFrame, start: DateLike, end: DateLike, periods: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Per stock with two or more bars in range: total return and annualised volatility.

    Volatility is the sample deviation of the stored returns in range (the
    first one measured against the bar before ``start``) times
    ``sqrt(periods)``; both are rounded half away from zero to 2 places.
    """
    stats = (
        filter_dates(prices, start, end)
        .groupBy("sector", "symbol")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by("close", "trade_date").alias("_first"),
            F.max_by("close", "trade_date").alias("_last"),
            F.stddev_samp("daily_return_pct").alias("_sd"),
        )
    )
    return stats.where(F.col("_n") >= 2).select(
        "sector",
        "symbol",
        pct_change_rounded(F.col("_last"), F.col("_first"), 2).alias("total_return_pct"),
        F.round(F.col("_sd") * F.sqrt(F.lit(float(periods))), 2).alias("annualized_volatility_pct"),
    )


def best_worst_performer(performance: DataFrame) -> DataFrame:
    """Per sector, exactly one best and one worst stock by rounded total return.

    Ties go to the symbol that sorts first; one stock can be both.
    """
    item = F.struct("symbol", "total_return_pct")
    ret, sym = F.col("total_return_pct"), F.col("symbol")
    picks = performance.groupBy("sector").agg(
        F.min_by(item, F.struct(-ret, sym)).alias("best"),
        F.min_by(item, F.struct(ret, sym)).alias("worst"),
    )
    rows = F.array(
        F.struct(F.lit("best").alias("position"), F.col("best").alias("pick")),
        F.struct(F.lit("worst").alias("position"), F.col("worst").alias("pick")),
    )
    return picks.select("sector", F.inline(rows)).select(
        "sector", "position", "pick.symbol", "pick.total_return_pct"
    )


def benchmark_period_return(
    index_bars: DataFrame, benchmark: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Benchmark's ``(last / first - 1) * 100`` in range, rounded to 2; no row without bars."""
    ends = filter_dates(benchmark_series(index_bars, benchmark), start, end).agg(
        F.min_by("close", "trade_date").alias("_first"),
        F.max_by("close", "trade_date").alias("_last"),
    )
    return ends.where(F.col("_first").isNotNull()).select(
        pct_change_rounded(F.col("_last"), F.col("_first"), 2).alias("period_return_pct")
    )
