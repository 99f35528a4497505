"""Risk: pooled sector statistics, drawdowns, benchmark correlation.

Sector statistics pool every stock-day return of a sector; they do not
describe a sector portfolio.  Means and annualised means are rounded
exactly from the decimal sum and the count; deviations are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlens import TRADING_DAYS_PER_YEAR
from sectorlens.functions.numeric import (
    INT,
    dec_int,
    pct_change_rounded,
    ratio_rounded,
)
from sectorlens.operators.series import (
    DateLike,
    align_to_benchmark,
    benchmark_series,
    date_lit,
    filter_dates,
    sector_indices,
)

_R = "daily_return_pct"


def _sum_units(c: Column) -> Column:
    """A sum of 4-place decimal returns as an exact integer of 10^-4 units."""
    return (c * 10000).cast(INT)


def pooled_returns(prices: DataFrame, group: str = "sector") -> DataFrame:
    """Per group over non-NULL returns: ``_n``, exact ``_s`` (10^-4 units) and ``_sd``."""
    return (
        prices.where(F.col(_R).isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            _sum_units(F.sum(_R)).alias("_s"),
            F.stddev_samp(_R).alias("_sd"),
        )
    )


def _annual_mean(periods: int, places: int) -> Column:
    return ratio_rounded(F.col("_s") * dec_int(periods), F.col("_n").cast(INT) * dec_int(10000), places)


def sector_risk_return(prices: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per sector: trading days, mean and annualised return, daily and annual volatility, ratio.

    The return-to-risk ratio uses unrounded inputs and no risk-free rate; it
    is NULL when the deviation is NULL or zero.
    """
    root = F.sqrt(F.lit(float(periods)))
    mean = F.col("_s").cast("double") / 10000.0 / F.col("_n")
    ann_vol = F.col("_sd") * root
    return pooled_returns(prices).select(
        "sector",
        F.col("_n").alias("trading_days"),
        ratio_rounded(F.col("_s"), F.col("_n").cast(INT) * dec_int(10000), 4).alias("avg_daily_return_pct"),
        _annual_mean(periods, 2).alias("approx_annualized_return_pct"),
        F.round(F.col("_sd"), 4).alias("daily_volatility_pct"),
        F.round(ann_vol, 2).alias("annualized_volatility_pct"),
        F.round(F.when(F.col("_sd") > 0, mean * periods / ann_vol), 2).alias("return_to_risk_ratio"),
    )


def sector_summary(prices: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per sector: annualised return and volatility, each rounded to 2 places."""
    return pooled_returns(prices).select(
        "sector",
        _annual_mean(periods, 2).alias("annualized_return_pct"),
        F.round(F.col("_sd") * F.sqrt(F.lit(float(periods))), 2).alias("annualized_volatility_pct"),
    )


def best_worst_sector(summary: DataFrame) -> DataFrame:
    """The best and the worst sector by rounded annualised return; ties go to the first name."""
    item = F.struct("sector", "annualized_return_pct")
    ret, name = F.col("annualized_return_pct"), F.col("sector")
    picks = summary.agg(
        F.min_by(item, F.struct(-ret, name)).alias("best"),
        F.min_by(item, F.struct(ret, name)).alias("worst"),
    )
    rows = F.array(
        F.struct(F.lit("best").alias("position"), F.col("best").alias("pick")),
        F.struct(F.lit("worst").alias("position"), F.col("worst").alias("pick")),
    )
    return (
        picks.where(F.col("best").isNotNull())
        .select(F.inline(rows))
        .select("position", "pick.sector", "pick.annualized_return_pct")
    )


def sector_volatility(prices: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per sector: unrounded annualised deviation of pooled returns (all-NULL sectors kept)."""
    return prices.groupBy("sector").agg(
        (F.stddev_samp(_R) * F.sqrt(F.lit(float(periods)))).alias("annualized_volatility_pct")
    )


def sector_avg_return(prices: DataFrame) -> DataFrame:
    """Per sector: unrounded mean daily return (NULL when all returns are NULL)."""
    return prices.groupBy("sector").agg(
        (F.sum(_R).cast("double") / F.count(_R)).alias("avg_daily_return_pct")
    )


def sector_excess_return(
    prices: DataFrame, index_bars: DataFrame, benchmark: str, periods: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Each sector's annualised mean return and its excess over the benchmark's.

    Both come from unrounded means and are rounded to 2 places; the excess is
    NULL when the benchmark has no return.
    """
    sectors = pooled_returns(prices)
    bench = benchmark_series(index_bars, benchmark).agg(
        F.count(_R).alias("_bn"), _sum_units(F.coalesce(F.sum(_R), F.lit(0))).alias("_bs")
    )
    # The benchmark aggregate is exactly one row: safe to broadcast.
    joined = sectors.crossJoin(F.broadcast(bench))
    n, s, bn, bs = (F.col(c).cast(INT) for c in ("_n", "_s", "_bn", "_bs"))
    num = (s * bn - bs * n) * dec_int(periods)
    den = n * bn * dec_int(10000)
    return joined.select(
        "sector",
        _annual_mean(periods, 2).alias("annualized_return_pct"),
        ratio_rounded(num, den, 2).alias("excess_return_pct"),
    )


def range_drawdown(index_bars: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per index in ``[start, end]``: ``(lowest close / highest close - 1) * 100`` rounded to 2.

    The order of peak and trough is ignored, so a rising series also shows a
    negative value.
    """
    agg = filter_dates(index_bars, start, end).groupBy("index_name").agg(
        F.min("trade_date").alias("window_start"),
        F.max("trade_date").alias("window_end"),
        F.max("close").alias("peak_close"),
        F.min("close").alias("trough_close"),
    )
    return agg.select(
        "index_name",
        "window_start",
        "window_end",
        "peak_close",
        "trough_close",
        pct_change_rounded(F.col("trough_close"), F.col("peak_close"), 2).alias("max_drawdown_pct"),
    )


def sector_portfolio_drawdown(
    prices: DataFrame, index_bars: DataFrame, sector_index: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Fall of an equal-weight portfolio of each sector's stocks, beside that of the sector's index.

    The portfolio moves by the mean stored return of each date after the sector's first in
    range; like :func:`range_drawdown`, the fall is from the highest to the lowest level in any order.
    ``sector_index`` names the index of a sector (``sector, index_name``).
    """
    held = filter_dates(prices, start, end)
    stocks = held.groupBy("sector").agg(F.count_distinct("symbol").alias("stocks"))
    daily = held.groupBy("sector", "trade_date").agg((F.sum(_R).cast("double") / F.count(_R)).alias("_mean"))
    so_far = Window.partitionBy("sector").orderBy("trade_date")
    move = F.when(F.row_number().over(so_far) > 1, 1.0 + F.col("_mean") / 100.0)
    level = F.coalesce(F.product("_move").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(1.0))
    fall = daily.withColumn("_move", move).withColumn("_level", level).groupBy("sector").agg(
        F.round((F.min("_level") / F.max("_level") - 1.0) * 100.0, 2).alias("portfolio_drawdown_pct")
    )
    indices = range_drawdown(index_bars, start, end).select("index_name", F.col("max_drawdown_pct").alias("index_drawdown_pct"))
    out = stocks.join(fall, "sector").join(sector_index, "sector", "left").join(indices, "index_name", "left")
    return out.select("sector", "stocks", "portfolio_drawdown_pct", "index_name", "index_drawdown_pct")


def running_peak(index_bars: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Highest close of each index from ``start`` up to each bar in range."""
    w = (
        Window.partitionBy("index_name")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filter_dates(index_bars, start, end).select(
        "index_name", "trade_date", "close", F.max("close").over(w).alias("running_peak")
    )


def true_drawdown_recovery(index_bars: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Deepest peak-to-trough fall in ``[start, end]`` per index and when it was recovered.

    The running peak restarts at ``start``.  ``trough_date`` is the first date
    of the lowest ``close / running peak``; ``peak_date`` the first date in
    range with the peak's close on or before it; ``recovery_date`` the first
    later bar, even past ``end``, closing at or above the peak, and
    ``recovery_bars`` the bars after the trough up to it.  Everything runs in
    windows over one index's history, so it needs a single shuffle.
    """
    in_range = (F.col("trade_date") >= date_lit(start)) & (F.col("trade_date") <= date_lit(end))
    whole = Window.partitionBy("index_name")
    upto = (
        Window.partitionBy("index_name")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bars = index_bars.select("index_name", "trade_date", "close", in_range.alias("_in"))
    bars = bars.withColumn("_peak", F.max(F.when(F.col("_in"), F.col("close"))).over(upto))
    ratio = F.col("close") / F.col("_peak")
    trough = F.min_by(
        F.when(F.col("_in"), F.struct("trade_date", "close", "_peak")),
        F.when(F.col("_in"), F.struct(ratio.alias("r"), F.col("trade_date"))),
    ).over(whole)
    bars = bars.withColumn("_t", trough)
    t_date, t_close, t_peak = F.col("_t.trade_date"), F.col("_t.close"), F.col("_t._peak")
    fell = t_close < t_peak
    bars = bars.withColumn(
        "peak_date",
        F.min(F.when(F.col("_in") & (F.col("close") == t_peak) & (F.col("trade_date") <= t_date), F.col("trade_date"))).over(whole),
    ).withColumn(
        "recovery_date",
        F.when(
            fell,
            F.min(F.when((F.col("trade_date") > t_date) & (F.col("close") >= t_peak), F.col("trade_date"))).over(whole),
        ),
    )
    bars = bars.withColumn(
        "recovery_bars",
        F.when(
            F.col("recovery_date").isNotNull(),
            F.count(F.when((F.col("trade_date") > t_date) & (F.col("trade_date") <= F.col("recovery_date")), 1)).over(whole),
        ),
    )
    return bars.where(F.col("trade_date") == t_date).select(
        "index_name",
        "peak_date",
        t_peak.alias("peak_close"),
        t_date.alias("trough_date"),
        pct_change_rounded(t_close, t_peak, 2).alias("max_drawdown_pct"),
        "recovery_date",
        F.col("recovery_bars").cast("bigint"),
    )


def _pearson(y: str, x: str) -> Column:
    """Pearson correlation over pairs where both are non-NULL; NULL when undefined."""
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    # least/greatest skip NULLs, so the clamp stays inside the guard.
    c = F.greatest(F.least(F.regr_sxy(y, x) / den, F.lit(1.0)), F.lit(-1.0))
    return F.round(F.when(den > 0, c), 3)


def benchmark_correlation(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Per sector index: correlation of daily returns with the benchmark's on the same dates."""
    return align_to_benchmark(index_bars, benchmark).groupBy("index_name").agg(
        _pearson("daily_return_pct", "benchmark_return_pct").alias("correlation")
    )


def benchmark_correlation_in_range(
    index_bars: DataFrame, benchmark: str, start: DateLike, end: DateLike, min_rows: int = 2
) -> DataFrame:
    """Correlation over ``[start, end]``, leaving out indices with under ``min_rows`` shared dates.

    Shared dates are counted before NULL returns are removed.
    """
    aligned = align_to_benchmark(filter_dates(index_bars, start, end), benchmark)
    return (
        aligned.groupBy("index_name")
        .agg(
            F.count(F.lit(1)).alias("_paired"),
            _pearson("daily_return_pct", "benchmark_return_pct").alias("correlation"),
        )
        .where(F.col("_paired") >= min_rows)
        .select("index_name", "correlation")
    )


def defensive_sectors(
    index_bars: DataFrame, benchmark: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Each sector index's window drawdown beside the benchmark's, with its correlation.

    ``fell_less`` is true when the index's drawdown is shallower than the
    benchmark's; NULL when either is missing.
    """
    dd = range_drawdown(index_bars, start, end)
    corr = benchmark_correlation(index_bars, benchmark)
    bench = dd.where(F.col("index_name") == benchmark).agg(
        F.max("max_drawdown_pct").alias("benchmark_drawdown_pct")
    )
    others = dd.where(F.col("index_name") != benchmark).select("index_name", "max_drawdown_pct")
    # The benchmark aggregate is exactly one row: safe to broadcast.
    out = others.join(corr, "index_name", "left").crossJoin(F.broadcast(bench))
    return out.select(
        "index_name",
        "max_drawdown_pct",
        "correlation",
        "benchmark_drawdown_pct",
        (F.col("max_drawdown_pct") > F.col("benchmark_drawdown_pct")).alias("fell_less"),
    )


__all__ = [
    "benchmark_correlation",
    "benchmark_correlation_in_range",
    "best_worst_sector",
    "defensive_sectors",
    "pooled_returns",
    "range_drawdown",
    "running_peak",
    "sector_avg_return",
    "sector_excess_return",
    "sector_indices",
    "sector_portfolio_drawdown",
    "sector_risk_return",
    "sector_summary",
    "sector_volatility",
    "true_drawdown_recovery",
]
