"""Traded value of sectors, and how single stocks move with the market and with their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorlens.functions.numeric import cents, pct_change_double, ratio_rounded
from sectorlens.operators.joins import join_small

_PERIODS = [["sector", "year", "month"], ["sector", "year"], ["sector"], ["year", "month"], ["year"], []]


def sector_traded_value(stock_bars: DataFrame, master: DataFrame) -> DataFrame:
    """Value traded per sector, year and month with all subtotals, and the sectors' shares.

    Columns summed over are NULL.  Bars are summed per stock and month first, so sectors
    are joined to few rows and the subtotals taken over them.
    """
    value = F.col("close") * F.col("volume").cast("decimal(20,0)")
    month = [F.year("trade_date").alias("year"), F.month("trade_date").alias("month")]
    stocks = stock_bars.where("volume is not null").groupBy("symbol", *month).agg(F.sum(value).alias("_value")).join(master, "symbol")
    columns = [F.col(c) for c in _PERIODS[0]]
    sums = stocks.groupingSets([[F.col(c) for c in p] for p in _PERIODS], *columns).agg(
        F.sum("_value").cast("decimal(38,2)").alias("traded_value"),
        F.count_distinct("symbol").alias("stocks"),
        F.grouping("sector").alias("_all"),
    )
    sums = sums.where("traded_value is not null")  # no bars give a grand total of nothing
    whole = sums.where("_all = 1").select(F.col("year").alias("_year"), F.col("month").alias("_month"), F.col("traded_value").alias("_whole"))
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
    share = ratio_rounded(cents(F.col("traded_value")) * 100, cents(F.col("_whole")), 2)
    return sums.join(whole, same).select("sector", "year", "month", "traded_value", "stocks", share.alias("share_pct"))


def market_level(dates: DataFrame, index_bars: DataFrame, benchmark: str) -> DataFrame:
    """(trade_date, level): the benchmark's last close on or before each date, NULL before its first bar.

    The window sees one row per date.
    """
    market = index_bars.where(F.col("index_name") == benchmark).select("trade_date", "close")
    days = dates.select("trade_date", F.lit(None).cast("decimal(12,2)").alias("close")).distinct().unionByName(market)
    days = days.groupBy("trade_date").agg(F.max("close").alias("close"))
    return days.select("trade_date", F.last("close", ignorenulls=True).over(Window.orderBy("trade_date")).alias("level"))


def stock_market_beta(stock_bars: DataFrame, index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Beta and correlation of every stock's daily returns with the market's over the same days.

    The market's return runs from the date of the stock's previous bar, however long ago.
    """
    levels = market_level(stock_bars, index_bars, benchmark)
    bars = join_small(stock_bars.select("symbol", "trade_date", "daily_return_pct"), levels, ["trade_date"])
    before = F.lag("level").over(Window.partitionBy("symbol").orderBy("trade_date"))
    pairs = bars.withColumn("_m", pct_change_double(F.col("level"), before)).withColumn("_r", F.col("daily_return_pct").cast("double"))
    stats = pairs.where("_m is not null and _r is not null").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.min("_m") < F.max("_m")).alias("_moves"),
        (F.min("_r") < F.max("_r")).alias("_own_moves"),
        F.covar_samp("_r", "_m").alias("_covariance"),
        F.var_samp("_m").alias("_variance"),
        (F.stddev_samp("_r") * F.stddev_samp("_m")).alias("_deviations"),
    )
    beta = F.when(F.col("_moves"), F.round(F.try_divide("_covariance", "_variance"), 3))
    correlation = F.when(F.col("_moves") & F.col("_own_moves"), F.round(F.try_divide("_covariance", "_deviations"), 3))
    return stats.select("symbol", "pairs", beta.alias("beta"), correlation.alias("correlation"))


def momentum_backtest(adjusted: DataFrame, groups: int = 10) -> DataFrame:
    """Whether stocks that led over a year lead in the next month, per month and tenth of the ranking.

    ``adjusted`` has ``symbol, trade_date, adjusted_close``.  A month's ranking sees one row per
    listed stock.
    """
    number = F.year("trade_date") * 12 + F.month("trade_date")
    ends = adjusted.groupBy("symbol", number.alias("_month")).agg(
        F.max_by("adjusted_close", "trade_date").alias("_price"), F.date_format(F.max("trade_date"), "yyyy-MM").alias("month")
    )
    months = Window.partitionBy("symbol").orderBy("_month")
    year_ago, following = (F.first("_price").over(months.rangeBetween(n, n)) for n in (-12, 1))
    past, after = (F.col("_price") / year_ago - 1) * 100, F.coalesce((following / F.col("_price") - 1) * 100, F.lit(0.0))
    last = ends.agg(F.max("_month").alias("_last"))
    ranked = ends.withColumn("_past", past).withColumn("_next", after).where("_past is not null")
    ranked = ranked.crossJoin(F.broadcast(last)).where("_month < _last")  # one row
    ahead = F.row_number().over(Window.partitionBy("month").orderBy(F.round("_past", 6).desc(), "symbol")) - 1
    group = F.floor(groups * ahead / F.count(F.lit(1)).over(Window.partitionBy("month"))) + 1
    return ranked.withColumn("return_group", group.cast("int")).groupBy("month", "return_group").agg(
        F.count(F.lit(1)).alias("stocks"), F.avg("_past").alias("past_return_pct"), F.avg("_next").alias("next_return_pct")
    )
