"""Market cycles: corrections found in the data, and who leads in rising and falling markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorlens.functions.numeric import cents, pct_change_rounded
from sectorlens.operators.rotation import monthly_leaders_close, monthly_returns_close


def find_corrections(index_bars: DataFrame, benchmark: str, fall_pct: int = 10) -> DataFrame:
    """``peak_date, trough_date, recovery_date`` of every fall of the benchmark by ``fall_pct`` or more.

    A peak is a bar at or above all earlier closes; a fall lasts until the next one.  The
    windows see one series, which has one row per trading day.
    """
    order = Window.partitionBy("index_name").orderBy("trade_date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    peak = F.coalesce(F.col("close") >= F.max("close").over(earlier), F.lit(True))
    bars = index_bars.where(F.col("index_name") == benchmark).withColumn("_peak", peak)
    bars = bars.withColumn("_cycle", F.count_if("_peak").over(order))
    low = F.when(~F.col("_peak"), F.struct("close", "trade_date"))
    cycles = bars.groupBy("index_name", "_cycle").agg(
        F.min("trade_date").alias("peak_date"), F.max(F.when(F.col("_peak"), F.col("close"))).alias("_high"), F.min(low).alias("_low")
    )
    cycles = cycles.withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy("index_name").orderBy("_cycle")))
    deep = cents(F.col("_low.close")) * 100 <= cents(F.col("_high")) * (100 - fall_pct)
    return cycles.where(deep).select("peak_date", F.col("_low.trade_date").alias("trough_date"), "recovery_date")


def market_corrections(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """How every index fell and recovered in each of the market's corrections.

    Every index is measured from its last bar up to the market's peak to its last bar up to
    the trough.  Each index bar is looked at once per correction: decades of history
    have a few dozen.
    """
    found = find_corrections(index_bars, benchmark)
    names = index_bars.select("index_name").distinct()
    cases = names.join(found)  # names and corrections are both few
    bars = index_bars.select("index_name", "trade_date", "close").join(cases, "index_name")
    case, day = ["index_name", "peak_date", "trough_date", "recovery_date"], F.col("trade_date")
    start, end = day <= F.col("peak_date"), (day > F.col("peak_date")) & (day <= F.col("trough_date"))
    falls = bars.groupBy(*case).agg(
        F.max_by(F.when(start, F.col("close")), F.when(start, day)).alias("start_close"),
        F.max_by(F.when(end, F.col("close")), F.when(end, day)).alias("_end_close"),
    )
    falls = falls.where("start_close is not null and _end_close is not null")
    back = (
        index_bars.select("index_name", "trade_date", "close")
        .join(falls.select(*case, "start_close"), "index_name")
        .where((day > F.col("trough_date")) & (F.col("close") >= F.col("start_close")))
        .groupBy("index_name", "peak_date")
        .agg(F.min("trade_date").alias("index_recovery_date"))
    )
    fall = pct_change_rounded(F.col("_end_close"), F.col("start_close"), 2)
    return falls.join(back, ["index_name", "peak_date"], "left").select(
        "peak_date", "trough_date", "recovery_date", "index_name", "start_close", fall.alias("fall_pct"), "index_recovery_date"
    )


def market_cycle_leaders(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Per market phase and sector index: months, months led and mean monthly return.

    A month is ``UP`` if the benchmark didn't fall in it, else ``DOWN``.  An index that ties for
    the lead leads the month too.
    """
    market = monthly_returns_close(index_bars.where(F.col("index_name") == benchmark), "")
    phase = F.when(F.col("month_return_pct") >= 0, "UP").otherwise("DOWN")
    phases = market.select("month_start", phase.alias("phase"))
    leaders = monthly_leaders_close(index_bars, benchmark).select("month_start", F.col("leading_sector").alias("index_name"), F.lit(1).alias("_led"))
    months = monthly_returns_close(index_bars, benchmark).join(phases, "month_start").join(leaders, ["month_start", "index_name"], "left")
    return months.groupBy("phase", "index_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.count("_led").alias("months_led"),
        F.round(F.avg("month_return_pct"), 2).alias("avg_return_pct"),
    )
