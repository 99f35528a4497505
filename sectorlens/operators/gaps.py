"""Stretches of trading days that series lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_ranges(bars: DataFrame, benchmark: str) -> DataFrame:
    """Runs of trading days without a bar, after each series' first bar.

    ``bars`` has ``kind`` (``stock`` or ``index``), ``series_name`` and ``trade_date``.  Trading days
    are the benchmark's; they are numbered, so a run is a jump between the numbers of two
    successive bars.  Windows over days see one row per date.
    """
    is_benchmark = (F.col("kind") == "index") & (F.col("series_name") == benchmark)
    days = bars.groupBy("trade_date").agg(F.max(is_benchmark).alias("_trading"))
    by_date = Window.orderBy("trade_date")
    days = days.withColumn("_day", F.count_if("_trading").over(by_date))
    days = days.withColumn("_days", F.max("_day").over(by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))

    series = Window.partitionBy("kind", "series_name").orderBy("trade_date")
    first = F.lag("trade_date").over(series).isNull()
    known = bars.where(~is_benchmark).join(days, "trade_date").withColumn("_first", first).where("_first or _trading")
    runs = known.withColumn("_next", F.coalesce(F.lead("_day").over(series), F.col("_days") + 1)).where("_next - _day > 1")

    numbered = days.where("_trading")
    begin = numbered.select((F.col("_day") - 1).alias("_day"), F.col("trade_date").alias("first_missing"))
    end = numbered.select((F.col("_day") + 1).alias("_next"), F.col("trade_date").alias("last_missing"))
    runs = runs.select("kind", "series_name", "_day", "_next").join(begin, "_day").join(end, "_next")
    return runs.select("kind", "series_name", "first_missing", "last_missing", (F.col("_next") - F.col("_day") - 1).alias("days"))
