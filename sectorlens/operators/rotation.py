"""Sector rotation: monthly index returns, monthly leaders and leadership changes.

Two monthly returns exist: close-to-close inside the month (the first bar's
move into the month is not counted) and the plain sum of stored daily
returns.  They can name different leaders, so both are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sectorlens.functions.numeric import pct_change_double, pct_change_rounded
from sectorlens.operators.series import sector_indices

SUM_TYPE = DecimalType(18, 4)


def _monthly_close_frame(index_bars: DataFrame, benchmark: str) -> DataFrame:
    month = F.trunc("trade_date", "month").alias("month_start")
    ends = (
        sector_indices(index_bars, benchmark)
        .groupBy("index_name", month)
        .agg(
            F.min_by("close", "trade_date").alias("_first"),
            F.max_by("close", "trade_date").alias("_last"),
        )
    )
    return ends.select(
        "index_name",
        "month_start",
        pct_change_double(F.col("_last"), F.col("_first")).alias("month_return_pct"),
        pct_change_rounded(F.col("_last"), F.col("_first"), 2).alias("_return_2"),
    )


def monthly_returns_close(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Per sector index and month: ``(last close / first close - 1) * 100`` inside the month."""
    return _monthly_close_frame(index_bars, benchmark).select(
        "index_name", "month_start", "month_return_pct"
    )


def monthly_leaders_close(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Per month, every index whose close-to-close return equals the month's best.

    The month's best comes from a grouped aggregate joined back (one row per
    month), not from a window over the month's rows.
    """
    monthly = _monthly_close_frame(index_bars, benchmark)
    best = monthly.groupBy("month_start").agg(F.max("month_return_pct").alias("_best"))
    return (
        monthly.join(best, "month_start", "inner")
        .where(F.col("month_return_pct") == F.col("_best"))
        .select(
            "month_start",
            F.col("index_name").alias("leading_sector"),
            F.col("_return_2").alias("return_pct"),
        )
    )


def monthly_returns_sum(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Per sector index and ``yyyy-MM``: exact sum of stored daily returns (0 when all NULL)."""
    month = F.date_format("trade_date", "yyyy-MM").alias("month")
    total = F.coalesce(F.sum("daily_return_pct"), F.lit(0)).cast(SUM_TYPE)
    return (
        sector_indices(index_bars, benchmark)
        .groupBy("index_name", month)
        .agg(total.alias("month_return_pct"))
    )


def monthly_leaders_sum(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Per month, the single index with the highest summed return; ties go to the first name."""
    monthly = monthly_returns_sum(index_bars, benchmark)
    ret, name = F.col("month_return_pct"), F.col("index_name")
    picks = monthly.groupBy("month").agg(
        F.min_by(F.struct(name.alias("leading_sector"), ret.alias("return_pct")), F.struct(-ret, name)).alias("p")
    )
    return picks.select("month", "p.leading_sector", "p.return_pct")


def leadership_changes(leaders: DataFrame) -> DataFrame:
    """Months whose leader differs from the leader of the nearest earlier month.

    ``leaders`` has one row per calendar month (``month``, ``leading_sector``),
    so the ordered window over it holds at most twelve rows per year of
    history whatever the data volume.
    """
    w = Window.orderBy("month")
    prev = leaders.select(
        "month", F.lag("leading_sector").over(w).alias("previous_leader"), "leading_sector"
    )
    return prev.where(
        F.col("previous_leader").isNotNull() & (F.col("previous_leader") != F.col("leading_sector"))
    )


def leader_streaks(leaders: DataFrame) -> DataFrame:
    """Runs of neighbouring months with the same leader: who, first and last month, number of months.

    Months missing from ``leaders`` don't end a run.  Like :func:`leadership_changes`, the
    ordered windows see one row per month.
    """
    w = Window.orderBy("month")
    new = F.coalesce(F.lag("leading_sector").over(w) != F.col("leading_sector"), F.lit(True)).cast("int")
    runs = leaders.select("month", "leading_sector", new.alias("_new")).withColumn("_run", F.sum("_new").over(w))
    return (
        runs.groupBy("_run", "leading_sector")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months"))
        .drop("_run")
    )


def sector_month_heatmap(index_bars: DataFrame, benchmark: str) -> DataFrame:
    """Month by sector-index grid of close-to-close monthly returns rounded to 2 places.

    One row per month and one column per sector index; a cell is NULL when
    the index has no bar that month.
    """
    monthly = _monthly_close_frame(index_bars, benchmark)
    return monthly.groupBy("month_start").pivot("index_name").agg(F.first("_return_2"))
