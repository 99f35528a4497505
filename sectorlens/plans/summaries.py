"""Results that put several analyses together: the memo, the pages as they open, listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sectorlens.operators import performance, risk, rotation, series
from sectorlens.operators.series import DateLike
from sectorlens.plans.market import Market
from sectorlens.plans.reports import display_order, stored_analyses

#: A row's number within its partition, in the low bits of monotonically_increasing_id.
_ROW_BITS = 33


def figures(df: DataFrame, *keep: Column) -> DataFrame:
    """``keep``, ``label, metric, value``: a row for every numeric column of every row.

    ``label`` joins the other columns by ``|``; NULL counts as empty text there.  Columns
    whose names start with ``_`` are left out.
    """
    shown = [f for f in df.schema if not f.name.startswith("_")]
    numeric = [f.name for f in shown if isinstance(f.dataType, NumericType)]
    named = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in shown if f.name not in numeric]
    values = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric])
    return df.select(*keep, F.concat_ws("|", *named).alias("label"), F.inline(values))


def _stacked(parts: dict[str, DataFrame], name: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select(F.lit(key).alias(name), "*") for key, df in parts.items()])


def dashboard_pages(market: Market) -> DataFrame:
    """Data of all pages over the whole history: ``section, label, metric, value``.

    Without index bars, stock counts and sector figures stand in for the benchmark's.
    """
    prices, indices, benchmark = market.prices, market.index_bars, market.benchmark
    bounds = series.date_bounds(indices, prices).first()
    start, end = bounds or (None, None)
    summary = risk.sector_summary(prices)
    if bounds and not indices.isEmpty():
        sections = {
            "benchmark_period_return": performance.benchmark_period_return(indices, benchmark, start, end),
            "best_worst_sector": risk.best_worst_sector(summary),
            "benchmark_trend": series.benchmark_trend(indices, benchmark),
            "benchmark_correlation_in_range": risk.benchmark_correlation_in_range(indices, benchmark, start, end),
            "monthly_leaders_sum": rotation.monthly_leaders_sum(indices, benchmark),
        }
    else:
        sections = {
            "dataset_counts": series.dataset_counts(prices),
            "sector_summary": summary,
            "sector_volatility": risk.sector_volatility(prices),
            "sector_avg_return": risk.sector_avg_return(prices),
        }
    stocks = performance.stock_performance(prices, start, end)
    sections |= {
        "stock_performance": stocks,
        "best_worst_performer": performance.best_worst_performer(stocks),
        "sector_prices": series.filter_dates(prices, start, end).select("symbol", "trade_date", "close"),
    }
    pages = _stacked({name: figures(df) for name, df in sections.items()}, "section")
    return pages if bounds else pages.limit(0)


def save_listing(name: str, df: DataFrame, path: str) -> DataFrame:
    """Write analysis ``name`` to ``path`` in its listing order; its rows with their ``_position`` from 1.

    Sorting leaves every task a stretch of the listing; a row's position is its place in
    the stretch plus the rows of the stretches before, so no task sees all rows.
    """
    display_order(name, df).withColumn("_place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    saved = df.sparkSession.read.parquet(path).withColumn("_stretch", F.shiftright("_place", _ROW_BITS))
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition.
    stretches = saved.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_n"))
    before = stretches.select("_stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return saved.join(F.broadcast(before), "_stretch").withColumn("_position", F.col("_before") + place + 1).select(*df.columns, "_position")


def analysis_listings(market: Market, start: DateLike, end: DateLike, out_dir: str) -> DataFrame:
    """Save the stored analyses in listing order: ``analysis, position, label, metric, value``."""
    parts = {
        name: figures(save_listing(name, df, f"{out_dir}/{name}"), F.col("_position").alias("position"))
        for name, df in stored_analyses(market, start, end).items()
    }
    return _stacked(parts, "analysis")


def _first_by(order: list[Column], **columns: str) -> Column:
    """The named columns of the row that comes first in ``order``."""
    return F.min_by(F.struct(*[F.col(c).alias(name) for name, c in columns.items()]), F.struct(*order))


def findings_memo(market: Market, start: DateLike, end: DateLike) -> DataFrame:
    """One row with the headline findings; ``start`` and ``end`` bound the correction.

    Ties go to the name that sorts first; a finding without a candidate is NULL.
    """
    prices, indices, benchmark = market.prices, market.index_bars, market.benchmark
    bounds = series.date_bounds(indices, prices).agg(F.max("min_date").alias("period_start"), F.max("max_date").alias("period_end"))
    best = risk.sector_risk_return(prices).where("return_to_risk_ratio is not null").agg(
        _first_by(
            [-F.col("return_to_risk_ratio"), F.col("sector")],
            best_sector="sector",
            best_return_pct="approx_annualized_return_pct",
            best_volatility_pct="annualized_volatility_pct",
        ).alias("a")
    )
    lagging = risk.sector_excess_return(prices, indices, benchmark).where("excess_return_pct is not null").agg(
        _first_by([F.col("excess_return_pct"), F.col("sector")], lagging_sector="sector", lagging_excess_pct="excess_return_pct").alias("a")
    )
    falls = risk.range_drawdown(indices, start, end).where((F.col("index_name") != benchmark) & F.col("max_drawdown_pct").isNotNull())
    falls = falls.join(risk.benchmark_correlation(indices, benchmark), "index_name", "left")
    fall, name = F.col("max_drawdown_pct"), F.col("index_name")
    hit = falls.agg(
        _first_by([fall, name], hardest_hit_index="index_name", hardest_hit_pct="max_drawdown_pct").alias("a"),
        _first_by([-fall, name], defensive_index="index_name", defensive_pct="max_drawdown_pct", defensive_correlation="correlation").alias("b"),
    )
    changes = rotation.leadership_changes(rotation.monthly_leaders_sum(indices, benchmark))
    latest = changes.withColumnsRenamed({"month": "rotation_month", "previous_leader": "rotated_from", "leading_sector": "rotated_to"})
    latest = latest.agg(F.max(F.struct("rotation_month", "rotated_from", "rotated_to")).alias("a"))
    flagged = performance.basket_best_worst_stock(prices)
    notable = flagged.agg(
        *[
            F.min(F.when(F.col("flag") == flag.upper(), F.struct(F.col("symbol").alias(f"{flag}_stock"), F.col("total_return_pct").alias(f"{flag}_stock_pct")))).alias(flag)
            for flag in ("best", "worst")
        ]
    )
    # Every part is an aggregate without keys: exactly one row.
    parts = [bounds, best.select("a.*"), lagging.select("a.*"), hit.select("a.*", "b.*"), latest.select("a.*"), notable.select("best.*", "worst.*")]
    return reduce(lambda left, right: left.crossJoin(F.broadcast(right)), parts)
