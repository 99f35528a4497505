"""The dashboard pages as data, and the stored-analysis run.

Each page returns a dict of named DataFrames and draws nothing; callers
collect or chart what they need.  :func:`page_frame` flattens such a dict
into one long frame (``section, name, trade_date, metric, value``) for
callers that want a single result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens.operators import performance, risk, rotation, series
from sectorlens.operators.series import DateLike
from sectorlens.plans.market import Market

_LONG = "section string, name string, trade_date date, metric string, value double"


def _long(df: DataFrame, section: str, name: Column, metrics: dict[str, Column], trade_date: Column | None = None) -> DataFrame:
    date = trade_date if trade_date is not None else F.lit(None).cast("date")
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in metrics.items()])
    return df.select(
        F.lit(section).alias("section"),
        name.cast("string").alias("name"),
        date.alias("trade_date"),
        F.inline(rows),
    )


def market_overview(market: Market, start: DateLike, end: DateLike) -> dict[str, DataFrame]:
    """Overview page: benchmark return, best and worst sector and the benchmark trend.

    When no index bar falls in ``[start, end]`` the page shows the stock
    counts and the sector summary instead.  Like the page it mirrors, the
    sector figures use the whole history.
    """
    in_range = series.filter_dates(market.index_bars, start, end)
    if in_range.isEmpty():
        return {
            "dataset_counts": series.dataset_counts(market.prices),
            "sector_summary": risk.sector_summary(market.prices),
        }
    return {
        "benchmark_period_return": performance.benchmark_period_return(market.index_bars, market.benchmark, start, end),
        "best_worst_sector": risk.best_worst_sector(risk.sector_summary(market.prices)),
        "benchmark_trend": series.filter_dates(series.benchmark_trend(market.index_bars, market.benchmark), start, end),
    }


def sector_deep_dive(market: Market, sector: str, start: DateLike, end: DateLike) -> dict[str, DataFrame]:
    """Sector page: sector choices, the sector's price trends, performance table, best and worst."""
    in_range = series.filter_dates(market.prices, start, end)
    perf = performance.stock_performance(market.prices, start, end)
    return {
        "sectors": series.list_sectors(market.prices, start, end),
        "sector_prices": series.sector_prices(in_range, sector),
        "stock_performance": perf.where(F.col("sector") == sector),
        "best_worst_performer": performance.best_worst_performer(perf).where(F.col("sector") == sector),
    }


def rotation_report(market: Market, start: DateLike, end: DateLike) -> dict[str, DataFrame]:
    """Rotation page: correlation with the benchmark and monthly leaders in range.

    When no index bar falls in ``[start, end]`` it shows sector volatility
    and average return from the stocks instead.
    """
    in_range = series.filter_dates(market.index_bars, start, end)
    if in_range.isEmpty():
        return {
            "sector_volatility": risk.sector_volatility(market.prices),
            "sector_avg_return": risk.sector_avg_return(market.prices),
        }
    return {
        "benchmark_correlation": risk.benchmark_correlation_in_range(market.index_bars, market.benchmark, start, end),
        "monthly_leaders": rotation.monthly_leaders_sum(in_range, market.benchmark),
    }


def page_frame(page: dict[str, DataFrame]) -> DataFrame:
    """Flatten a page dict into ``section, name, trade_date, metric, value`` rows."""
    parts = []
    for section, df in page.items():
        cols = df.columns
        if section == "benchmark_period_return":
            parts.append(_long(df, section, F.lit("benchmark"), {"period_return_pct": F.col("period_return_pct")}))
        elif section == "best_worst_sector":
            named = df.withColumn("_n", F.concat_ws(":", "position", "sector"))
            parts.append(_long(named, section, F.col("_n"), {"annualized_return_pct": F.col("annualized_return_pct")}))
        elif section == "benchmark_trend":
            parts.append(_long(df, section, F.lit("benchmark"), {"close": F.col("close")}, F.col("trade_date")))
        elif section == "dataset_counts":
            parts.append(_long(df, section, F.lit("prices"), {"stocks": F.col("stocks"), "rows": F.col("rows")}))
        elif section == "sector_summary":
            parts.append(_long(df, section, F.col("sector"), {c: F.col(c) for c in cols if c != "sector"}))
        elif section == "sectors":
            parts.append(_long(df, section, F.col("sector"), {"available": F.lit(1)}))
        elif section == "sector_prices":
            parts.append(_long(df, section, F.col("symbol"), {"close": F.col("close")}, F.col("trade_date")))
        elif section == "stock_performance":
            parts.append(_long(df, section, F.col("symbol"), {"total_return_pct": F.col("total_return_pct"), "annualized_volatility_pct": F.col("annualized_volatility_pct")}))
        elif section == "best_worst_performer":
            parts.append(_long(df.withColumn("_n", F.concat_ws(":", "position", "symbol")), section, F.col("_n"), {"total_return_pct": F.col("total_return_pct")}))
        elif section == "benchmark_correlation":
            parts.append(_long(df, section, F.col("index_name"), {"correlation": F.col("correlation")}))
        elif section == "monthly_leaders":
            parts.append(_long(df, section, F.col("leading_sector"), {"return_pct": F.col("return_pct")}, F.to_date(F.concat(F.col("month"), F.lit("-01")))))
        elif section in ("sector_volatility", "sector_avg_return"):
            parts.append(_long(df, section, F.col("sector"), {c: F.col(c) for c in cols if c != "sector"}))
        else:
            raise ValueError(f"unknown page section {section!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STORED_ANALYSES = (
    "rolling_returns",
    "sector_risk_return",
    "best_worst_in_sector",
    "range_drawdown",
    "benchmark_correlation",
    "monthly_leaders_close",
)


def stored_analyses(market: Market, start: DateLike, end: DateLike) -> dict[str, DataFrame]:
    """The six stored analyses over ``market``'s tables."""
    return {
        "rolling_returns": performance.rolling_returns(market.stock_bars, "symbol"),
        "sector_risk_return": risk.sector_risk_return(market.prices),
        "best_worst_in_sector": performance.best_worst_in_sector(market.prices),
        "range_drawdown": risk.range_drawdown(market.index_bars, start, end),
        "benchmark_correlation": risk.benchmark_correlation(market.index_bars, market.benchmark),
        "monthly_leaders_close": rotation.monthly_leaders_close(market.index_bars, market.benchmark),
    }


def save_analyses(spark: SparkSession, analyses: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each analysis as Parquet under ``out_dir``; returns ``analysis, rows, path``."""
    rows = []
    for name, df in analyses.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "analysis string, rows bigint, path string")


# How each analysis is listed when shown: (column, direction) sort keys.
DISPLAY_ORDER = {
    "rolling_returns": [("symbol", "asc"), ("trade_date", "asc")],
    "index_rolling_returns": [("index_name", "asc"), ("trade_date", "asc")],
    "sector_risk_return": [("approx_annualized_return_pct", "desc"), ("sector", "asc")],
    "sector_summary": [("annualized_return_pct", "desc"), ("sector", "asc")],
    "best_worst_in_sector": [("sector", "asc"), ("flag", "asc"), ("symbol", "asc")],
    "range_drawdown": [("max_drawdown_pct", "asc"), ("index_name", "asc")],
    "benchmark_correlation": [("correlation", "desc"), ("index_name", "asc")],
    "benchmark_correlation_in_range": [("index_name", "asc")],
    "monthly_leaders_close": [("month_start", "asc"), ("leading_sector", "asc")],
    "monthly_leaders_sum": [("month", "asc")],
    "stock_performance": [("total_return_pct", "desc"), ("symbol", "asc")],
    "with_sector": [("trade_date", "asc"), ("symbol", "asc")],
    "index_prices": [("trade_date", "asc"), ("index_name", "asc")],
    "list_sectors": [("sector", "asc")],
}


def display_order(name: str, df: DataFrame) -> DataFrame:
    """``df`` sorted the way analysis ``name`` is listed; NULL figures go last.

    Only for display: sorting is a global range shuffle, so pipelines that
    feed further work should leave results unsorted.
    """
    keys = [
        F.asc_nulls_last(c) if way == "asc" else F.desc_nulls_last(c) for c, way in DISPLAY_ORDER[name]
    ]
    return df.orderBy(*keys)
