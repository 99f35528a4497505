"""End-to-end jobs: each reads a data folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with
defaults, reads the landed tables under ``data_dir`` (``stock_lines``,
``index_lines``, ``listings``, ``tracked_indices`` as Parquet), cleans what
it needs and runs one analysis.  Jobs that write output take ``out_dir``; by default
each has one folder per data folder under the session's shared working root.  A
run replaces what the run before it wrote there (see :mod:`sectorlens.plans.workspace`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens import BENCHMARK
from sectorlens.operators import adjustments, clean, cycles, gaps, performance, risk, rotation, series, trading
from sectorlens.operators.quality import check_constraints as _check_constraints
from sectorlens.plans import refresh, reports, summaries, tables
from sectorlens.plans.market import Market, MarketSources, StagedMarket
from sectorlens.plans.workspace import output_dir, publish_copy, replace_table, spare_copy
from sectorlens.sources import landed, sinks
from sectorlens.sources.master import index_master_coverage as _index_master_coverage
from sectorlens.sources.master import pending_series as _pending_series
from sectorlens.sources.master import stock_master_table as _stock_master_table

# The market correction of early 2020: the window of the drawdown analyses.
CORRECTION_WINDOW = ("2020-01-01", "2020-06-30")
# Default date range of the dashboard pages and the in-range analyses.
REVIEW_WINDOW = ("2022-03-01", "2022-08-31")
# Default sector of the sector page.
DEEP_DIVE_SECTOR = "Banking"


def _market(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> Market:
    return Market.read(spark, data_dir, benchmark)


def _staged_market(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> Market:
    """For jobs that use a cleaned table more than once."""
    return StagedMarket.read(spark, data_dir, benchmark)


# --- Ingest: reading, typing and cleaning landed files -------------------------------


def read_stock_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed stock data line under its own header, values untyped."""
    src = MarketSources.read(spark, data_dir)
    raw = landed.read_series_files(src.stock_lines, landed.STOCKS, on_missing="keep")
    return raw.drop("line_text")


def read_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed index data line under its own header; unusable copies skipped."""
    src = MarketSources.read(spark, data_dir)
    raw = landed.read_series_files(src.index_lines, landed.INDICES, on_missing="skip")
    return raw.drop("line_text")


def file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised header layout of every landed stock and index file copy."""
    src = MarketSources.read(spark, data_dir)
    return landed.file_headers(src.stock_lines, src.index_lines)


def skipped_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index file copies whose header lacks a required column, with the missing names."""
    src = MarketSources.read(spark, data_dir)
    return landed.skipped_copies(src.index_lines, landed.INDICES)


def coerce_bar_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock data line typed; unparsable values become NULL."""
    src = MarketSources.read(spark, data_dir)
    return clean.typed_lines(src.stock_lines, landed.STOCKS, on_missing="keep").drop("line_text")


def invalid_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock data lines dropped by cleaning, with the reason."""
    src = MarketSources.read(spark, data_dir)
    typed = clean.typed_lines(src.stock_lines, landed.STOCKS, on_missing="keep")
    return clean.invalid_bar_lines(typed, landed.STOCKS)


def invalid_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index data lines dropped by cleaning, with the reason (skipped copies excluded)."""
    src = MarketSources.read(spark, data_dir)
    typed = clean.typed_lines(src.index_lines, landed.INDICES, on_missing="skip")
    return clean.invalid_bar_lines(typed, landed.INDICES)


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving line per stock and date, with the number of candidates."""
    src = MarketSources.read(spark, data_dir)
    bars = clean.deduped_bars(src.stock_lines, landed.STOCKS, on_missing="keep")
    return bars.select("symbol", "trade_date", "landed_at", "line_no", "candidates")


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock bars whose deliveries disagree, with the first and final close."""
    src = MarketSources.read(spark, data_dir)
    valid = clean.valid_bars(src.stock_lines, landed.STOCKS, on_missing="keep")
    return clean.revised_bars(valid, landed.STOCKS)


def clean_stock_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed ``daily_prices`` table under ``out_dir`` and return it.

    A stock file copy whose header lacks a required column fails the job.
    """
    out_dir = out_dir or output_dir(spark, data_dir, "cleaned")
    bars = _market(spark, data_dir).stock_bars.sortWithinPartitions("symbol", "trade_date")
    return replace_table(spark, bars, f"{out_dir}/daily_prices")


def clean_index_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed ``sector_index_prices`` table and the skipped-copy report; return the table.

    Copies whose header lacks a required column are written, with the
    missing names, to ``skipped_index_files`` beside the table.
    """
    out_dir = out_dir or output_dir(spark, data_dir, "cleaned")
    src = MarketSources.read(spark, data_dir)
    replace_table(spark, landed.skipped_copies(src.index_lines, landed.INDICES), f"{out_dir}/skipped_index_files")
    bars = Market(src).index_bars.sortWithinPartitions("index_name", "trade_date")
    return replace_table(spark, bars, f"{out_dir}/sector_index_prices")


def clean_stock_bars_dedupe_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """``daily_prices`` in the original order: returns per landed copy, dedupe after."""
    src = MarketSources.read(spark, data_dir)
    return clean.clean_stock_bars_dedupe_after(src.stock_lines)


def stock_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned stock bar with its previous close and masked daily return."""
    src = MarketSources.read(spark, data_dir)
    bars = clean.deduped_bars(src.stock_lines, landed.STOCKS, on_missing="error")
    return clean.daily_return_steps(bars, "symbol")


def masked_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock bars whose move from the previous bar exceeded 50% and was masked."""
    src = MarketSources.read(spark, data_dir)
    bars = clean.deduped_bars(src.stock_lines, landed.STOCKS, on_missing="error")
    return clean.masked_moves(bars, "symbol")


def stock_master_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stock master, verbatim, as the ``stock_master`` table and return it."""
    out_dir = out_dir or output_dir(spark, data_dir, "cleaned")
    master = _stock_master_table(MarketSources.read(spark, data_dir).listings)
    return replace_table(spark, master, f"{out_dir}/stock_master")


def pending_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks and indices of the universe that have no landed file yet."""
    src = MarketSources.read(spark, data_dir)
    return _pending_series(src.listings, src.tracked_indices, src.stock_lines, src.index_lines)


def index_master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked index the number of landed copies, of skipped ones and of cleaned bars."""
    m = _market(spark, data_dir)
    return _index_master_coverage(m.sources.tracked_indices, m.sources.index_lines, m.index_bars)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the ten table constraints over freshly cleaned tables."""
    m = _market(spark, data_dir)
    return _check_constraints(m.master, m.stock_bars, m.index_bars)


def load_market_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, check and publish the three tables together; rows written per table."""
    out_dir = out_dir or output_dir(spark, data_dir, "market_tables")
    return tables.load_market_tables(spark, _market(spark, data_dir), out_dir)


def write_processed_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both cleaned tables as CSV folders; rows written per folder."""
    out_dir = out_dir or output_dir(spark, data_dir, "processed_csv")
    m = _market(spark, data_dir)
    return sinks.write_cleaned_tables(spark, m.stock_bars, m.index_bars, out_dir)


def load_processed_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand the cleaned tables and the stock master over as CSV, load them from there and report totals."""
    out_dir = out_dir or output_dir(spark, data_dir, "csv_load")
    m = _market(spark, data_dir)
    sinks.write_cleaned_tables(spark, m.stock_bars, m.index_bars, f"{out_dir}/csv")
    sinks.write_processed_csv(m.master, f"{out_dir}/csv/stock_master")
    return tables.load_processed_csv(spark, f"{out_dir}/csv", f"{out_dir}/tables")


def scheduled_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Bring both price tables under ``out_dir`` up to date and report what each landing day changed.

    A later call applies only the days that landed since; the report covers all days so far.
    """
    out_dir = out_dir or output_dir(spark, data_dir, "refresh")
    src = MarketSources.read(spark, data_dir)
    changes = []
    for name, lines, layout in (
        ("daily_prices", src.stock_lines, landed.STOCKS),
        ("sector_index_prices", src.index_lines, landed.INDICES),
    ):
        refresh.refresh_table(spark, lines, layout, f"{out_dir}/{name}", until)
        changes.append(refresh.refresh_report(spark, f"{out_dir}/{name}").withColumn("table_name", F.lit(name)))
    columns = ["refresh_date", "table_name", "copies", "new_bars", "revised_bars"]
    return changes[0].unionByName(changes[1]).select(*columns)


DEFAULT_SQL = """
SELECT 'stock_master' AS table_name, COUNT(*) AS rows FROM stock_master
UNION ALL SELECT 'daily_prices', COUNT(*) FROM daily_prices
UNION ALL SELECT 'sector_index_prices', COUNT(*) FROM sector_index_prices
"""


def run_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run ``sql`` with the three cleaned tables registered under their names."""
    m = _staged_market(spark, data_dir)
    tables.register_tables(
        {"stock_master": m.master, "daily_prices": m.stock_bars, "sector_index_prices": m.index_bars}
    )
    return spark.sql(sql)


# --- Series views ----------------------------------------------------------------------


def with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned stock bars of listed symbols with their sector."""
    return _market(spark, data_dir).prices


def bars_in_range(spark: SparkSession, data_dir: str, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1]) -> DataFrame:
    """Sector-tagged stock bars in a date range, stored returns kept."""
    return series.filter_dates(_market(spark, data_dir).prices, start, end)


def benchmark_trend(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    m = _market(spark, data_dir, benchmark)
    return series.benchmark_trend(m.index_bars, benchmark)


def sector_index_series(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    m = _market(spark, data_dir, benchmark)
    return series.sector_index_series(m.index_bars, benchmark)


def sector_prices(spark: SparkSession, data_dir: str, sector: str = DEEP_DIVE_SECTOR) -> DataFrame:
    return series.sector_prices(_market(spark, data_dir).prices, sector)


def index_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.index_prices(_market(spark, data_dir).index_bars)


def align_to_benchmark(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    m = _market(spark, data_dir, benchmark)
    return series.align_to_benchmark(m.index_bars, benchmark)


def endpoint_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date and close of every cleaned stock."""
    ends = series.endpoint_closes(_market(spark, data_dir).stock_bars, ["symbol"])
    return ends.select("symbol", "first_date", "first_close", "last_date", "last_close")


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.dataset_counts(_market(spark, data_dir).prices)


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.approx_dataset_counts(_market(spark, data_dir).prices)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _market(spark, data_dir)
    return series.date_bounds(m.index_bars, m.prices)


def list_sectors(spark: SparkSession, data_dir: str, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1]) -> DataFrame:
    return series.list_sectors(_market(spark, data_dir).prices, start, end)


# --- Performance -------------------------------------------------------------------------


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 30- and 90-bar returns of every stock bar."""
    return performance.rolling_returns(_market(spark, data_dir).stock_bars, "symbol")


def index_rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 30- and 90-bar returns of every index bar."""
    return performance.rolling_returns(_market(spark, data_dir).index_bars, "index_name")


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.total_returns(_market(spark, data_dir).prices)


def best_worst_in_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.best_worst_in_sector(_market(spark, data_dir).prices)


def basket_best_worst_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.basket_best_worst_stock(_market(spark, data_dir).prices)


def stock_performance(spark: SparkSession, data_dir: str, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1]) -> DataFrame:
    return performance.stock_performance(_market(spark, data_dir).prices, start, end)


def best_worst_performer(spark: SparkSession, data_dir: str, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1]) -> DataFrame:
    perf = performance.stock_performance(_market(spark, data_dir).prices, start, end)
    return performance.best_worst_performer(perf)


def benchmark_period_return(
    spark: SparkSession, data_dir: str, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1], benchmark: str = BENCHMARK
) -> DataFrame:
    m = _market(spark, data_dir, benchmark)
    return performance.benchmark_period_return(m.index_bars, benchmark, start, end)


def adjusted_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned stock bar with its close adjusted for later splits and dividends."""
    m = _market(spark, data_dir)
    return adjustments.adjusted_bars(m.stock_bars, m.sources.corporate_actions, series.series_pieces(m.sources.stock_lines))


def adjusted_stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total return and deepest fall of every listed stock, splits and dividends included."""
    return adjustments.adjusted_performance(adjusted_stock_bars(spark, data_dir), _market(spark, data_dir).master)


def split_notice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large moves nobody announced as splits, and split notices that the prices don't show."""
    m = _market(spark, data_dir)
    return adjustments.split_notice_audit(m.stock_bars, m.sources.corporate_actions, series.series_pieces(m.sources.stock_lines))


def stock_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the past year's leading stocks keep leading in the next month."""
    return trading.momentum_backtest(adjusted_stock_bars(spark, data_dir))


def sector_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where trading moves between sectors: traded value with all subtotals."""
    m = _market(spark, data_dir)
    return trading.sector_traded_value(m.stock_bars, m.master)


def missing_bar_ranges(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Stretches of trading days to download again, per stock and index."""
    m = _staged_market(spark, data_dir, benchmark)
    stocks = m.stock_bars.select(F.lit("stock").alias("kind"), F.col("symbol").alias("series_name"), "trade_date")
    indices = m.index_bars.select(F.lit("index").alias("kind"), F.col("index_name").alias("series_name"), "trade_date")
    return gaps.missing_ranges(stocks.unionByName(indices), benchmark)


# --- Risk ---------------------------------------------------------------------------------


def sector_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.sector_risk_return(_market(spark, data_dir).prices)


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.sector_summary(_market(spark, data_dir).prices)


def best_worst_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.best_worst_sector(risk.sector_summary(_market(spark, data_dir).prices))


def sector_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.sector_volatility(_market(spark, data_dir).prices)


def sector_avg_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.sector_avg_return(_market(spark, data_dir).prices)


def sector_excess_return(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    m = _market(spark, data_dir, benchmark)
    return risk.sector_excess_return(m.prices, m.index_bars, benchmark)


def range_drawdown(spark: SparkSession, data_dir: str, start: str = CORRECTION_WINDOW[0], end: str = CORRECTION_WINDOW[1]) -> DataFrame:
    return risk.range_drawdown(_market(spark, data_dir).index_bars, start, end)


def running_peak(spark: SparkSession, data_dir: str, start: str = CORRECTION_WINDOW[0], end: str = CORRECTION_WINDOW[1]) -> DataFrame:
    return risk.running_peak(_market(spark, data_dir).index_bars, start, end)


def true_drawdown_recovery(spark: SparkSession, data_dir: str, start: str = CORRECTION_WINDOW[0], end: str = CORRECTION_WINDOW[1]) -> DataFrame:
    return risk.true_drawdown_recovery(_market(spark, data_dir).index_bars, start, end)


def benchmark_correlation(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    m = _market(spark, data_dir, benchmark)
    return risk.benchmark_correlation(m.index_bars, benchmark)


def benchmark_correlation_in_range(
    spark: SparkSession, data_dir: str, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1], benchmark: str = BENCHMARK
) -> DataFrame:
    m = _market(spark, data_dir, benchmark)
    return risk.benchmark_correlation_in_range(m.index_bars, benchmark, start, end)


def defensive_sectors(
    spark: SparkSession, data_dir: str, start: str = CORRECTION_WINDOW[0], end: str = CORRECTION_WINDOW[1], benchmark: str = BENCHMARK
) -> DataFrame:
    m = _market(spark, data_dir, benchmark)
    return risk.defensive_sectors(m.index_bars, benchmark, start, end)


def sector_drawdown_from_stocks(
    spark: SparkSession, data_dir: str, start: str = CORRECTION_WINDOW[0], end: str = CORRECTION_WINDOW[1]
) -> DataFrame:
    """How far equal-weight sector portfolios fell in a correction, beside the sectors' indices."""
    m = _staged_market(spark, data_dir)
    return risk.sector_portfolio_drawdown(m.prices, m.index_bars, m.sources.sector_indices, start, end)


def stock_market_beta(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """How strongly every stock moves with the market."""
    m = _staged_market(spark, data_dir, benchmark)
    return trading.stock_market_beta(m.stock_bars, m.index_bars, benchmark)


def market_corrections(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Every correction of the market, and how each index fell and recovered in it."""
    return cycles.market_corrections(_staged_market(spark, data_dir, benchmark).index_bars, benchmark)


# --- Rotation -----------------------------------------------------------------------------


def monthly_returns_close(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    return rotation.monthly_returns_close(_market(spark, data_dir).index_bars, benchmark)


def monthly_leaders_close(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    return rotation.monthly_leaders_close(_market(spark, data_dir).index_bars, benchmark)


def monthly_returns_sum(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    return rotation.monthly_returns_sum(_market(spark, data_dir).index_bars, benchmark)


def monthly_leaders_sum(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    return rotation.monthly_leaders_sum(_market(spark, data_dir).index_bars, benchmark)


def leadership_changes(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    leaders = rotation.monthly_leaders_sum(_market(spark, data_dir).index_bars, benchmark)
    return rotation.leadership_changes(leaders)


def monthly_leader_streaks(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """How long each leading sector index kept the lead."""
    return rotation.leader_streaks(rotation.monthly_leaders_sum(_market(spark, data_dir).index_bars, benchmark))


def sector_month_heatmap(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    return rotation.sector_month_heatmap(_staged_market(spark, data_dir).index_bars, benchmark)


def market_cycle_leaders(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Which sector indices lead in rising and which in falling markets."""
    return cycles.market_cycle_leaders(_staged_market(spark, data_dir, benchmark).index_bars, benchmark)


# --- Pages and the stored-analysis run ----------------------------------------------------


def market_overview(spark: SparkSession, data_dir: str, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1]) -> DataFrame:
    """The overview page as one long frame (see :func:`reports.page_frame`)."""
    return reports.page_frame(reports.market_overview(_staged_market(spark, data_dir), start, end))


def sector_deep_dive(
    spark: SparkSession, data_dir: str, sector: str = DEEP_DIVE_SECTOR, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1]
) -> DataFrame:
    """The sector page as one long frame."""
    return reports.page_frame(reports.sector_deep_dive(_staged_market(spark, data_dir), sector, start, end))


def rotation_report(spark: SparkSession, data_dir: str, start: str = REVIEW_WINDOW[0], end: str = REVIEW_WINDOW[1]) -> DataFrame:
    """The rotation page as one long frame."""
    return reports.page_frame(reports.rotation_report(_staged_market(spark, data_dir), start, end))


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data of all three pages as they open: the data's own date range, every sector."""
    return summaries.dashboard_pages(_staged_market(spark, data_dir))


def findings_memo(spark: SparkSession, data_dir: str, start: str = CORRECTION_WINDOW[0], end: str = CORRECTION_WINDOW[1]) -> DataFrame:
    """The headline findings in one row."""
    return summaries.findings_memo(_staged_market(spark, data_dir), start, end)


def analysis_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, start: str = CORRECTION_WINDOW[0], end: str = CORRECTION_WINDOW[1]
) -> DataFrame:
    """Save the six stored analyses in the order they are shown in, and return them with positions."""
    out_dir = out_dir or output_dir(spark, data_dir, "listings")
    copy = spare_copy(spark, out_dir)
    listings = summaries.analysis_listings(_staged_market(spark, data_dir), start, end, f"{out_dir}/{copy}")
    publish_copy(spark, out_dir, copy)
    return listings


def run_all_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    start: str = CORRECTION_WINDOW[0], end: str = CORRECTION_WINDOW[1], benchmark: str = BENCHMARK,
) -> DataFrame:
    """Load the three tables, run the six stored analyses over them and save each result.

    Returns ``analysis, rows, path``.  The analyses read the published
    tables, so cleaning runs once.
    """
    out_dir = out_dir or output_dir(spark, data_dir, "analyses")
    loaded = tables.load_market_tables(spark, _market(spark, data_dir, benchmark), f"{out_dir}/tables")
    if loaded.where(F.col("rows") > 0).isEmpty():
        raise RuntimeError("market tables failed their constraint checks; nothing analysed")
    stored = tables.stored_market(spark, f"{out_dir}/tables", benchmark)
    return reports.save_analyses(spark, reports.stored_analyses(stored, start, end), f"{out_dir}/results")
