"""sectorlens: equity and sector-index analytics on Spark.

The library turns landed per-instrument CSV files (kept as one row per line)
into typed, validated daily-bar tables and answers performance, risk and
sector-rotation questions over them.  Every function takes and returns Spark
DataFrames built from Spark's own column expressions, so the same code runs on
a laptop and on a cluster.

Layout:

* ``sectorlens.functions`` - column expressions (CSV field splitting, strict
  date and number parsing, exact percentage changes and rounding).
* ``sectorlens.sources`` - readers of landed lines and the stock master,
  sinks for processed CSV and the published market tables.
* ``sectorlens.operators`` - cleaning, series helpers, performance, risk,
  rotation and data-quality operators.
* ``sectorlens.plans`` - end-to-end jobs over a data folder and the dashboard
  pages expressed as data.
* ``sectorlens.streaming`` - incremental ingest of landed lines.
"""

__version__ = "0.1.0"

BENCHMARK = "TALMAR 50"
"""Default name of the broad-market benchmark index."""

TRADING_DAYS_PER_YEAR = 252
"""Periods per year used to annualise daily figures."""
