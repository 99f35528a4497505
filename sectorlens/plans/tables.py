"""Publishing the three market tables and querying them with SQL.

A load writes all three tables into the version that isn't published, checks the
constraints on what was written, and only then publishes it.  Readers always open the
published version, so the three tables are replaced together or not at all, and a
failed check leaves them untouched.  There are two versions at most
(see :mod:`sectorlens.plans.workspace`).

Layout under ``out_dir``::

    _versions/<version>/stock_master/
    _versions/<version>/daily_prices/
    _versions/<version>/sector_index_prices/
    _commits/<version>/          one-row JSON marker
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens.operators.quality import check_constraints
from sectorlens.plans.market import Market, StoredMarket
from sectorlens.plans.workspace import current_copy, path_exists, publish_copy, remove_own_folder, spare_copy
from sectorlens.schemas import DAILY_PRICES, SECTOR_INDEX_PRICES, STOCK_MASTER
from sectorlens.sources.sinks import read_processed_csv

TABLES = ("stock_master", "daily_prices", "sector_index_prices")


def _frames(market: Market) -> dict[str, DataFrame]:
    return {
        "stock_master": market.master,
        # Clustered by series and date so Parquet statistics prune date and symbol filters.
        "daily_prices": market.stock_bars.sortWithinPartitions("symbol", "trade_date"),
        "sector_index_prices": market.index_bars.sortWithinPartitions("index_name", "trade_date"),
    }


def latest_version(spark: SparkSession, out_dir: str) -> str | None:
    """The published version under ``out_dir``, or None."""
    return current_copy(spark, out_dir)


def read_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The three published tables."""
    version = latest_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"no published market tables under {out_dir}")
    return {t: spark.read.parquet(f"{out_dir}/_versions/{version}/{t}") for t in TABLES}


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def stored_market(spark: SparkSession, out_dir: str, benchmark: str) -> StoredMarket:
    t = read_tables(spark, out_dir)
    return StoredMarket(t["daily_prices"], t["sector_index_prices"], t["stock_master"], benchmark)


def load_market_tables(spark: SparkSession, market: Market, out_dir: str) -> DataFrame:
    """Full refresh of the three tables after constraint checks.

    Returns ``table_name, rows``: rows written per table, or 0 for every
    table when any check fails (then nothing is published and the staged
    version this call wrote is removed).  On success the three tables are
    registered for SQL.
    """
    version = spare_copy(spark, out_dir)
    stage = f"{out_dir}/_versions/{version}"
    for name, df in _frames(market).items():
        df.write.mode("overwrite").parquet(f"{stage}/{name}")
    written = {t: spark.read.parquet(f"{stage}/{t}") for t in TABLES}
    checks = check_constraints(written["stock_master"], written["daily_prices"], written["sector_index_prices"])
    broken = checks.where(F.col("violations") > 0).count()
    if broken:
        remove_own_folder(spark, stage)
        rows = {t: 0 for t in TABLES}
    else:
        publish_copy(spark, out_dir, version)
        register_tables(written)
        rows = {t: written[t].count() for t in TABLES}
    return spark.createDataFrame(
        [(t, rows[t]) for t in TABLES], "table_name string, rows bigint"
    )


def load_processed_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the three tables from their CSV folders under ``csv_dir``, with control totals.

    Returns ``table_name, rows, close_total``.  A missing ``sector_index_prices`` folder
    stands for an empty table.  When a constraint is broken nothing is published, and rows
    are 0 and totals NULL.
    """
    schemas = dict(zip(TABLES, (STOCK_MASTER, DAILY_PRICES, SECTOR_INDEX_PRICES), strict=True))
    read = {
        name: spark.createDataFrame([], schema)
        if name == "sector_index_prices" and not path_exists(spark, f"{csv_dir}/{name}")
        else read_processed_csv(spark, f"{csv_dir}/{name}", schema)
        for name, schema in schemas.items()
    }
    market = StoredMarket(read["daily_prices"], read["sector_index_prices"], read["stock_master"])
    rows = {r["table_name"]: r["rows"] for r in load_market_tables(spark, market, out_dir).collect()}
    totals = dict.fromkeys(TABLES)
    if any(rows.values()):
        published = read_tables(spark, out_dir)
        for name in ("daily_prices", "sector_index_prices"):
            totals[name] = published[name].agg(F.sum("close")).first()[0]
    return spark.createDataFrame(
        [(t, rows[t], totals[t]) for t in TABLES], "table_name string, rows bigint, close_total decimal(22,2)"
    )


def run_sql(spark: SparkSession, out_dir: str, sql: str) -> DataFrame:
    """Run ``sql`` over the published tables, registered under their names."""
    register_tables(read_tables(spark, out_dir))
    return spark.sql(sql)
