"""The stock master and the download universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.functions.text import file_key
from sectorlens.sources.landed import INDICES, skipped_copies


def stock_master_table(listings: DataFrame) -> DataFrame:
    """``(symbol, sector)`` copied verbatim from the landed stock master.

    No trimming or case folding: labels that differ only by case or a
    trailing space remain distinct sectors.
    """
    return listings.select(F.col("symbol").cast("string"), F.col("sector").cast("string"))


def landed_file_names(lines: DataFrame) -> DataFrame:
    """Distinct file names that have at least one landed line."""
    return lines.select("file_name").distinct()


def pending_series(
    listings: DataFrame,
    tracked_indices: DataFrame,
    stock_lines: DataFrame,
    index_lines: DataFrame,
) -> DataFrame:
    """Stocks and indices of the universe without any landed file: ``kind, series_name``.

    A series counts as landed when any copy of its file (even a truncated or
    unusable one) has a line.  Matching is exact; a stock file is
    ``stock_<symbol>.csv`` and an index file ``index_<name>.csv`` with spaces
    written as ``_``.  Files outside the universe are ignored.
    """
    stock_files = landed_file_names(stock_lines)
    index_files = landed_file_names(index_lines)
    stocks = listings.select(
        F.lit("stock").alias("kind"),
        F.col("symbol").alias("series_name"),
        F.concat(F.lit("stock_"), F.col("symbol"), F.lit(".csv")).alias("file_name"),
    ).join(stock_files, "file_name", "left_anti")
    indices = tracked_indices.select(
        F.lit("index").alias("kind"),
        F.col("index_name").alias("series_name"),
        F.concat(F.lit("index_"), F.translate("index_name", " ", "_"), F.lit(".csv")).alias(
            "file_name"
        ),
    ).join(index_files, "file_name", "left_anti")
    return stocks.unionByName(indices).select("kind", "series_name")


def index_master_coverage(tracked_indices: DataFrame, index_lines: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Per tracked index ``copies``, ``skipped_copies`` and ``bars``; 0 where nothing landed.

    Names match exactly; copies of indices that aren't tracked are ignored.
    """
    name = file_key(F.col("file_name"), INDICES.prefix, INDICES.underscore_to_space).alias("index_name")

    def counted(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy("index_name").agg(F.count(F.lit(1)).alias(column))

    copies = index_lines.select("file_name", "landed_at").distinct().select(name)
    skipped = skipped_copies(index_lines, INDICES).select(name)
    counts = {"copies": copies, "skipped_copies": skipped, "bars": index_bars}
    out = tracked_indices.select("index_name")
    for column, rows in counts.items():
        out = out.join(counted(rows, column), "index_name", "left")
    return out.fillna(0, list(counts))
