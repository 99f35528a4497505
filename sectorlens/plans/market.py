"""The market data of one data folder and the frames every analysis starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sectorlens import BENCHMARK
from sectorlens.operators.clean import clean_index_bars, clean_stock_bars
from sectorlens.operators.series import with_sector
from sectorlens.plans.workspace import new_work_dir
from sectorlens.schemas import CORPORATE_ACTIONS, LISTINGS, SECTOR_INDICES, TRACKED_INDICES
from sectorlens.sources.landed import read_lines
from sectorlens.sources.master import stock_master_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class MarketSources:
    """The landed inputs of one data folder, each read on first use.

    Tables are ``<name>.parquet`` under ``data_dir`` and are read with their
    declared schemas, so no file footer is opened to infer one.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "MarketSources":
        return cls(spark, data_dir)

    @cached_property
    def stock_lines(self) -> DataFrame:
        return read_lines(self.spark, table_path(self.data_dir, "stock_lines"))

    @cached_property
    def index_lines(self) -> DataFrame:
        return read_lines(self.spark, table_path(self.data_dir, "index_lines"))

    @cached_property
    def listings(self) -> DataFrame:
        return self.spark.read.schema(LISTINGS).parquet(table_path(self.data_dir, "listings"))

    @cached_property
    def tracked_indices(self) -> DataFrame:
        return self.spark.read.schema(TRACKED_INDICES).parquet(table_path(self.data_dir, "tracked_indices"))

    @cached_property
    def sector_indices(self) -> DataFrame:
        return self.spark.read.schema(SECTOR_INDICES).parquet(table_path(self.data_dir, "sector_indices"))

    @cached_property
    def corporate_actions(self) -> DataFrame:
        return self.spark.read.schema(CORPORATE_ACTIONS).parquet(table_path(self.data_dir, "corporate_actions"))


class Market:
    """Cleaned tables derived from :class:`MarketSources`, built lazily.

    ``stock_bars`` is ``daily_prices``, ``index_bars`` is
    ``sector_index_prices``, ``master`` is ``stock_master`` and ``prices``
    is the stock bars tagged with their sector.
    """

    def __init__(self, sources: MarketSources, benchmark: str = BENCHMARK):
        self.sources = sources
        self.benchmark = benchmark

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> "Market":
        return cls(MarketSources.read(spark, data_dir), benchmark)

    @cached_property
    def stock_bars(self) -> DataFrame:
        return clean_stock_bars(self.sources.stock_lines)

    @cached_property
    def index_bars(self) -> DataFrame:
        return clean_index_bars(self.sources.index_lines)

    @cached_property
    def master(self) -> DataFrame:
        return stock_master_table(self.sources.listings)

    @cached_property
    def prices(self) -> DataFrame:
        return with_sector(self.stock_bars, self.master)


class StagedMarket(Market):
    """A :class:`Market` that writes each cleaned table on first use and reads it from then on.

    For jobs of several analyses: each source is cleaned once, whatever they ask for.
    """

    def _staged(self, name: str, bars: DataFrame) -> DataFrame:
        path = new_work_dir(self.sources.spark, name)
        bars.write.parquet(path)
        return self.sources.spark.read.schema(bars.schema).parquet(path)

    @cached_property
    def stock_bars(self) -> DataFrame:
        return self._staged("daily_prices", clean_stock_bars(self.sources.stock_lines))

    @cached_property
    def index_bars(self) -> DataFrame:
        return self._staged("sector_index_prices", clean_index_bars(self.sources.index_lines))


class StoredMarket(Market):
    """A :class:`Market` whose three tables are read from published Parquet tables."""

    def __init__(self, stock_bars: DataFrame, index_bars: DataFrame, master: DataFrame, benchmark: str = BENCHMARK):
        self.sources = None
        self.benchmark = benchmark
        self.__dict__["stock_bars"] = stock_bars
        self.__dict__["index_bars"] = index_bars
        self.__dict__["master"] = master
