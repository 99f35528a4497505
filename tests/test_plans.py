import datetime as dt
import os
import re

from pyspark.sql import functions as F

from sectorlens.operators import clean
from sectorlens.plans import jobs, tables
from sectorlens.plans.market import Market
from sectorlens.plans.workspace import list_children, new_work_dir
from sectorlens.schemas import DAILY_PRICES, SECTOR_INDEX_PRICES
from sectorlens.sources import sinks
from sectorlens.sources.landed import read_lines
from sectorlens.sources.master import pending_series
from tests.conftest import lines_frame


def test_processed_csv_round_trip(spark, small_dir):
    out = new_work_dir(spark, "csv-test")
    m = Market.read(spark, small_dir)
    counts = {r.folder: r.rows for r in sinks.write_cleaned_tables(spark, m.stock_bars, m.index_bars, out).collect()}
    for folder, schema, df in [("daily_prices", DAILY_PRICES, m.stock_bars), ("sector_index_prices", SECTOR_INDEX_PRICES, m.index_bars)]:
        back = sinks.read_processed_csv(spark, f"{out}/{folder}", schema)
        assert counts[folder] == df.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    # Writing again replaces the folders rather than appending.
    again = {r.folder: r.rows for r in sinks.write_cleaned_tables(spark, m.stock_bars, m.index_bars, out).collect()}
    assert again == counts


def test_failed_checks_publish_nothing(spark, small_dir):
    out = new_work_dir(spark, "load-fail-test")
    good = Market.read(spark, small_dir)
    first = {r.table_name: r.rows for r in tables.load_market_tables(spark, good, out).collect()}
    published = tables.latest_version(spark, out)

    class Duplicated(Market):
        @property
        def master(self):
            # A made-up repeated listing breaks the unique-symbol rule.
            base = super().master
            return base.unionByName(base.limit(1))

    bad = Duplicated(good.sources)
    result = {r.table_name: r.rows for r in tables.load_market_tables(spark, bad, out).collect()}
    assert set(result.values()) == {0}
    assert tables.latest_version(spark, out) == published
    assert len(list_children(spark, f"{out}/_versions")) == 1
    assert tables.read_tables(spark, out)["daily_prices"].count() == first["daily_prices"]


def test_check_constraints_counts_rows(spark):
    master = spark.createDataFrame([("A", "X"), ("A", "Y"), ("B" * 21, "Z"), (None, "W")], "symbol string, sector string")
    stocks = spark.createDataFrame(
        [("A", dt.date(2021, 1, 4)), ("A", dt.date(2021, 1, 4)), ("C", dt.date(2021, 1, 4)), (None, None)],
        "symbol string, trade_date date",
    )
    indices = spark.createDataFrame([("I" * 51, dt.date(2021, 1, 4))], "index_name string, trade_date date")
    from sectorlens.operators.quality import check_constraints

    got = {(r.table_name, r.rule): r.violations for r in check_constraints(master, stocks, indices).collect()}
    assert got == {
        ("stock_master", "symbol_not_null"): 1,
        ("stock_master", "sector_not_null"): 0,
        ("stock_master", "symbol_unique"): 2,
        ("stock_master", "symbol_length"): 1,
        ("stock_master", "sector_length"): 0,
        ("daily_prices", "key_not_null"): 1,
        ("daily_prices", "key_unique"): 2,
        ("daily_prices", "symbol_in_master"): 2,
        ("sector_index_prices", "key_unique"): 0,
        ("sector_index_prices", "name_length"): 1,
    }


def test_pending_series(spark):
    listings = spark.createDataFrame([("AAA", "Tech"), ("BBB", "Tech"), ("M&M", "Auto")], "symbol string, sector string")
    tracked = spark.createDataFrame([("TALMAR 50",), ("TALMAR INFRA",)], "index_name string")
    stock_lines = lines_frame(spark, {("stock_AAA.csv", "2021-01-01T00:00:00"): ["Date"], ("stock_M&M.csv", "2021-01-01T00:00:00"): ["x"], ("stock_ZZZ.csv", "2021-01-01T00:00:00"): ["x"]})
    index_lines = lines_frame(spark, {("index_TALMAR_50.csv", "2021-01-01T00:00:00"): ["x"]})
    got = {(r.kind, r.series_name) for r in pending_series(listings, tracked, stock_lines, index_lines).collect()}
    assert got == {("stock", "BBB"), ("index", "TALMAR INFRA")}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _stock_cleaning(spark, small_dir):
    return clean.clean_stock_bars(read_lines(spark, os.path.join(small_dir, "stock_lines.parquet")))


def test_plans_stay_in_the_jvm_and_partition_windows(spark, small_dir):
    for df in [_stock_cleaning(spark, small_dir), jobs.rolling_returns(spark, small_dir), jobs.sector_risk_return(spark, small_dir)]:
        plan = _plan(df)
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)
        assert "SinglePartition" not in plan or "Window" not in plan


def test_headers_are_broadcast_and_lines_not_shuffled_for_them(spark, small_dir):
    plan = _plan(_stock_cleaning(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_dedupe_spreads_a_hot_series(spark):
    # Made-up deliveries: one series sent many times over, as a vendor re-pull would.
    files = {}
    for copy in range(40):
        files[("stock_HOT.csv", f"2021-02-{1 + copy % 28:02d}T{copy % 24:02d}:00:00")] = ["Date,Open,High,Low,Close,Volume"] + [
            f"2021-01-{d:02d},1,1,1,{100 + d + copy},1" for d in range(1, 29)
        ]
    lines = lines_frame(spark, files)
    bars = clean.clean_stock_bars(lines)
    plan = _plan(bars)
    # The dedupe groups by (symbol, trade_date), so the hot symbol spreads over dates.
    assert re.search(r"hashpartitioning\(symbol#\d+, trade_date#\d+", plan)
    assert bars.count() == 28
    assert bars.where(F.col("trade_date") == dt.date(2021, 1, 1)).first().close is not None
