import datetime as dt

import pytest
from pyspark.sql import functions as F

from sectorlens.operators import clean
from sectorlens.plans import refresh, tables
from sectorlens.plans.workspace import new_work_dir
from sectorlens.schemas import DAILY_PRICES, STOCK_MASTER
from sectorlens.sources.landed import INDICES, STOCKS
from sectorlens.sources.sinks import write_processed_csv
from tests.conftest import lines_frame

HEAD = "Date,Open,High,Low,Close,Volume"
# Made-up deliveries: the second day revises a volume and repeats a bar, the third brings no bar.
FILES = {
    ("stock_AAA.csv", "2021-01-05T09:00:00"): [HEAD, "2021-01-04,1,1,1,100,5", "2021-01-05,1,1,1,110,"],
    ("stock_AAA.csv", "2021-01-06T00:00:00"): [HEAD, "2021-01-04,1,1,1,100,6", "2021-01-05,1,1,1,110,"],
    ("stock_BBB.csv", "2021-01-06T23:59:59"): [HEAD, "2021-01-04,1,1,1,50,5", "2021-01-04,1,1,1,60,5"],
    ("stock_BBB.csv", "2021-01-07T01:00:00"): [HEAD, "junk"],
}
REPORT = [(dt.date(2021, 1, 5), 1, 2, 0), (dt.date(2021, 1, 6), 2, 1, 1), (dt.date(2021, 1, 7), 1, 0, 0)]


def same(a, b):
    return a.columns == b.columns and not a.exceptAll(b).count() and not b.exceptAll(a).count()


def test_refresh_day_by_day_equals_all_at_once(spark):
    lines = lines_frame(spark, FILES)
    together, daily = new_work_dir(spark, "refresh-test"), new_work_dir(spark, "refresh-test")
    assert sorted(map(tuple, refresh.refresh_table(spark, lines, STOCKS, together).collect())) == REPORT
    for day in REPORT:
        got = refresh.refresh_table(spark, lines, STOCKS, daily, until=day[0])
        assert list(map(tuple, got.collect())) == [day]
        landed = lines.where(F.to_date("landed_at") <= F.lit(day[0]))
        assert same(refresh.refreshed_table(spark, daily), clean.clean_stock_bars(landed))
    assert refresh.refresh_table(spark, lines, STOCKS, daily).isEmpty()
    assert same(refresh.refreshed_table(spark, daily), refresh.refreshed_table(spark, together))


def test_refresh_leaves_the_unfinished_day_for_later(spark):
    today, out = dt.datetime.now(dt.timezone.utc).date(), new_work_dir(spark, "refresh-test")
    early = FILES | {("stock_CCC.csv", f"{today}T00:00:01"): [HEAD, "2021-01-04,1,1,1,7,5"]}
    late = early | {("stock_DDD.csv", f"{today}T23:00:00"): [HEAD, "2021-01-04,1,1,1,8,5"]}
    assert sorted(map(tuple, refresh.refresh_table(spark, lines_frame(spark, early), STOCKS, out).collect())) == REPORT
    got = refresh.refresh_table(spark, lines_frame(spark, late), STOCKS, out, until=today)
    assert list(map(tuple, got.collect())) == [(today, 2, 2, 0)]


def test_refresh_counts_skipped_copies(spark):
    lines = lines_frame(spark, {("index_X.csv", "2021-01-05T09:00:00"): ["<html>", "no table"]})
    got = refresh.refresh_table(spark, lines, INDICES, new_work_dir(spark, "refresh-test"))
    assert list(map(tuple, got.collect())) == [(dt.date(2021, 1, 5), 1, 0, 0)]


@pytest.fixture
def csv_dir(spark):
    path = new_work_dir(spark, "csv-test")
    odd = [("A", " Tech, \"new\" "), ("B", "two\nlines\r\nand\rmore"), ("C", ""), ("D", "\ttab")]
    write_processed_csv(spark.createDataFrame(odd, STOCK_MASTER).select("sector", "symbol"), f"{path}/stock_master")
    bars = clean.clean_stock_bars(lines_frame(spark, {("stock_A.csv", "2021-01-05T09:00:00"): FILES["stock_AAA.csv", "2021-01-05T09:00:00"]}))
    write_processed_csv(bars.select(*reversed(bars.columns)), f"{path}/daily_prices")
    return path, spark.createDataFrame(odd, STOCK_MASTER), bars


def test_csv_loads_by_header_and_keeps_text(spark, csv_dir):
    path, master, bars = csv_dir
    out = new_work_dir(spark, "csv-test")
    for _ in range(2):
        got = {r[0]: r[1:] for r in tables.load_processed_csv(spark, path, out).collect()}
        assert got == {"stock_master": (4, None), "daily_prices": (2, 210), "sector_index_prices": (0, None)}
    loaded = tables.read_tables(spark, out)
    assert sorted(map(tuple, loaded["stock_master"].collect())) == sorted(map(tuple, master.collect()))
    assert same(loaded["daily_prices"], bars) and loaded["daily_prices"].schema == DAILY_PRICES


def test_broken_csv_changes_no_table(spark, csv_dir):
    path, master, _ = csv_dir
    out = new_work_dir(spark, "csv-test")
    tables.load_processed_csv(spark, path, out)
    before = tables.latest_version(spark, out)
    write_processed_csv(master.withColumn("sector", F.when(F.col("symbol") != "A", F.col("sector"))), f"{path}/stock_master")
    got = tables.load_processed_csv(spark, path, out).collect()
    assert [tuple(r[1:]) for r in got] == [(0, None)] * 3
    assert tables.latest_version(spark, out) == before
