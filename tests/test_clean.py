import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sectorlens.operators import clean
from sectorlens.sources import landed
from sectorlens.sources.landed import INDICES, STOCKS, read_lines
from tests import bruteforce
from tests.conftest import lines_frame

D = Decimal

# A made-up dirty delivery: shuffled and cased headers, an extra column,
# junk, a bad volume, zero and NaN closes, a 50% move and a repeated date.
DIRTY = {
    ("stock_M&M.csv", "2021-02-01T10:00:00"): [
        " Date ,SERIES,open,HIGH,LOW,Close,VOLUME",
        "2021-01-06,EQ,20,21,20,21,300",
        "2021-01-04,EQ,100,101,99,100,100",
        "junk,EQ,1,1,1,1,1",
        "2021-01-05,EQ,20,20,19,20,-",
        "2021-01-07,EQ,21,21,21,0,1",
        "2021-01-08,EQ,21,21,21,NaN,1",
        "2021-01-11,EQ,21,32,21,31.5,400",
        "2021-01-11,EQ,21,32,21,31.5,500",
        "",
    ],
    ("stock_master.csv", "2021-02-01T10:00:00"): ["symbol,sector", "M&M,Auto"],
    ("stock_ABC.csv", "2021-02-01T10:00:00"): [
        "﻿DATE,CLOSE,OPEN,HIGH,LOW,VOLUME,TRADES\r",
        "04-Jan-2021,10.005,9,11,8,\"1,000\",5\r",
        "05 Jan 2021,11,9,12,8,1000.0,5",
    ],
}


def _rows(df, key):
    return {(r[key], r.trade_date): r for r in df.collect()}


def test_dirty_stock_file(spark):
    bars = clean.clean_stock_bars(lines_frame(spark, DIRTY))
    got = _rows(bars, "symbol")
    mm = {d: (r.close, r.volume, r.daily_return_pct) for (s, d), r in got.items() if s == "M&M"}
    assert mm == {
        dt.date(2021, 1, 4): (D("100.00"), 100, None),
        dt.date(2021, 1, 5): (D("20.00"), None, None),
        dt.date(2021, 1, 6): (D("21.00"), 300, D("5.0000")),
        dt.date(2021, 1, 11): (D("31.50"), 500, D("50.0000")),
    }
    abc = got[("ABC", dt.date(2021, 1, 4))]
    assert (abc.open, abc.close, abc.volume) == (D("9.00"), D("10.01"), None)
    # 10.01 -> 11.00 is +9.89011%, and the day-one date format differs.
    assert got[("ABC", dt.date(2021, 1, 5))].daily_return_pct == D("9.8901")
    assert got[("ABC", dt.date(2021, 1, 5))].volume == 1000
    assert {s for s, _ in got} == {"M&M", "ABC"}


def test_dedupe_after_keeps_original_order(spark):
    bars = clean.clean_stock_bars_dedupe_after(lines_frame(spark, DIRTY))
    got = _rows(bars.where(F.col("symbol") == "M&M"), "symbol")
    assert got[("M&M", dt.date(2021, 1, 11))].daily_return_pct == D("0.0000")
    assert got[("M&M", dt.date(2021, 1, 11))].volume == 500


def test_later_copy_wins_and_returns_follow(spark):
    files = {
        ("stock_X.csv", "2021-01-01T00:00:00"): ["Date,Open,High,Low,Close,Volume", "2021-01-04,1,1,1,100,1", "2021-01-05,1,1,1,110,1"],
        # A cut-off first copy corrected by a later one.
        ("stock_X.csv", "2021-01-02T00:00:00"): ["Date,Open,High,Low,Close,Volume", "2021-01-05,1,1,1,120,1", "2021-01-06,1,1,1,132,1"],
    }
    lines = lines_frame(spark, files)
    got = {r.trade_date.day: (r.close, r.daily_return_pct) for r in clean.clean_stock_bars(lines).collect()}
    assert got == {4: (D("100.00"), None), 5: (D("120.00"), D("20.0000")), 6: (D("132.00"), D("10.0000"))}
    cands = {r.trade_date.day: r.candidates for r in clean.deduped_bars(lines, STOCKS, "error").collect()}
    assert cands == {4: 1, 5: 2, 6: 1}
    revised = clean.revised_bars(clean.valid_bars(lines, STOCKS, "error"), STOCKS).collect()
    assert [(r.trade_date.day, r.versions, r.first_close, r.last_close) for r in revised] == [(5, 2, D("110.00"), D("120.00"))]


def test_stock_file_missing_a_column_fails(spark):
    files = {("stock_Y.csv", "2021-01-01T00:00:00"): ["Date,Open,High,Low,Volume", "2021-01-04,1,1,1,1"]}
    with pytest.raises(Exception, match="lacks required columns"):
        clean.clean_stock_bars(lines_frame(spark, files)).collect()


INDEX_FILES = {
    ("index_TALMAR_50.csv", "2026-01-02T06:00:00"): ["HistoricalDate,OPEN,HIGH,LOW,CLOSE", "04 Jan 2021,1,1,1,100", "05 Jan 2021,1,1,1,-"],
    ("index_TALMAR_REALTY.csv", "2026-01-02T06:00:00"): ["Date,Open,High,Low,Last,Shares", "2021-01-04,1,1,1,5,9"],
    ("index_TALMAR_REALTY.csv", "2021-01-05T18:00:00"): ["Date,Open,High,Low,Close,Shares,Turnover\r", "2021-01-04,1,1,1,50,9,9\r"],
    ("index_error.csv", "2026-01-02T07:00:00"): ["<!DOCTYPE html>", "<html></html>"],
}


def test_index_files(spark):
    lines = lines_frame(spark, INDEX_FILES)
    got = {(r.index_name, r.trade_date): r.close for r in clean.clean_index_bars(lines).collect()}
    assert got == {("TALMAR 50", dt.date(2021, 1, 4)): D("100.00"), ("TALMAR REALTY", dt.date(2021, 1, 4)): D("50.00")}
    skipped = {(r.file_name, tuple(r.missing_columns)) for r in landed.skipped_copies(lines, INDICES).collect()}
    assert skipped == {
        ("index_TALMAR_REALTY.csv", ("CLOSE",)),
        ("index_error.csv", ("TRADE_DATE", "OPEN", "HIGH", "LOW", "CLOSE")),
    }
    invalid = clean.invalid_bar_lines(clean.typed_lines(lines, INDICES, "skip"), INDICES).collect()
    assert [(r.index_name, r.line_no, r.reason) for r in invalid] == [("TALMAR 50", 3, "bad_close")]


def test_read_files_short_lines_and_quotes(spark):
    files = {("stock_Q.csv", "2021-01-01T00:00:00"): ["Date,Open,High,Low,Close,Volume,Remarks", '2021-01-04,1,2,3,4,"1,5",x', "2021-01-05,1", "2021-01-06,,2,3,4,5"]}
    raw = landed.read_series_files(lines_frame(spark, files), STOCKS, "keep").orderBy("line_no").collect()
    assert [(r.open, r.volume) for r in raw] == [("1", "1,5"), ("1", None), ("", "5")]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_clean_matches_bruteforce(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    for kind, table, layout, fn in [
        ("stock", "stock_lines", STOCKS, clean.clean_stock_bars),
        ("index", "index_lines", INDICES, clean.clean_index_bars),
    ]:
        path = os.path.join(base, f"{table}.parquet")
        want = bruteforce.clean(bruteforce.read_rows(path), kind)
        got = {}
        for r in fn(read_lines(spark, path)).collect():
            vals = tuple(r)[2:]
            got[(r[0], r.trade_date)] = vals
        assert len(got) == len(want)
        assert got == want


def _stock_lines(spark):
    return lines_frame(spark, {("stock_A.csv", "2024-01-01T00:00:00"): ["Date,Open,High,Low,Close,Volume", "2024-01-01,1,1,1,1,1"]})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_line_and_header_is_split_once(spark):
    assert _plan(clean.deduped_bars(_stock_lines(spark), STOCKS, "error")).count("regexp_extract_all(") == 2


def test_lines_are_dealt_before_they_are_sorted(spark):
    # A plan is printed from its last step to its first.
    plan = _plan(clean.deduped_bars(_stock_lines(spark), STOCKS, "error"))
    assert plan.index("partial_max_by") < plan.index("Exchange hashpartitioning(symbol")


def test_many_headers_leave_the_lines_in_place(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "100")
    try:
        plan = _plan(clean.typed_lines(_stock_lines(spark), STOCKS, "error"))
    finally:
        spark.conf.unset(name)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
