import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sectorlens.operators import clean, performance, risk, rotation, series
from sectorlens.sources.landed import read_lines
from tests import bruteforce

D = Decimal
DAYS = [dt.date(2021, 1, 4), dt.date(2021, 1, 5), dt.date(2021, 1, 6)]
STOCK_CLOSES = {
    "AAA": [100, 110, 121],
    "BBB": [200, 220, 242],
    "CCC": [50, 45, 54],
    "M&M": [100, 20, 21],
}
MASTER = [("AAA", "Tech"), ("BBB", "Tech"), ("CCC", "Tech"), ("M&M", "Auto"), ("ZZZ", "Empty")]
IDX_DAYS = [dt.date(2021, 1, 28), dt.date(2021, 1, 29), dt.date(2021, 2, 1), dt.date(2021, 2, 2)]
INDEX_CLOSES = {
    "BENCH": [100, 102, 101, 104],
    "UP": [100, 110, 132, 132],
    "DIP": [100, 90, 90, 99],
    "FLAT": [100, 100, 100, 100],
}


def _bars(spark, closes, days, key):
    rows = [(k, d, D(c)) for k, cs in closes.items() for d, c in zip(days, cs)]
    df = spark.createDataFrame(rows, f"{key} string, trade_date date, close decimal(12,2)")
    return clean.with_daily_returns(df, key)


@pytest.fixture(scope="module")
def prices(spark):
    master = spark.createDataFrame(MASTER, "symbol string, sector string")
    return series.with_sector(_bars(spark, STOCK_CLOSES, DAYS, "symbol"), master)


@pytest.fixture(scope="module")
def indices(spark):
    return _bars(spark, INDEX_CLOSES, IDX_DAYS, "index_name")


def test_sector_risk_return(prices):
    got = {r.sector: tuple(r)[1:] for r in risk.sector_risk_return(prices).collect()}
    assert got == {
        "Tech": (6, 8.3333, 2100.0, 9.8319, 156.08, 13.45),
        "Auto": (1, 5.0, 1260.0, None, None, None),
    }


def test_total_returns_and_best_worst(prices):
    tr = {r.symbol: r.total_return_pct for r in performance.total_returns(prices).collect()}
    assert {k: round(v, 6) for k, v in tr.items()} == {"AAA": 21.0, "BBB": 21.0, "CCC": 8.0, "M&M": -79.0}
    bw = {(r.sector, r.symbol): (r.total_return_pct, r.flag) for r in performance.best_worst_in_sector(prices).collect()}
    assert bw == {
        ("Tech", "AAA"): (21.0, "BEST"),
        ("Tech", "BBB"): (21.0, "BEST"),
        ("Tech", "CCC"): (8.0, "WORST"),
        ("Auto", "M&M"): (-79.0, "BEST"),
    }
    basket = {r.symbol: r.flag for r in performance.basket_best_worst_stock(prices).collect()}
    assert basket == {"AAA": "BEST", "BBB": "BEST", "M&M": "WORST"}


def test_stock_performance_and_performers(prices):
    perf = performance.stock_performance(prices, DAYS[0], DAYS[-1])
    got = {r.symbol: (r.total_return_pct, r.annualized_volatility_pct) for r in perf.collect()}
    assert got == {"AAA": (21.0, 0.0), "BBB": (21.0, 0.0), "CCC": (8.0, 336.75), "M&M": (-79.0, None)}
    picks = {(r.sector, r.position): r.symbol for r in performance.best_worst_performer(perf).collect()}
    assert picks == {("Tech", "best"): "AAA", ("Tech", "worst"): "CCC", ("Auto", "best"): "M&M", ("Auto", "worst"): "M&M"}


def test_counts_and_rolling(prices, spark):
    assert tuple(series.dataset_counts(prices).first()) == (4, 12)
    approx = series.approx_dataset_counts(prices).first()
    assert (approx.stocks_estimate, approx.rows) == (4.0, 12)
    bars = _bars(spark, STOCK_CLOSES, DAYS, "symbol")
    roll = performance.rolling_returns(bars, "symbol", lags=(2,))
    last = {r.symbol: r.rolling_2d_return_pct for r in roll.where(F.col("trade_date") == DAYS[-1]).collect()}
    assert {k: round(v, 6) for k, v in last.items()} == {"AAA": 21.0, "BBB": 21.0, "CCC": 8.0, "M&M": -79.0}
    assert roll.where(F.col("trade_date") < DAYS[-1]).where(F.col("rolling_2d_return_pct").isNotNull()).count() == 0


def test_sector_fallbacks(prices):
    vol = {r.sector: r.annualized_volatility_pct for r in risk.sector_volatility(prices).collect()}
    assert vol["Auto"] is None and round(vol["Tech"], 2) == 156.08
    avg = {r.sector: r.avg_daily_return_pct for r in risk.sector_avg_return(prices).collect()}
    assert round(avg["Tech"], 4) == 8.3333 and avg["Auto"] == 5.0
    best_worst = {r.position: (r.sector, r.annualized_return_pct) for r in risk.best_worst_sector(risk.sector_summary(prices)).collect()}
    assert best_worst == {"best": ("Tech", 2100.0), "worst": ("Auto", 1260.0)}


def test_index_analyses(indices):
    dd = {r.index_name: r.max_drawdown_pct for r in risk.range_drawdown(indices, IDX_DAYS[0], IDX_DAYS[-1]).collect()}
    assert dd == {"BENCH": -3.85, "UP": -24.24, "DIP": -10.0, "FLAT": 0.0}
    corr = {r.index_name: r.correlation for r in risk.benchmark_correlation(indices, "BENCH").collect()}
    assert corr == {"UP": -0.959, "DIP": 0.236, "FLAT": None}
    close = {(r.month_start.month, r.leading_sector): r.return_pct for r in rotation.monthly_leaders_close(indices, "BENCH").collect()}
    assert close == {(1, "UP"): 10.0, (2, "DIP"): 10.0}
    summed = {r.month: (r.leading_sector, r.return_pct) for r in rotation.monthly_leaders_sum(indices, "BENCH").collect()}
    assert summed == {"2021-01": ("UP", D("10.0000")), "2021-02": ("UP", D("20.0000"))}
    ret = performance.benchmark_period_return(indices, "BENCH", IDX_DAYS[0], IDX_DAYS[-1]).collect()
    assert [r.period_return_pct for r in ret] == [4.0]
    assert performance.benchmark_period_return(indices, "NOPE", IDX_DAYS[0], IDX_DAYS[-1]).count() == 0
    changes = rotation.leadership_changes(rotation.monthly_leaders_sum(indices, "BENCH")).count()
    assert changes == 0


def test_ties_in_monthly_leaders(spark):
    closes = dict(INDEX_CLOSES, UP2=INDEX_CLOSES["UP"])
    idx = _bars(spark, closes, IDX_DAYS, "index_name")
    jan = {r.leading_sector for r in rotation.monthly_leaders_close(idx, "BENCH").collect() if r.month_start.month == 1}
    assert jan == {"UP", "UP2"}
    summed = {r.month: r.leading_sector for r in rotation.monthly_leaders_sum(idx, "BENCH").collect()}
    assert summed["2021-01"] == "UP"


def test_drawdown_recovery_and_defensive(spark, indices):
    tdr = {r.index_name: tuple(r)[1:] for r in risk.true_drawdown_recovery(indices, IDX_DAYS[0], IDX_DAYS[2]).collect()}
    assert tdr["DIP"] == (IDX_DAYS[0], D("100.00"), IDX_DAYS[1], -10.0, None, None)
    assert tdr["UP"] == (IDX_DAYS[0], D("100.00"), IDX_DAYS[0], 0.0, None, None)
    assert tdr["BENCH"] == (IDX_DAYS[1], D("102.00"), IDX_DAYS[2], -0.98, IDX_DAYS[3], 1)
    dfn = {r.index_name: (r.max_drawdown_pct, r.benchmark_drawdown_pct, r.fell_less) for r in risk.defensive_sectors(indices, "BENCH", IDX_DAYS[0], IDX_DAYS[-1]).collect()}
    assert dfn == {"UP": (-24.24, -3.85, False), "DIP": (-10.0, -3.85, False), "FLAT": (0.0, -3.85, True)}


def test_date_bounds_fallback(spark, prices, indices):
    assert tuple(series.date_bounds(indices, prices).first()) == (IDX_DAYS[0], IDX_DAYS[-1])
    assert tuple(series.date_bounds(indices.limit(0), prices).first()) == (DAYS[0], DAYS[-1])
    assert series.date_bounds(indices.limit(0), prices.limit(0)).count() == 0


@pytest.fixture(scope="module")
def small_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    stock_path, index_path = os.path.join(base, "stock_lines.parquet"), os.path.join(base, "index_lines.parquet")
    listings = spark.read.parquet(os.path.join(base, "listings.parquet"))
    return {
        "stocks": bruteforce.clean(bruteforce.read_rows(stock_path), "stock"),
        "indices": bruteforce.clean(bruteforce.read_rows(index_path), "index"),
        "listings_rows": bruteforce.read_rows(os.path.join(base, "listings.parquet")),
        "stock_bars": clean.clean_stock_bars(read_lines(spark, stock_path)),
        "index_bars": clean.clean_index_bars(read_lines(spark, index_path)),
        "listings": listings,
    }


def test_sector_risk_return_matches_bruteforce(small_tables):
    prices = series.with_sector(small_tables["stock_bars"], small_tables["listings"])
    got = {r.sector: tuple(r)[1:] for r in risk.sector_risk_return(prices).collect()}
    want = bruteforce.sector_risk_return(small_tables["stocks"], small_tables["listings_rows"])
    assert got.keys() == want.keys()
    for s in want:
        g, w = got[s], want[s]
        assert g[:3] == w[:3]
        for a, b in zip(g[3:], w[3:]):
            assert (a is None and b is None) or abs(a - b) <= 0.0100001


def test_drawdowns_match_bruteforce(small_tables):
    start, end = dt.date(2020, 1, 1), dt.date(2020, 6, 30)
    got = {r.index_name: tuple(r)[1:] for r in risk.range_drawdown(small_tables["index_bars"], start, end).collect()}
    assert got == bruteforce.range_drawdown(small_tables["indices"], start, end)
    got = {r.index_name: tuple(r)[1:] for r in risk.true_drawdown_recovery(small_tables["index_bars"], start, end).collect()}
    assert got == bruteforce.true_drawdown_recovery(small_tables["indices"], start, end)


def test_monthly_leaders_sum_matches_bruteforce(small_tables):
    got = {r.month: (r.leading_sector, r.return_pct) for r in rotation.monthly_leaders_sum(small_tables["index_bars"], "TALMAR 50").collect()}
    assert got == bruteforce.monthly_leaders_sum(small_tables["indices"], "TALMAR 50")


def test_display_order_puts_null_correlations_last(indices):
    from sectorlens.plans.reports import display_order

    got = [r.index_name for r in display_order("benchmark_correlation", risk.benchmark_correlation(indices, "BENCH")).collect()]
    assert got == ["DIP", "UP", "FLAT"]
    dd = [r.index_name for r in display_order("range_drawdown", risk.range_drawdown(indices, IDX_DAYS[0], IDX_DAYS[-1])).collect()]
    assert dd == ["UP", "DIP", "BENCH", "FLAT"]
