import datetime as dt
from decimal import Decimal as D

import pytest

from sectorlens.operators import clean, risk, rotation
from sectorlens.plans import reports, summaries
from sectorlens.plans.market import StoredMarket
from sectorlens.sources.master import index_master_coverage
from tests.conftest import lines_frame

DAYS = [dt.date(2021, 1, 28), dt.date(2021, 1, 29), dt.date(2021, 2, 1), dt.date(2021, 2, 2)]
STOCKS = {"AAA": [100, 110, 121, 121], "BBB": [200, 100, 100, 90], "CCC": [50, 50, 55, 44]}
INDICES = {"BENCH": [100, 102, 101, 104], "UP": [100, 110, 132, 132], "DIP": [100, 90, 90, 126]}


def bars(spark, closes, key):
    rows = [(k, d, D(c)) for k, cs in closes.items() for d, c in zip(DAYS, cs)]
    return clean.with_daily_returns(spark.createDataFrame(rows, f"{key} string, trade_date date, close decimal(12,2)"), key)


@pytest.fixture(scope="module")
def market(spark):
    master = spark.createDataFrame([("AAA", "Tech"), ("BBB", "Tech"), ("CCC", "Auto")], "symbol string, sector string")
    return StoredMarket(bars(spark, STOCKS, "symbol"), bars(spark, INDICES, "index_name"), master, "BENCH")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streaks_survive_missing_months(spark):
    leaders = spark.createDataFrame([("2021-01", "A"), ("2021-02", "A"), ("2021-05", "A"), ("2021-06", "B"), ("2021-07", "A")], "month string, leading_sector string")
    assert rows(rotation.leader_streaks(leaders)) == [("A", "2021-01", "2021-05", 3), ("A", "2021-07", "2021-07", 1), ("B", "2021-06", "2021-06", 1)]


def test_sector_portfolios(spark, market):
    names = spark.createDataFrame([("Tech", "UP")], "sector string, index_name string")
    got = rows(risk.sector_portfolio_drawdown(market.prices, market.index_bars, names, DAYS[0], DAYS[-1]))
    # Tech moves by -20, 5 and -5 % (a return of exactly 50 % counts), Auto by 0, 10 and -20 %.
    assert got == [("Auto", 1, -20.0, None, None), ("Tech", 2, -20.2, "UP", -24.24)]


def test_index_coverage(spark):
    good, bad = ["Date,Open,High,Low,Close", "2021-01-04,1,1,1,1"], ["Date,Open,High,Low,Last", "2021-01-04,1,1,1,1"]
    lines = lines_frame(spark, {("index_A_B.csv", "2021-01-05"): good, ("index_A_B.csv", "2021-01-06"): bad, ("index_C.csv", "2021-01-06"): good})
    tracked = spark.createDataFrame([("A B",), ("D",)], "index_name string")
    assert rows(index_master_coverage(tracked, lines, clean.clean_index_bars(lines))) == [("A B", 2, 1, 1), ("D", 0, 0, 0)]


def test_memo(market):
    memo = summaries.findings_memo(market, DAYS[0], DAYS[-1]).collect()
    assert len(memo) == 1
    m = memo[0]
    assert (m.period_start, m.period_end) == (DAYS[0], DAYS[-1])
    assert (m.hardest_hit_index, m.hardest_hit_pct, m.defensive_index, m.defensive_pct) == ("DIP", -28.57, "UP", -24.24)
    assert (m.rotation_month, m.rotated_from, m.rotated_to) == ("2021-02", "UP", "DIP")
    assert (m.best_stock, m.best_stock_pct, m.worst_stock, m.worst_stock_pct) == ("AAA", 21.0, "BBB", -55.0)


def test_listing_positions(spark, market, tmp_path):
    got = summaries.analysis_listings(market, DAYS[0], DAYS[-1], str(tmp_path))
    places = {}
    for r in got.where("metric in ('close', 'max_drawdown_pct')").collect():
        places.setdefault(r.analysis, []).append((r.position, r.label, r.value))
    assert sorted(places["range_drawdown"]) == [
        (1, "DIP|2021-01-28|2021-02-02", -28.57),
        (2, "UP|2021-01-28|2021-02-02", -24.24),
        (3, "BENCH|2021-01-28|2021-02-02", -3.85),
    ]
    want = [f"{s}|{d}" for s in sorted(STOCKS) for d in DAYS]
    assert [(p, label) for p, label, _ in sorted(places["rolling_returns"])] == list(enumerate(want, 1))


def test_pages_with_and_without_index_bars(market):
    page = {(r.section, r.label, r.metric): r.value for r in summaries.dashboard_pages(market).collect()}
    assert page["benchmark_period_return", "", "period_return_pct"] == 4.0
    assert page["monthly_leaders_sum", "2021-02|DIP", "return_pct"] == 40.0
    assert page["sector_prices", "CCC|2021-02-02", "close"] == 44.0
    empty = StoredMarket(market.stock_bars, market.index_bars.limit(0), market.master, "BENCH")
    page = {(r.section, r.label, r.metric): r.value for r in summaries.dashboard_pages(empty).collect()}
    assert page["dataset_counts", "", "stocks"] == 3.0 and page["dataset_counts", "", "rows"] == 12.0
    assert not any(section.startswith("benchmark") for section, _, _ in page)
    nothing = StoredMarket(market.stock_bars.limit(0), market.index_bars.limit(0), market.master, "BENCH")
    assert summaries.dashboard_pages(nothing).count() == 0


def test_page_frames(market):
    def page(frames):
        return {(r.section, r.name, r.metric): r.value for r in reports.page_frame(frames).collect()}

    overview = page(reports.market_overview(market, DAYS[0], DAYS[-1]))
    assert overview["benchmark_period_return", "benchmark", "period_return_pct"] == 4.0
    before = dt.date(2020, 1, 1)
    assert page(reports.market_overview(market, before, before))["dataset_counts", "prices", "rows"] == 12.0
    deep = page(reports.sector_deep_dive(market, "Tech", DAYS[0], DAYS[-1]))
    assert {n for s, n, _ in deep if s == "sectors"} == {"Auto", "Tech"}
    assert deep["best_worst_performer", "worst:BBB", "total_return_pct"] == -55.0
    assert deep["best_worst_performer", "best:AAA", "total_return_pct"] == 21.0
    rotation_page = page(reports.rotation_report(market, DAYS[0], DAYS[-1]))
    assert rotation_page["monthly_leaders", "DIP", "return_pct"] == 40.0
    assert {s for s, _, _ in page(reports.rotation_report(market, before, before))} == {"sector_volatility", "sector_avg_return"}
