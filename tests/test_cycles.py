"""Small examples with written-out answers."""

import datetime as dt
from decimal import Decimal as D

import pytest

from sectorlens.operators import clean, cycles, gaps, risk, trading
from sectorlens.operators.series import series_pieces

DAY0 = dt.date(2021, 1, 4)


def day(n):
    return DAY0 + dt.timedelta(days=n)


def bars(spark, closes, key):
    """``{series: {day number: close}}`` as bars with daily returns."""
    rows = [(k, day(n), D(str(c))) for k, cs in closes.items() for n, c in (cs.items() if isinstance(cs, dict) else enumerate(cs))]
    return clean.with_daily_returns(spark.createDataFrame(rows, f"{key} string, trade_date date, close decimal(12,2)"), key)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_running_peak_restarts_at_the_window(spark):
    got = risk.running_peak(bars(spark, {"X": [90, 50, 60, 55, 70]}, "index_name"), day(1), day(4))
    peaks = {r.trade_date: next(v for k, v in r.asDict().items() if "peak" in k or "max" in k) for r in got.collect()}
    assert peaks == {day(1): 50, day(2): 60, day(3): 60, day(4): 70}


def test_corrections(spark):
    # M falls 10 % exactly from its second peak, 9 % later, and 50 % at the end without recovering.
    closes = {
        "M": [90, 100, 95, 90, 90, 100, 91, 110, 55],
        "UP": [10, 10, 11, 12, 12, 12, 12, 12, 12],
        "LATE": {4: 5, 5: 5, 7: 8, 8: 4},
        "GAP": {0: 20, 3: 15, 4: 19, 6: 20},
    }
    assert rows(cycles.market_corrections(bars(spark, closes, "index_name"), "M")) == sorted(
        [
            (day(1), day(3), day(5), "M", D(100), -10.0, day(5)),
            (day(1), day(3), day(5), "UP", D(10), 20.0, day(4)),
            (day(1), day(3), day(5), "GAP", D(20), -25.0, day(6)),
            (day(7), day(8), None, "M", D(110), -50.0, None),
            (day(7), day(8), None, "UP", D(12), 0.0, None),
            (day(7), day(8), None, "LATE", D(8), -50.0, None),
        ],
        key=str,
    )


def test_cycle_leaders(spark):
    # Days 0, 28 and 56 begin January, February and March; each month has two bars.
    days = [0, 1, 28, 29, 56, 57]
    closes = {"M": [100, 100, 100, 90, 100, 120], "A": [10, 11, 10, 9, 10, 11], "B": [10, 11, 10, 12, 10, 10]}
    frame = bars(spark, {k: dict(zip(days, v)) for k, v in closes.items()}, "index_name")
    assert rows(cycles.market_cycle_leaders(frame, "M")) == [
        ("DOWN", "A", 1, 0, -10.0),
        ("DOWN", "B", 1, 1, 20.0),
        ("UP", "A", 2, 2, 10.0),
        ("UP", "B", 2, 1, 5.0),
    ]


def test_missing_ranges(spark):
    # Trading days are 0 to 5 and 8; day 6 is none, though B has a bar on it.
    series = {
        ("index", "M"): [0, 1, 2, 3, 4, 5, 8],
        ("stock", "M"): [0, 1, 2, 3, 4, 5, 8],
        ("stock", "A"): [1, 3, 4],
        ("stock", "B"): [6],
        ("index", "C"): [2, 3, 6, 8],
    }
    frame = spark.createDataFrame([(*k, day(n)) for k, ns in series.items() for n in ns], "kind string, series_name string, trade_date date")
    assert rows(gaps.missing_ranges(frame, "M")) == [
        ("index", "C", day(4), day(5), 2),
        ("stock", "A", day(2), day(2), 1),
        ("stock", "A", day(5), day(8), 2),
        ("stock", "B", day(8), day(8), 1),
    ]
    assert gaps.missing_ranges(frame.where("kind = 'stock'"), "M").isEmpty()


def test_traded_value(spark):
    data = [("A", day(0), D("1.50"), 10), ("A", day(40), D(2), 5), ("B", day(0), D(5), 1), ("C", day(0), D(30), 1), ("D", day(0), D(9), 9), ("A", day(1), D(1), None)]
    frame = spark.createDataFrame(data, "symbol string, trade_date date, close decimal(12,2), volume long")
    master = spark.createDataFrame([("A", "x"), ("B", "x"), ("C", "X ")], "symbol string, sector string")
    year = [("X ", 2021, None, D(30), 1, 50.0), ("x", 2021, None, D(30), 2, 50.0), (None, 2021, None, D(60), 3, 100.0)]
    months = [("X ", 2021, 1, D(30), 1, 60.0), ("x", 2021, 1, D(20), 2, 40.0), ("x", 2021, 2, D(10), 1, 100.0), (None, 2021, 1, D(50), 3, 100.0), (None, 2021, 2, D(10), 1, 100.0)]
    want = months + year + [(s, None, None, *rest) for s, _, _, *rest in year]
    assert rows(trading.sector_traded_value(frame, master)) == sorted(want, key=str)
    assert trading.sector_traded_value(frame.limit(0), master).isEmpty()


def test_beta(spark):
    market = bars(spark, {"M": {1: 100, 2: 110, 4: 99, 5: 99}}, "index_name")
    closes = {"TWICE": {1: 100, 2: 120, 4: 96, 5: 96}, "GAP": {0: 7, 1: 100, 3: 110, 4: 99}, "FLAT": {1: 5, 2: 5, 4: 5}, "ONE": {1: 5, 2: 6}, "STILL": {4: 5, 5: 6}}
    assert rows(trading.stock_market_beta(bars(spark, closes, "symbol"), market, "M")) == [
        ("FLAT", 2, 0.0, None),
        ("GAP", 2, 1.0, 1.0),
        ("ONE", 1, None, None),
        ("STILL", 1, None, None),
        ("TWICE", 3, 2.0, 1.0),
    ]


def test_momentum(spark):
    def months(first, later, after):
        return [(dt.date(2020, 1, 9), 1.0), (dt.date(2020, 1, 31), first), (dt.date(2021, 1, 29), later), *([(dt.date(2021, 2, 26), after)] if after else [])]

    prices = {"A": months(100.0, 150.0, 165.0), "B": months(100.0, 150.0, None), "C": months(100.0, 50.0, 60.0), "NEW": [(dt.date(2021, 1, 29), 1.0)]}
    frame = spark.createDataFrame([(s, *p) for s, ps in prices.items() for p in ps], "symbol string, trade_date date, adjusted_close double")
    got = [(m, g, n, round(p, 6), round(a, 6)) for m, g, n, p, a in rows(trading.momentum_backtest(frame))]
    assert got == [("2021-01", 1, 1, 50, 10), ("2021-01", 4, 1, 50, 0), ("2021-01", 7, 1, -50, 20)]


@pytest.mark.parametrize("fn", [cycles.market_corrections, cycles.market_cycle_leaders])
def test_no_bars(spark, fn):
    assert fn(bars(spark, {"M": [1]}, "index_name").limit(0), "M").isEmpty()
