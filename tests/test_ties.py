"""Returns in equal proportion are ties, though their prices differ."""

import datetime as dt
from decimal import Decimal

from sectorlens.operators.performance import basket_best_worst_stock, best_worst_in_sector
from sectorlens.operators.rotation import monthly_leaders_close

CLOSES = {"AAA": ("100.01", "110.12"), "BBB": ("300.03", "330.36"), "CCC": ("100.00", "101.00")}
DAYS = dt.date(2021, 1, 4), dt.date(2021, 1, 29)


def _rows():
    return [(k, d, Decimal(c)) for k, closes in CLOSES.items() for d, c in zip(DAYS, closes, strict=True)]


def test_equal_returns_share_first_place(spark):
    prices = spark.createDataFrame([("Banking", *r) for r in _rows()], "sector string, symbol string, trade_date date, close decimal(12,2)")
    want = {("AAA", "BEST"), ("BBB", "BEST"), ("CCC", "WORST")}
    assert {(r.symbol, r.flag) for r in best_worst_in_sector(prices).collect()} == want
    assert {(r.symbol, r.flag) for r in basket_best_worst_stock(prices).collect()} == want


def test_equal_months_have_two_leaders(spark):
    bars = spark.createDataFrame(_rows(), "index_name string, trade_date date, close decimal(12,2)")
    assert {r.leading_sector for r in monthly_leaders_close(bars, "BROAD").collect()} == {"AAA", "BBB"}
