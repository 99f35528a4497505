import csv
import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sectorlens.functions import csv_fields, parse_date, parse_price, parse_volume
from sectorlens.functions.numeric import pct_change_rounded, ratio_rounded
from sectorlens.sources.landed import header_columns


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_csv_fields_match_python_csv(spark):
    lines = [
        "a,b,c",
        "a,,c",
        '2018-12-10,1378.77,"16,551",',
        '"x""y",z',
        '2019-08-08,207.41,213995,"ex-date, see notice"',
        ",",
        "single",
        '"",b',
        'a"b,c',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "t string")
    got = [r.f for r in df.select(csv_fields(F.col("t")).alias("f")).collect()]
    expected = [next(csv.reader([x])) for x in lines]
    assert got == expected


def test_header_names_normalised(spark):
    got = _one(spark, header_columns, "﻿ Date ,SERIES,open,adj close,Close\r")
    assert got == ["DATE", "SERIES", "OPEN", "ADJ_CLOSE", "CLOSE"]


def test_parse_date_accepts_only_listed_shapes(spark):
    cases = {
        "2021-01-04": dt.date(2021, 1, 4),
        "2021-01-04 00:00:00": dt.date(2021, 1, 4),
        "2021-01-04 13:45:10": dt.date(2021, 1, 4),
        "04-Jan-2021": dt.date(2021, 1, 4),
        "04 Jan 2021": dt.date(2021, 1, 4),
        " 04 Jan 2021 ": dt.date(2021, 1, 4),
        "2021-1-4": None,
        "2021-02-30": None,
        "2021-01-04T00:00:00": None,
        "4 Jan 2021": None,
        "Date": None,
        "": None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_date, text) == want, text


def test_parse_price_rounds_half_away_and_rejects_junk(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "2.675": Decimal("2.68"),
        "2364.440002": Decimal("2364.44"),
        " 12.5 ": Decimal("12.50"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "NaN": None,
        "-": None,
        "": None,
        "1,234": None,
        "1e5": None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_price, text) == want, text


def test_parse_volume_whole_numbers_only(spark):
    cases = {"1523400": 1523400, "1523400.0": 1523400, "1523400.5": None, "1,523,400": None, "-": None, "": None}
    for text, want in cases.items():
        assert _one(spark, parse_volume, text) == want, text


def _half_away(x: Fraction, places: int) -> float:
    """Brute-force half-away-from-zero rounding of an exact fraction."""
    exact = x * 10**places
    units = int(abs(exact) + Fraction(1, 2))
    return float(units if exact >= 0 else -units) / float(10**places)


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**11), st.integers(1, 10**11)), min_size=1, max_size=30
    )
)
def test_pct_change_rounding_is_exact(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "new decimal(12,2), old decimal(12,2)")
    got = [r.p for r in df.select(pct_change_rounded(F.col("new"), F.col("old"), 4).alias("p")).collect()]
    want = [_half_away((Fraction(a, b) - 1) * 100, 4) for a, b in pairs]
    assert got == want


def test_pct_change_ties_round_away_from_zero(spark):
    # 400.00 -> 400.02 and 400.00 -> 399.98 are exactly +0.005% and -0.005%.
    df = spark.createDataFrame(
        [(Decimal("400.02"), Decimal("400.00")), (Decimal("399.98"), Decimal("400.00"))],
        "new decimal(12,2), old decimal(12,2)",
    )
    got = [r.p for r in df.select(pct_change_rounded(F.col("new"), F.col("old"), 2).alias("p")).collect()]
    assert got == [0.01, -0.01]


def test_ratio_rounded(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3), (7, 0)], "n bigint, d bigint")
    got = [r.x for r in df.select(ratio_rounded(F.col("n"), F.col("d"), 0).alias("x")).collect()]
    assert got == [3.0, -3.0, 0.0, None]


def test_fields_agree_with_the_csv_module(spark):
    """Lines made up for the test: open, doubled and very many quotes."""
    import csv

    from sectorlens.functions.text import csv_fields

    lines = [
        '2021-01-04,100,101,99,100,5,"cut off, here',
        '"a ""b"" c",,"","x"y,z"w',
        ",".join(f'"f{i}"' for i in range(20_000)),
        '1,"' + "long, text " * 5_000 + '",2',
        "a,,b,",
        '"',
    ]
    got = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, x string")
    got = [r.f for r in got.select("i", csv_fields(F.col("x")).alias("f")).orderBy("i").collect()]
    assert got == [next(csv.reader([x])) for x in lines]
