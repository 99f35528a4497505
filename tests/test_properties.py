import datetime as dt
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sectorlens.operators import clean, risk
from sectorlens.sources.landed import STOCKS, read_lines

DAY0 = dt.date(2021, 1, 1)

closes = st.lists(st.integers(min_value=1, max_value=10**8), min_size=2, max_size=25)


def _bars(spark, series, key="symbol"):
    rows = [
        (name, DAY0 + dt.timedelta(days=i), Decimal(c) / 100)
        for name, cs in series.items()
        for i, c in enumerate(cs)
    ]
    return spark.createDataFrame(rows, f"{key} string, trade_date date, close decimal(12,2)")


@settings(max_examples=15, deadline=None)
@given(closes, st.integers(min_value=2, max_value=7))
def test_returns_ignore_price_scale(spark, cs, factor):
    cs = [c for c in cs if c * factor < 10**12] or [1, 2]
    base = clean.with_daily_returns(_bars(spark, {"A": cs}), "symbol")
    scaled = clean.with_daily_returns(_bars(spark, {"A": [c * factor for c in cs]}), "symbol")
    a = {r.trade_date: r.daily_return_pct for r in base.collect()}
    b = {r.trade_date: r.daily_return_pct for r in scaled.collect()}
    assert a == b


@settings(max_examples=15, deadline=None)
@given(closes, closes)
def test_correlation_is_bounded_and_never_nan(spark, x, y):
    n = min(len(x), len(y))
    bars = _bars(spark, {"BENCH": x[:n], "OTHER": y[:n]}, key="index_name")
    bars = clean.with_daily_returns(bars, "index_name")
    (row,) = risk.benchmark_correlation(bars, "BENCH").collect()
    assert row.correlation is None or -1.0 <= row.correlation <= 1.0


def test_cleaning_ignores_row_order_and_partitioning(spark, small_dir):
    lines = read_lines(spark, os.path.join(small_dir, "stock_lines.parquet"))
    shuffled = lines.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a = clean.clean_stock_bars(lines)
    b = clean.clean_stock_bars(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_is_idempotent(spark, small_dir):
    """Cleaned bars written back out as CSV copies clean to the same bars."""
    bars = clean.clean_stock_bars(read_lines(spark, os.path.join(small_dir, "stock_lines.parquet")))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    text = F.concat_ws(
        ",",
        F.date_format("trade_date", "yyyy-MM-dd"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("open", "high", "low", "close", "volume")],
    )
    landed = F.lit(dt.datetime(2026, 1, 2)).cast("timestamp")
    name = F.concat(F.lit("stock_"), F.col("symbol"), F.lit(".csv"))
    data = bars.select(
        name.alias("file_name"), landed.alias("landed_at"), (F.row_number().over(w) + 1).cast("bigint").alias("line_no"), text.alias("line_text")
    )
    heads = bars.select("symbol").distinct().select(
        name.alias("file_name"), landed.alias("landed_at"), F.lit(1).cast("bigint").alias("line_no"), F.lit("Date,Open,High,Low,Close,Volume").alias("line_text")
    )
    again = clean.clean_stock_bars(data.unionByName(heads))
    assert again.exceptAll(bars).count() == 0 and bars.exceptAll(again).count() == 0
    assert clean.deduped_bars(data.unionByName(heads), STOCKS, "error").where(F.col("candidates") > 1).count() == 0
