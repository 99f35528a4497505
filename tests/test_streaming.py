from decimal import Decimal

from sectorlens.operators import clean
from sectorlens.plans.workspace import new_work_dir
from sectorlens.sources.landed import INDICES, STOCKS
from sectorlens.streaming import ingest
from tests.conftest import lines_frame

D = Decimal
HEADER = "Date,Open,High,Low,Close,Volume"

# Made-up deliveries of one stock: a first copy, then a later copy that
# revises 2021-01-05 and adds a day, then a copy repeating old data.
COPIES = [
    {("stock_X.csv", "2021-01-06T00:00:00"): [HEADER, "2021-01-04,1,1,1,100,1", "2021-01-05,1,1,1,110,1"]},
    {("stock_X.csv", "2021-01-08T00:00:00"): [HEADER, "2021-01-05,1,1,1,120,1", "2021-01-06,1,1,1,132,1"]},
    {("stock_Y.csv", "2021-01-08T00:00:00"): [HEADER, "2021-01-04,1,1,1,10,1", "junk"]},
]


def _land(spark, landing, files):
    lines_frame(spark, files).coalesce(1).write.mode("append").parquet(landing)


def _table(spark, work, layout=STOCKS):
    return {(r[0], r.trade_date.day): (r.close, r.daily_return_pct) for r in ingest.maintained_table(spark, work, layout).collect()}


def test_ingest_upserts_and_recomputes_following_returns(spark):
    root = new_work_dir(spark, "stream-test")
    landing, work = f"{root}/landing", f"{root}/work"
    _land(spark, landing, COPIES[0])
    ingest.ingest_stock_lines(spark, landing, work, buckets=4).awaitTermination()
    assert _table(spark, work) == {("X", 4): (D("100.00"), None), ("X", 5): (D("110.00"), D("10.0000"))}
    # A restart picks up only the new files.
    for files in COPIES[1:]:
        _land(spark, landing, files)
    ingest.ingest_stock_lines(spark, landing, work, buckets=4).awaitTermination()
    got = _table(spark, work)
    assert got == {
        ("X", 4): (D("100.00"), None),
        ("X", 5): (D("120.00"), D("20.0000")),
        ("X", 6): (D("132.00"), D("10.0000")),
        ("Y", 4): (D("10.00"), None),
    }
    everything = lines_frame(spark, {k: v for c in COPIES for k, v in c.items()})
    batch = clean.clean_stock_bars(everything)
    assert got == {(r.symbol, r.trade_date.day): (r.close, r.daily_return_pct) for r in batch.collect()}


def test_replayed_batch_changes_nothing(spark):
    root = new_work_dir(spark, "replay-test")
    handler = ingest.BarUpsert(STOCKS, f"{root}/table", f"{root}/staging", buckets=4, on_missing="error")
    first = lines_frame(spark, COPIES[0])
    second = lines_frame(spark, COPIES[1])
    handler(first, 0)
    handler(second, 1)
    once = _table(spark, root)
    # The stream would hand the same batch again after a failure before its commit.
    handler(second, 1)
    assert _table(spark, root) == once


def test_index_ingest_reports_skipped_copies(spark):
    root = new_work_dir(spark, "index-stream-test")
    landing, work = f"{root}/landing", f"{root}/work"
    _land(spark, landing, {
        ("index_TALMAR_50.csv", "2026-01-02T06:00:00"): ["HistoricalDate,OPEN,HIGH,LOW,CLOSE", "04 Jan 2021,1,1,1,100"],
        ("index_TALMAR_REALTY.csv", "2026-01-02T06:00:00"): ["Date,Open,High,Low,Last", "2021-01-04,1,1,1,5"],
    })
    ingest.ingest_index_lines(spark, landing, work, buckets=4).awaitTermination()
    assert _table(spark, work, INDICES) == {("TALMAR 50", 4): (D("100.00"), None)}
    skipped = [(r.file_name, list(r.missing_columns)) for r in ingest.skipped_report(spark, work).collect()]
    assert skipped == [("index_TALMAR_REALTY.csv", ["CLOSE"])]
