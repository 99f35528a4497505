"""Alerts for falling indices, on made-up landings."""

import random
from decimal import Decimal

import pandas as pd
import pytest

from sectorlens.plans.workspace import new_work_dir
from sectorlens.streaming import alerts
from tests.conftest import lines_frame

HEADER = "HistoricalDate,OPEN,HIGH,LOW,CLOSE"
D = Decimal

# One index rises to 200, falls by exactly 10 %, has its high revised, recovers and falls again.
LANDINGS = [
    {("index_TALMAR_A.csv", "2021-01-06T00:00:00"): [HEADER, "04 Jan 2021,1,1,1,150", "05 Jan 2021,1,1,1,200", "05 Jan 2021,1,1,1,junk"]},
    {("index_TALMAR_A.csv", "2021-01-07T00:00:00"): [HEADER, "06 Jan 2021,1,1,1,180.01"]},
    {
        ("index_TALMAR_A.csv", "2021-01-08T00:00:00"): [HEADER, "06 Jan 2021,1,1,1,180"],
        ("index_TALMAR_B.csv", "2021-01-08T00:00:00"): [HEADER, "05 Jan 2021,1,1,1,90", "06 Jan 2021,1,1,1,60"],
    },
    {("index_TALMAR_A.csv", "2021-01-09T00:00:00"): [HEADER, "07 Jan 2021,1,1,1,170"]},
    {("index_TALMAR_A.csv", "2021-01-10T00:00:00"): [HEADER, "05 Jan 2021,1,1,1,181"]},
    {("index_TALMAR_A.csv", "2021-01-11T00:00:00"): ["Date,Last", "2021-01-08,1"]},
    {("index_TALMAR_A.csv", "2021-01-12T00:00:00"): [HEADER, "08 Jan 2021,1,1,1,100"]},
]
WANT = [
    ("TALMAR A", 8, 6, D("180.00"), D("200.00"), -10.0),
    ("TALMAR A", 12, 8, D("100.00"), D("181.00"), -44.75),
    ("TALMAR B", 8, 6, D("60.00"), D("90.00"), -33.33),
]


@pytest.mark.parametrize("files_per_batch,stop_after", [(1, 3), (3, 4), (100, 7)])
def test_alerts_do_not_depend_on_batches_and_restarts(spark, files_per_batch, stop_after):
    root = new_work_dir(spark, "alerts-test")
    for part in (LANDINGS[:stop_after], LANDINGS[stop_after:]):
        for files in part:
            lines_frame(spark, files).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        alerts.watch_index_falls(spark, f"{root}/landing", f"{root}/work", files_per_batch=files_per_batch).awaitTermination()
    rows = alerts.raised_alerts(spark, f"{root}/work").collect()
    assert sorted((r[0], r[1].day, r[2].day, *r[3:]) for r in rows) == WANT


def test_replayed_batch_writes_the_same_alerts(spark):
    root = new_work_dir(spark, "alerts-replay-test")
    assert alerts.raised_alerts(spark, root).count() == 0
    handler = alerts.FallAlerts(root)
    for i, files in enumerate(LANDINGS):
        handler(lines_frame(spark, files), i)
        handler(lines_frame(spark, files), i)
    rows = alerts.raised_alerts(spark, root).collect()
    assert sorted((r[0], r[1].day, r[2].day, *r[3:]) for r in rows) == WANT


def test_falls_equal_a_plain_search():
    chance = random.Random(5)
    for _ in range(200):
        known = {day: chance.randint(80, 120) for day in range(chance.randint(0, 4))}
        rows = [(None, day, close) for day, close in known.items()]
        want = []

        def down():
            return bool(known) and 10 * known[max(known)] <= 9 * max(known.values())

        for landing in range(chance.randint(0, 8)):
            was = down()
            for day in chance.sample(range(12), chance.randint(1, 4)):
                known[day] = chance.randint(80, 120)
                rows.append((landing, day, known[day]))
            if down() and not was:
                want.append((landing, max(known), known[max(known)], max(known.values())))
        chance.shuffle(rows)
        bars = pd.DataFrame(rows, columns=["landed_us", "day", "close_cents"]).astype({"landed_us": "float64"})
        assert list(alerts.falls(bars, 10)) == want
