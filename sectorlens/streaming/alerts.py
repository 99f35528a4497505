"""Alerts for indices that have fallen far below their high, raised as file copies land.

A Structured Streaming query reads a landing folder and hands every micro-batch to
:class:`FallAlerts`, which knows the close of every index and date landed so far.  It
goes through the batch landing by landing (all copies of one index with one
``landed_at``), brings the known closes up to date and raises an alert when the index
is down after the landing and wasn't before it.

Every micro-batch writes its alerts to a folder named by the batch id, and the known
closes to one of two folders that take turns.  A batch that is replayed after a failure
reads what the batch before it left and writes the same again, so every alert is
written exactly once, and stops and batch limits change nothing.

What is kept is one close per index and date, so it grows with trading days, not with
the number of copies.  A task handles the landings of one index in one micro-batch;
``files_per_batch`` bounds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorlens.functions.numeric import cents, pct_change_rounded
from sectorlens.operators import clean
from sectorlens.plans.workspace import path_exists
from sectorlens.schemas import LANDED_LINES
from sectorlens.sources.landed import INDICES

KNOWN = "index_name string, trade_date date, close decimal(12,2), landed_at timestamp, line_no bigint"
ALERTS = "index_name string, landed_at timestamp, trade_date date, close decimal(12,2), peak_close decimal(12,2), fall_pct double"
_RAISED = "index_name string, landed_us long, day int, close_cents long, peak_cents long"


def falls(bars: pd.DataFrame, fall_pct: int) -> Iterator[tuple[int, int, int, int]]:
    """(landing, day, close, highest close) of each landing after which one index is newly down.

    ``bars`` has ``landed_us, day, close_cents`` with one row per landing and day; rows
    without a landing are the closes known before.
    """
    days, at = np.unique(bars["day"].to_numpy(), return_inverse=True)
    closes = np.zeros(len(days), dtype=np.int64)  # 0 is not known yet
    prices = bars["close_cents"].to_numpy()
    before = bars["landed_us"].isna().to_numpy()
    closes[at[before]] = prices[before]
    last = int(at[before].max()) if before.any() else -1

    def down() -> bool:
        return last >= 0 and int(closes[last]) * 100 <= int(closes.max()) * (100 - fall_pct)

    was_down = down()
    landings = bars["landed_us"].where(~before, -1).astype("int64").to_numpy()
    order = np.argsort(landings, kind="stable")[before.sum() :]
    for rows in np.split(order, np.flatnonzero(np.diff(landings[order])) + 1):
        if not len(rows):
            continue
        closes[at[rows]] = prices[rows]
        last = max(last, int(at[rows].max()))
        is_down = down()
        if is_down and not was_down:
            yield int(landings[rows[0]]), int(days[last]), int(closes[last]), int(closes.max())
        was_down = is_down


class FallAlerts:
    """``foreachBatch`` handler that raises alerts for a micro-batch of landed index lines."""

    def __init__(self, work_dir: str, fall_pct: int = 10):
        self.work_dir = work_dir.rstrip("/")
        self.fall_pct = fall_pct

    def _known(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The last arrival of every index and date before this batch."""
        if batch_id == 0:
            return spark.createDataFrame([], KNOWN)
        return spark.read.schema(KNOWN).parquet(f"{self.work_dir}/known/{(batch_id - 1) % 2}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, fall_pct = batch.sparkSession, self.fall_pct
        known = self._known(spark, batch_id)
        valid = clean.valid_bars(batch, INDICES, "skip")
        landed = (
            valid.groupBy("index_name", "landed_at", "trade_date")
            .agg(F.max_by(F.struct("close", "line_no"), "line_no").alias("_last"))
            .select("index_name", "trade_date", "_last.close", "landed_at", "_last.line_no")
            .persist()
        )

        def raise_alerts(key: tuple, bars: pd.DataFrame) -> pd.DataFrame:
            found = [(key[0], *alert) for alert in falls(bars, fall_pct)]
            return pd.DataFrame(found, columns=["index_name", "landed_us", "day", "close_cents", "peak_cents"])

        def numbers(rows: DataFrame, landing) -> DataFrame:
            return rows.select(
                "index_name",
                landing.cast("long").alias("landed_us"),
                F.unix_date("trade_date").alias("day"),
                cents(F.col("close")).cast("long").alias("close_cents"),
            )

        # Only indices that landed in this batch can raise an alert.
        earlier = known.join(landed.select("index_name").distinct(), "index_name", "left_semi")
        bars = numbers(landed, F.unix_micros("landed_at")).unionByName(numbers(earlier, F.lit(None)))
        raised = bars.groupBy("index_name").applyInPandas(raise_alerts, _RAISED)
        price = {c: (F.col(f"{c}_cents").cast("decimal(20,0)") / 100).cast("decimal(12,2)") for c in ("close", "peak")}
        raised.select(
            "index_name",
            F.timestamp_micros("landed_us").alias("landed_at"),
            F.date_from_unix_date("day").alias("trade_date"),
            price["close"].alias("close"),
            price["peak"].alias("peak_close"),
            pct_change_rounded(price["close"], price["peak"], 2).alias("fall_pct"),
        ).write.mode("overwrite").parquet(f"{self.work_dir}/alerts/batch={batch_id}")
        latest = known.unionByName(landed).groupBy("index_name", "trade_date")
        latest = latest.agg(F.max_by(F.struct("close", "landed_at", "line_no"), clean.arrival_order()).alias("_last"))
        latest.select("index_name", "trade_date", "_last.*").write.mode("overwrite").parquet(f"{self.work_dir}/known/{batch_id % 2}")
        landed.unpersist()


def watch_index_falls(
    spark: SparkSession, landing_dir: str, work_dir: str, fall_pct: int = 10, files_per_batch: int = 1
) -> StreamingQuery:
    """Raise alerts for everything in ``landing_dir`` that isn't processed yet, then stop.

    Files must be added in the order of ``landed_at``, each with whole landings: all copies
    of an index with one ``landed_at``.  Call again with the same ``work_dir``, which holds
    the progress, the known closes and the alerts, to go on where the last call ended.
    """
    lines = spark.readStream.schema(LANDED_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return (
        lines.writeStream.foreachBatch(FallAlerts(work_dir, fall_pct))
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def raised_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All alerts so far, one row each; ``fall_pct`` is the fall from ``peak_close``, rounded to 2 places."""
    folder = f"{work_dir.rstrip('/')}/alerts"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(folder).select("index_name", "landed_at", "trade_date", "close", "peak_close", "fall_pct")
