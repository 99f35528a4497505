"""Incremental ingest of landed lines into a maintained bar table.

Landed lines arrive as Parquet files in a landing folder, each file holding
whole file copies (header and data lines).  A Structured Streaming query
reads the folder and hands every micro-batch to :class:`BarUpsert`, which
maintains the bar table:

* the batch's copies are read under their headers, typed and validated
  exactly as the batch cleaner does;
* the table is partitioned by ``bucket = pmod(xxhash64(key), buckets)``;
  only the buckets the batch touches are read, merged with the batch (the
  last arrival per ``(key, trade_date)`` wins, by ``(landed_at, line_no)``)
  and have their series' daily returns recomputed;
* the merged buckets are first written to a staging folder named by the
  batch id, then swapped into the table with a dynamic partition overwrite.

Progress lives in the stream's checkpoint.  A batch that is replayed after a
failure is harmless: the merge is idempotent (keeping the last arrival of a
set that already contains it changes nothing), and a complete staged copy
of that batch is reused so that an interrupted swap is finished from
durable data.  Staged copies belong to one stream: after a reset of its
checkpoint none is reused.  The number of buckets is stored beside the table, and
another number is refused.  The maintained table therefore equals the batch cleaner's
output on all lines consumed so far, however often the job stops.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorlens.operators import clean
from sectorlens.plans.workspace import path_exists, remove_own_folder
from sectorlens.schemas import LANDED_LINES
from sectorlens.sources.landed import INDICES, STOCKS, SeriesLayout, skipped_copies

STATE_COLUMNS_EXTRA = ["landed_at", "line_no"]


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class BarUpsert:
    """``foreachBatch`` handler that upserts a micro-batch of landed lines.

    ``table_dir`` holds the maintained bars (plus ``landed_at``,
    ``line_no`` and ``bucket``); ``staging_dir`` holds one folder per batch
    while it is swapped in; ``report_dir`` (optional) receives the copies
    skipped for lacking a required column, one folder per batch.
    """

    def __init__(
        self,
        layout: SeriesLayout,
        table_dir: str,
        staging_dir: str,
        buckets: int = 64,
        on_missing: str = "skip",
        report_dir: str | None = None,
        checkpoint_dir: str | None = None,
    ):
        self.layout = layout
        self.table_dir = table_dir.rstrip("/")
        self.staging_dir = staging_dir.rstrip("/")
        self.buckets = buckets
        self.on_missing = on_missing
        self.report_dir = report_dir.rstrip("/") if report_dir else None
        self.checkpoint_dir = checkpoint_dir.rstrip("/") if checkpoint_dir else None

    def _stream_id(self, spark: SparkSession) -> str:
        """The id that the stream's checkpoint got when it was made."""
        if not self.checkpoint_dir:
            return "stream"
        return json.loads(spark.read.text(f"{self.checkpoint_dir}/metadata").first()[0])["id"]

    def _check_buckets(self, spark: SparkSession) -> None:
        """Store the number of buckets with a new table; refuse another one later."""
        layout = f"{self.table_dir}-layout"
        if not path_exists(spark, f"{layout}/_SUCCESS"):
            spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("overwrite").json(layout)
        stored = spark.read.schema("buckets int").json(layout).first()["buckets"]
        if stored != self.buckets:
            raise ValueError(f"the table has {stored} buckets, not {self.buckets}")

    def _columns(self) -> list[str]:
        return [self.layout.key, "trade_date"] + clean.bar_values(self.layout) + STATE_COLUMNS_EXTRA

    def _merge(self, spark: SparkSession, batch: DataFrame) -> DataFrame | None:
        key = self.layout.key
        incoming = clean.valid_bars(batch, self.layout, self.on_missing).select(
            key, "trade_date", *clean.bar_values(self.layout), "landed_at", "line_no"
        ).withColumn("bucket", bucket_of(key, self.buckets))
        touched = [r[0] for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            return None
        parts = [incoming]
        if path_exists(spark, self.table_dir):
            current = spark.read.parquet(self.table_dir).where(F.col("bucket").isin(touched))
            parts.append(current.select(*self._columns(), "bucket"))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        latest = clean.dedupe_latest(rows, self.layout).drop("candidates")
        with_returns = clean.with_daily_returns(latest, key)
        return with_returns.select(*self._columns(), "daily_return_pct").withColumn(
            "bucket", bucket_of(key, self.buckets)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._check_buckets(spark)
        stage = f"{self.staging_dir}/{self._stream_id(spark)}/batch={batch_id}"
        made_here = False
        if not path_exists(spark, f"{stage}/_SUCCESS"):
            if self.report_dir and self.layout is INDICES:
                skipped_copies(batch, self.layout).withColumn("batch_id", F.lit(batch_id)).write.mode(
                    "overwrite"
                ).parquet(f"{self.report_dir}/batch={batch_id}")
            merged = self._merge(spark, batch)
            if merged is None:
                return
            merged.write.mode("overwrite").partitionBy("bucket").parquet(stage)
            made_here = True
        staged = spark.read.parquet(stage)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket"
        ).parquet(self.table_dir)
        if made_here:
            # Without its marker a copy that is only partly deleted is never taken for a whole one.
            remove_own_folder(spark, f"{stage}/_SUCCESS")
            remove_own_folder(spark, stage)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    layout: SeriesLayout,
    files_per_batch: int = 1,
    buckets: int = 64,
    on_missing: str = "skip",
) -> StreamingQuery:
    """Start consuming ``landing_dir`` until it is drained (``availableNow``).

    ``work_dir`` holds the stream checkpoint, the maintained table, staging
    and the skipped-copy report.  Call again with the same ``work_dir`` to
    resume from the saved progress.
    """
    work_dir = work_dir.rstrip("/")
    handler = BarUpsert(
        layout,
        table_dir=f"{work_dir}/table",
        staging_dir=f"{work_dir}/staging",
        buckets=buckets,
        on_missing=on_missing,
        report_dir=f"{work_dir}/skipped",
        checkpoint_dir=f"{work_dir}/checkpoint",
    )
    lines = (
        spark.readStream.schema(LANDED_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return (
        lines.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def ingest_stock_lines(spark: SparkSession, landing_dir: str, work_dir: str, **kw) -> StreamingQuery:
    """Maintain ``daily_prices`` from landed stock lines (bad headers fail the batch)."""
    return start_ingest(spark, landing_dir, work_dir, STOCKS, on_missing="error", **kw)


def ingest_index_lines(spark: SparkSession, landing_dir: str, work_dir: str, **kw) -> StreamingQuery:
    """Maintain ``sector_index_prices`` from landed index lines, reporting skipped copies."""
    return start_ingest(spark, landing_dir, work_dir, INDICES, on_missing="skip", **kw)


def maintained_table(spark: SparkSession, work_dir: str, layout: SeriesLayout) -> DataFrame:
    """The maintained bars in the batch cleaner's column layout."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/table").select(*clean.bar_columns(layout))


def skipped_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Index copies skipped so far: ``file_name, landed_at, missing_columns, batch_id``."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/skipped")
