"""Daily refresh of a price table from the file copies that landed since the last one.

Series are dealt to buckets by name, and a refresh rewrites only the buckets of series
that it brings bars for.  Layout under a table's folder::

    states/<version>/           each bar of those buckets after every day that delivered it
    bars/<version>/bucket=<n>/  those buckets after the refresh; the newest of each is the table
    runs/<version>/             what each day added and revised; written last, it publishes the version

Days that landed since are applied together, however many there are, and reported
one by one: a bar only ever changes through its own deliveries, so one ordered pass
over the days of each bar shows what a separate run on each day would have done.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlens.operators import clean
from sectorlens.plans.workspace import list_children, path_exists
from sectorlens.schemas import RETURN
from sectorlens.sources.landed import STOCKS, SeriesLayout
from sectorlens.streaming.ingest import bucket_of

#: A table keeps the number it began with: every series must stay in its bucket.
BUCKETS = 64


def landing_day(landed_at: str = "landed_at") -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / 86400).cast("int"))


def _published(spark: SparkSession, table_dir: str) -> list[str]:
    runs = list_children(spark, f"{table_dir}/runs")
    return sorted(v for v in runs if path_exists(spark, f"{table_dir}/runs/{v}/_SUCCESS"))


def _newest_buckets(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of each bucket as the last refresh that touched it left it."""
    return {
        int(name.removeprefix("bucket=")): f"{table_dir}/bars/{version}/{name}"
        for version in _published(spark, table_dir)
        for name in list_children(spark, f"{table_dir}/bars/{version}")
        if name.startswith("bucket=")
    }


def refreshed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as the last finished refresh left it."""
    versions = _published(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no finished refresh under {table_dir}")
    states = spark.read.parquet(f"{table_dir}/states/{versions[0]}")
    schema = states.select(*states.columns[:2], "bar.*", F.lit(None).cast(RETURN).alias("daily_return_pct")).schema
    folders = _newest_buckets(spark, table_dir).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def refresh_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """``refresh_date, copies, new_bars, revised_bars`` of every day applied so far."""
    return spark.read.parquet(*(f"{table_dir}/runs/{v}" for v in _published(spark, table_dir)))


def refresh_table(
    spark: SparkSession, lines: DataFrame, layout: SeriesLayout, table_dir: str, until: dt.date | None = None
) -> DataFrame:
    """Apply the copies of every UTC day after the last one applied, up to ``until`` (yesterday by default).

    Returns ``refresh_date, copies, new_bars, revised_bars`` for each of those days on
    which a copy landed, usable or not.  ``until`` should be a day that is over: copies
    that land on a day already applied are not looked for.  A refresh that stops halfway
    publishes nothing, and the next one does its work.
    """
    lines = lines.withColumn("refresh_date", landing_day())
    if until is None:
        until = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    lines = lines.where(F.col("refresh_date") <= F.lit(until))
    if _published(spark, table_dir):
        last = refresh_report(spark, table_dir).agg(F.max("refresh_date")).first()[0]
        if last is not None:
            lines = lines.where(F.col("refresh_date") > F.lit(last))

    bar, key = F.struct(*clean.bar_values(layout)).alias("bar"), [layout.key, "trade_date"]
    version = f"v{time.time_ns():020d}"
    valid = clean.valid_bars(lines.drop("refresh_date"), layout, "error" if layout is STOCKS else "skip")
    (
        valid.withColumn("refresh_date", landing_day())
        .repartition(*key, "refresh_date")
        .groupBy(*key, "refresh_date")
        .agg(F.max_by(bar, clean.arrival_order()).alias("bar"))
        .withColumn("bucket", bucket_of(layout.key, BUCKETS))
        .write.parquet(f"{table_dir}/states/{version}")
    )
    states = spark.read.parquet(f"{table_dir}/states/{version}")
    touched = {r[0] for r in states.select("bucket").distinct().collect()}
    stored = [folder for bucket, folder in _newest_buckets(spark, table_dir).items() if bucket in touched]
    if stored:
        before = spark.read.parquet(*stored).select(*key, F.lit(None).cast("date").alias("refresh_date"), bar)
        states = before.withColumn("bucket", bucket_of(layout.key, BUCKETS)).unionByName(states)
    # Bars are dealt to their buckets once; each window below names the bucket first and finds its rows in place.
    days = Window.partitionBy("bucket", *key).orderBy(F.col("refresh_date").asc_nulls_first())
    last = states.repartition("bucket").withColumn("last", F.lead("bar").over(days).isNull()).where("last")
    bars = clean.with_daily_returns(last.select(*key, "bar.*", "bucket"), ["bucket", layout.key])
    bars = bars.select(*clean.bar_columns(layout), "bucket")
    bars.write.partitionBy("bucket").parquet(f"{table_dir}/bars/{version}")

    copies = lines.select("refresh_date", "file_name", "landed_at").distinct().groupBy("refresh_date")
    changed = states.withColumn("before", F.lag("bar").over(days)).where("refresh_date is not null").groupBy("refresh_date")
    changed = changed.agg(
        F.count_if(F.col("before").isNull()).alias("new_bars"),
        F.count_if(F.col("before").isNotNull() & ~F.col("bar").eqNullSafe(F.col("before"))).alias("revised_bars"),
    )
    report = copies.agg(F.count(F.lit(1)).alias("copies")).join(changed, "refresh_date", "left")
    report.fillna(0, ["new_bars", "revised_bars"]).write.parquet(f"{table_dir}/runs/{version}")
    return spark.read.parquet(f"{table_dir}/runs/{version}")
