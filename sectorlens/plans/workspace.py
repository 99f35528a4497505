"""Shared working folders and file-system housekeeping.

Intermediate and output folders live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) when the session names one, otherwise
under the session's warehouse folder.  On a cluster both must be shared by all
executors.

Results that replace earlier ones go to a stable folder in two alternating copies, ``a``
and ``b``.  A run writes the copy that isn't current and then marks it as published, so
readers see a whole result at any time, a stopped run changes nothing, and what the
previous run returned stays readable until the run after this one.
"""

from __future__ import annotations

import time
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder this session may write working data under."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under :func:`shared_root` (not created yet)."""
    return f"{shared_root(spark)}/sectorlens/{purpose}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job's result for one data folder goes when the caller names no folder."""
    return f"{shared_root(spark)}/sectorlens/output/{name}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def current_copy(spark: SparkSession, out_dir: str) -> str | None:
    """The published copy under ``out_dir``: ``a``, ``b`` or None."""
    marked = [c for c in ("a", "b") if path_exists(spark, f"{out_dir}/_commits/{c}/_SUCCESS")]
    if len(marked) < 2:
        return next(iter(marked), None)
    markers = spark.read.schema("copy string, published_at long").json([f"{out_dir}/_commits/{c}" for c in marked])
    return max(markers.collect(), key=lambda r: r["published_at"])["copy"]


def spare_copy(spark: SparkSession, out_dir: str) -> str:
    """The copy that the next run may overwrite."""
    return "b" if current_copy(spark, out_dir) == "a" else "a"


def publish_copy(spark: SparkSession, out_dir: str, copy: str) -> None:
    """Make a fully written copy the current one."""
    marker = spark.createDataFrame([(copy, time.time_ns())], "copy string, published_at long")
    marker.coalesce(1).write.mode("overwrite").json(f"{out_dir}/_commits/{copy}")


def replace_table(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Replace the table under ``table_dir`` with ``df`` and return what was written."""
    copy = spare_copy(spark, table_dir)
    df.write.mode("overwrite").parquet(f"{table_dir}/{copy}")
    publish_copy(spark, table_dir, copy)
    return spark.read.parquet(f"{table_dir}/{copy}")


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table that :func:`replace_table` wrote last."""
    copy = current_copy(spark, table_dir)
    if copy is None:
        raise FileNotFoundError(f"no table under {table_dir}")
    return spark.read.parquet(f"{table_dir}/{copy}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (callers must never pass other paths)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
