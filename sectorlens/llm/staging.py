"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.plans.workspace import new_work_dir, remove_own_folder

#: Folders that this process wrote, by the frame that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder that all executors share and read it back.

    The result no longer depends on the work before it, so a lost executor
    costs a file read and not a recomputation.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`staged` returned and that nothing will read again."""
    for table in tables:
        remove_own_folder(table.sparkSession, _written.pop(table))


def sent_if_small(frame: DataFrame, most_rows: int) -> DataFrame:
    """Mark a stored table for sending to every executor if it has few enough rows.

    A larger table is joined as Spark plans it; the result is the same.
    """
    return F.broadcast(frame) if frame.count() <= most_rows else frame


def own_name(frame: DataFrame, name: str) -> str:
    """A column name for internal use that no column of the frame has."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
