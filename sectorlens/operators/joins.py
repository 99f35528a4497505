"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DEFAULT_THRESHOLD = 10 * 1024 * 1024


def broadcast_threshold(df: DataFrame) -> int:
    """The session's broadcast size limit in bytes (``-1`` when disabled)."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_DEFAULT_THRESHOLD))
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    row_bytes: int = 64,
    bound: DataFrame | None = None,
    most_bytes: int = 0,
) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it only when proven small.

    Rows are counted first - those of ``bound`` when given, a cheaper frame
    with at least as many rows as ``small``, else of ``small`` itself.  The
    side is broadcast when ``rows * row_bytes`` stays under the session's
    broadcast threshold or ``most_bytes``, and joined with a shuffle otherwise or
    when the session disables broadcasts.  ``row_bytes`` is a generous estimate of one
    row's size.
    """
    limit = broadcast_threshold(big)
    if limit > 0:
        rows = (bound if bound is not None else small).count()
        if rows * row_bytes <= max(limit, most_bytes):
            return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
