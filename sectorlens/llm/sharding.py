"""Shards of near equal bytes by histogram sort.

Rows are ordered by a 64-bit key: 40 bits of the text's hash, then 20 bits of
the row id's hash, so equal texts are neighbours and even a text that a third
of all rows share can be cut.  The key space is divided into cells, and the
bytes and rows of each cell are counted exactly across all partitions.  A cell
that holds a wanted shard boundary, or too many rows for one task, is divided
and counted again, until every boundary lies close enough to a cell's edge.
Neighbouring cells of one shard are then merged into intervals that one task can handle,
and each row is sent once, to its interval, and numbered there.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlens.llm.staging import own_name, staged

_FIRST_BITS, _MORE_BITS, _KEY_BITS = 12, 8, 60


def _prefix(depth: int | Column) -> Column:
    """The key's leading bits that name its cell at this depth."""
    depth = depth if isinstance(depth, Column) else F.lit(depth)
    return F.call_function("shiftright", F.col("_key"), F.lit(_KEY_BITS - _FIRST_BITS) - F.lit(_MORE_BITS) * depth)


def sort_key(text: Column, row_id: Column) -> Column:
    """A key of 60 bits (never negative): the text's hash above the row id's hash."""
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - 40)
    low = F.shiftrightunsigned(F.xxhash64(row_id.cast("string")), 64 - 20)
    return F.shiftleft(high, 20) + low


def _count(rows: DataFrame, depth: int) -> list[tuple[int, int, int]]:
    """(prefix, bytes, rows) of every cell at this depth that has rows."""
    found = rows.groupBy(_prefix(depth).alias("p")).agg(F.sum("_size"), F.count(F.lit(1))).collect()
    return [tuple(r) for r in found]


def find_splitters(keys: DataFrame, shards: int, tolerance: float, rows_per_cell: int) -> list[tuple]:
    """Intervals of keys as (first key, key after the last, shard, rows before it in its shard).

    ``keys`` has ``_key`` and ``_size``.  At each depth at most ``shards - 1`` cells are
    divided for a boundary, and at most 2000 because they hold more than
    ``rows_per_cell`` rows, so the driver holds a bounded number of counts.
    """
    depths = (_KEY_BITS - _FIRST_BITS) // _MORE_BITS
    cells = [(p << (_KEY_BITS - _FIRST_BITS), 0, p, b, n) for p, b, n in _count(keys, 0)]
    total = sum(c[3] for c in cells)
    rows_per_cell = max(rows_per_cell, sum(c[4] for c in cells) // 2000)
    slack = tolerance * total / shards
    for depth in range(depths + 1):
        cells.sort()
        ends, at = [], 0
        for c in cells:
            at += c[3]
            ends.append(at)
        cut = set()
        for k in range(1, shards):
            want = total * k / shards
            i = bisect_left(ends, want)
            if i < len(cells) and min(ends[i] - want, want - (ends[i] - cells[i][3])) > slack:
                cut.add(i)
        cut |= {i for i, c in enumerate(cells) if c[4] > rows_per_cell}
        cut = {i for i in cut if cells[i][1] == depth and cells[i][4] > 1}
        if not cut or depth == depths:
            break
        wanted = keys.sparkSession.createDataFrame([(cells[i][2],) for i in cut], "_cut long")
        inside = keys.join(F.broadcast(wanted), _prefix(depth) == F.col("_cut"), "left_semi")
        finer = [
            (p << (_KEY_BITS - _FIRST_BITS - _MORE_BITS * (depth + 1)), depth + 1, p, b, n)
            for p, b, n in _count(inside, depth + 1)
        ]
        cells = [c for i, c in enumerate(cells) if i not in cut] + finer
    # [first key, key after the last, shard, rows before, rows]; they cover all keys
    out, at = [], 0
    for i, (first, _, _, size, rows) in enumerate(cells):
        shard = min(shards - 1, int((at + size / 2) * shards / total)) if total else 0
        end = cells[i + 1][0] if i + 1 < len(cells) else 1 << _KEY_BITS
        last = out[-1] if out else [0, 0, 0, 0, 0]
        shard, at = max(last[2], shard), at + size
        if out and shard == last[2] and last[4] + rows <= rows_per_cell:
            last[1], last[4] = end, last[4] + rows
        else:
            before = last[3] + last[4] if shard == last[2] else 0
            out.append([first if out else 0, end, shard, before, rows])
    return [tuple(x[:4]) for x in out]


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    text: str = "text",
    id_column: str = "doc_id",
    tolerance: float = 0.002,
    rows_per_cell: int = 2_000_000,
) -> DataFrame:
    """Add ``size``, ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard).

    A row's size is its text's UTF-8 bytes plus one; a null text has none.
    Shards differ from equal bytes by ``tolerance`` of a shard, or by one
    row where rows are larger than that.  Equal texts stay in one shard unless a
    boundary has to cut them.  Rows with equal id and text are neighbours, in
    no particular order.  Columns of these names in the input are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    docs = docs.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1)
    key, first, end, before, part = (own_name(docs, c) for c in ("key", "first", "end", "before", "part"))
    docs = docs.withColumn(key, sort_key(F.col(text), F.col(id_column)))
    keys = staged(docs.select(F.col(key).alias("_key"), F.col("size").alias("_size")), "shard-keys")
    # An interval is looked up by the leading bits that it shares with a row: most have one interval.
    rest = _KEY_BITS - _FIRST_BITS
    intervals = [
        (p, *interval) for interval in find_splitters(keys, shards, tolerance, rows_per_cell) for p in range(interval[0] >> rest, (interval[1] - 1 >> rest) + 1)
    ]
    table = docs.sparkSession.createDataFrame(intervals, f"`{part}` long, `{first}` long, `{end}` long, shard int, `{before}` long")
    inside = (F.col(key) >= F.col(first)) & (F.col(key) < F.col(end))
    placed = docs.withColumn(part, F.shiftright(key, rest)).alias("d").join(F.broadcast(table).alias("t"), (F.col(f"d.{part}") == F.col(f"t.{part}")) & inside)
    order = Window.partitionBy(first).orderBy(key, F.col(f"d.{id_column}"), "size")
    placed = placed.withColumn("slot", F.col(before) + F.row_number().over(order) - 1)
    return placed.select(*(f"d.`{c}`" for c in docs.columns if c != key), "shard", "slot")


def byte_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard_by_bytes(docs, 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
