"""How quality filters interact: what each removes in every order of applying them.

A row's mask says which filters it fails.  Under a given order the first failing filter
removes the row, so a mask alone fixes the row's fate under all n! orders.  Each mask is
mapped to one big integer with a 64-bit field for every order and step, which holds 1
where the row is removed.  The sum of these integers over a part's rows then counts all
outcomes at once; a field can't overflow into the next below 2**64 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.llm.staging import sent_if_small, staged
from sectorlens.llm.tokens import chunks, text_bytes

#: Up to this many groups of equal texts, of about 40 bytes each, are sent to every executor.
_SMALL = 500_000
_FIELD = 64
#: Filters by letter: few words, few different words, many capitals, markup characters, copies.
TEXT_FILTERS = "ABCDE"


@lru_cache(maxsize=2)
def packed_outcomes(filters: int) -> list[int]:
    """For every mask, an integer with 1 in the field of each (order, step) that removes its rows."""
    orders = list(permutations(range(filters)))
    out = [0] * (1 << filters)
    for mask in range(1, 1 << filters):
        for i, order in enumerate(orders):
            step = next(s for s, f in enumerate(order) if mask >> f & 1)
            out[mask] |= 1 << _FIELD * (i * filters + step)
    return out


def _unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum as an array of orders by steps."""
    fields = len(list(permutations(range(filters)))) * filters
    return np.frombuffer(total.to_bytes(fields * _FIELD // 8, "little"), "<u8").astype(np.int64).reshape(-1, filters)


def audit_orders(rows: DataFrame, filters: str) -> DataFrame:
    """What every filter does in every order, per part.

    ``rows`` has ``part``, ``mask`` (bit i: fails the i-th filter of ``filters``, up to six
    different letters) and the booleans ``good`` and ``toxic``.  Returns one row per part, order and
    step: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails the filter but
    was removed earlier), ``unique_fails`` (fails this filter only), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the rows that the filter removes
    summed over all orders.  A null mask fails nothing; null flags are false.  No rows
    give no result.

    Rows are counted by part, mask and flags first, so a part of any size reaches its
    task as at most 4 * 2**n counts.
    """
    n = len(filters)
    if not 0 < n <= 6 or len(set(filters)) < n:
        raise ValueError("expected one to six different filters")
    orders = list(permutations(range(n)))
    names = ["".join(filters[f] for f in order) for order in orders]
    of_step = np.array(orders)

    def count(part: pa.Table) -> pa.Table:
        outcomes = packed_outcomes(n)
        total = removed = good = toxic = 0
        for row in part.to_pylist():
            packed = outcomes[row["mask"]] * row["n"]
            total, removed = total + row["n"], removed + packed
            good, toxic = good + packed * row["good"], toxic + packed * row["toxic"]
        removed, good, toxic = (_unpack(x, n) for x in (removed, good, toxic))
        # A filter that comes first removes all that fail it; one that comes last only what fails nothing else.
        fails, alone, everywhere = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        fails[of_step[:, 0]], alone[of_step[:, -1]] = removed[:, 0], removed[:, -1]
        np.add.at(everywhere, of_step, removed)
        columns = {
            "part": pa.array([part["part"][0].as_py()] * removed.size, pa.string()),
            "filter_order": np.repeat(names, n),
            "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
            "kept": (total - removed.cumsum(1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[of_step] - removed).ravel(),
            "unique_fails": alone[of_step].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": everywhere[of_step].ravel(),
        }
        return pa.table({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    flags = [F.coalesce(F.col(c), F.lit(False)).cast("int").alias(c) for c in ("good", "toxic")]
    counts = rows.select("part", F.coalesce("mask", F.lit(0)).alias("mask"), *flags)
    counts = counts.groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    longs = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return counts.groupBy("part").applyInArrow(count, f"part string, filter_order string, step int, {longs}")


def _text_masks(column: pa.Array) -> np.ndarray:
    """Bits A to D of every text of a column."""
    data, offsets = text_bytes(column)

    def total(found: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(found))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    raw = data.tobytes()
    words = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    n = np.array([len(w) for w in words], np.int64)
    different = np.array([len(set(w)) for w in words], np.int64)
    points = total((data & 0xC0) != 0x80)
    capitals = total((data >= 65) & (data <= 90))
    marks = total(np.isin(data, np.frombuffer(b"#$%&*|", np.uint8)))
    failed = (n < 200, 100 * different < 50 * n, 100 * capitals > 3 * points, marks > 0)
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def text_filter_masks(docs: DataFrame, part: str = "lang") -> DataFrame:
    """(doc_id, part, mask) of every row of ``doc_id``, ``text`` and the column ``part``.

    Bits of ``mask``, from the lowest: under 200 words; under half of the words different;
    over 3 % capitals A-Z; holds one of ``#$%&*|``; has the text of a row with a smaller id.
    A null text is empty, a null part the empty string.  A null id counts as larger
    than all others.  Rows that share id and text aren't copies of each other.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            own = [batch.column(c) for c in ("doc_id", "part", "content")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(_text_masks(batch.column("text")))], ["doc_id", "part", "content", "mask"])

    content = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content")
    rows = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), content, "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(rows.mapInArrow(judge, f"doc_id {kind}, part string, content binary, mask int"), "filter-masks")
    first = rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = sent_if_small(staged(first.select("content", "first"), "filter-copies"), _SMALL)
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.col("first").isNotNull())
    mask = F.col("mask") + F.when(copied, 1 << 4).otherwise(0)
    return rows.join(first, "content", "left").select("doc_id", "part", mask.alias("mask"))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_orders` of the text filters, per language.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (1: yes).  A document with several
    labels counts as good, or toxic, if one of them says so.
    """
    flags = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(text_filter_masks(docs).join(flags, "doc_id", "left"), TEXT_FILTERS)


def text_filter_audit(spark, sf_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language in each of their 120 orders."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return audit_text_filters(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
