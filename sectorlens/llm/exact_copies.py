"""Exact duplicates: rows whose texts are byte for byte the same.

Rows are grouped by a 128-bit hash of their text.  Only texts whose hash occurs
more than once are then looked at again: the smallest and the largest text of
each such group are compared, and a group is one text exactly when they are
equal.  Groups that a collision put together are grouped again by the text
itself, so different texts never count as copies.

Texts are aggregated before any exchange, so a text that a large part of all
rows shares travels once per task and not once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlens.llm.staging import sent_if_small, staged

#: Up to this many groups, of about 100 bytes each, are sent to every executor.
_SMALL = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def mark_copies(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    ``keep`` says which id of equal texts stays: ``smallest`` or ``largest``.
    A null text equals an empty one.  A null id stays only if its group has no
    other; rows that share both text and id are the same document and get the
    same answer.  Columns of these three names in the input are replaced.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    docs = docs.drop("keep_id", "group_size", "kept")
    body = normalise(F.col(text))
    key, word = "_content_hash", "_content"

    groups = staged(
        docs.select(F.col(id_column).alias("_id"), content_hash(body).alias(key))
        .groupBy(key)
        .agg(best("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "copy-groups",
    )
    members = docs.select(F.col(id_column).alias("_id"), body.alias(word)).withColumn(key, content_hash(F.col(word)))
    suspects = members.join(sent_if_small(groups.select(key), _SMALL), key, "left_semi")
    mixed = (
        suspects.groupBy(key)
        .agg(F.min(word).alias("_first"), F.max(word).alias("_last"))
        .where("_first != _last")
        .select(key)
    )
    # A collision's texts are told apart by the text itself; "" marks all others.
    split = (
        members.join(mixed, key, "left_semi")
        .groupBy(key, word)
        .agg(best("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return _answer(docs, groups, mixed, split, key, word, body, content_hash, id_column)


def _answer(docs, groups, mixed, split, key, word, body, content_hash, id_column) -> DataFrame:
    """Bring each row its group's answer; rows alone in their group answer for themselves."""
    clean = groups.join(mixed, key, "left_anti").withColumn("_found", F.lit(True))
    rows = docs.withColumn(key, content_hash(body))
    marked = rows.join(clean, key, "left")
    if not mixed.isEmpty():
        plain = marked.join(mixed, key, "left_anti")
        apart = rows.join(mixed, key, "left_semi").withColumn(word, body)
        apart = apart.join(split.withColumn("_found", F.lit(True)), [key, word]).drop(word)
        marked = plain.unionByName(apart)
    found, own = F.col("_found").isNotNull(), F.col(id_column)
    return (
        marked.withColumn("keep_id", F.when(found, F.col("keep_id")).otherwise(own))
        .withColumn("group_size", F.when(found, F.col("group_size")).otherwise(F.lit(1).cast("long")))
        .withColumn("kept", own.eqNullSafe(F.col("keep_id")))
        .drop(key, "_found")
    )


def exact_copies(spark, sf_dir: str) -> DataFrame:
    """Which documents are copies but for the case of A-Z; the largest id of each text stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(lower_ascii(F.col("text")), 256))
    return mark_copies(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
