"""Fixity audit of WARC archives by Merkle trees.

Each record of an archive is hashed, and so is each range of offsets, from the
hashes of its records in order.  Ranges of ranges are hashed in turn, up to one root
for an archive.  Two replicas are the same if their roots are; where they
aren't, only the children of ranges that differ are compared, down to the records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def warc_records(pages: DataFrame, id_column: str, url: str, body: str, archive_bytes: int = 64 << 20) -> DataFrame:
    """Lay pages out as WARC resource records: ``archive``, ``offset`` and ``record``.

    Archives hold about ``archive_bytes`` each, in order of id.  A null body is an
    empty one, and a null url leaves its header out.
    """
    content = F.coalesce(F.col(body), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col(id_column).cast("string"), F.lit("none")),
        F.lit(">\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.col(url), F.lit("\r\n")), F.lit("")),
        F.lit("Content-Type: text/html\r\nContent-Length: "),
        F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.col(id_column).alias("_id"), F.concat(head.cast("binary"), content, F.lit("\r\n\r\n").cast("binary")).alias("record")
    )
    total = records.agg(F.sum(F.octet_length("record"))).first()[0] or 0
    archives = max(1, -(-total // archive_bytes))
    records = records.withColumn("archive", F.pmod(F.xxhash64("_id"), F.lit(archives)))
    before = Window.partitionBy("archive").orderBy("_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0).cast("long"))
    return records.select("archive", offset.alias("offset"), "record")


def _hash_all(order: str, hashed: str) -> Column:
    """One hash for the hashes of a group's rows in their order."""
    return F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(order, hashed)))), 256).alias("hash")


def merkle_levels(records: DataFrame, range_bytes: int, fan_out: int, levels: int) -> list[DataFrame]:
    """Trees of all archives: records first, then ranges, each level (archive, node, hash), the roots last.

    A record's node is its offset; a range's node is its number on its level.  The last
    level has one node for each archive.
    """
    tree = [records.select("archive", F.col("offset").alias("node"), F.sha2("record", 256).alias("hash"))]
    for level in range(levels):
        step = F.lit(range_bytes if level == 0 else fan_out)
        parent = F.lit(0) if level == levels - 1 else F.floor(F.col("node") / step)
        tree.append(tree[-1].groupBy("archive", parent.cast("long").alias("_up")).agg(_hash_all("node", "hash")).withColumnRenamed("_up", "node"))
    return tree


def audit_replicas(
    left: DataFrame, right: DataFrame, range_bytes: int = 1 << 20, fan_out: int = 16, levels: int = 4
) -> DataFrame:
    """Records that differ between two replicas: ``archive``, ``offset`` and ``finding``.

    Both have ``archive``, ``offset`` and ``record``.  ``finding`` is ``changed``, or
    ``missing_left`` or ``missing_right`` for a record, or a whole archive, that one
    replica doesn't have.  A null record differs from an empty one; of records
    at the same offset all are hashed.  Equal replicas give no rows.
    """
    trees = [merkle_levels(_one_per_offset(r), range_bytes, fan_out, levels) for r in (left, right)]

    def differing(level: int, inside: DataFrame | None) -> DataFrame:
        sides = [tree[level].withColumnRenamed("hash", name) for tree, name in zip(trees, ("l", "r"), strict=True)]
        if inside is not None:
            step = range_bytes if level == 0 else fan_out
            up = F.lit(0) if level == levels - 1 else F.floor(F.col("node") / step)
            sides = [
                s.withColumn("_up", up.cast("long")).join(inside.select("archive", F.col("node").alias("_up")), ["archive", "_up"], "left_semi")
                for s in sides
            ]
        both = sides[0].drop("_up").join(sides[1].drop("_up"), ["archive", "node"], "full")
        return both.where(~F.col("l").eqNullSafe(F.col("r")))

    found = reduce(lambda inside, level: differing(level, inside), range(levels - 1, -1, -1), differing(levels, None))
    finding = F.when(F.col("l").isNull(), "missing_left").when(F.col("r").isNull(), "missing_right").otherwise("changed")
    return found.select("archive", F.col("node").alias("offset"), finding.alias("finding"))


def _one_per_offset(records: DataFrame) -> DataFrame:
    """Give a null record bytes of its own."""
    return records.withColumn("record", F.coalesce(F.col("record").cast("binary"), F.lit("\0null").cast("binary")))
