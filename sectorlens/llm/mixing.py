"""Mixing sources to target weights by Sainte-Lague apportionment.

The words wanted of the mix are cut into blocks of equal length.  The blocks go
to the sources by the highest quotients target / (2 * blocks so far + 1), and
each source's blocks go to its shards in the same way, so every shard of every
source gets a whole number of blocks.  Inside a shard the documents, in seeded
order, form one stream of words that is cut into blocks; the shard takes its
number of them, seeded, and starts over when it needs more than it has.

A source whose target is only a few blocks long would get none of them or far too much.
Such sources are apportioned among themselves in shorter blocks.

Shards are parts of a source of bounded size, so a source that holds most of
the corpus is handled by many tasks.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from sectorlens.llm.staging import own_name, staged
from sectorlens.llm.tokens import chunks

WORD = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(WORD)


def capped_targets(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Share the sum of all sizes by weight; none gets over ``most`` times its size.

    What a capped source leaves is shared among the others by weight, until no
    source is above its limit.
    """
    open_, targets, left = [k for k in sizes if sizes[k]], {k: Fraction(0) for k in sizes}, Fraction(sum(sizes.values()))
    while open_:
        share = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if share * weights[k] > most * sizes[k]]
        for k in full or open_:
            targets[k] = Fraction(most * sizes[k]) if full else share * weights[k]
            left -= targets[k]
        open_ = [k for k in open_ if k not in full] if full else []
    return targets


def highest_quotients(shares: dict, seats: int) -> dict:
    """Whole numbers that add up to ``seats``, by the highest quotients share / (2n + 1).

    Rounding every share by one common divisor gives the same numbers as handing
    out the first seats one by one; a divisor that is surely too large starts them
    off, and the quotients decide on the rest.  Ties go to the earlier key.
    """
    total = sum(shares.values())
    if not total:
        return dict.fromkeys(shares, 0)
    order = {k: i for i, k in enumerate(shares)}
    sure = max(Fraction(0), seats - Fraction(len(shares), 2) - 1) / total
    given = {k: int(v * sure + Fraction(1, 2)) for k, v in shares.items()}
    heap = [(-Fraction(v) / (2 * given[k] + 1), order[k], k) for k, v in shares.items() if v]
    heapq.heapify(heap)
    for _ in range(seats - sum(given.values())):
        _, i, k = heap[0]
        given[k] += 1
        heapq.heapreplace(heap, (-Fraction(shares[k]) / (2 * given[k] + 1), i, k))
    return given


def block_quotas(targets: dict, block_words: int, least_blocks: int = 100) -> dict:
    """(length, number) of the blocks of every source.

    A source's blocks are halved until its target has ``least_blocks`` of them or they are
    single words; sources with blocks of one length share those by highest quotients.
    """
    groups = defaultdict(dict)
    for k, target in targets.items():
        length = block_words
        while length > 1 and target < least_blocks * length:
            length //= 2
        groups[length][k] = target
    quotas = {}
    for length, own in groups.items():
        quotas |= {k: (length, n) for k, n in highest_quotients(own, round(sum(own.values()) / length)).items()}
    return quotas


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    text: str = "text",
    source: str = "source",
    id_column: str = "doc_id",
    block_words: int = 128,
    shard_words: int = 50_000_000,
    most: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``spans`` to every row.

    Sources in code point order, null last, have the given weights in turn.  A
    document's size is its number of words.  ``taken`` counts the words that the
    mix takes of it, at most ``most`` times each; ``spans`` has the word ranges
    [start, end) and how often each is taken.  A document without words is taken
    0 times.  The number of sources and their shards must fit the driver: it holds
    one number for each.  Rows that share id and text get the same answer, so what is
    taken of them counts once for each.  Columns of these names in the input are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "spans")
    row = F.xxhash64(F.lit(seed), F.col(id_column).cast("string"), F.col(text))
    rows = docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
    order = own_name(docs, "_order")
    rows = rows.withColumn(order, row)
    # All statistics read the stored counts; the texts are gone through once for them.
    counts = staged(rows.select(F.col(order).alias("_order"), F.col(source).alias("_source"), "size"), "word-counts")
    total = counts.groupBy("_source").agg(F.sum("size").alias("n")).collect()
    sizes = {r["_source"]: r["n"] for r in sorted(total, key=lambda r: (r["_source"] is None, r["_source"] or ""))}
    targets = capped_targets(sizes, {k: weights[i % len(weights)] for i, k in enumerate(sizes)}, most)
    quotas = block_quotas(targets, block_words)

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(k, n, float(targets[k]), max(1, n // shard_words)) for k, n in sizes.items()],
        "_p_source string, source_size long, target double, _shards long",
    )
    counts = counts.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_p_source")))
    counts = counts.withColumn("_shard", F.pmod(F.xxhash64("_order"), "_shards"))
    filled = counts.groupBy("_source", "_shard").agg(F.sum("size").alias("n")).collect()
    shards = defaultdict(dict)
    for r in sorted(filled, key=lambda r: r["_shard"]):
        shards[r["_source"]][r["_shard"]] = r["n"]
    shard_quota = []
    for k, own in shards.items():
        length, blocks = quotas[k]
        shard_quota += [(k, s, own[s], length, q) for s, q in highest_quotients(own, blocks).items()]
    quota = spark.createDataFrame(shard_quota, "_q_source string, _q_shard long, _stream long, _length long, _quota long")
    counts = counts.join(
        F.broadcast(quota), F.col("_source").eqNullSafe(F.col("_q_source")) & (F.col("_shard") == F.col("_q_shard"))
    )
    taken = _take_blocks(counts, most, seed).withColumnRenamed("_order", order)
    planned = own_name(docs, "_planned")
    plan = plan.select(F.col("_p_source").alias(planned), "source_size", "target")
    rows = rows.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col(planned))).join(taken, order, "left")
    rows = rows.withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))
    return rows.select(*docs.columns, "size", "source_size", "target", "taken", "spans")


def _take_blocks(counts: DataFrame, most: int, seed: int) -> DataFrame:
    """Lay each shard's documents end to end, cut the stream into blocks and take the quota.

    Repeats of a row lie in the stream word by word: first all copies of its first word.
    """
    shard = ["_source", "_shard"]
    stream = Window.partitionBy(*shard).orderBy("_order")
    light = counts.where("size > 0").groupBy("_order", *shard, "_stream", "_length", "_quota", "size")
    placed = light.agg(F.count(F.lit(1)).alias("_copies")).withColumn("_long", F.col("size") * F.col("_copies"))
    placed = placed.withColumn("_end", F.sum("_long").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("_start", F.col("_end") - F.col("_long"))
    placed = placed.withColumn("_blocks", F.ceil(F.col("_stream") / F.col("_length")))
    first, last = F.floor(F.col("_start") / F.col("_length")), F.floor((F.col("_end") - 1) / F.col("_length"))
    pieces = placed.withColumn("_block", F.explode(F.sequence(first, last)))
    by_chance = Window.partitionBy(*shard).orderBy(F.xxhash64(F.lit(seed), *shard, "_block"), "_block")
    pieces = pieces.withColumn("_rank", F.dense_rank().over(by_chance))
    times = F.floor(F.col("_quota") / F.col("_blocks")) + (F.col("_rank") <= F.col("_quota") % F.col("_blocks")).cast("long")
    low = F.greatest(F.col("_block") * F.col("_length"), F.col("_start")) - F.col("_start")
    high = F.least((F.col("_block") + 1) * F.col("_length"), F.col("_end")) - F.col("_start")
    start, end = (F.ceil(at / F.col("_copies")) for at in (low, high))
    return (
        pieces.select("_order", start.alias("start"), end.alias("end"), F.least(times, F.lit(most)).alias("times"))
        .where("times > 0 and start < end")
        .groupBy("_order")
        .agg(
            F.sum(F.expr("(end - start) * times")).alias("taken"),
            F.sort_array(F.collect_list(F.struct("start", "end", "times"))).alias("spans"),
        )
    )


def take_spans(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: the rows of :func:`mix_sources` as often, and with the words, as the mix takes them.

    The n-th copy of a row holds the words taken at least n times, from the first such
    span to the last with the white space between them; words that it skips are left out.
    Columns that :func:`mix_sources` added go.
    """
    columns = [f for f in mixed.schema.fields if f.name not in ("size", "source_size", "target", "taken", "spans")]
    schema = StructType(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            rows, texts = [], []
            for i, (body, spans) in enumerate(zip(batch.column(text).to_pylist(), batch.column("spans").to_pylist(), strict=True)):
                words = [m.span() for m in _WORD.finditer(body)]
                for copy in range(1, max(s["times"] for s in spans) + 1):
                    own = [(s["start"], s["end"]) for s in spans if s["times"] >= copy]
                    joined = [own[0]]
                    for start, end in own[1:]:
                        if start == joined[-1][1]:
                            joined[-1] = (joined[-1][0], end)
                        else:
                            joined.append((start, end))
                    rows.append(i)
                    whole = joined == [(0, len(words))]
                    texts.append(body if whole else "\n".join(body[words[a][0] : words[b - 1][1]] for a, b in joined))
            out = batch.take(pa.array(rows, pa.int64()))
            out = [pa.array(texts, pa.string()) if f.name == text else out.column(f.name) for f in columns]
            yield pa.RecordBatch.from_arrays(out, schema.names)

    wanted = mixed.where("taken > 0").select(*schema.names, "spans")
    return wanted.mapInArrow(cut, schema)


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by weights 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
