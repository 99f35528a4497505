"""Near duplicates by MinHash bands, and an exact search for what they miss.

A text's set holds the hashes of its word shingles; texts with equal sets are one node.
One-permutation hashing deals the shingles to bins and keeps the smallest of each; an empty
bin borrows from a bin that a fixed hash names.  Bins are banded, and texts that agree on a
band share a bucket.  The first text of a bucket is its centre: every text is compared
with the one centre that it shares most bands with, so pairs never outnumber texts.

Stars join large groups at little cost but can miss links.  An exact search finds the rest.
All shingles have one order, roughly from rare to common; two sets that are similar
enough have a shingle in common among the first few of each.  Texts that do, and are
still in different groups, are compared.  Crowded buckets are cut into blocks for that, and
members of a bucket's largest group only meet texts outside it.  Sizes and a short
parity map of each set rule out most pairs; the full sets decide on the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlens.llm.components import connected_components
from sectorlens.llm.staging import discard, own_name, sent_if_small, staged
from sectorlens.llm.tokens import chunks, combine, hash_words, mix

_U64 = np.uint64
#: Numbers from here on stand for rows without an id.
_NO_ID = 1 << 62
#: Up to this many ids, or parity maps, are sent to every executor.
_SMALL, _SMALL_MAPS = 2_000_000, 400_000
#: Shingles are counted in 2**20 cells.
_CELL_BITS = 20
#: 64-bit words of a parity map, and of one that is folded to fewer cells.
_MAP, _FOLDED = 32, 8
#: Words of maps that are folded as far as their sets allow, and how many shingles each word can take.
#: More would fill the cells, so that maps of different sets look alike.
_WIDTHS, _PER_WORD = (4, 8, 16), 80
#: Sets with more shingles than this for each word get a longer map.
_MOST_PER_WORD = 96
#: Texts of a bucket that are compared in one piece.
_BLOCK = 1000
#: Bands, and bins in each; texts at 80 % share none of them once in 20 million pairs.
_BANDS, _BINS = 32, 4
#: Texts at 80 % share 13 bands on average.  Those that share fewer than this are left to the exact search.
_SHARED = 5
#: Sets below this size are at least 80 % similar only if they are equal.
_LEAST = 4


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than ``width`` are one shingle."""
    words, rows = hash_words(column, lower_ascii=True)
    joined = words
    for k in range(1, width):
        joined = combine(joined[:-1], words[k:]) if len(joined) else joined
    out = []
    for start, end in zip(rows[:-1], rows[1:], strict=True):
        if end - start >= width:
            out.append(np.unique(joined[start : end - width + 1]))
        else:
            one = words[start : min(start + 1, end)]
            for k in range(start + 1, end):
                one = combine(one, words[k : k + 1])
            out.append(one)
    return out


def _commonness(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles of each cell occur in all texts.

    This orders the shingles.  Any order gives the same groups; a good one gives small buckets.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in chunks(batches, "_text"):
            cells = [s >> _U64(64 - _CELL_BITS) for s in shingle_sets(batch.column("_text"), width)]
            total += np.bincount(np.concatenate(cells).astype(np.int64), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = docs.select("_text").mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << _CELL_BITS, np.int64)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out


def rare_shingles(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a sorted set; two sets that are similar enough have one of these in common.

    A similar set holds at least ``percent`` of this one, so it can't miss more than the rest.
    """
    most = len(shingles) - max(1, -(-percent * len(shingles) // 100)) + 1
    return shingles[np.argsort(common[(shingles >> _U64(64 - _CELL_BITS)).astype(np.int64)], kind="stable")[:most]]


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 2048 cells, or more for a long set, holds an odd number of shingles.

    Sets differ in at least as many shingles as cells.
    """
    words = _MAP
    while len(shingles) > words * _MOST_PER_WORD:
        words *= 2
    odd = np.bincount((shingles % _U64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def min_hashes(shingles: np.ndarray, bins: int = _BANDS * _BINS) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set; ``bins`` is a power of two.

    Empty bins borrow by optimal densification: they try bins in an order of their own, the
    same for all texts, until one isn't empty.
    """
    where = (shingles >> _U64(65 - bins.bit_length())).astype(np.int64)
    full, first = np.unique(where, return_index=True)
    out, known = np.zeros(bins, _U64), np.zeros(bins, bool)
    out[full], known[full] = shingles[first], True
    empty, attempt = np.flatnonzero(~known), 0
    while len(empty):
        attempt += 1
        donor = (mix((empty + bins * attempt).astype(_U64) * _U64(0x9E3779B97F4A7C15)) % _U64(bins)).astype(np.int64)
        hit = known[donor]
        out[empty[hit]] = out[donor[hit]]
        empty = empty[~hit]
    return out


def bands(shingles: np.ndarray) -> np.ndarray:
    """Hashes of the bands of a set, each with its number."""
    bins = min_hashes(shingles).reshape(_BANDS, _BINS)
    joined = np.arange(_BANDS, dtype=_U64)
    for k in range(_BINS):
        joined = combine(joined, bins[:, k])
    return joined.astype(np.int64)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, 128-bit hash, rare shingles, parity map and bands of every text's set; null for a text without words."""
    # Ranks order the cells as their counts do and take half the memory.
    common = np.unique(_commonness(docs, width), return_inverse=True)[1].astype(np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            sets = shingle_sets(batch.column("_text"), width)
            sums = [[int(f(s)) if len(s) else None for s in sets] for f in (_sum, _mixed_sum)]
            # 40 bits are enough to look texts up by; a chance match is only one more pair to compare.
            rare = [(rare_shingles(s, common, percent) >> _U64(24)).astype(np.int64) if len(s) else None for s in sets]
            maps = [parity_map(s) if len(s) else None for s in sets]
            banded = [bands(s) if len(s) >= _LEAST else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_doc"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(s, pa.int64()) for s in sums),
                    *(pa.array(s, pa.list_(pa.int64())) for s in (rare, maps, banded)),
                ],
                ["_doc", "n_shingles", "s1", "s2", "rare", "map", "bands"],
            )

    return docs.mapInArrow(sign, "_doc long, n_shingles long, s1 long, s2 long, rare array<long>, map array<long>, bands array<long>")


def _sum(shingles: np.ndarray) -> np.int64:
    return shingles.sum(dtype=_U64).astype(np.int64)


def _mixed_sum(shingles: np.ndarray) -> np.int64:
    return mix(shingles + _U64(0x9E37)).sum(dtype=_U64).astype(np.int64)


def _beside_centres(pairs: DataFrame, bodies: DataFrame, read: Callable, near: Callable) -> DataFrame:
    """Those pairs (a, b) whose bodies, a column ``_body`` by ``_doc``, are near once they are read.

    Partners of one ``a`` are dealt to parts of bounded size; each part gets the body of
    ``a`` once, ahead of its partners.  Bodies are read where they lie and sent once.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("parts"))
    dealt = pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"))
    first = dealt.select("a", "part", F.lit(None).cast("long").alias("b"), F.col("a").alias("_doc")).distinct()
    wanted = staged(first.unionByName(dealt.withColumn("_doc", F.col("b"))), "compared")
    rows = bodies.join(sent_if_small(wanted, _SMALL), "_doc").select("a", "part", "b", "_body")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = None
        for batch in chunks(batches, "_body"):
            found = []
            for b, body in zip(batch.column("b").to_pylist(), read(batch.column("_body")), strict=True):
                if b is None:
                    centre = body
                found.append(b is not None and bool(near(centre, body)))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    rows = rows.repartition("a", "part")
    return rows.sortWithinPartitions("a", "part", F.asc_nulls_first("b")).select("a", "b", "_body").mapInArrow(compare, "a long, b long").distinct()


def fine_map(shingles: np.ndarray) -> bytes:
    """A set's size and a parity map with at least as many cells as shingles."""
    cells = 1 << max(9, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % _U64(cells)).astype(np.int64), minlength=cells) & 1
    return np.int64(len(shingles)).tobytes() + np.packbits(odd.astype(bool)).tobytes()


def maps_near(one: bytes, other: bytes, percent: int) -> bool:
    """False only if the sets of two fine maps can't be similar enough."""
    short, long = sorted((one, other), key=len)
    x, y = np.frombuffer(short, np.int64), np.frombuffer(long, np.int64)
    cells = np.bitwise_xor.reduce(y[1:].reshape(-1, len(x) - 1), 0)
    apart = int(np.bitwise_count((x[1:] ^ cells).view(_U64)).sum())
    return apart * (100 + percent) <= int(x[0] + y[0]) * (100 - percent)


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough.

    Fine parity maps, a small part of the size of the texts, go first; texts are sent only for the pairs left.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_body"):
            maps = [fine_map(s) for s in shingle_sets(batch.column("_body"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(maps, pa.binary())], ["_doc", "_body"])

    def similar(one: np.ndarray, other: np.ndarray) -> bool:
        both = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * both >= percent * (len(one) + len(other) - both)

    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("_doc")).distinct(), "compared-ids")
    texts = texts.select("_doc", F.col("_text").alias("_body")).join(sent_if_small(ids, _SMALL), "_doc", "left_semi")
    maps = staged(texts.mapInArrow(draw, "_doc long, _body binary"), "fine-maps")
    likely = staged(_beside_centres(pairs, maps, lambda column: column.to_pylist(), lambda a, b: maps_near(a, b, percent)), "likely-pairs")
    discard(maps)
    return _beside_centres(likely, texts, lambda column: shingle_sets(column, width), similar)


def folded_map(cells: Column, words: int = _FOLDED) -> Column:
    """A parity map with fewer cells: each holds an odd number of shingles if an odd number of those folded into it did."""

    def fold(i: Column) -> Column:
        return F.aggregate(F.sequence(i, F.size(cells) - 1, F.lit(words)), F.lit(0).cast("long"), lambda odd, k: odd.bitwiseXOR(F.get(cells, k)))

    return F.transform(F.sequence(F.lit(0), F.lit(words - 1)), fold)


def fitted_map(cells: Column, n: Column) -> Column:
    """A parity map with as few cells as tell sets of ``n`` shingles apart."""
    out = cells
    for words in reversed(_WIDTHS):
        out = F.when(n <= words * _PER_WORD, folded_map(cells, words)).otherwise(out)
    return out


class FittedMaps:
    """Fitted maps of many sets, ready to be compared; the larger of two maps is folded to the smaller."""

    def __init__(self, maps: pa.ListArray) -> None:
        starts, cells = maps.offsets.to_numpy().astype(np.int64), maps.values.to_numpy()
        self.size, self.folded = np.diff(starts), {}
        widths = np.unique(self.size)
        for words in widths:
            rows = np.flatnonzero(self.size >= words)
            place = np.zeros(len(self.size), np.int32)
            place[rows] = np.arange(len(rows))
            folded = np.empty((len(rows), words), np.int64)
            for own in widths[widths >= words]:
                of = rows[self.size[rows] == own]
                whole = cells[starts[of, None] + np.arange(own)].reshape(-1, own // words, words)
                folded[place[of]] = np.bitwise_xor.reduce(whole, 1)
            self.folded[words] = place, folded

    def apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """In how many cells the maps of each pair of rows differ."""
        out, width = np.zeros(len(x), np.int64), np.minimum(self.size[x], self.size[y])
        for words, (place, folded) in self.folded.items():
            at = np.flatnonzero(width == words)
            out[at] = np.bitwise_count((folded[place[x[at]]] ^ folded[place[y[at]]]).view(_U64)).sum(1, dtype=np.int64)
        return out


def _possible(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that sizes and folded parity maps don't rule out."""
    compared = pairs.select(F.explode(F.array("a", "b")).alias("_doc")).distinct()
    maps = maps.join(compared, "_doc", "left_semi").withColumn("map", folded_map(F.col("map")))
    maps = sent_if_small(staged(maps, "pair-maps"), _SMALL_MAPS)
    for side in ("a", "b"):
        pairs = pairs.join(maps.select(F.col("_doc").alias(side), F.col("n").alias(f"n_{side}"), F.col("map").alias(f"map_{side}")), side)
    apart: Column = sum((F.bit_count(F.col("map_a")[k].bitwiseXOR(F.col("map_b")[k])) for k in range(_FOLDED)), F.lit(0))
    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.where(near & (apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))).select("a", "b").distinct()


def _stars(nodes: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of every text b and the centre a that it shares most bands with, unless ruled out."""
    held = nodes.select("_doc", F.explode("bands").alias("band"))
    centres = held.groupBy("band").agg(F.min("_doc").alias("a"), F.max("_doc").alias("last")).where("a < last").select("band", "a")
    shared = held.join(centres, "band").where("_doc != a").groupBy("a", F.col("_doc").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    shared = staged(shared.where(F.col("n") >= _SHARED), "shared-bands")
    likely = _possible(shared.select("a", "b"), maps, percent).join(shared, ["a", "b"])
    return likely.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", "b")


def _blocks(buckets: DataFrame) -> DataFrame:
    """Deal the rows of each bucket into blocks so that texts of different groups meet in one of them.

    A row's ``own`` part meets the part ``other`` in its block.  Parts of a crowded bucket's
    largest group have negative numbers and don't meet each other.
    """
    parts = buckets.where(F.col("held") > _BLOCK).groupBy("band", "_group").agg(F.count(F.lit(1)).alias("n_group"))
    crowded = parts.groupBy("band").agg(F.max_by("_group", F.struct("n_group", "_group")).alias("largest"), F.max("n_group").alias("most"), F.sum("n_group").alias("all"))
    rows = buckets.join(sent_if_small(staged(crowded, "crowded"), _SMALL_MAPS), "band", "left").where("all is null or all > most")
    rows = rows.withColumn("inner", F.coalesce(F.col("_group") == F.col("largest"), F.lit(False)))
    inner, outer = (F.coalesce(F.ceil(F.expr(n) / _BLOCK), F.lit(least)).cast("long") for n, least in (("most", 0), ("all - most", 1)))
    place = F.xxhash64("_doc")
    rows = rows.withColumn("own", F.when(F.col("inner"), -1 - F.pmod(place, inner)).otherwise(F.pmod(place, outer)))
    rows = rows.withColumn("other", F.explode(F.sequence(F.when(F.col("inner"), F.lit(0).cast("long")).otherwise(-inner), outer - 1)))
    block = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    return rows.select(block, "own", "other", "_doc", "_group")


def _meetings(blocks: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a block in different groups that sizes and parity maps don't rule out.

    ``maps`` are fitted.  They are larger than all else in a block's rows, so they are looked up
    after the exchange if all of them fit in memory.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        block, own, other, doc, group, n = (rows[c].to_numpy() for c in ("block", "own", "other", "_doc", "_group", "n"))
        maps = FittedMaps(pa.concat_arrays(rows["map"].chunks))
        at, away, found = np.arange(len(block)), 0, [np.empty((2, 0), np.int64)]
        while len(at):
            away += 1
            at = at[at + away < len(block)]
            at = at[block[at] == block[at + away]]
            to = at + away
            meet = (own[at] == other[to]) & (group[at] != group[to])
            meet &= np.minimum(n[at], n[to]) * 100 >= np.maximum(n[at], n[to]) * percent
            x, y = at[meet], to[meet]
            near = maps.apart(x, y) * (100 + percent) <= (n[x] + n[y]) * (100 - percent)
            found.append(np.stack([doc[x[near]], doc[y[near]]]))
        a, b = np.unique(np.sort(np.concatenate(found, 1), 0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            block = batch.column("block").to_numpy()
            last = int(np.flatnonzero(np.append(True, block[1:] != block[:-1]))[-1]) if len(block) else 0
            if last or (rest and len(block) and rest[-1].column("block")[-1].as_py() != block[0]):
                yield compare(pa.Table.from_batches([*rest, batch.slice(0, last)]))
                rest = []
            rest.append(batch.slice(last))
        if rest:
            yield compare(pa.Table.from_batches(rest))

    small = maps.count() <= _SMALL_MAPS
    rows = blocks if small else blocks.join(maps, "_doc")
    rows = rows.repartition("block").sortWithinPartitions("block")
    rows = rows.join(F.broadcast(maps), "_doc") if small else rows
    return rows.mapInArrow(meet, "a long, b long").distinct()


def group_near_copies(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    Texts are linked when their sets of ``width``-word shingles (A-Z in lower case) have
    a Jaccard similarity of at least ``percent``.  ``component_id`` is the smallest id
    that links lead to, and the row with that id is kept.  Texts without words are
    linked to nothing.  Ids are integers below 2**62; a row without an id has no say in a
    group's name and is kept only if nobody in its group has an id.  Rows that share an
    id may end up in one group.  Columns of these names in the input are replaced.
    """
    docs = docs.drop("n_shingles", "component_id", "kept")
    own = own_name(docs, "doc")
    stand_in = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 2) + _NO_ID
    key = F.coalesce(F.col(id_column).cast("long"), stand_in)
    keyed = docs.select(key.alias("_doc"), F.col(text).alias("_text"))
    signs = staged(_signatures(keyed, width, percent), "signatures")

    classes = staged(signs.where("rare is not null").groupBy("s1", "s2").agg(F.min("_doc").alias("first")), "classes")
    sets = staged(signs.join(classes, ["s1", "s2"], "left").select("_doc", "n_shingles", "first"), "sets")
    nodes = signs.where("rare is not null").join(sent_if_small(classes.select(F.col("first").alias("_doc")).distinct(), _SMALL), "_doc", "left_semi")
    maps = nodes.select("_doc", F.col("n_shingles").alias("n"), "map").dropDuplicates(["_doc"])
    maps = staged(maps, "maps")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return staged(_confirm(pairs, keyed, width, percent), "links")

    stars = staged(_stars(nodes, maps, percent), "pairs")
    links = confirmed(stars)
    groups = sent_if_small(connected_components(links), _SMALL)
    nodes = nodes.join(groups, F.col("_doc") == F.col("node"), "left").withColumn("_group", F.coalesce("component", "_doc"))
    band = Window.partitionBy("band")
    buckets = nodes.select("_doc", "_group", F.explode("rare").alias("band"))
    buckets = buckets.select("*", F.count(F.lit(1)).over(band).alias("held"), (F.min("_group").over(band) < F.max("_group").over(band)).alias("mixed"))
    buckets = staged(buckets.where("mixed").drop("mixed"), "buckets")
    discard(signs)
    # Texts whose buckets hold one group only have nobody left to meet.
    maps = maps.join(buckets.select("_doc").distinct(), "_doc", "left_semi")
    maps = staged(maps.withColumn("map", fitted_map(F.col("map"), F.col("n"))), "bucket-maps")
    others = staged(_meetings(_blocks(buckets), maps, percent).join(stars, ["a", "b"], "left_anti"), "pairs")
    discard(buckets)
    groups = connected_components(links.unionByName(confirmed(others)))

    named = sets.join(groups, F.col("first") == F.col("node"), "left")
    found, group = own_name(docs, "found"), own_name(docs, "group")
    named = named.select(F.col("_doc").alias(found), "n_shingles", F.coalesce("component", "first", "_doc").alias(group)).dropDuplicates([found])
    out = docs.withColumn(own, key).join(named, F.col(own) == F.col(found))
    out = out.withColumn("component_id", F.when(F.col(group) < _NO_ID, F.col(group)))
    return out.withColumn("kept", F.col(own) == F.col(group)).drop(own, found, group)


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs; the smallest id of each stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return group_near_copies(docs, width=2).select("doc_id", "n_shingles", "component_id", "kept")
