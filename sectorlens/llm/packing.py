"""Packing documents into training sequences of bounded length.

Texts are encoded and cut into pieces that fit a sequence.  Pieces are dealt to groups of
bounded size, and each group is packed by one task from lengths alone: best fit first,
then a local search that moves or exchanges pieces between underfull sequences so that
the sum of squared fills grows, until sequences are empty.  Sequences that stay underfull
are dissolved and packed again together with those of other groups.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from sectorlens.llm.staging import own_name, staged
from sectorlens.llm.tokens import chunks
from sectorlens.llm.word_ids import word_ids


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, text: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it into pieces of at most ``length`` ids.

    ``tokenizer`` is a file of a tokenizer that drops white space; workers must be able to read
    it.  Returns the other columns of ``docs`` and ``piece`` (from 0), ``start`` (ids before
    it), ``length`` and ``ids`` (little-endian 32-bit integers).  A null or empty text is one
    piece that holds ``end_id``.  Columns of these names in the input are replaced.
    """
    parts = StructType(
        [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())]
    )
    names = {f.name for f in parts}
    own = [f for f in docs.schema.fields if f.name not in names | {text}]
    docs = docs.select(*(f"`{f.name}`" for f in own), F.col(text).alias(body := own_name(docs, "text")))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in chunks(batches, body):
            row, found = [], []
            for i, x in enumerate(batch.column(body).cast(pa.large_binary()).to_pylist()):
                ids = words.encode(x or b"") + end
                for at in range(0, len(ids), 4 * length):
                    row.append(i)
                    found.append((at // 4 // length, at // 4, len(part := ids[at : at + 4 * length]) // 4, part))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.select([f.name for f in own]).take(pa.array(row)).columns, *columns], [f.name for f in own] + [f.name for f in parts])

    return docs.mapInArrow(cut, StructType([*own, *parts]))


class Bins:
    """Pieces of given lengths in bins of one capacity."""

    def __init__(self, sizes: np.ndarray, capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.bin = np.empty(len(sizes), np.int64)
        self.fill = self._best_fit()

    def _best_fit(self) -> np.ndarray:
        """Longest pieces first, each into the fullest bin that has room."""
        with_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        fill: list[int] = []
        rooms = 0  # bit r is set while a bin has room r
        for i in np.argsort(-self.sizes, kind="stable"):
            size = int(self.sizes[i])
            if fitting := rooms >> size:
                room = size + (fitting & -fitting).bit_length() - 1
                b = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, b = self.capacity, len(fill)
                fill.append(0)
            self.bin[i] = b
            fill[b] += size
            if left := room - size:
                with_room[left].append(b)
                rooms |= 1 << left
        return np.array(fill, np.int64)

    def _places(self) -> None:
        """Every piece of an underfull bin, and every room, by the longest piece that could take its place."""
        room = self.capacity - self.fill
        open_ = np.flatnonzero((self.fill > 0) & (room > 0))
        pieces = np.flatnonzero((room > 0)[self.bin])
        piece = np.append(pieces, np.full(len(open_), -1))
        bins = np.append(self.bin[pieces], open_)
        size = np.append(self.sizes[pieces], np.zeros(len(open_), np.int64))
        order = np.argsort(size + room[bins], kind="stable")
        self.reach, self.place = (size + room[bins])[order], (piece[order], bins[order], size[order])

    def _put(self, pieces: tuple[int, ...], source: int, target: int) -> None:
        self.bin[list(pieces)] = target
        self.members[source] -= set(pieces)
        self.members[target] |= set(pieces)

    def _shrink(self, source: int) -> bool:
        """Exchange one or two pieces of a bin for a smaller piece or none, where they leave the least room.

        Looks at the eight tightest places for each choice.
        """
        own = sorted(self.members[source], key=lambda i: -self.sizes[i])[:20]
        given = [*((i,) for i in own), *combinations(own, 2)]
        size = np.array([sum(self.sizes[i] for i in g) for g in given])[:, None]
        at = np.searchsorted(self.reach, size) + np.arange(8)
        inside = at < len(self.reach)
        at = np.minimum(at, len(self.reach) - 1)
        piece, bins, taken = (x[at] for x in self.place)
        # The sum of squares grows if the target ends up fuller than the source was.
        grows = size - taken > self.fill[source] - self.fill[bins]
        fits = inside & (taken < size) & (bins != source) & grows
        if not fits.any():
            return False
        k, j = np.unravel_index(np.argmin(np.where(fits, self.reach[at] - size, self.capacity)), at.shape)
        target, gain = int(bins[k, j]), int(size[k, 0] - taken[k, j])
        self._put(given[k], source, target)
        if piece[k, j] >= 0:
            self._put((piece[k, j],), target, source)
        self.fill[target] += gain
        self.fill[source] -= gain
        return True

    def search(self, steps: int) -> None:
        """Empty bins, the emptiest first, by moves, one-for-one and two-for-one exchanges.

        Ends when no bin can be spared, no step helps or after ``steps`` steps.
        """
        spare = len(self.fill) - -(-int(self.sizes.sum()) // self.capacity)
        if spare <= 0:
            return
        self.members: list[set[int]] = [set() for _ in self.fill]
        for i, b in enumerate(self.bin):
            self.members[b].add(i)
        self._places()
        for source in np.argsort(self.fill, kind="stable"):
            while 0 < self.fill[source] < self.capacity and self._shrink(source):
                self._places()
                steps -= 1
                spare -= self.fill[source] == 0
                if not steps or not spare:
                    return


def _pack_group(capacity: int, steps: int):
    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        bins = Bins(group["length"].to_numpy(), capacity)
        bins.search(steps)
        order = np.argsort(bins.bin, kind="stable")
        sizes, which = bins.sizes[order], bins.bin[order]
        ends = np.cumsum(sizes)
        first = np.searchsorted(which, which)
        offset = np.empty(len(order), np.int64)
        offset[order] = ends - sizes - (ends - sizes)[first]
        sequence = group["row"].to_numpy()[order[np.searchsorted(which, bins.bin)]]
        fill = bins.fill[bins.bin]
        columns = {"row": group["row"], "length": group["length"], "sequence_id": sequence, "offset": offset, "fill": fill}
        return pa.table({k: v if isinstance(v, pa.ChunkedArray) else pa.array(v) for k, v in columns.items()})

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 50_000, steps: int = 500) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows of one sequence lie end to end from offset 0.  ``group_rows`` bounds what one
    task packs, about, and ``steps`` its local search.  Columns of these two names
    in the input are replaced.
    """
    row = own_name(pieces, "row")
    pieces = staged(pieces.drop("sequence_id", "offset").withColumn(row, F.monotonically_increasing_id()), "pieces")
    left = pieces.select(F.col(row).alias("row"), F.col("length").cast("long").alias("length"))
    n, packed = left.count(), []
    while True:
        groups = max(1, -(-n // group_rows))
        dealt = left.groupBy(F.pmod(F.xxhash64("row", F.lit(len(packed))), F.lit(groups)))
        result = staged(
            dealt.applyInArrow(_pack_group(capacity, steps), "row long, length long, sequence_id long, offset long, fill long"), "packed"
        )
        underfull = result.where(F.col("fill") < capacity)
        still = underfull.count() if groups > 1 else 0
        if not 0 < still < 0.9 * n:
            packed.append(result)
            break
        packed.append(result.where(F.col("fill") == capacity))
        left, n = underfull.select("row", "length"), still
    placed = packed[0]
    for more in packed[1:]:
        placed = placed.unionByName(more)
    placed = placed.select(F.col("row").alias(row), "sequence_id", "offset")
    return pieces.join(placed, row).drop(row)


def packed_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    pieces = token_pieces(docs, f"{folder}/word_bpe_49k.json")
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces)
