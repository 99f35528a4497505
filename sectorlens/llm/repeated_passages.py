"""Removing passages that already stand in an earlier document.

A window of words is repeated when the same words stand in a document with a smaller
id.  Comparing all windows would shuffle several times the corpus, so
recompression (see :mod:`sectorlens.llm.recompression`) first tells where repeats
can be at all:

1. Every document is parsed into symbols.  A symbol whose support lies inside a window
   occurs, with the same support, wherever the window does, so a window with a symbol
   that only one document has is not repeated.  Whole documents get a symbol too, which finds copies.
2. The windows that are left are compared exactly, by 128 bits of hash, and each
   learns the smallest id that has it.
3. Words inside windows with a smaller id are removed.

Symbols and windows are aggregated before they are shuffled.  Tables that go back to
the texts are sent to all executors while they are small, and joined by id otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sectorlens.llm.recompression import Symbols, recompress
from sectorlens.llm.staging import discard, staged
from sectorlens.llm.tokens import chunks, combine, hash_words, range_hashes, window_hashes

_BASES = 0x9E3779B97F4A7C1D, 0xC2B2AE3D27D4EB4F
_NO_ID = (1 << 63) - 1
#: Tables of up to this many values are sent to all executors.
_SMALL = 8_000_000
#: Low bits of a place hold a word's number, the others tell apart rows with the same id.
_PLACE_BITS = 36


def _evidence(words: np.ndarray, rows: np.ndarray, window: int, rounds: int) -> tuple[Symbols, np.ndarray]:
    """Symbols whose support fits into a window of their text, and each one's number in its text.

    Short symbols of common words are everywhere, so each symbol's name gets the words
    of its support added: where a window occurs, they do too.
    """
    s = recompress(words, np.repeat(np.arange(len(rows) - 1), np.diff(rows)), rounds)
    s = s.take((s.high - s.low <= window) & (s.low >= rows[s.text]) & (s.high <= rows[s.text + 1]))
    s.name = combine(s.name, range_hashes(words, s.low, s.high, _BASES[0]))
    return s, np.arange(len(s.text)) - np.searchsorted(s.text, s.text)


def _whole(words: np.ndarray) -> tuple[int, int]:
    """128 bits of hash of a whole text's words, as two signed integers."""
    return tuple(int(window_hashes(words, len(words), b).astype(np.int64)[0]) for b in _BASES)


def _spread(frame: DataFrame, values: str) -> DataFrame:
    """Mark a table for sending to all executors if its arrays are small enough."""
    n = frame.agg(F.sum(F.expr(values)) + F.count(F.lit(1))).first()[0] or 0
    return F.broadcast(frame) if n <= _SMALL else frame


def _shared_symbols(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """Per document the numbers of its symbols that others have, and hashes of texts that copy a smaller id's."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            words, rows = hash_words(batch.column("_text"))
            s, _ = _evidence(words, rows, window, rounds)
            bounds = np.searchsorted(s.text, np.arange(len(rows)))
            symbols = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(s.name.astype(np.int64)))
            whole = [_whole(words[a:b]) if b - a >= window else (None, None) for a, b in zip(rows[:-1], rows[1:], strict=True)]
            hashes = [pa.array([w[k] for w in whole], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), symbols, *hashes], ["_doc", "symbols", "h1", "h2"])

    # Stored, so that finding the shared ones and looking them up takes one parse.
    parsed = staged(docs.mapInArrow(parse, "_doc long, symbols array<long>, h1 long, h2 long"), "symbols")
    both = F.min("_doc").alias("first"), F.max("_doc").alias("last")
    symbols = parsed.select("_doc", F.posexplode("symbols").alias("number", "symbol"))
    shared = staged(symbols.groupBy("symbol").agg(*both).where("first < last").select("symbol"), "shared-symbols")
    found = symbols.join(_spread(shared, "1"), "symbol").groupBy("_doc").agg(F.collect_set("number").alias("shared"))
    whole = parsed.where("h1 is not null").select("_doc", "h1", "h2")
    first = staged(whole.groupBy("h1", "h2").agg(*both).where("first < last").drop("last"), "copied-texts")
    copies = whole.join(_spread(first, "2"), ["h1", "h2"]).where("first < _doc").groupBy("_doc").agg(F.collect_set("h2").alias("copies"))
    out = staged(found.join(copies, "_doc", "full").select("_doc", "shared", "copies"), "shared-places")
    discard(parsed, shared, first)
    return out


def _open_windows(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """128-bit hash, document and place of every window whose symbols all occur in several documents."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            words, rows = hash_words(batch.column("_text"))
            ids, tags = batch.column("_doc").to_numpy(), batch.column("_tag").to_numpy()
            s, number = _evidence(words, rows, window, rounds)
            bounds = np.searchsorted(s.text, np.arange(len(rows)))
            alone = np.ones(len(s.text), bool)
            open_ = np.zeros(len(words), bool)
            for i in np.flatnonzero(np.diff(rows) >= window):
                copies = batch.column("copies")[i].as_py()
                if not copies or _whole(words[rows[i] : rows[i + 1]])[1] not in copies:
                    open_[rows[i] : rows[i + 1] - window + 1] = True
                    shared = batch.column("shared")[i].values
                    if shared is not None and len(shared):
                        at = shared.to_numpy()
                        alone[bounds[i] + at[at < bounds[i + 1] - bounds[i]]] = False
            # A support [low, high) lies in the windows that start at high - window to low.
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, np.maximum(s.high[alone] - window, rows[s.text[alone]]), 1)
            np.add.at(edge, s.low[alone] + 1, -1)
            at = np.flatnonzero(open_ & (np.cumsum(edge[:-1]) == 0))
            text = np.searchsorted(rows, at, side="right") - 1
            hashes = [pa.array(window_hashes(words, window, b)[at].astype(np.int64)) for b in _BASES]
            places = pa.array(tags[text] << _PLACE_BITS | (at - rows[text]))
            yield pa.RecordBatch.from_arrays([*hashes, pa.array(ids[text]), places], ["h1", "h2", "_doc", "place"])

    return docs.mapInArrow(select, "h1 long, h2 long, _doc long, place long")


def remove_repeats(
    docs: DataFrame, window: int = 50, text: str = "text", id_column: str = "doc_id", output: str = "kept_text", rounds: int = 5
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and the kept words, joined by one space, to every row.

    A word is removed if a window of ``window`` words of its document that covers it
    also starts in a document with a smaller id.  Ids are integers; a null id counts as
    the largest, and rows that share an id never remove each other's words.  Null and
    empty texts have no words.  Columns of these names in the input are replaced.
    """
    docs = docs.drop("n_words", "n_removed", output)
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("_doc")
    tag = F.shiftrightunsigned(F.xxhash64(text), _PLACE_BITS + 1).alias("_tag")
    keyed = docs.select(key, tag, F.col(text).alias("_text"))
    shared = _shared_symbols(keyed.select("_doc", "_text"), window, rounds)
    there = keyed.join(_spread(shared, "coalesce(size(shared), 0) + coalesce(size(copies), 0)"), "_doc", "left")
    windows = staged(_open_windows(there, window, rounds), "open-windows")
    first = windows.groupBy("h1", "h2").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last"))
    later = windows.join(first.where("first < last"), ["h1", "h2"]).where("first < _doc")
    places = later.groupBy("_doc").agg(F.collect_set("place").alias("places"))
    marks = places.join(shared.where("size(copies) > 0").select("_doc", "copies"), "_doc", "full")
    marks = _spread(staged(marks, "repeated-places"), "coalesce(size(places), 0) + coalesce(size(copies), 0)")
    joined = docs.select("*", key, tag).join(marks, "_doc", "left").drop("_doc")
    return _without_places(joined, docs.schema, text, output, window)


def _without_places(docs: DataFrame, schema: StructType, text: str, output: str, window: int) -> DataFrame:
    """Cut the marked windows out of every text."""
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField(output, StringType())]
    schema = StructType([*schema.fields, *added])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            n_words, n_removed, kept = [], [], []
            for i in range(batch.num_rows):
                words = (batch.column(text)[i].as_py() or "").encode().split()
                gone = np.zeros(len(words), bool)
                places, copies = batch.column("places")[i].values, batch.column("copies")[i].values
                if places is not None and len(places):
                    at = places.to_numpy()
                    at = at[at >> _PLACE_BITS == batch.column("_tag")[i].as_py()] & ((1 << _PLACE_BITS) - 1)
                    edge = np.zeros(len(words) + 1, np.int64)
                    edge[at] += 1
                    edge[at + window] -= 1
                    gone = np.cumsum(edge[:-1]) > 0
                if copies is not None and len(copies) and len(words) >= window:
                    own = _whole(hash_words(batch.column(text).slice(i, 1))[0])[1]
                    gone |= own in copies.to_pylist()
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                if gone.any():
                    words = [w for w, g in zip(words, gone, strict=True) if not g]
                kept.append(b" ".join(words))
            out = [*(batch.column(f.name) for f in schema.fields[:-3]), pa.array(n_words), pa.array(n_removed), pa.array(kept).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(out, schema.names)

    return docs.mapInArrow(cut, schema)


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents have."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
