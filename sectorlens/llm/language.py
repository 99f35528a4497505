"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts: how often each byte followed the
last 0 to ``order`` bytes inside words of its training texts.  A byte that the
longest known context hasn't seen costs an escape, whose probability grows with
the number of different bytes there, and is then looked up in the next shorter
context, down to a uniform choice.  With these statistics frozen, the sum of
-log2 P over a text's bytes is its exact code length, and the language
with the shortest code is the prediction.

Contexts begin at the white space before a word, so a word's code length does
not depend on its neighbours: each task computes it once for each different word
and adds it up by the number of occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sectorlens.llm.tokens import chunks, hash_spans, text_bytes, word_spans

_U64 = np.uint64
#: Bytes of words scored, and counted, at a time.
SLICE_BYTES, COUNTED_BYTES = 1 << 18, 1 << 19


def word_slices(starts: np.ndarray, ends: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut the words of a text into runs of about ``size`` bytes."""
    cuts = np.flatnonzero(np.diff(np.cumsum(ends - starts) // size, prepend=0)) if len(starts) else []
    return zip(np.split(starts, cuts), np.split(ends, cuts), strict=True)


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every word its contexts with the byte, longest last, packed into integers.

    Returns an array (order + 1, bytes) and the number of each byte's word.  A gram
    of k bytes is stored below a leading one, so grams of different lengths differ;
    contexts that would reach beyond the space before the word are 0.
    """
    length = ends - starts
    word = np.repeat(np.arange(len(starts)), length)
    place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    own = data[np.repeat(starts, length) + place].astype(_U64)
    out = np.zeros((order + 1, len(own)), _U64)
    packed = own.copy()
    out[0] = packed | _U64(1 << 8)
    for k in range(1, order + 1):
        before = np.zeros(len(own), _U64)
        before[k:] = own[:-k]
        before[place == k - 1] = 32
        packed = packed | before << _U64(8 * k)
        out[k] = np.where(place >= k - 1, packed | _U64(1 << 8 * (k + 1)), _U64(0))
    return out, word


def count_grams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) of batches of ``lang`` and ``text``; a gram may come several times."""
    for batch in chunks(batches, "text"):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            data, offsets = text_bytes(batch.column("text").filter(pa.array(langs == lang)))
            starts, ends, _ = word_spans(data, offsets)
            # A byte takes about 100 bytes of memory here.
            for s, e in word_slices(starts, ends, COUNTED_BYTES):
                grams, n = np.unique(_grams(data, s, e, order)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )


def count_contexts(texts: DataFrame, order: int) -> DataFrame:
    """(lang, gram, n) over all rows of ``lang`` and ``text``."""
    counts = texts.select("lang", "text").mapInArrow(lambda batches: count_grams(batches, order), "lang string, gram long, n long")
    return counts.where("gram != 0").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Frozen context trees of some languages, as sorted arrays that tasks search."""

    def __init__(self, languages: list[str], grams: list[np.ndarray], counts: list[np.ndarray], order: int) -> None:
        self.languages, self.order = languages, order
        self.trees = []
        for gram, n in zip(grams, counts, strict=True):
            rank = np.argsort(gram)
            gram, n = gram[rank].astype(_U64), n[rank].astype(float)
            # A gram's context is the gram without its last byte: its children sum up to it.
            context, first = np.unique(gram >> _U64(8), return_index=True)
            total = np.add.reduceat(n, first) if len(n) else n
            kinds = np.diff(np.append(first, len(gram)))
            at = np.searchsorted(context, gram >> _U64(8))
            cost = -np.log2(n / (total + kinds)[at]) if len(n) else n
            self.trees.append((gram, cost, context, -np.log2(kinds / (total + kinds)) if len(n) else n))

    def word_costs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Code length in bits of each word (rows) in each language (columns)."""
        # A byte takes about 100 bytes of memory here, so words are scored in slices.
        return np.concatenate([self._costs(data, s, e) for s, e in word_slices(starts, ends, SLICE_BYTES)])

    def _costs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        grams, word = _grams(data, starts, ends, self.order)
        out = np.zeros((len(starts), len(self.languages)))
        for column, (gram, cost, context, escape) in enumerate(self.trees):
            bits = np.zeros(len(word))
            open_ = np.arange(len(word))
            for k in range(self.order, -1, -1):
                if not len(gram) or not len(open_):
                    break
                wanted = grams[k][open_]
                at = np.minimum(np.searchsorted(gram, wanted), len(gram) - 1)
                hit = gram[at] == wanted
                bits[open_[hit]] += cost[at[hit]]
                open_, wanted = open_[~hit], wanted[~hit] >> _U64(8)
                at = np.minimum(np.searchsorted(context, wanted), len(context) - 1)
                known = context[at] == wanted
                bits[open_[known]] += escape[at[known]]
            bits[open_] += 8
            out[:, column] = np.bincount(word, bits, len(starts))
        return out


def train(labelled: DataFrame, order: int = 4, rows_per_language: int = 2000, languages: int = 200) -> ContextTrees:
    """Fit context trees on rows of ``doc_id``, ``text`` and ``lang``.

    About ``rows_per_language`` rows of each language are used, chosen by a hash of
    id and text.  Grams of four or more bytes that were seen once are left out.  At most
    ``languages`` languages may occur.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().limit(languages + 1).collect()}
    if len(sizes) > languages:
        raise ValueError(f"more than {languages} languages are labelled")
    if not sizes:
        return ContextTrees([], [], [], order)
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    counts = count_contexts(labelled.where(chance < F.element_at(share, F.col("lang"))), order).toArrow()
    names, grams, ns = sorted(sizes), [], []
    lang = counts.column("lang").to_numpy()
    for name in names:
        gram, n = (counts.column(c).to_numpy()[lang == name] for c in ("gram", "n"))
        often = (n > 1) | (gram < 1 << 8 * 4)
        grams.append(gram[often])
        ns.append(n[often])
    return ContextTrees(names, grams, ns, order)


def have_letters(column: pa.Array) -> np.ndarray:
    """Which texts have a letter; only those without an ASCII letter are looked at character by character."""
    data, offsets = text_bytes(column)
    plain = (data | 32) - 97 < 26
    spans = enumerate(pairwise(offsets.tolist()))
    return np.array([plain[start:end].any() or any(map(str.isalpha, column[i].as_py() or "")) for i, (start, end) in spans], bool)


def identify(docs: DataFrame, model: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    ``score`` is the predicted language's share of probability, from the mean code
    length of a text's bytes.  Texts that are null or have no letter, and all texts when
    nothing was learned, get ``und`` and 0.  Ties go to the first language by name.
    Columns of these names in the input are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array([*trees.languages, "und"], object)
        for batch in chunks(batches, text):
            column = batch.column(text)
            data, offsets = text_bytes(column)
            starts, ends, rows = word_spans(data, offsets)
            _, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            costs = trees.word_costs(data, starts[first], ends[first])
            of_row = np.repeat(np.arange(len(column)), np.diff(rows))
            size = np.maximum(np.bincount(of_row, ends - starts, len(column)), 1)
            bits = np.stack([np.bincount(of_row, c[which], len(column)) for c in costs.T] or [np.zeros(len(column))], 1)
            best, score = bits.argmin(1), np.zeros(len(column))
            if trees.languages:
                score = 1 / np.exp2((bits.min(1, keepdims=True) - bits) / size[:, None]).sum(1)
            unknown = ~have_letters(column) | (not trees.languages)
            best[unknown], score[unknown] = -1, 0.0
            out = [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(out, schema.names)

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, which no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
