"""Aligning the tokens that two tokenizers make of the same texts.

One tokenizer is byte-level BPE (tokenizers), the other BPE with byte fallback
(sentencepiece).  The decoded bytes of the tokens give the exact place where each ends, also
inside a multibyte character.  Byte positions where tokens of both end cut a text into
groups, and tokens whose bytes overlap are linked.

Neither tokenizer makes a token across a space between two other characters, so texts are
aligned stretch by stretch, and each task aligns every different stretch once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sectorlens.llm.staging import own_name, sent_if_small, staged
from sectorlens.llm.tokens import chunks
from sectorlens.llm.word_ids import BYTE_LETTERS

#: Stretches kept by each worker, about 400 bytes each, and the longest kept.
MOST_STRETCHES, LONGEST_STRETCH = 400_000, 64
#: Stretches encoded at a time.
_SLICE = 5000
#: Up to this many pairs of ids, of 20 bytes each, are sent to every executor.
_SMALL = 4_000_000
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "▁"
_BYTES = {letter: byte for byte, letter in BYTE_LETTERS.items()}
LINKS = ArrayType(StructType([StructField(c, IntegerType()) for c in ("a", "b", "n")]))
ALIGNMENT = StructType(
    [*(StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")), StructField("groups", StringType()), StructField("links", LINKS)]
)


class Aligner(dict):
    """Maps stretches of text to (groups, links, number of A tokens); None where bytes are lost."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        super().__init__()
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        self.bytes_a = {i: bytes(_BYTES.get(c, 63) for c in t) for t, i in self.a.get_vocab().items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(names)
        ]
        self.size_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.size_a[[*self.bytes_a]] = [*map(len, self.bytes_a.values())]
        self.size_b = np.array([*map(len, self.bytes_b)], np.int64)
        # Every id as it is written inside a group, at the end of its A ids and at the end of its B ids.
        self.written = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(max(len(self.size_a), len(names)))], object)
        # Without this, a piece could reach over a space that separates two stretches.
        self.apart = not any(_SPACE in p.lstrip(_SPACE) for p in names)

    def stretches(self, text: str) -> list[str]:
        """The text cut at single spaces, each of which belongs to the stretch after it."""
        return _CUT.split(text) if self.apart else [text]

    def learn(self, stretches: set[str]) -> None:
        """Align stretches that aren't known yet."""
        new = list(stretches - self.keys())
        for at in range(0, len(new), _SLICE):
            self._align(new[at : at + _SLICE])

    def _align(self, new: list[str]) -> None:
        encoded = self.a.encode_batch_fast([f" {x}" for x in new], add_special_tokens=False)
        kept = []
        for text, a, b in zip(new, [e.ids for e in encoded], self.b.encode(new, out_type=int, num_threads=1), strict=True):
            whole = f" {text}".encode()
            if b"".join([self.bytes_a[i] for i in a]) == whole == b"".join([self.bytes_b[i] for i in b]):
                kept.append((text, a, b))
            else:
                self[text] = None, b"", 0
        if kept:
            self._merge(*zip(*kept, strict=True))

    def _merge(self, texts: tuple[str, ...], ids_a: tuple[list[int], ...], ids_b: tuple[list[int], ...]) -> None:
        """Keep each text's groups as ``a1,a2|b1;a3|b2``, and its linked pairs of ids as 64-bit integers."""
        a, b = (np.array([*chain.from_iterable(ids)], np.int64) for ids in (ids_a, ids_b))
        # Texts lie end to end here, and tokens of both end where a text does.
        ends_a, ends_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]).tobytes()
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        group = np.concatenate([last_a.cumsum() - last_a, last_b.cumsum() - last_b])
        order = np.argsort(group, kind="stable")
        written = self.written[np.concatenate([a, b]), np.concatenate([last_a, last_b * 2])][order].tolist()
        n_a, n_b = (np.array([*map(len, ids)]) for ids in (ids_a, ids_b))
        tokens = (n_a + n_b).cumsum().tolist()
        linked = (np.searchsorted(ends, ends_a[n_a.cumsum() - 1], side="right") * 8).tolist()
        token = link = 0
        for text, to_token, to_link, n in zip(texts, tokens, linked, n_a.tolist(), strict=True):
            self[text] = "".join(written[token:to_token])[:-1], links[link:to_link], n
            token, link = to_token, to_link

    def forget(self, texts: list[list[str]]) -> None:
        """Drop everything when there is too much, and long stretches always."""
        if len(self) > MOST_STRETCHES:
            self.clear()
        for text in texts:
            for x in text:
                if len(x) > LONGEST_STRETCH:
                    self.pop(x, None)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Align the tokens of a space followed by each text.

    ``byte_level`` is a byte-level BPE file of tokenizers (A), ``pieces`` a sentencepiece model
    that puts the space itself (B); workers must be able to read both.  Special tokens in
    texts are plain text.  Returns the other columns of ``docs`` and ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2,b3`` with ids in order) and
    ``links`` (each pair of linked ids and how often the text has it).  Texts that are null or empty,
    or that one of the tokenizers doesn't give back byte for byte, have no tokens:
    zeros, an empty string and no links.  Columns of these names in the input are replaced.
    """
    own = [f for f in docs.schema.fields if f.name not in {*ALIGNMENT.names, text}]
    docs = docs.select(*(f"`{f.name}`" for f in own), F.col(text).alias(body := own_name(docs, "text")))
    schema = StructType([*own, *ALIGNMENT.fields])
    link_type = pa.struct([(c, pa.int32()) for c in ("a", "b", "n")])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _aligner(byte_level, pieces)
        for batch in chunks(batches, body):
            texts = [known.stretches(x) if x else [] for x in batch.column(body).to_pylist()]
            known.learn(set().union(*texts))
            numbers, groups, pairs, times, ends = np.zeros((4, len(texts)), np.int64), [], [], [], [0]
            for k, text in enumerate(texts):
                found = [known[x] for x in text]
                if not found or None in (parts := [f[0] for f in found]):
                    groups.append("")
                    ends.append(ends[-1])
                    continue
                groups.append(";".join(parts))
                links = np.frombuffer(b"".join([f[1] for f in found]), np.int64)
                n_a, n_groups = sum([f[2] for f in found]), groups[-1].count("|")
                # Every end of a token closes one link; ends that both share close one, not two.
                numbers[:, k] = n_a, len(links) - n_a + n_groups, n_groups, len(links)
                pair, n = np.unique(links, return_counts=True)
                pairs.append(pair)
                times.append(n)
                ends.append(ends[-1] + len(pair))
            known.forget(texts)
            pair = np.concatenate([*pairs, np.empty(0, np.int64)])
            n = np.concatenate([*times, np.empty(0, np.int64)])
            columns = [(pair >> 32).astype(np.int32), pair.astype(np.int32), n.astype(np.int32)]
            links = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(link_type))
            found = [*map(pa.array, numbers), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)]
            yield pa.RecordBatch.from_arrays([*batch.select([f.name for f in own]).columns, *found], schema.names)

    return docs.mapInArrow(align, schema)


def link_strength(aligned: DataFrame) -> DataFrame:
    """Compare each text's ``links`` with how often all texts link the same ids.

    Adds ``n_best``, the links whose pair of ids is the most frequent one of its B id (ties
    included), and ``count_sum``, the sum of all its links' frequencies, in place of ``links``.
    """
    row = own_name(aligned, "row")
    aligned = staged(aligned.drop("n_best", "count_sum").withColumn(row, F.monotonically_increasing_id()), "aligned")
    links = aligned.select(F.col(row).alias("row"), F.inline("links"))
    pairs = staged(links.groupBy("a", "b").agg(F.sum("n").alias("count")), "linked-ids")
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = pairs.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    pairs = sent_if_small(staged(pairs, "linked-ids"), _SMALL)
    strength = links.join(pairs, ["a", "b"]).groupBy("row")
    strength = strength.agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    found = aligned.drop("links").join(strength.withColumnRenamed("row", row), row, "left")
    return found.fillna(0, ["n_best", "count_sum"]).drop(row)


def token_alignment(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default
    TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = link_strength(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
