import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sectorlens.llm.packing import Bins, pack_pieces, token_pieces

# Made-up texts with what is hard to encode word by word.
TEXTS = [
    "One two, three.\n\tFour",
    None,
    "",
    "É́cole STRASSE straße İstanbul Σίσυφος  x　y\x1fz",
    "<|endoftext|> <|ENDOFTEXT|>a don't 12 34.5 ...!?",
    "日本語 𝒳𝒴 é. a,b ,c",
    "x" * 5000,
    "word " * 700,
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer):
    docs = spark.createDataFrame([(i, x, 7, i) for i, x in enumerate(TEXTS)], "doc_id long, text string, length int, row long")
    whole = Tokenizer.from_file(tokenizer)
    got = defaultdict(list)
    for r in token_pieces(docs, tokenizer, length=100, end_id=3).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.row == r.doc_id and r.start == len(got[r.doc_id]) == 100 * r.piece and r.length == len(ids) <= 100
        got[r.doc_id] += ids
    assert got == {i: [*whole.encode(x or "", add_special_tokens=False).ids, 3] for i, x in enumerate(TEXTS)}


def test_every_piece_has_a_place(spark):
    rng = np.random.default_rng(2)
    rows = [(int(n), f"p{i}", 1) for i, n in enumerate(rng.integers(1, 101, 600))]
    frame = spark.createDataFrame(rows, "length int, name string, row int")
    packed = pack_pieces(frame, capacity=100, group_rows=100).collect()
    assert sorted((r.length, r.name, r.row) for r in packed) == sorted(rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    together = Bins(np.array([r[0] for r in rows]), 100)
    assert len(sequences) <= 1.03 * len(together.fill)  # what groups of 100 cost


def test_search_empties_bins_that_best_fit_leaves():
    rng = np.random.default_rng(0)
    saved = 0
    for _ in range(200):
        bins = Bins(rng.integers(20, 60, 40), 100)
        before = len(bins.fill)
        squares = (bins.fill**2).sum()
        bins.search(200)
        assert (np.bincount(bins.bin, bins.sizes, before) == bins.fill).all() and bins.fill.max() <= bins.capacity
        assert (bins.fill**2).sum() >= squares
        saved += before - (bins.fill > 0).sum()
    assert saved > 0


def test_no_pieces(spark):
    frame = spark.createDataFrame([], "length int, name string")
    assert pack_pieces(frame).columns == ["length", "name", "sequence_id", "offset"]
    assert pack_pieces(frame).count() == 0
