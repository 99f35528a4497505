import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sectorlens.llm.tokenizer_alignment import Aligner, align_tokens, link_strength

# Made-up texts: white space of all kinds, multibyte characters, special tokens, a space mark.
TEXTS = [
    "a  b\n c the cat, the hat",
    " x",
    "  ",
    "日本語 text 𝒳𝒴 é̂   b c",
    "has ▁ mark",
    "<|endoftext|> <s> <0x41> end",
    None,
    "",
    "a" * 3000,
    "don't I'm 12345 x\t\ty \r\n z ",
    "\x1f a \x1c b 　全角",
    "the cat",
    "the cat",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(files):
    """Encode each text whole and compare all byte positions."""
    a, b, names = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), Aligner(*files)
    a.encode_special_tokens = True
    found, count = [], Counter()
    for text in TEXTS:
        own = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        parts = [names.bytes_a[i] for i in own[0]], [names.bytes_b[i] for i in own[1]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            found.append((0, 0, 0, "", []))
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        starts = [[0, *e[:-1]] for e in ends]
        links = [
            (own[0][i], own[1][j])
            for i in range(len(own[0]))
            for j in range(len(own[1]))
            if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]
        ]
        groups, at = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(own[k], ends[k], strict=True) if at < e <= cut) for k in (0, 1)))
            at = cut
        found.append((len(own[0]), len(own[1]), len(groups), ";".join(groups), links))
        count.update(links)
    return found, count


def test_alignment_equals_brute_force(spark, files):
    docs = spark.createDataFrame([(i, x, i, "own") for i, x in enumerate(TEXTS)], "doc_id long, text string, row long, n_a string")
    aligned = align_tokens(docs, *files)
    found, count = brute_force(files)
    highest = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    got = {r.doc_id: r for r in link_strength(aligned).collect()}
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, n_groups, groups, links) in enumerate(found):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.row) == (n_a, n_b, n_groups, groups, len(links), i)
        assert r.n_best == sum(count[x] == highest[x[1]] for x in links)
        assert r.count_sum == sum(count[x] for x in links)


def test_no_texts(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_strength(align_tokens(docs, *files)).count() == 0


def test_stretches_learned_together_equal_those_learned_alone(files):
    stretches = sorted({x for text in TEXTS if text for x in Aligner(*files).stretches(text)})
    together, alone = Aligner(*files), Aligner(*files)
    together.learn(set(stretches))
    for x in stretches:
        alone.learn({x})
    assert dict(together) == dict(alone)
