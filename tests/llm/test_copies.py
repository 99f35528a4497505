"""Exact copies, near copies and repeated passages against plain Python."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sectorlens.llm import near_copies
from sectorlens.llm.components import connected_components
from sectorlens.llm.exact_copies import mark_copies
from sectorlens.llm.near_copies import fine_map, group_near_copies, maps_near
from sectorlens.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, kept string, size int"


def _words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=4)) for _ in range(n)]


def _docs(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def test_exact_copies(spark):
    docs = _docs(spark, [(3, "Same É"), (1, "same É"), (2, "same é"), (4, None), (5, ""), (None, "same É"), (7, "x" * 300_000)])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()}
    assert got == {1: (1, 3, True), 3: (1, 3, False), None: (1, 3, False), 2: (2, 1, True), 4: (4, 2, True), 5: (4, 2, False), 7: (7, 1, True)}
    assert {r.doc_id for r in mark_copies(docs, keep="largest").where("kept").collect()} == {3, 2, 5, 7}
    assert mark_copies(docs.limit(0)).count() == 0


def test_texts_with_one_hash_are_told_apart(spark):
    docs = _docs(spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "abc"), (5, "ef")])
    weak = mark_copies(docs, content_hash=lambda c: F.length(c).cast("string"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in weak.collect()} == {1: (1, 2), 3: (1, 2), 2: (2, 1), 4: (4, 1), 5: (5, 1)}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, j) for j in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_near_copies_equal_brute_force(spark):
    pick, texts = random.Random(1), []
    for base in range(6):
        words = _words(base, 60)
        for copy in range(8):
            changed = [w if pick.random() > 0.012 * copy else "changed" for w in words]
            texts.append((len(texts) * 3 + 1, " ".join(changed)))
    texts += [(500, None), (501, ""), (502, "one"), (503, "ONE"), (None, "alone without id"), (None, texts[0][1]), texts[5]]
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i if i is not None else -len(sets)] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in sets if i > 0}
    for _ in group:
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    got = group_near_copies(_docs(spark, texts), width=2).collect()
    assert len(got) == len(texts)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert sorted((r.component_id is None, r.kept) for r in got if r.doc_id is None) == [(False, False), (True, True)]


def test_shingles_are_counted_in_all_texts(spark):
    docs = spark.range(150_000).select(F.col("id").alias("_doc"), F.concat("id", F.lit(" follows")).alias("_text"))
    assert near_copies._commonness(docs, 2).sum(dtype=int) == 150_000


def test_very_common_shingles_are_told_apart(spark):
    docs = spark.range(150_000).select(F.col("id").alias("_doc"), F.lit("two words").alias("_text"))
    assert near_copies._commonness(docs, 2).max() == 150_000


def test_pairs_in_a_crowded_family_are_all_found(spark, monkeypatch):
    """Texts of one template just under the threshold, some with a partner just above it."""
    monkeypatch.setattr(near_copies, "_BLOCK", 50)
    template, texts = _words(70, 240), {}
    for i in range(400):
        own = _words(1000 + i, 33)
        texts[i] = template + own
        if i % 8 == 0:
            texts[1000 + i] = template + own[:8] + _words(5000 + i, 25)
    # One large group of close copies, and texts that lack a piece of them.
    base = _words(71, 240)
    texts |= {2000 + i: [*base, f"copy{i}"] for i in range(120)}
    texts |= {3000 + i: base[: i * 15] + base[i * 15 + 40 + 2 * i :] for i in range(12)}
    sets = {i: set(zip(w, w[1:], strict=False)) for i, w in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and group[a] != group[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert all(group[1000 + i] == group[i] == i for i in range(0, 400, 8))
    got = near_copies.group_near_copies(_docs(spark, [(i, " ".join(w)) for i, w in texts.items()]), width=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_repeated_passages_equal_brute_force(spark):
    passage, run = _words(90, 70), ["again"] * 80
    texts = [
        (9, _words(1, 40) + passage + _words(2, 30)),
        (4, _words(3, 5) + passage[:60] + _words(4, 60)),
        (6, passage[5:54] + _words(5, 10)),
        (2, run + _words(6, 3)),
        (8, _words(7, 9) + run[:65]),
        (7, _words(1, 40) + passage + _words(2, 30)),
        (10, []),
        (10, passage),
    ]
    rows = [(i, "\t".join(w)) for i, w in texts] + [(11, None)]
    want = []
    for i, words in [*texts, (11, [])]:
        earlier = {tuple(w[k : k + 50]) for j, w in texts if j < i for k in range(len(w) - 49)}
        gone = {p for k in range(len(words) - 49) if tuple(words[k : k + 50]) in earlier for p in range(k, k + 50)}
        want.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    got = remove_repeats(_docs(spark, rows)).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_bands_find_nearly_all_links(spark):
    """Bands alone, without the exact search: pairs at 80 to 90 % nearly always share one."""
    rng = np.random.default_rng(3)
    found = 0
    for size in (5, 20, 300, 3000):
        for _ in range(50):
            both = rng.integers(0, 2**63, size, np.uint64) * np.uint64(2)
            more = rng.integers(0, 2**63, max(1, size // 5), np.uint64) * np.uint64(2)
            left, right = np.unique(both), np.unique(np.append(both, more))
            found += np.isin(near_copies.bands(left), near_copies.bands(right)).any()
    assert found >= 198


def test_empty_bins_borrow_alike():
    shingles = np.array([5, 1 << 60, 1 << 63], np.uint64)
    got = near_copies.min_hashes(shingles, 64)
    assert set(got.tolist()) == set(shingles.tolist())
    assert (got == near_copies.min_hashes(shingles.copy(), 64)).all()


def test_fine_maps_rule_out_no_similar_sets():
    rng = np.random.default_rng(5)
    for size in (1, 4, 300, 511, 513, 3000):
        both = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for own in (0, size // 9, size // 5, size):
            one = np.unique(np.append(both, rng.integers(0, 1 << 63, own, dtype=np.uint64)))
            other = np.unique(both)
            if 100 * len(other) >= 80 * len(one):
                assert maps_near(fine_map(one), fine_map(other), 80)
            elif own == size > 4:
                assert not maps_near(fine_map(one), fine_map(other), 80)


def test_folded_maps_equal_maps_of_fewer_cells(spark):
    shingles = np.unique(np.random.default_rng(3).integers(0, 2**63, 700).astype(np.uint64))
    frame = spark.createDataFrame([(near_copies.parity_map(shingles).tolist(),)], "map array<long>")
    odd = np.bincount((shingles % np.uint64(512)).astype(np.int64), minlength=512) & 1
    assert frame.select(near_copies.folded_map(frame["map"])).first()[0] == np.packbits(odd.astype(bool)).view(np.int64).tolist()


def test_fitted_maps_are_short_and_rule_out_no_similar_sets(spark):
    rng = np.random.default_rng(5)
    sets = []
    for n in (3, 300, 330, 640, 700, 1280, 1400, 3000):
        whole = rng.integers(0, 1 << 63, n, np.int64).astype(np.uint64)
        # The second set is a part of the first that is just similar enough; the third has nothing of it.
        sets += [whole, whole[: -(-n * 4 // 5)], rng.integers(0, 1 << 63, n, np.int64).astype(np.uint64)]
    rows = [(i, len(s), near_copies.parity_map(s).tolist()) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "i long, n long, map array<long>")
    found = frame.select("i", near_copies.fitted_map(frame["map"], frame["n"]).alias("map")).orderBy("i").toArrow()["map"]
    maps = near_copies.FittedMaps(pa.concat_arrays(found.chunks))
    n = np.array([len(s) for s in sets])
    assert maps.size[n <= 320].tolist() == [4] * (n <= 320).sum() and maps.size[-3:].tolist() == [32] * 3
    whole = np.arange(0, len(sets), 3)
    assert (maps.apart(whole, whole + 1) * 180 <= (n[whole] + n[whole + 1]) * 20).all()
    assert (maps.apart(whole, whole + 2) * 180 > (n[whole] + n[whole + 2]) * 20).all()


def test_maps_of_long_texts_rule_out_unlike_ones(spark):
    """Half of two long texts may be the same; each set has its map, so they needn't be compared in full."""
    rng = np.random.default_rng(6)
    sets = []
    for n in (3200, 5000, 9000, 20_000):
        whole, other = (rng.integers(0, 1 << 63, n, np.int64).astype(np.uint64) for _ in range(2))
        sets += [whole, whole[: -(-n * 4 // 5)], np.append(whole[: n // 2], other[n // 2 :])]
    rows = [(i, len(s), near_copies.parity_map(s).tolist()) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "i long, n long, map array<long>")
    found = frame.select("i", near_copies.fitted_map(frame["map"], frame["n"]).alias("map")).orderBy("i").toArrow()["map"]
    maps, n, whole = near_copies.FittedMaps(pa.concat_arrays(found.chunks)), np.array([len(s) for s in sets]), np.arange(0, len(sets), 3)
    assert (maps.apart(whole, whole + 1) * 180 <= (n[whole] + n[whole + 1]) * 20).all()
    assert (maps.apart(whole, whole + 2) * 180 > (n[whole] + n[whole + 2]) * 20).all()
    folded = frame.select("i", near_copies.folded_map(frame["map"]).alias("map")).orderBy("i").collect()
    odd = [np.bincount((s % np.uint64(512)).astype(np.int64), minlength=512) & 1 for s in sets]
    assert [r["map"] for r in folded] == [np.packbits(o.astype(bool)).view(np.int64).tolist() for o in odd]
