"""Mixing, sharding, benchmark overlap and language identification on small rows."""

import tracemalloc
from fractions import Fraction

import pyarrow as pa

from sectorlens.llm.benchmark_overlap import mark_contaminated
from sectorlens.llm.language import count_grams, have_letters, identify, train
from sectorlens.llm.mixing import capped_targets, highest_quotients, mix_sources, take_spans
from sectorlens.llm.sharding import shard_by_bytes


def test_targets_stop_at_three_times_the_size():
    got = capped_targets({"a": 10, "b": 100, "c": 90}, {"a": 5, "b": 2, "c": 1})
    assert got == {"a": 30, "b": Fraction(340, 3), "c": Fraction(170, 3)}
    assert capped_targets({"a": 0, None: 4}, {"a": 1, None: 1}) == {"a": 0, None: 4}


def test_quotas_equal_seat_by_seat_allocation():
    shares = {k: Fraction(v) for k, v in {"a": 53, "b": 24, "c": 23, "d": 0, "e": 1}.items()}
    for seats in (0, 1, 7, 40, 1001):
        plain = dict.fromkeys(shares, 0)
        for _ in range(seats):
            plain[max(shares, key=lambda k: shares[k] / (2 * plain[k] + 1))] += 1
        assert highest_quotients(shares, seats) == plain


def test_mix_takes_its_targets(spark):
    rows = [(i, " w" * (5 + i % 40), ("a", "b", "ç", None)[min(3, i % 7)], 9) for i in range(700)] + [(900, None, "a", 9), (901, "", "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixed = mix_sources(docs, block_words=16, shard_words=500)
    got = mixed.toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    for _, part in got[got.source_size > 0].groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 0.05 * part.target.iloc[0]
    words = sum(len(r.text.split()) for r in take_spans(mixed).collect())
    assert words == got.taken.sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_and_repeated_rows_come_near_their_targets(spark):
    rows = [(i, f"a{i} b c", "tiny") for i in range(2)] + [(i, " w" * (20 + i % 50), "big") for i in range(400)]
    rows += [(7000, " r" * 60, "twin")] * 40 + [(7001 + i, " s" * 50, "twin") for i in range(90)]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id long, text string, source string, _order string, _p_source string, _shards string")
    mixed = mix_sources(docs)
    got = mixed.toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all() and set(got["_order"] + got["_p_source"] + got["_shards"]) == {"xyz"}
    for name, part in got.groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 0.03 * part.target.iloc[0], name
    assert sum(len(r.text.split()) for r in take_spans(mixed).collect()) == got.taken.sum()


def test_shards_have_near_equal_bytes_and_no_gaps(spark):
    rows = [(i, "copy" * 20 if i % 3 == 0 else f"text {i} " * (i % 9), 5) for i in range(3000)] + [(None, None, 5), (1, "x" * 3000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shard_by_bytes(docs, 8, rows_per_cell=50).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 3001 + 0.02 * sizes.mean()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert shard_by_bytes(docs.limit(0), 8).count() == 0


def test_benchmark_windows(spark):
    item = [f"q{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Tiny item"), (3, None), (4, "--")], "item_id int, text string")
    texts = {
        1: " ".join(item[3:17]).upper() + " tail" * 50,
        2: " ".join(item[:12]),
        3: "a-tiny, ITEM!",
        4: "tiny thing item",
        5: None,
        6: "!",
        7: " ".join(item + item[2:]),
        8: "tiny item" + " word" * 60,
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id int, text string, n_hit int")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in mark_contaminated(docs, items).collect()}
    assert got == {
        1: (64, 14, ["1"], True),
        2: (12, 0, [], False),
        3: (3, 2, ["2"], True),
        4: (3, 0, [], False),
        5: (0, 0, [], False),
        6: (0, 0, [], False),
        7: (38, 38, ["1"], True),
        8: (62, 2, ["2"], False),
    }
    assert mark_contaminated(docs, items.limit(0)).where("contaminated").count() == 0


def test_languages_of_unseen_texts(spark):
    known = {"en": "the weather was thin and white with the other thing", "de": "das wetter war schön und weiß mit der anderen sache", "fr": "le temps était très beau avec les autres choses où"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(known.items())] + [(8, None, "en"), (9, "x", None)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, "WITH the other weather"), (1, "the weather that was white"), (2, "schöne sachen und wetter"), (3, "très beaux choses"), (4, None), (5, "12 — 7!"), (6, "")]
    docs = spark.createDataFrame([(*r, 1) for r in new], "doc_id long, text string, score int")
    got = [(r.doc_id, r.lang_pred) for r in identify(docs, model).collect()]
    assert got[1:] == [(1, "en"), (2, "de"), (3, "fr"), (4, "und"), (5, "und"), (6, "und")]
    assert identify(docs, train(spark.createDataFrame([], "doc_id long, text string, lang string"))).where("lang_pred != 'und'").count() == 0


def test_contexts_of_long_texts_are_counted_in_little_memory():
    texts = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["some words of text here " * 170_000]})
    tracemalloc.start()
    try:
        total = sum(sum(batch.column("n").to_pylist()) for batch in count_grams(iter([texts]), 4))
        assert tracemalloc.get_traced_memory()[1] < 200 << 20
    finally:
        tracemalloc.stop()
    assert total == 5 * 170_000 * len("somewordsoftexthere")


def test_letters_are_found_in_little_memory():
    texts = pa.array(["1 " * 2_000_000 + "z", None, "", "12 — 7!", "é", "[{@`"])
    tracemalloc.start()
    try:
        found = have_letters(texts)
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
    assert found.tolist() == [True, False, False, False, True, False]
