import random
import re
from itertools import permutations

from sectorlens.llm.filter_audit import audit_orders, audit_text_filters, text_filter_masks

DOCS = "doc_id long, text string, lang string, content string"


def fate(order, failed):
    """The step at which an order removes a row, or None."""
    return next((i for i, f in enumerate(order, 1) if f in failed), None)


def brute_force(rows, filters):
    """rows: (part, failed filters, good, toxic)."""
    out = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations(filters):
            for step, f in enumerate(order, 1):
                here = [r for r in own if fate(order, r[1]) == step]
                out[part, "".join(order), step] = (
                    sum(fate(order, r[1]) is None or fate(order, r[1]) > step for r in own),
                    len(here),
                    sum(f in r[1] for r in own) - len(here),
                    sum(set(r[1]) == {f} for r in own),
                    sum(r[2] for r in here),
                    sum(r[3] for r in here),
                    sum(fate(o, r[1]) == o.index(f) + 1 for o in permutations(filters) for r in own if f in r[1]),
                )
    return out


def answers(frame):
    return {tuple(r)[:3]: tuple(r)[3:] for r in frame.collect()}


def test_orders_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", ""]), rng.randrange(16), rng.random() < 0.3, rng.random() < 0.2) for _ in range(200)]
    frame = spark.createDataFrame(rows, "part string, mask int, good boolean, toxic boolean")
    want = brute_force([(p, [f for i, f in enumerate("KLMN") if m >> i & 1], g, t) for p, m, g, t in rows], "KLMN")
    assert answers(audit_orders(frame, "KLMN")) == want


def test_text_filters(spark):
    # Made-up texts: each fails the filters named beside it.
    many = " ".join(f"w{i}" for i in range(220))
    texts = [
        (1, many, "en", ""),
        (2, many, "de", "A copy of the first: E"),
        (3, "few words", None, "A"),
        (4, None, "en", "A, the empty text"),
        (5, "", "en", "A E"),
        (6, "same " * 300, "en", "B"),
        (7, many.upper(), "en", "C"),
        (8, f"{many} 5%", "en", "D"),
        (None, many, "en", "E: no id comes before"),
    ]
    docs = spark.createDataFrame(texts, DOCS)
    masks = {r.doc_id: (r.part, "".join(f for i, f in enumerate("ABCDE") if r.mask >> i & 1)) for r in text_filter_masks(docs).collect()}
    want = {1: "", 2: "E", 3: "A", 4: "A", 5: "AE", 6: "B", 7: "C", 8: "D", None: "E"}
    assert masks == {i: ({2: "de", 3: ""}.get(i, "en"), failed) for i, failed in want.items()}
    labels = spark.createDataFrame([(6, 1, 0), (7, 0, 1), (7, 1, 0), (99, 1, 1)], "doc_id long, quality int, toxic int")
    rows = [(masks[i][0], want[i], i in (6, 7), i == 7) for i in want]
    assert answers(audit_text_filters(docs, labels)) == brute_force(rows, "ABCDE")


def test_no_rows_give_no_result(spark):
    empty = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_text_filters(empty, labels).count() == 0


def test_white_space_is_ascii_only(spark):
    text = "a b " * 200
    assert len(re.findall(r"[^\x20\x09-\x0D]+", text)) == 200
    docs = spark.createDataFrame([(1, text, "en", "")], DOCS)
    assert text_filter_masks(docs).first().mask == 0b10
