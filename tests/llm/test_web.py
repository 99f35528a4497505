"""Page text, url verdicts and the archive audit."""

from sectorlens.llm.html_text import extract_text, main_text
from sectorlens.llm.url_filter import judge_urls
from sectorlens.llm.warc_audit import audit_replicas, warc_records

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy the best of it now.</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld&nbsp;line.<br>Next
<p>Short.</p><div class="comments"><p>The reader says that it is good and so on for the rest of it.</p></div></article>
<form>Mail <input></form><footer>&copy; The end of it</footer><!-- open"""


def test_article_of_a_page(spark):
    assert main_text(PAGE) == "A & B\n\nFirst bold line. Next\n\nShort."
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "<p", "old")], "page_id int, html string, text string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == [main_text(PAGE), "", ""]


def test_silent_elements_without_an_end_tag():
    article = "<article><p>One.</p><p>Two.</p></article>"
    assert main_text(f"<html><head><title>T</title><meta charset=x><body>{article}") == "One.\n\nTwo."
    assert main_text(f"<html><head><title>T</title>{article}") == "One.\n\nTwo."
    for tag in ("<svg/>", '<svg width="1" />', "<math/>", "<svg><path d=x>", "<div><video><source src=x></div>", "<svg><g><text>no</text></g></svg>"):
        assert main_text(f"<body>{tag}{article}") == "One.\n\nTwo.", tag
    assert main_text("<article><p>a <svg><title>no</title><g>no</g></svg> b <select><option>no</select></p></article>") == "a b"


def test_marked_elements_around_the_whole_page():
    long = "this is the text of a page that has many of the words that it is made of"
    rest = f"<nav>Home</nav><div class=comments><p>{long}</p></div>"
    for start, end in (("<form>", "</form>"), ('<div class="has-sidebar">', "</div>"), ("<div class=elementor-widget><div class=widget>", "</div></div>")):
        assert main_text(f"<body>{start}<article><p>One.</p><p>{long}</p></article>{rest}{end}") == f"One.\n\n{long}"
        assert main_text(f"<body>{start}<p>{long}</p><p>{long}</p>{rest}{end}") == f"{long}\n\n{long}"
    assert main_text(f"<article>One.</article><div class=comments><article>{long}</article></div>") == "One."


def test_blocks_without_an_article_follow_their_neighbours():
    long = "this is the text of a page that has many of the words that it is made of"
    page = f"<div><a href=x>one</a></div><div>near links</div><div><a>two</a></div><p>{long}</p><p>short</p><p>{long}</p>"
    assert main_text(page) == f"{long}\n\nshort\n\n{long}"


def test_url_verdicts(spark):
    urls = ["http://WWW.example.com/en/1?a", "https://example.com/en/2", "http://a.net/es/x", "http://a.net/de/x", "http://b.com", "x", None, "://h#/p"]
    urls += [f"http://shop.example.org/list/{i}" for i in range(9)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block")
    assert got[2][2:] == ("net/es/", "block") and got[3][2:] == (None, "allow")
    assert got[4] == ("b.com", "", None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7][:2] == ("h", "")


def test_templates_with_blocked_labels_are_rejected(spark):
    rules = (("block", "shop.org/ads/a"),)
    urls = [f"http://shop.org/ads/a{i}" for i in range(90)] + ["http://shop.org/ads/b"] + [f"http://shop.org/news/{i}" for i in range(50)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    blocked = {r.url for r in judge_urls(pages, rules=rules).where("verdict = 'block'").collect()}
    assert blocked == set(urls[:91])


def test_audit_finds_damaged_and_missing_records(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "body" * i) for i in range(200)] + [(900, None, None)], "page_id int, url string, html string")
    left = warc_records(pages, "page_id", "url", "html", archive_bytes=20_000)
    rows = [tuple(r) for r in left.orderBy("archive", "offset").collect()]
    assert all(b[1] == a[1] + len(a[2]) for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    damaged = [(a, o, bytes(r)[:-1] + b"!") if i in (5, 77) else (a, o, bytes(r)) for i, (a, o, r) in enumerate(rows) if i != 120]
    right = spark.createDataFrame(damaged, left.schema)
    got = {tuple(r) for r in audit_replicas(left, right, range_bytes=1000, fan_out=3).collect()}
    assert got == {(*rows[5][:2], "changed"), (*rows[77][:2], "changed"), (*rows[120][:2], "missing_right")}
    assert audit_replicas(left, left).count() == 0
