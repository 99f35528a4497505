"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass labels each
block: text in a menu, footer, advert, form or the like is boilerplate, unless that element
wraps the whole article, and so is text that is mostly links; text inside the page's article is content; elsewhere
long blocks with many stop words are content and long ones without are
boilerplate.  Short blocks stay open.  The second pass gives each open block the
label of its nearest decided neighbours: content where both sides are content or
the nearer one is, boilerplate otherwise.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it for on with as was by be are this from or an at not have "
    "der die das und in den von zu mit ist im nicht ein eine sich auf für dem des auch "
    "le la les de et des un une que qui dans est pour pas sur au par avec du en "
    "el los las y que en un una por con para del no se su al es como más".split()
)

#: Their content is no markup: it ends at their end tag or with the page.
_RAW = "script style iframe textarea title".split()
#: Elements whose text isn't shown as text.
_SILENT = frozenset("head noscript template svg math object canvas audio video select".split())
_IN_HEAD = frozenset("base basefont bgsound link meta noscript template".split())
#: Elements of a drawing or formula that may hold a page's elements.
_EMBEDDING = frozenset("foreignobject desc annotation-xml".split())
_BOILERPLATE_TAGS = frozenset("nav footer aside form header menu dialog button fieldset".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
#: Blocks that end a drawing or formula left open.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol p pre section table ul".split()
)
#: Parts of class and id names that mark boilerplate.
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|"
    r"masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|signup|social|"
    r"sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{'|'.join(_RAW)})(?=[\s/>])(?:{_ATTRIBUTES}|[^>]*+)>.*?(?:</(?P=raw)\s*+>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>{_ATTRIBUTES}|[^>]*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.I | re.S,
)


def _stays_silent(silent: list[str], name: str, close: bool, empty: bool, outside: set[str]) -> bool:
    """Whether a tag belongs to the open silent element; brings ``silent`` up to date.

    A head ends at the first element that can't stand in it, a drawing or formula at the
    first block of the page, and any silent element with the element around it.
    """
    if close:
        if name in silent:
            del silent[len(silent) - 1 - silent[::-1].index(name) :]
            return True
        if name not in outside:
            return True
    elif silent == ["head"] and name not in _IN_HEAD:
        pass
    elif silent[0] in ("svg", "math") and name in _BLOCKS and not _EMBEDDING.intersection(silent):
        pass
    else:
        if name not in _VOID and not empty:
            silent.append(name)
        return True
    silent.clear()
    return False


def _wrappers(found: list[tuple[str, int, set[int], list[int]]]) -> set[int]:
    """Boilerplate marks that say nothing, as their element wraps the main article or, without one, most text.

    An article's number is higher than those of the elements around it.
    """
    if all(marks for _, _, marks, articles in found if articles):
        sizes, around, total = Counter[int](), Counter[int](), 0
        for text, linked, marks, articles in found:
            own = max(0, len(text) - linked)
            total += own
            sizes.update(dict.fromkeys(articles, own))
            around.update(dict.fromkeys(marks, own))
        if sizes:
            main = max(sizes, key=lambda a: (sizes[a], -a))
            return {m for _, _, marks, articles in found if main in articles for m in marks if m < main}
        return {m for m, size in around.items() if 2 * size > total}
    return set()


def blocks(page: str) -> Iterator[tuple[str, int, bool, bool]]:
    """(text, characters in links, in boilerplate, in the article) of each block with text."""
    open_: list[tuple[str, int, int]] = []  # name, number of its boilerplate mark, number as an article; 0 is none
    found: list[tuple[str, int, set[int], list[int]]] = []
    numbers = count(1)
    text: list[str] = []
    linked = links = 0
    at, breaks = 0, 0
    silent: list[str] = []  # a silent element and what is open in it

    def done() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((joined, linked, {o[1] for o in open_ if o[1]}, [o[2] for o in open_ if o[2]]))

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            piece = page[at : tag.start()]
            if silent == ["head"] and piece.strip():
                silent = []
            if not silent:
                text.append(piece)
                linked += len(piece) if links else 0
                breaks = 0 if piece.strip() else breaks
        at = tag.end()
        name = (tag["name"] or "").lower()
        if silent and name and _stays_silent(silent, name, bool(tag["close"]), tag["rest"].endswith("/"), {o[0] for o in open_}):
            continue
        if name in _SILENT:
            if not tag["close"] and not (name in ("svg", "math") and tag["rest"].endswith("/")):
                silent = [name]
            continue
        if name == "br":
            breaks += 1
            text.append("\n")
        if not name or name in _INLINE or (name == "br" and breaks < 2):
            if name == "a":
                links = 0 if tag["close"] else 1
            continue
        done()
        text, linked, links = [], 0, 0
        if name in _VOID:
            continue
        if not tag["close"]:
            if name == "p":  # a paragraph ends where the next begins
                while open_ and open_[-1][0] == "p":
                    open_.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(tag["rest"]))
            article = name in ("article", "main") or " main " in f" {names} "
            inside = any(o[2] for o in open_)
            bad = (name in _BOILERPLATE_TAGS and not (name == "header" and inside)) or bool(_BOILERPLATE_NAMES.search(names))
            bad = bad and name not in ("html", "body", "article", "main")
            open_.append((name, next(numbers) if bad else 0, next(numbers) if article else 0))
        elif any(o[0] == name for o in open_):
            while open_.pop()[0] != name:
                pass
    if at < len(page) and (not silent or silent == ["head"]):
        text.append(page[at:])
    done()
    wrappers = _wrappers(found)
    for joined, linked, marks, articles in found:
        yield joined, linked, bool(marks - wrappers), bool(articles)


def _first_pass(block: tuple[str, int, bool, bool], long_words: int, stop_share: float, link_share: float) -> bool | None:
    """Content, boilerplate or (None) open."""
    text, linked, bad, article = block
    if bad or linked > link_share * len(text):
        return False
    if article:
        return True
    found = text.lower().split()
    if len(found) < long_words:
        return None
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in found) >= stop_share * len(found)


def main_text(
    page: str | None, long_words: int = 12, stop_share: float = 0.15, link_share: float = 0.5, joint: str = "\n\n"
) -> str:
    """The page's content blocks in their order; empty for null or a page without content."""
    found = list(blocks(page or ""))
    labels = [_first_pass(b, long_words, stop_share, link_share) for b in found]
    # Distance to, and label of, the nearest decided block on either side.
    near: list[list[tuple[int, bool]]] = [[], []]
    for side, order in enumerate((range(len(found)), reversed(range(len(found))))):
        last, away = False, len(found)
        for i in order:
            last, away = (labels[i], 0) if labels[i] is not None else (last, away + 1)
            near[side].append((away, last))
    near[1].reverse()
    keep = [min(near[0][i], near[1][i])[1] if label is None else label for i, label in enumerate(labels)]
    return joint.join(b[0] for b, k in zip(found, keep, strict=True) if k)


def extract_text(pages: DataFrame, html_column: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of every page; an existing column of that name is replaced."""
    kept = [f for f in pages.schema.fields if f.name == html_column or f.name != output]
    schema = StructType([f for f in kept if f.name != output] + [StructField(output, StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(html_column)], pa.string())
            columns = {n: batch.column(n) for n in schema.names[:-1]} | {output: texts}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return pages.select(*(f.name for f in kept)).mapInArrow(extract, schema)


def page_text(spark, sf_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts, forms, comments and markup."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")
