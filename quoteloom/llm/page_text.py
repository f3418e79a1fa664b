"""Main text of web pages, by differencing each page with the one whose URL is nearest.

Pages of a host share a template, and pages with near URLs share most of it.  A
page is cut into lines of text.  Those in elements that only ever hold page
furniture (menus, footers, adverts ...) are known by their slot in the markup, as
their words change from page to page; all others by their text.  The lines of a
page and of its neighbour are aligned by their longest common subsequence, and
what both have is deleted.  A copy of the page, whose lines say nothing about the
template, is passed over for the nearest page that is none.  The lines of an article stay even if the neighbour
has them, because articles quote and copy each other.  Furniture that no
neighbour happens to share goes too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = {"script", "style", "template", "noscript", "head", "title", "iframe", "object", "svg", "math", "canvas", "audio", "video", "select", "textarea", "button"}
#: Elements that hold page furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "footer", "header",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored",
    "subscribe", "widget",
}
ARTICLE = {"article", "main"}
#: Elements that do not end a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: First parts of a class name that turn the others round, as in ``no-comments`` or ``has-sidebar``.
MODIFIERS = {"has", "hide", "is", "no", "non", "not", "with", "without"}
#: Comments and tags.  A tag that never ends matches up to where it breaks, without another try from there.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>|[\"']|\Z)", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.I)
OWN_SHARE = 0.05  # a page that lacks at most this share of another's text has nearly all of it
AROUND = 3  # different pages kept to compare with: one may be a copy of the page, and two tell what the template is
RESULT = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def _named_furniture(names: str) -> set[str]:
    """Furniture words that class names, ids or roles are, or end in after a hyphen or the like."""
    parts = [re.split(r"[^a-z]+", name) for name in names.lower().split()]
    return FURNITURE_WORDS & {p[-1] or p[0] for p in parts if p[0] not in MODIFIERS}


class Element(NamedTuple):
    """An open element: whether it holds page furniture for certain or only by its look, and where it is."""

    tag: str
    certain: int
    likely: int
    article: int
    path: int


def _element(tag: str, attributes: str, above: Element, in_article: bool) -> Element:
    """``tag`` as an open element; ``above`` sums up the marks around it.

    Menus, sidebars, footers and comments are furniture wherever they are.  Other
    marks do not count on or around an article, and its own headers belong to it.
    """
    given = {m[0].lower(): m[1] or m[2] or m[3] for m in ATTRIBUTE.findall(attributes)} if attributes else {}
    named = _named_furniture(" ".join(given.get(a, "") for a in ("class", "id", "role"))) if given and tag not in ("html", "body") else set()
    hidden = given.get("hidden", "false").lower() != "false" or given.get("aria-hidden", "").lower() == "true" or bool(UNSEEN.search(given.get("style", "")))
    certain = tag in ("nav", "aside", "footer") or bool(named & {"comment", "comments"})
    likely = tag in FURNITURE - {"header"} or hidden or bool(named - {"header", "banner"}) or (not in_article and (tag == "header" or bool(named)))
    article = tag in ARTICLE
    return Element(tag, int(certain), -above.likely if article else int(likely), int(article), hash((above.path, tag)))


def lines(page: str) -> list[tuple[str, str, bool]]:
    """Lines of text in page order: text, the slot if it is page furniture, and whether it is in an article.

    A tag that the page breaks off in ends it.
    """
    out: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    stack: list[Element] = []
    inside = [Element("", 0, 0, 0, 0)]  # for each open element, the marks on and around it
    opened: Counter[str] = Counter()

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            around = inside[-1]
            furniture = around.certain + around.likely > 0
            out.append((text, str(around.path) if furniture else "", bool(around.article and not furniture)))

    def close() -> str:
        inside.pop()
        tag = stack.pop().tag
        opened[tag] -= 1
        return tag

    at, size = 0, len(page)
    while at < size:
        found = MARKUP.search(page, at)
        if not found:
            parts.append(page[at:])
            break
        parts.append(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[4] != ">":
            break
        if tag in SILENT and not found[1]:
            end_line()
            if not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else size
            continue
        around = inside[-1]
        new = _element(tag, found[3], around, around.article > 0)
        if tag in INLINE and not new.certain and new.likely <= 0 and not (found[1] and opened[tag]):
            if tag == "br":
                parts.append(" ")
            continue
        end_line()
        if not found[1]:
            if tag not in VOID and not found[3].endswith("/"):
                if tag == "p" and stack and stack[-1].tag == "p":  # a paragraph ends where the next begins
                    close()
                    new, around = _element(tag, found[3], inside[-1], inside[-1].article > 0), inside[-1]
                stack.append(new)
                opened[tag] += 1
                inside.append(Element(tag, around.certain + new.certain, around.likely + new.likely, around.article + new.article, new.path))
        elif opened[tag]:
            while close() != tag:
                pass
    end_line()
    return out


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each beginning of ``b``."""
    best = np.zeros(len(b) + 1, np.int32)
    for item in a:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (b == item)))
    return best


def _align(a: np.ndarray, b: np.ndarray, on: np.ndarray) -> None:
    """Mark in ``on`` the items of ``a`` on a longest common subsequence with ``b``.

    Halving ``a`` and cutting ``b`` where both halves match best needs memory for
    one line of lengths only, however long the pages are.
    """
    if len(a) <= 1 or not len(b):
        on[:] = np.isin(a, b)
        return
    half = len(a) // 2
    cut = int(np.argmax(_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]))
    _align(a[:half], b[:cut], on[:half])
    _align(a[half:], b[cut:], on[half:])


def common(a: list[int], b: list[int]) -> np.ndarray:
    """Which items of ``a`` lie on a longest common subsequence with ``b``."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    on = np.ones(len(a), bool)
    middle = np.array(a[start : len(a) - end], np.int64)
    other = np.array(b[start : len(b) - end], np.int64)
    shared = np.isin(middle, other)  # others can't be on it
    aligned = np.zeros(int(shared.sum()), bool)
    _align(middle[shared], other[np.isin(other, middle)], aligned)
    shared[shared] = aligned
    on[start : len(a) - end] = shared
    return on


def main_text(page: list[tuple[str, str, bool]], neighbour: list[tuple[str, str, bool]]) -> str:
    """The lines of ``page`` that ``neighbour`` lacks, and those of its article."""
    key = lambda line: hash((line[1], "" if line[1] else line[0]))
    shared = common([key(x) for x in page], [key(x) for x in neighbour])
    has_article = any(inside for *_, inside in page)
    keep = [text for (text, slot, inside), both in zip(page, shared.tolist(), strict=True) if (inside if has_article else not both and not slot)]
    return "\n\n".join(keep)


class Page(NamedTuple):
    """A page cut into ``lines``; ``texts`` has the length of each of its lines outside page furniture."""

    page_id: int
    url: str
    lines: list[tuple[str, str, bool]]
    texts: dict[str, int]


def cut(page_id: int, url: str, page: str) -> Page:
    found = lines(page)
    return Page(page_id, url, found, {text: len(text) for text, slot, _ in found if not slot})


def has_most(page: Page, of: Page) -> bool:
    """Whether ``page`` has all but a small share of the text of another."""
    return sum(size for text, size in of.texts.items() if text not in page.texts) <= OWN_SHARE * sum(of.texts.values())


def unlike(a: Page, b: Page) -> bool:
    return not has_most(a, b) and not has_most(b, a)


def compare(page: Page, around: list[Page]) -> str | None:
    """The main text of ``page`` by the pages ``around`` it, nearest first; None if these don't tell.

    The first one that has text of its own and lacks text of the page decides.  If
    one has all text of the other, the shorter may be a copy without additions or
    hold nothing but the template.  Then what two unlike pages have is the template.
    """
    if not page.texts or any(inside for *_, inside in page.lines):
        return main_text(page.lines, around[0].lines if around else [])
    for other in around:
        if unlike(page, other):
            return main_text(page.lines, other.lines)
    longer_or_shorter = [x for x in around if not (has_most(x, page) and has_most(page, x))]
    for a, b in combinations(longer_or_shorter, 2):
        if unlike(a, b):
            return main_text(page.lines, [line for line in a.lines if line[1] or line[0] in b.texts])
    return None


class Host:
    """Compares the pages of one host, which come in order of their URLs."""

    def __init__(self) -> None:
        self.around: list[Page] = []  # the last pages that are no copies of each other, latest first
        self.waiting: list[Page] = []

    def add(self, page: Page) -> Iterator[tuple[Page, str]]:
        """The pages whose main text is known now that ``page`` has come."""
        text = compare(page, self.around)
        if text is not None:
            yield page, text
        if page.texts and not any(has_most(x, page) and has_most(page, x) for x in self.around):
            self.around = [page, *self.around[: AROUND - 1]]
            waiting, self.waiting = self.waiting, []
            for x in waiting:
                known = compare(x, self.around)
                if known is None:
                    self.waiting.append(x)
                else:
                    yield x, known
        if text is None:
            same = next((x for x in (*self.around, *self.waiting[-1:]) if x.lines == page.lines), page)  # repeated pages share memory
            self.waiting.append(page._replace(lines=same.lines, texts=same.texts))

    def end(self) -> Iterator[tuple[Page, str]]:
        """The pages that no other one tells anything about, with all their text outside page furniture."""
        for page in self.waiting:
            yield page, main_text(page.lines, [])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page.

    Pages are range-partitioned by host and URL path, so that a busy host spans
    many tasks.  The neighbour of a page is the last one of its host before it in that
    order that is no copy of it, or the next such one where its host or its task
    begins; a page without any there keeps all lines outside page furniture.
    Null pages count as empty.  Copies are repeated rows and pages of which one has
    nearly all text of the other, such as one page under several URLs.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)).alias("host")
    path = F.regexp_replace(url, r"^(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*", "").alias("path")
    rows = pages.select(host, path, F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    order = ["host", "path", "page_id"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("host", "page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, host = None, Host()
        for batch in chain(batches, [None]):
            found: list[tuple[Page, str]] = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True) if batch else ():
                if row[0] != name:
                    found += host.end()
                    name, host = row[0], Host()
                found += host.add(cut(*row[1:]))
            if not batch:
                found += host.end()
            rows = [{"page_id": page.page_id, "url": page.url, "text": text, "n_chars": len(text)} for page, text in found]
            yield pa.RecordBatch.from_pylist(rows, schema=RESULT)

    return ordered.mapInArrow(run, "page_id long, url string, text string, n_chars long")
