"""The main text of a web page, found by composite text density.

Text density is the number of characters for each tag of an element, lowered where much of
it is link text.  The element whose children have the largest sum of densities holds the
article.  The smallest density on the way from it up to the body is the threshold for
further parts of the article beside that way.
"""

import math
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that never belong to an article's text.
OUTSIDE = frozenset("head nav footer aside form button select dialog svg menu".split()) | RAW
#: Words in classes, ids and roles that mark reader comments, adverts and notices.  They never hold the article.
FOREIGN = frozenset(
    "ad ads advert advertisement advertisements adverts comment comments cookie cookies consent disqus newsletter popup "
    "promo replies respond sponsor sponsored subscribe".split())
#: Classes, ids and roles for parts of a layout.  Some pages use them for a frame around the article.
LAYOUT = frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo footer header masthead menu modal nav navbar navigation "
    "notice related search share sharing sidebar social widget".split())
#: Beside one of these in a name, a word says what the rest of the page has: ``no-comments``, ``has-ads``.
ABOUT_OTHERS = frozenset("allow closed count free has no open with without".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hr html li main ol p pre section summary table tbody tfoot thead tr ul".split())
#: What a start tag closes, if it is open in the same container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold blocks; one of them holds the article.
CONTAINERS = frozenset("article section div table td ul ol dl blockquote body html main".split())


#: How much text without links an element beside the way to the article needs, against the least on that way.
LEAST_TEXT = 0.05


class Element:
    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "outside", "mark", "last", "articles")

    def __init__(self, tag: str, parent: "Element | None", outside: bool, mark: str, articles: int):
        self.tag, self.parent, self.outside, self.mark, self.articles = tag, parent, outside, mark, articles
        self.parts: list[Element | str] = []
        self.chars = self.link_chars = self.link_tags = self.last = 0
        self.tags = 1


class Open:
    """The open elements.  Those of a tag are found at once, however many others are open."""

    def __init__(self, root: Element):
        self.stack, self.places, self.containers = [root], {root.tag: [0]}, [0]

    def push(self, e: Element) -> None:
        self.places.setdefault(e.tag, []).append(len(self.stack))
        if e.tag in CONTAINERS:
            self.containers.append(len(self.stack))
        self.stack.append(e)

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all that opened after it."""
        while len(self.stack) > place:
            e = self.stack.pop()
            self.places[e.tag].pop()
            if e.tag in CONTAINERS:
                self.containers.pop()

    def nearest(self, tags: set[str]) -> int:
        """The first of ``tags`` that opened since the last container did, that one included; 0 if none."""
        found = [own[-1] for tag in tags if (own := self.places.get(tag)) and own[-1] >= self.containers[-1]]
        return max(found, default=0)

    def count(self, *tags: str) -> int:
        return sum(len(self.places.get(tag, ())) for tag in tags)


def _mark(tag: str, attributes: str) -> str:
    """``foreign`` for comments, adverts and notices, ``layout`` for menus and the like, else nothing."""
    if tag in ("body", "html", "main") or "=" not in attributes:
        return ""
    names = [n for m in MARKS.finditer(attributes) for n in "".join(filter(None, m.groups())).lower().split()]
    words = [set(re.split("[-_]+", n)) for n in names]
    if any(w & FOREIGN and not w & ABOUT_OTHERS for w in words):
        return "foreign"
    return "layout" if tag != "article" and not LAYOUT.isdisjoint(names) else ""


def parse(html: str) -> tuple[Element, list[Element]]:
    """The root and all elements in page order.  Missing end tags are filled in."""
    root = Element("html", None, False, "", 0)
    elements, done, end = [root], 0, len(html)
    position, still = 0, Open(root)
    while match := TAG.search(html, position):
        here = still.stack[-1]
        if match.start() > done:
            here.parts.append(unescape(html[done:match.start()]))
        position = done = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if own := still.places.get(tag):
                still.close(max(1, own[-1]))
            elif tag in ("p", "br"):
                here.parts.append("\n")
            continue
        if tag in ("html", "body") and here is root:
            continue
        closes = CLOSES.get(tag) or ({"p"} if tag in BLOCKS else None)
        while closes and (place := still.nearest(closes)):
            still.close(place)
        here, articles = still.stack[-1], still.count("article", "main")
        # A header is the page's, or an article's heading.
        new = Element(tag, here, tag in OUTSIDE or tag == "header" and not articles, _mark(tag, match[3]), articles)
        here.parts.append(new)
        elements.append(new)
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, position)
            position = done = close.end() if close else end
        elif tag not in VOID:
            still.push(new)
    if done < end:
        still.stack[-1].parts.append(unescape(html[done:]))
    return root, elements


def _measure(elements: list[Element]) -> None:
    for i, e in enumerate(elements):
        e.chars = e.link_chars = e.link_tags = 0
        e.tags, e.last = 1, i
    for e in reversed(elements):  # children come after their parents
        if e.parent:
            e.parent.last = max(e.parent.last, e.last)
        if e.outside:
            continue
        e.chars += sum(len("".join(p.split())) for p in e.parts if type(p) is str)
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags
        if e.parent:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(e.parent, name, getattr(e.parent, name) + getattr(e, name))


def _leave_out_marked(elements: list[Element]) -> None:
    """Put marked elements outside.

    A part of the layout that holds most of the page's text apart from links stays, unless an article
    stands beside it.
    """
    if not any(e.mark and not e.outside for e in elements):
        return
    for e in elements:
        e.outside |= e.mark == "foreign"
    _measure(elements)
    text = elements[0].chars - elements[0].link_chars
    # How many articles begin before each element, in page order.
    before = [0]
    for e in elements:
        before.append(before[-1] + (e.tag in ("article", "main") and e.chars > 0 and not e.outside))
    for i, e in enumerate(elements):
        if e.mark == "layout":
            beside = before[-1] - (before[e.last + 1] - before[i]) - e.articles
            e.outside |= 2 * (e.chars - e.link_chars) <= text or beside > 0
    _measure(elements)


def density(e: Element, body: Element) -> float:
    """Characters for each tag, lowered by the share of links in the element and in the page."""
    if not e.chars or e.outside:
        return 0.0
    base = e.chars / max(1, e.chars - e.link_chars) * e.link_chars + body.link_chars / body.chars * e.chars + math.e
    share = e.chars / max(1, e.link_chars) * e.tags / max(1, e.link_tags)
    return e.chars / e.tags * max(0.0, math.log(max(1.0, share)) / math.log(math.log(base) + 1))


def _text_density(e: Element) -> float:
    """Characters outside links for each tag.  Unlike ``density`` it does not grow with the element."""
    return (e.chars - e.link_chars) / e.tags


def _belongs(e: Element, threshold: float) -> bool:
    """Whether an element beside the way to the article is part of it."""
    return not e.outside and e.chars >= 2 * e.link_chars and e.chars > 0 and _text_density(e) >= threshold


def _blocks(e: Element, out: list[list[str]]) -> None:
    """Collect the text of the blocks under ``e`` in page order, without recursion."""
    stack: list[Element | str | None] = [e]
    while stack:
        part = stack.pop()
        if part is None:
            out.append([])
        elif type(part) is str:
            out[-1].append(part)
        elif not part.outside:
            inner = part.parts if part.tag not in ("br", "td", "th") else [" ", *part.parts]
            stack += reversed([None, *inner, None] if part.tag in BLOCKS else inner)


def main_text(html: str | None) -> str:
    """The article: its blocks in page order, separated by an empty line.

    Time and memory grow with the length of the page, however its tags are nested.
    """
    body, elements = parse(html or "")
    _measure(elements)
    _leave_out_marked(elements)
    if not body.chars:
        return ""
    dense = {id(e): density(e, body) for e in elements}

    def total(e: Element) -> float:
        own = sum(len("".join(p.split())) for p in e.parts if type(p) is str)
        return own + sum(dense[id(p)] for p in e.parts if type(p) is not str)

    best = max((e for e in elements if not e.outside and e.chars and e.tag in CONTAINERS), key=total)
    way, node = [best], best
    while node.parent:
        node = node.parent
        way.append(node)
    threshold = LEAST_TEXT * min(_text_density(e) for e in way)
    chosen, on_way = [], set(map(id, way))
    stack = [body]
    while stack:
        e = stack.pop()
        if e is best:
            chosen.append(e)
        elif id(e) in on_way:
            stack += [p for p in reversed(e.parts) if type(p) is not str and (id(p) in on_way or _belongs(p, threshold))]
        else:
            chosen.append(e)
    out: list[list[str]] = [[]]
    for e in chosen:
        out.append([])
        _blocks(e, out)
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in out)))


def main_text_of(html: Column) -> Column:
    """``main_text`` of a column; null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h) for h in batch], dtype=object)

    return extract(html)
