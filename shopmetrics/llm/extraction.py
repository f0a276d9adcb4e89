"""Extracts the main text of web pages by the text that their tag paths hold.

A tag path leads from the root of a page to a block of text, such as
``html/body/article/p``. Articles put most of their text, and nearly all of
their punctuation, below few paths. Characters and punctuation marks are
therefore added up by path and divided by its number of blocks. Both ratios are
smoothed over the element around the path, and multiplied. The best path
tells where the article is: all that stands in the element around it belongs to
it, short paragraphs, headings and lists included, and so do other paths with a
score near the best. Paths that hold nothing but links are left out.

Elements that never hold an article's text, by their tag or by what their
class, id or role calls them, are left out before.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

THRESHOLD = 0.3  # of the best path's score
MOST_DEPTH = 512  # elements nested deeper stand beside each other

# A comment, a declaration, or a tag with its attributes. One that never ends reaches to the end of the page;
# a tag with an open quote ends at its first ">".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?…。，、；：！？]")

# Elements that stand within a line of text
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr output picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup: it's skipped up to the end tag
_RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE) for tag in "script style title textarea iframe noembed noframes xmp".split()}
# Elements that an opening tag closes, and those beyond which it doesn't look
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_PARAGRAPH_SCOPE = {"td", "th", "caption", "button", "object"}

_ARTICLE = {"article", "main"}
_NEVER = frozenset("nav aside footer button select datalist dialog menu noscript template svg math canvas audio video object applet map".split())
_PERHAPS = frozenset("header form fieldset".split())  # they may also hold an article, or stand in one
# What sites call elements around an article
_COMMENTS = frozenset("comment comments respond reply replies disqus".split())
_AROUND = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs
    footer masthead cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login register search share sharing
    social related recommended recommendations widget toolbar pagination pager copyright complementary contentinfo""".split()
)


class _Element(NamedTuple):
    tag: str
    path: str
    article: str | None  # path of the outermost article around it
    skipped: int  # 0: no; 1: unless an article begins within; 2: yes


_ROOT = _Element("", "", None, 0)


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    names = {w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)} if "=" in attributes else frozenset()
    article, skipped = parent.article, parent.skipped
    if tag in _NEVER or names & _COMMENTS and tag not in ("html", "body"):
        skipped = 2
    elif tag in _ARTICLE:
        skipped = 2 if skipped == 2 or names & _AROUND else 0
    elif skipped == 0 and tag not in ("html", "body") and (names & _AROUND or tag in _PERHAPS and (tag != "header" or not article)):
        skipped = 1
    path = f"{parent.path}/{'.'.join((tag, *sorted(names)))}"
    if tag in _ARTICLE and not article and not skipped:
        article = path
    return _Element(tag, path, article, skipped)


class _Block(NamedTuple):
    element: _Element
    text: str
    linked: int  # characters that stand in links


def blocks(html: str) -> Iterator[_Block]:
    """The blocks of text of a page in page order, without elements that never hold an article's text.

    Missing end tags are supplied where HTML allows it, and unmatched ones
    ignored. Character references are decoded, and each run of white space
    becomes one space.
    """
    stack, parts, linked, links, at = [_ROOT], [], 0, 0, 0

    def ended() -> Iterator[_Block]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            yield _Block(stack[-1], text, linked)
        parts.clear()
        linked = 0

    def close(tags: set[str], scope: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in scope:
                return

    def read(end: int) -> None:
        nonlocal linked
        if end > at and stack[-1].skipped == 0:
            text = unescape(html[at:end])
            parts.append(text)
            linked += len(text) if links else 0

    while found := _MARKUP.search(html, at):
        read(found.start())
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing = found[1] or found[4]
        if tag in _RAW and not closing:
            end = _RAW[tag].search(html, at)
            at = end.start() if end else len(html)
        elif tag in _INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
        else:
            yield from ended()
            links = 0
            if closing:
                close({tag}, set())
            elif tag not in _RAW:
                close({"p"}, _PARAGRAPH_SCOPE)
                if tag in _CLOSES:
                    close(*_CLOSES[tag])
                if tag not in _EMPTY:
                    if len(stack) > MOST_DEPTH:
                        stack.pop()
                    stack.append(_opened(tag, found[3] or found[6] or "", stack[-1]))
    read(len(html))
    yield from ended()


def _around(element: _Element) -> str:
    """Path of the article around an element, or of its parent unless that is the whole page."""
    parent = element.path.rpartition("/")[0]
    return element.article or (parent if parent.count("/") > 2 else element.path)


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """The main text of one page, a line for each block; empty if it has none."""
    found = [*blocks(html or "")]
    if any(b.element.article for b in found):
        found = [b for b in found if b.element.article]
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])  # blocks, characters outside links, punctuation marks
    for block in found:
        sizes = 1, max(len(block.text) - block.linked, 0), len(_MARKS.findall(block.text))
        for path in {block.element.path, _around(block.element)}:
            sums[path] = [a + b for a, b in zip(sums[path], sizes)]

    def score(element: _Element) -> float:
        length, marks = (sum(sums[path][i] / sums[path][0] for path in (element.path, _around(element))) / 2 for i in (1, 2))
        return length * (marks + 0.1)  # some scripts use no punctuation

    scores = {b.element: score(b.element) for b in found if sums[b.element.path][1]}
    if not scores:
        return ""
    best = max(scores, key=scores.get)
    least, within = threshold * scores[best], _around(best)

    def is_content(element: _Element) -> bool:
        inside = element.path == within or element.path.startswith(f"{within}/")
        return element in scores and (inside or element.tag == "h1" or scores[element] >= least)

    return "\n".join(b.text for b in found if is_content(b.element))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url, html).

    A page that is NULL, empty or without an article's text gives an empty
    text. Pages are judged one by one; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, StructType([rows.schema["page_id"], rows.schema["url"], StructField("text", StringType())]))
