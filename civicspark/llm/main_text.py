"""Main text of HTML pages by the maximum-scoring subsequence.

A page is read as a sequence of blocks, each with its words and tags.  Words score
positive where main text is likely and negative in menus, adverts and the like; tags
score negative.  The weights are log-odds learned from pages that mark their article.
On pages without such marks the form of a block (its element, length and share of
linked words) decides what its words score.  One linear scan finds the contiguous
region with the highest sum, and the region's blocks are the text, linked words included.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.session import ship_package

#: Pages with a marked article to learn weights from.
TRAIN_PAGES = 5_000
MAIN, OUTSIDE, ASIDE = "main", "outside", "aside"
#: Followed by the word in an element's name that hints at something other than the article.
HINT = "hint "
#: Followed by the element, share of links and length of a block that nothing else places.
FORM = "form "
#: Bounds of the learned weights, which also hold before anything is learned:
#: words of a place (per word) and tags.
WORD_BOUNDS = {MAIN: (1.0, 4.0), OUTSIDE: (-4.0, -1.0), ASIDE: (-0.1, -0.01)}
#: A hint counts for or against main text, as learned; before that a little against.
HINT_BOUNDS, HINT_WEIGHT = (-0.1, 1.0), -0.055
#: What a word of such a block scores lies between these.  Before anything is learned it is main
#: text, unless links make up most of the block and it is no headline.
FORM_BOUNDS, FORM_WEIGHT, LINKED_WEIGHT = (-1.0, 1.0), 1.0, -0.5
#: Words of a form to learn from before its learned weight outweighs the one above.
FORM_WORDS = 50
#: Words from which a block is of medium length, and long.
LENGTHS = (10, 40)
#: An element that holds this percentage of the words around it is layout, whatever its name hints at.
LAYOUT_PERCENT = 80
#: Marked articles with a smaller percentage of the words outside asides are not the main text alone.
MARKED_PERCENT = 25
TAG_BOUNDS = (-3.0, -0.05)
#: What stands aside within an article must not cut it, so it costs little; it is left out of the text.
ASIDE_TAG = "tag:aside-part"

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>|[^>]*(?:>|\Z))"""
    r"""|<[!?/][^>]*(?:>|\Z)|[^<]+|<""", re.S)
#: Elements whose content is not markup or not shown.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "canvas", "object", "select", "math"}
#: Elements that a slash at the end of their tag closes.
_FOREIGN = {"svg", "math"}
_RAW_END = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I) for name in _RAW}
#: Elements that never hold main text.
_ASIDE = {"nav", "footer", "aside", "form", "head", "button", "dialog", "menu"}
_MAIN = {"article", "main"}
#: Elements that hold others; their open and close tags give a word its place.
_HOLDERS = _ASIDE | _MAIN | {"header", "div", "section", "ul", "ol", "dl", "table", "figure", "details", "body"}
_BLOCKS = _HOLDERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote",
                      "figcaption", "address", "hr", "fieldset", "summary", "caption", "html"}
_HEADLINES = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Words in an element's class, id or role that mark it as something other than the article.
_HINTS = re.compile(
    r"(?:^|[\s_\-])(ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notice|alert"
    r"|menu|nav|navbar|navigation|breadcrumbs?|sidebar|side|complementary|widgets?|related|recommended|share|sharing|social|comments?"
    r"|replies|respond|disqus|discussion|newsletter|subscribe|subscription|signup|login|footer|masthead|contentinfo|modal|popup"
    r"|overlay|toolbar|pagination|pager|hidden|search|copyright|legal|disclaimer|tags)(?=$|[\s_\-\d])", re.I)


class Block(NamedTuple):
    #: ``word:<place>``, ``word:hint <word>`` or ``word:form <form>``: what each of its words scores by.
    kind: str
    words: int
    #: ``tag:<name>`` for each tag.
    tags: list[str]
    text: str
    #: Whether it lies in the page's marked article, outside all asides.
    inside: bool
    #: The hint of the nearest element around it that has one, as a kind of word.
    hint: str | None
    #: Its form, as a kind of word, if neither an aside nor a hint places it.
    form: str | None


class _Element:
    """An open element and the words outside links and asides that it holds."""

    def __init__(self, name: str, place: str | None, around: _Element | None):
        self.name, self.place, self.around, self.words, self.marked = name, place, around, 0, 0
        self.in_main = place == MAIN or around is not None and around.in_main
        #: The nearest element around that marks the article, or the page.
        self.frame = around if around is None or around.around is None or around.place == MAIN else around.frame
        #: Where its words lie, the nearest element around with a hint, and that hint as a kind of word.
        self.inner, self.hinted, self.hint = None, None, None

    def count(self) -> None:
        """Pass its words on to the element around, after all elements within have done so."""
        if self.place == MAIN:
            self.marked = self.words
        if self.around and self.place != ASIDE:
            self.around.words += self.words
            self.around.marked += self.marked

    def settle(self, page: _Element) -> None:
        """Find where its words lie, after the elements around it."""
        around, place = self.around, self.place
        self.inner, self.hinted, self.hint = around.inner, around.hinted, around.hint
        if place == ASIDE:
            self.inner = ASIDE
        elif place == MAIN:
            # Of several articles, those in a hinted part with few of the marked words are teasers.
            if self.inner is None or self.inner.startswith(HINT) and 2 * self.hinted.marked >= page.marked:
                self.inner = MAIN
        elif place:
            self.hinted, self.hint = self, f"word:{place}"
            layout = 100 * self.words >= LAYOUT_PERCENT * self.frame.words and (
                self.frame.place == MAIN or self.marked or not self.frame.marked)
            if self.inner != ASIDE and not layout:
                self.inner = place


def _hint(rest: str) -> str | None:
    for value in _NAMED.findall(rest):
        if found := _HINTS.search(value.strip("\"'")):
            return HINT + found[1].lower()
    return None


def _parsed(page: str) -> tuple[list[tuple[str | None, str, _Element, bool]], list[_Element]]:
    """Tags (name, "/" if closing) and texts (no name) with the element they lie in and whether in a link; and all elements."""
    top = _Element("", None, None)
    parts, elements, stack, link, at = [], [top], [top], False, 0
    opened = Counter()
    while match := _TOKEN.match(page, at):
        at, name = match.end(), match["name"]
        if name is None:
            if match[0][0] != "<" or match[0] == "<":
                parts.append((None, match[0], stack[-1], link))
                if not link:
                    stack[-1].words += len(match[0].split())
            continue
        name, closing, before = name.lower(), bool(match["end"]), stack[-1]
        if name in _RAW and not closing:
            if name not in _FOREIGN or not match["rest"].endswith("/>"):
                end = _RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
        elif name == "a":
            link = not closing
        elif name in _HOLDERS and not closing:
            if not match["rest"].endswith("/>"):
                place = ASIDE if name in _ASIDE else MAIN if name in _MAIN else None
                if name == "header" and not before.in_main:
                    place = ASIDE
                if place is None and name != "body":
                    place = _hint(match["rest"])
                stack.append(_Element(name, place, before))
                elements.append(stack[-1])
                opened[name] += 1
        elif opened[name]:
            # Closes all that was left open within it; a stray closing tag closes nothing.
            while stack[-1].name != name:
                opened[stack.pop().name] -= 1
            opened[stack.pop().name] -= 1
        # A tag belongs to the element that it opens or closes.
        parts.append((name, "/" * closing, before if closing else stack[-1], link))
    return parts, elements


def _form(tag: str, words: int, linked: int) -> str:
    links = ("unlinked", "mixed", "linked")[min(2, 3 * linked // max(1, words))]
    length = ("short", "medium", "long")[sum(words >= limit for limit in LENGTHS)]
    return f"word:{FORM}{tag} {links} {length}"


def blocks(page: str) -> Iterator[Block]:
    """Blocks in page order; tolerates unclosed, stray and cut-off tags.

    If the marked articles hold few of the page's words, as teasers do, the text
    around them counts as on a page without marks.
    """
    parts, elements = _parsed(page)
    for element in reversed(elements):
        element.count()
    for element in elements[1:]:
        element.settle(elements[0])
    marked = plain = 0
    for name, text, element, link in parts:
        if name is None and not link:
            words = len(text.split())
            marked += words * (element.inner == MAIN)
            plain += words * (element.inner is None)
    trusted = marked > 0 and 100 * marked >= MARKED_PERCENT * (marked + plain)

    def block(first: int, last: int) -> Block:
        # Only the first tag of a block can open or close an element that holds others.
        opener, closing, *_ = parts[first]
        element = parts[last - 1][2]
        tags, texts, words, linked = [], [], 0, 0
        for name, text, around, link in parts[first:last]:
            if name:
                tags.append(f"tag:{name}" if around.inner in (None, MAIN) else ASIDE_TAG)
                texts.append(" " if name == "br" else "")
            else:
                texts.append(html.unescape(text))
                words += len(text.split())
                linked += len(text.split()) * link
        tag = opener if opener in _BLOCKS - _HOLDERS and not closing else "div"
        inner, form = element.inner, _form(tag, words, linked)
        place = f"word:{inner or OUTSIDE}" if inner or trusted else form
        # A hinted part of a page with a marked article, or within the article, stands aside.
        if inner and inner.startswith(HINT) and trusted:
            place = f"word:{ASIDE}"
        return Block(place, words, tags, "".join(texts), inner == MAIN, element.hint,
                     form if inner in (None, MAIN) and not element.hint else None)

    first = 0
    for i, (name, *_) in enumerate(parts):
        if name in _BLOCKS and i > first:
            yield block(first, i)
            first = i
    if parts:
        yield block(first, len(parts))


def _default(kind: str) -> float:
    """The weight of a kind that nothing was learned about."""
    if kind.startswith("tag:"):
        return -0.1
    if kind[5:].startswith(HINT):
        return HINT_WEIGHT
    if kind[5:].startswith(FORM):
        tag, links, _ = kind[5 + len(FORM):].split()
        return LINKED_WEIGHT if links == "linked" and tag not in _HEADLINES else FORM_WEIGHT
    return sum(WORD_BOUNDS[kind[5:]]) / 2


def _bounds(kind: str) -> tuple[float, float]:
    if kind.startswith("tag:"):
        return TAG_BOUNDS
    return HINT_BOUNDS if kind[5:].startswith(HINT) else FORM_BOUNDS if kind[5:].startswith(FORM) else WORD_BOUNDS[kind[5:]]


def _weight(kind: str, weights: dict[str, float]) -> float:
    return -0.05 if kind == ASIDE_TAG else weights[kind] if kind in weights else _default(kind)


def score(block: Block, weights: dict[str, float]) -> float:
    """What a block adds to the sum of a region."""
    return _weight(block.kind, weights) * block.words + sum(_weight(tag, weights) for tag in block.tags)


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous range with the highest sum; an empty one if no sum is above 0."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, value in enumerate(scores):
        total += value
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, found = total, (start, i + 1)
    return found


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The region with the highest sum of weights, as blocks joined by line feeds."""
    read = list(blocks(page or ""))
    region = read[slice(*best_region([score(block, weights) for block in read]))]
    # What stands aside within the region is left out; any other block is kept whole.
    kept = (block.text for block in region if block.kind[5:].startswith(FORM) or _weight(block.kind, weights) > 0)
    texts = (" ".join(text.split()) for text in kept)
    return "\n".join(text for text in texts if text)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for page in batch.column(0).to_pylist():
            for block in blocks(page):
                for kind in {block.kind, block.hint or block.kind, block.form or block.kind}:
                    counts.setdefault(kind, [0, 0])[block.inside] += block.words
                for tag in block.tags:
                    counts.setdefault(tag, [0, 0])[block.inside] += 1
    yield pa.record_batch([pa.array(list(counts), pa.string()), *(pa.array([c[i] for c in counts.values()], pa.int64()) for i in (0, 1))],
                          ["kind", "outside", "inside"])


def learn_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = TRAIN_PAGES) -> dict[str, float]:
    """Log-odds of lying in the article for each kind of word and tag.

    Learns from at most about ``max_pages`` pages that mark their article, taken by
    a hash of their id.  Without any, the middle of each kind's bounds holds.
    """
    ship_package(pages.sparkSession)
    marked = pages.where(F.lower(html_col).contains("<article"))
    share = min(1.0, max_pages / max(1, marked.count()))
    sample = marked.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = (sample.select(html_col).mapInArrow(_counted, "kind string, outside bigint, inside bigint")
              .groupBy("kind").agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
              .orderBy((F.col("inside") + F.col("outside")).desc(), "kind").limit(1000).toPandas())
    once = counts[~counts["kind"].str.match(f"word:(?:{HINT}|{FORM})")]
    ratio = (once["inside"].sum() + 1) / (once["outside"].sum() + 1)
    weights = {}
    for kind, outside, inside in counts.itertuples(index=False):
        if kind[5:].startswith(FORM):
            odds = np.log((inside + FORM_WORDS * np.exp(_default(kind))) / (outside + FORM_WORDS))
        else:
            odds = np.log((inside + 0.5) / (outside + 0.5) / ratio)
        weights[kind] = float(np.clip(odds, *_bounds(kind)))
    return weights


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; null, empty and textless pages give an empty text.

    White space inside a block becomes one space, character references are decoded,
    and blocks are joined by a line feed.  All rows and other columns stay; a column
    of the new name is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(found: pd.Series) -> pd.Series:
        return pd.Series([extract(page, weights) for page in found], dtype=object)

    return pages.withColumn(text_col, main_text(F.col(html_col).cast("string")))
