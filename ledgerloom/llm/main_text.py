"""The main text of web pages, by classifying flat text blocks.

A page is cut into a flat list of blocks at block-level tags. Each block is described by its
word count and link density, those of the blocks before and after it, and the page region
around it. A small decision tree, trained here on the hand-labelled pages below, tells main
text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Content of these elements is never text of the page.
HIDDEN = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button", "title", "head")
#: Elements that run inside a line and so do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements, and words in the class, id or role of any element, that mark a region as not the article.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog fieldset".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement banner sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb breadcrumbs header masthead footer cookie cookies consent notice newsletter subscribe signup popup modal comment comments respond disqus reply replies related share social widget login search copyright".split())
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article content post entry story main body".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_ATTRIBUTES = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in HIDDEN}


def text_blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """The blocks of a page in order: text, words, words inside links, whether the region
    is marked as aside, and whether it is marked as an article.

    Each part of the page is read once. After a tag with an unclosed quote, tags end at the next
    bracket, quoted or not; one without any bracket after it is text."""
    blocks, parts, linked, in_link = [], [], 0, False
    open_tags: list[tuple[str, bool, bool]] = []  # tag, aside, article: as they hold inside it
    n_open = Counter()
    at, end, quotes_close = 0, len(html), True

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            parts.append(text)
            if in_link:
                linked += len(text.split())

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            aside, article = open_tags[-1][1:] if open_tags else (False, False)
            blocks.append((" ".join(words), len(words), linked, aside, article))
        parts.clear()
        linked = 0

    while at < end:
        mark = _MARKUP.search(html, at)
        add(html[at : mark.start() if mark else end])
        if not mark:
            break
        at = mark.end()
        closing, tag = mark[1], (mark[2] or "").lower()
        if not tag:
            continue
        rest = _ATTRIBUTES.match(html, at) if quotes_close else None
        quotes_close = rest is not None
        stop = rest.end() - 1 if rest else html.find(">", at)
        if stop < 0:
            add(html[mark.start() :])
            break
        attributes, at = html[at:stop], stop + 1
        if tag in _END and not closing:
            if tag != "head" and not attributes.endswith("/"):
                stop = _END[tag].search(html, at)
                at = stop.end() if stop else end
            continue
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if closing:
            while n_open[tag]:
                last = open_tags.pop()[0]
                n_open[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()  # their end tags may be left out
                n_open[tag] -= 1
            names = {w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", m.lower())} if attributes else set()
            aside, article = open_tags[-1][1:] if open_tags else (False, False)
            if tag in ARTICLE_TAGS or names & ARTICLE_WORDS and not names & ASIDE_WORDS:
                article = True
            if tag in ASIDE_TAGS or names & ASIDE_WORDS and tag not in ("body", "html"):
                aside = True
            open_tags.append((tag, aside, article))
            n_open[tag] += 1
    close()
    return blocks


FEATURES = ("aside", "article", "page_has_article", "link_density", "words", "density_before", "words_before", "density_after", "words_after")


def block_features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    if not blocks:
        return np.zeros((0, len(FEATURES)))
    own = np.array([(min(1.0, b[2] / b[1]), b[1]) for b in blocks], dtype=float)
    edge = np.zeros((1, 2))
    marks = np.array([(b[3], b[4]) for b in blocks], dtype=float)
    return np.hstack([marks, np.full((len(own), 1), float(marks[:, 1].any())), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


#: Hand-labelled pages without marked regions, made up for training: the blocks in page order, each
#: with its words, those of them in links, and 1 for main text. Here the neighbours tell what a short
#: block is: headings stand beside running text; site names, labels and copyright lines beside links.
LABELLED_PAGES = (
    ((2, 0, 0), (1, 1, 0), (2, 2, 0), (1, 1, 0), (6, 0, 1), (60, 0, 1), (45, 3, 1), (5, 0, 1), (70, 0, 1), (2, 0, 0), (3, 3, 0), (4, 4, 0), (5, 0, 0)),
    ((1, 1, 0), (3, 3, 0), (2, 2, 0), (35, 0, 1), (16, 2, 1), (20, 0, 1), (18, 0, 1), (1, 1, 0), (2, 2, 0), (1, 1, 0)),
    ((3, 0, 0), (2, 2, 0), (1, 1, 0), (3, 0, 1), (25, 0, 1), (2, 0, 1), (90, 5, 1), (12, 0, 1), (2, 2, 0), (1, 1, 0), (7, 0, 0)),
    ((4, 4, 0), (1, 0, 0), (5, 5, 0), (6, 6, 0), (9, 0, 1), (120, 20, 1), (11, 0, 1), (30, 0, 1), (1, 0, 0), (8, 7, 0), (9, 9, 0), (3, 0, 0), (2, 2, 0)),
    ((8, 0, 1), (80, 0, 1), (4, 0, 1), (55, 4, 1), (40, 0, 1), (10, 0, 1)),
    ((5, 0, 0), (1, 1, 0), (1, 1, 0), (22, 0, 1), (1, 1, 0), (2, 2, 0), (4, 0, 0)),
    ((2, 0, 0), (15, 12, 0), (2, 0, 1), (33, 0, 1), (3, 0, 1), (28, 0, 1), (3, 0, 0), (10, 8, 0), (6, 0, 0)),
    ((4, 0, 1),), ((2, 0, 1), (3, 0, 1), (2, 0, 1), (5, 0, 1), (1, 0, 1)), ((2, 2, 0), (3, 3, 0)), ((200, 10, 1),), ((3, 3, 0),),
)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 9):
    """A binary decision tree by Gini impurity: a label, or (feature, threshold, low, high)."""
    if depth == 0 or len(set(labels)) == 1:
        return int(labels.mean() >= 0.5)
    gini = lambda y: 2 * len(y) * y.mean() * (1 - y.mean())
    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            splits.append((gini(labels[low]) + gini(labels[~low]), feature, threshold))
    if not splits:
        return int(labels.mean() >= 0.5)
    _, feature, threshold = min(splits)
    low = rows[:, feature] <= threshold
    return feature, threshold, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree():
    """The tree trained on ``LABELLED_PAGES``, and on the same blocks in marked regions: there, all
    of an article is main text but what is marked as aside, and nothing outside it is."""
    rows = []
    for page in LABELLED_PAGES:
        plain = block_features([("", words, linked, False, False) for words, linked, _ in page])
        rows.append(np.column_stack([plain, [label for *_, label in page]]))
        for aside, article, page_has_article in ((0, 1, 1), (0, 0, 1), (1, 0, 0), (1, 0, 1), (1, 1, 1)):
            marks = np.tile([aside, article, page_has_article], (len(page), 1))
            rows.append(np.column_stack([marks, plain[:, 3:], np.full(len(page), article and not aside)]))
    table = np.vstack(rows).astype(float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main(tree, features: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2 if features[tree[0]] <= tree[1] else 3]
    return bool(tree)


def main_text(html: str | None) -> str:
    """The main text of one page, blocks in page order joined by newlines; empty if none."""
    blocks = text_blocks(html or "")
    tree = block_tree()
    return "\n".join(b[0] for b, f in zip(blocks, block_features(blocks), strict=True) if is_main(tree, f))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): its main text and the text's length.

    A null or empty page, and one without main text, gives an empty text. Repeated rows
    give repeated results, and other columns are ignored. Nothing is shuffled.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    found = rows.mapInArrow(_extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
