"""Main text of web pages, from flat text blocks and a small decision tree.

A page is cut into blocks of text at its block-level tags.  Whether a block
belongs to the article depends on its length, on how much of it is link text,
on both figures for the blocks before and after it, and on the elements around
it.  A decision tree learns that from a table of labelled blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, and tags.  A quote counts after an equals sign only, and what is not
#: closed runs to the end of the page, as in browsers; so no part of a page is searched twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements, and words in class, id or role, that mark what surrounds an article.
ASIDE_TAGS = set("nav footer aside form button dialog menu".split())
ASIDE_WORDS = set("ad ads advert advertisement advertising banner sponsor sponsored promo nav navigation navbar menu breadcrumb "
                  "breadcrumbs sidebar side footer header masthead cookie cookies consent notice alert popup modal newsletter "
                  "subscribe signup login search share sharing social related recommended comment comments reply replies "
                  "disqus widget copyright legal hidden".split())
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: ``has-sidebar`` tells what a page has beside the article; the element itself is no sidebar.
BESIDE = re.compile(r"\b(?:has|with|without|no)[-_]+[a-z]+")

#: Where a block lies: in an article element, on a page that has none, or outside the page's article elements.
INSIDE, NO_ARTICLE, OUTSIDE = 0, 1, 2
#: Labelled blocks: words, link share, words and link share of the block before, of the block after,
#: marked as surroundings, place, and whether the block is main text.
LABELLED_BLOCKS = [
    (60, 0.0, 40, 0.0, 55, 0.0, 0, 0, 1), (120, 0.05, 60, 0.0, 80, 0.1, 0, 1, 1), (1, 0.0, 70, 0.0, 50, 0.0, 0, 1, 1),
    (9, 0.0, 3, 1.0, 60, 0.0, 0, 1, 1), (7, 0.0, 0, 0.0, 45, 0.0, 0, 1, 1), (30, 0.2, 50, 0.0, 4, 1.0, 0, 1, 1),
    (15, 0.0, 12, 0.0, 18, 0.0, 0, 1, 1), (4, 0.0, 5, 0.0, 6, 0.0, 0, 0, 1), (2, 0.0, 1, 0.0, 0, 0.0, 0, 1, 1),
    (45, 0.4, 60, 0.0, 30, 0.0, 0, 1, 1), (12, 0.5, 40, 0.0, 40, 0.0, 0, 1, 1), (6, 1.0, 50, 0.0, 60, 0.0, 0, 1, 1),
    (25, 0.0, 8, 1.0, 30, 0.0, 0, 1, 1), (80, 0.0, 1, 1.0, 2, 1.0, 0, 1, 1), (200, 0.02, 10, 0.0, 7, 0.0, 0, 0, 1),
    (5, 1.0, 4, 0.0, 30, 0.0, 0, 0, 1), (3, 1.0, 3, 1.0, 0, 0.0, 0, 0, 1), (2, 1.0, 40, 0.0, 3, 1.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 1), (8, 1.0, 9, 1.0, 7, 1.0, 0, 0, 1), (6, 1.0, 0, 0.0, 12, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (2, 1.0, 2, 1.0, 3, 1.0, 0, 1, 0), (3, 1.0, 1, 1.0, 8, 0.0, 0, 1, 0),
    (5, 0.9, 4, 1.0, 5, 1.0, 0, 1, 0), (8, 1.0, 9, 1.0, 7, 1.0, 0, 1, 0), (4, 1.0, 0, 0.0, 4, 1.0, 0, 1, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 2, 0), (2, 1.0, 2, 1.0, 2, 1.0, 1, 0, 0), (8, 0.0, 1, 1.0, 9, 0.0, 1, 2, 0),
    (60, 0.0, 50, 0.0, 40, 0.0, 1, 0, 0), (25, 0.1, 12, 0.0, 30, 0.0, 1, 1, 0), (10, 0.0, 80, 0.0, 0, 0.0, 1, 2, 0),
    (120, 0.0, 4, 0.0, 70, 0.0, 1, 0, 0), (40, 0.3, 100, 0.0, 12, 0.5, 1, 1, 0), (3, 0.0, 60, 0.0, 20, 0.0, 1, 0, 0),
    (12, 0.0, 40, 0.0, 3, 1.0, 0, 2, 0), (35, 0.0, 60, 0.0, 10, 0.0, 0, 2, 0), (5, 0.0, 5, 1.0, 70, 0.0, 0, 2, 0),
    (70, 0.1, 20, 0.0, 15, 0.0, 0, 2, 0), (2, 1.0, 1, 1.0, 60, 0.0, 0, 2, 0), (1, 0.0, 90, 0.0, 0, 0.0, 0, 2, 0),
]


@dataclass(frozen=True)
class Tree:
    """A split on one feature, or a leaf with a label."""

    label: bool = False
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, row: tuple) -> bool:
        node = self
        while node.feature >= 0:
            node = node.low if row[node.feature] <= node.limit else node.high
        return node.label


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """Decision tree by Gini impurity; ties go to the first feature and the lowest limit."""
    if depth == 0 or labels.min() == labels.max():
        return Tree(label=bool(labels.mean() >= 0.5))
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
    best = (impurity(labels) - 1e-9, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            if (cost := impurity(labels[low]) + impurity(labels[~low])) < best[0] - 1e-9:
                best = (cost, (feature, limit, low))
    if best[1] is None:
        return Tree(label=bool(labels.mean() >= 0.5))
    feature, limit, low = best[1]
    return Tree(False, feature, float(limit), grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


def labelled_tree() -> Tree:
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


@dataclass
class Element:
    """An element of a page with the words, main headings and article elements it holds."""

    name: str
    parent: Element | None = None
    marked: bool = False  # by its tag or names, as surroundings of an article
    is_article: bool = False
    in_article: bool = False
    words: int = 0
    headlines: int = 0
    articles: int = 0
    aside: bool = False  # this element or one around it is marked, and the mark counts


def _names(attributes: str) -> set[str]:
    """Words of an element's class, id and role."""
    return {w for m in NAMES.finditer(attributes) for w in re.split(r"[\W_]+", BESIDE.sub(" ", m[1].lower()))}


def _settle_marks(elements: list[Element]) -> None:
    """Decide which marks count; elements are in page order, the page itself first.

    A marked element that holds the page's headline is no surroundings if it is
    an article element or has most of the page's words, such as a form or a
    layout around everything.  On a page without a headline it has to hold an
    article element, if there is any.
    """
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.headlines += element.headlines
        element.parent.articles += element.articles
    page = elements[0]
    for element in elements[1:]:
        holds_article = element.headlines if page.headlines else element.articles or not page.articles
        wraps = holds_article and (element.is_article and element.headlines or 2 * element.words > page.words)
        element.aside = element.parent.aside or element.marked and not wraps


def text_blocks(page: str) -> list[tuple[str, int, int, Element]]:
    """Text, words, words in links and innermost element of every block of a page."""
    blocks, text, links = [], [], 0
    current = Element("")
    elements, opened, open_names = [current], [current], Counter()
    in_link = at = 0

    def close() -> None:
        nonlocal text, links
        words = html.unescape("".join(text)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(links, len(words)), opened[-1]))
            opened[-1].words += len(words)
        text, links = [], 0

    def add(piece: str) -> None:
        nonlocal links
        text.append(piece)
        links += len(piece.split()) if in_link else 0

    def leave(name: str) -> None:
        """Close the innermost element of this name and all in it."""
        while open_names[name]:
            element = opened[-1]
            if element.name not in INLINE or element.marked:
                close()
            open_names[opened.pop().name] -= 1
            if element.name == name:
                break

    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at, ending, name = tag.end(), tag[2], (tag[3] or "").lower()
        if name == "a":
            in_link = 0 if ending else 1
        elif name == "br":
            text.append(" ")
        if not name or name == "br":
            continue
        if name not in INLINE:
            close()
        if ending:
            leave(name)
            continue
        if name not in INLINE:
            leave("p")  # a paragraph ends where the next block begins
        if name in VOID or name in ("html", "body") or tag[4].endswith("/"):
            continue
        names = _names(tag[4]) if tag[4] and name not in HEADINGS else set()
        within = opened[-1].in_article
        marked = name in ASIDE_TAGS or name == "header" and not within or bool(names & ASIDE_WORDS)
        if marked:
            close()
        is_article = name in ("article", "main") or "main" in names
        elements.append(Element(name, opened[-1], marked, is_article, within or is_article,
                                headlines=int(name == "h1"), articles=int(is_article)))
        opened.append(elements[-1])
        open_names[name] += 1
    add(page[at:])
    close()
    _settle_marks(elements)
    return blocks


def main_text(page: str, tree: Tree) -> str:
    """The blocks of the article, one a line."""
    blocks = text_blocks(page)
    elsewhere = OUTSIDE if any(element.in_article and not element.aside for *_, element in blocks) else NO_ARTICLE
    shares = [(0, 0.0), *((words, links / words) for _, words, links, _ in blocks), (0, 0.0)]
    rows = [(*shares[i + 1], *shares[i], *shares[i + 2], element.aside, INSIDE if element.in_article else elsewhere)
            for i, (*_, element) in enumerate(blocks)]
    return "\n".join(block[0] for block, row in zip(blocks, rows) if tree.predict(row))


def extracted(page: Column) -> Column:
    """Main text of each page, whatever its length; empty for a null page or one without an article.

    Pages are read one by one, so repeated rows get equal texts.
    """
    tree = labelled_tree()
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py() or "", tree) for p in pages], pa.string()), "string")(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page with its length in code points."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
