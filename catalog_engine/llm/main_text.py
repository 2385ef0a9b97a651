"""Main text of web pages: flat text blocks, classified by a decision tree over themselves and their neighbours.

A page is read once as a stream of tags and text.  Block-level tags end a block;
per block the reader keeps the words, the words inside links, whether it is a
heading, and whether it stands in an article, in a container marked as
boilerplate (navigation, advert, comments, ...) or in neither.  A small decision
tree, grown from the labelled blocks beside this module, decides on each block from
these and from the word counts and link densities of the blocks before and after it.
The blocks that stay are joined with an empty line between them.

Null pages give an empty text, as do pages without a main text.  Repeated rows
give repeated results, an empty table gives no rows, very long pages are read in
one linear pass, and other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import table, text_slices, texts

HIDDEN = frozenset("annotation annotation-xml audio button canvas datalist form head iframe menu nav noscript object script "
                   "select style svg template textarea title video".split())
BOILERPLATE = frozenset("aside dialog footer".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr "
                   "annotation annotation-xml math mfrac mi mn mo mover mrow ms mspace msqrt mstyle msub msubsup msup mtext munder semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id and role that mark boilerplate: as one part of a name, or as the whole name.
MARKED_PART = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|"
    r"disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.IGNORECASE)
MARKED_NAME = re.compile(r"(?:^|\s)(?:alert|copyright|form|header|masthead|page-header|reply|search|site-header|tags|"
                         r"top-?bar)(?=$|\s)", re.IGNORECASE)
OPENING = re.compile(r"<[a-zA-Z/!?]")
WHOLE_PAGE = frozenset("html body main article".split())

FEATURES = 9  # of a block: words, link density, both of the block before and after, heading, article, boilerplate


class BlockReader(HTMLParser):
    """Collects (text, words, words in links, heading, container) for the blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, str]] = []
        self.open: list[tuple[str, str]] = []  # tag, and what it is: hidden, boilerplate, article, heading, link or ""
        self.count: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked: list[str] = []

    def kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in HIDDEN:
            return "hidden"
        if tag in BOILERPLATE or tag == "header" and not self.count.get("article"):
            return "boilerplate"
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        if names and tag not in INLINE and (MARKED_PART.search(names) or MARKED_NAME.search(names)) and (
                tag not in WHOLE_PAGE or tag == "article"):
            return "boilerplate"
        if tag in ("article", "main"):
            return "article"
        return "heading" if tag in HEADINGS else "link" if tag == "a" else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.count.get("p:open"):
                self.close_tag("p")
        if tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            kind = self.kind(tag, attrs)
            self.open.append((tag, kind))
            for key in (f"{tag}:open", kind):
                self.count[key] = self.count.get(key, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_tag(tag)

    def close_tag(self, tag: str) -> None:
        if self.count.get(f"{tag}:open"):
            found = None
            while found != tag:
                found, kind = self.open.pop()
                self.count[f"{found}:open"] -= 1
                self.count[kind] -= 1

    def handle_data(self, data: str) -> None:
        if not self.count.get("hidden"):
            self.parts.append(data)
            if self.count.get("link"):
                self.linked.append(data)

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                linked = min(len(words), len(" ".join(self.linked).split()))
                container = ("b" if self.count.get("boilerplate") else "a" if self.count.get("article") else "n")
                self.blocks.append((" ".join(words), len(words), linked, bool(self.count.get("heading")), container))
            self.parts, self.linked = [], []


def read_blocks(html: str) -> list[tuple[str, int, int, bool, str]]:
    reader = BlockReader()
    cut_off = OPENING.search(html, html.rfind(">") + 1)  # a page that ends within a tag
    reader.feed(html[:cut_off.start()] if cut_off else html)
    reader.close()
    reader.end_block()
    return reader.blocks


def block_features(words: list[int], linked: list[int], headings: list[bool], containers: list[str]) -> np.ndarray:
    """The features of a page's blocks in order; beyond its ends lie empty blocks."""
    n = len(words)
    own = np.zeros((n + 2, 2))
    own[1:-1, 0] = words
    own[1:-1, 1] = np.divide(linked, words)
    flags = np.array([[h, c == "a", c == "b"] for h, c in zip(headings, containers)], dtype=float).reshape(n, 3)
    return np.hstack([own[1:-1], own[:-2], own[2:], flags])


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6, least: int = 2) -> tuple | float:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above it), or a share of ones."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            left = features[:, feature] <= threshold
            if least <= left.sum() <= len(labels) - least:
                impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[left], labels[~left]))
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, feature, threshold, left
    if best is None:
        return share
    _, feature, threshold, left = best
    return (feature, threshold, grow_tree(features[left], labels[left], depth - 1, least),
            grow_tree(features[~left], labels[~left], depth - 1, least))


def predict(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree > 0.5


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the example blocks."""
    text = files("catalog_engine.llm").joinpath("labelled_blocks.txt").read_text(encoding="utf-8")
    features, labels = [], []
    for page in text.split("\n\n"):
        rows = [line.split() for line in page.splitlines() if line and not line.startswith("#")]
        if rows:
            words, linked, tags, containers, main = zip(*rows)
            features.append(block_features(list(map(int, words)), list(map(int, linked)), [t == "h" for t in tags],
                                           list(containers)))
            labels += map(int, main)
    return np.vstack(features), np.array(labels)


def main_text(html: str, tree: tuple | float) -> str:
    blocks = read_blocks(html)
    if not blocks:
        return ""
    kept, words, linked, headings, containers = zip(*blocks)
    rows = block_features(words, linked, headings, containers)
    return "\n\n".join(text for text, row in zip(kept, rows) if predict(tree, row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars)."""
    tree = grow_tree(*labelled_blocks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = [main_text(html, tree) for html in texts(batch, "html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                   pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(table(spark, folder, "pages"))
