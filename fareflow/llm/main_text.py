"""Main text of web pages by gradient-boosted trees over DOM nodes.

Each node gets a probability that it holds article text, from what its subtree
looks like: text and link density, tags, attribute words, depth and siblings. The
nodes are then decided together. What a node leaves out stays out for all below
it, and of all such choices the likeliest one for the whole page is taken.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.batches import in_sample, map_texts
from fareflow.session import table_path

#: About this many pages are parsed to fit the trees.
TRAINING_PAGES = 400
TREES, DEPTH = 10, 4

#: Elements that never hold text to show.
SILENT = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "select", "button",
          "label", "textarea", "legend", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run on within a line; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: An open element of the first kind ends where one of the second begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
#: Words in tags, classes, ids and roles that name an article, and those that name what surrounds one.
ARTICLE_WORDS = {"article", "main", "content", "post", "entry", "story", "text"}
AROUND_WORDS = {"nav", "navigation", "navbar", "menu", "header", "masthead", "footer", "aside", "sidebar", "ad", "ads",
                "advert", "advertisement", "sponsored", "promo", "banner", "cookie", "consent", "notice", "popup",
                "modal", "form", "search", "subscribe", "newsletter", "login", "comment", "comments", "disqus",
                "reply", "replies", "related", "recommended", "share", "social", "breadcrumb", "breadcrumbs",
                "pagination", "pager", "widget", "toolbar", "complementary", "contentinfo", "dialog", "alert",
                # German
                "werbung", "anzeige", "anzeigen", "kommentar", "kommentare", "kopfzeile", "fusszeile", "seitenleiste",
                "hinweis", "suche", "anmeldung",
                # French
                "publicite", "pub", "commentaire", "commentaires", "entete", "recherche", "avis",
                # Spanish
                "publicidad", "anuncio", "anuncios", "comentario", "comentarios", "cabecera", "buscar", "aviso"}
#: A name with one of these tells what an element lacks or also has, as in ad-free, no-sidebar or has-comments.
STATE_WORDS = {"free", "no", "non", "not", "without", "has", "with"}
_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    """An element: its parent's number, what its attributes name, and counts over its subtree."""

    tag: str
    parent: int
    depth: int
    sibling: int
    words: set[str]
    children: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    blocks: int = 0
    stops: int = 0


@dataclass
class Page(HTMLParser):
    """Block elements and text blocks of one page, in page order."""

    nodes: list[Node] = field(default_factory=lambda: [Node("", -1, 0, 0, set())])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]
        self.silent, self.links, self.run, self.run_links = 0, 0, [], 0

    def flush(self) -> None:
        """End the current block of text and count it for all nodes around it."""
        if text := " ".join("".join(self.run).split()):
            at = self.open[-1][1]
            self.blocks.append((at, text))
            while at >= 0:
                node = self.nodes[at]
                node.chars += len(text)
                node.link_chars += self.run_links
                node.blocks += 1
                node.stops += text.count(".") + text.count(",")
                at = node.parent
        self.run, self.run_links = [], 0

    def close_to(self, depth: int) -> None:
        self.flush()
        for tag, _ in self.open[depth:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            for depth in range(len(self.open) - 1, 0, -1):
                around = self.open[depth][0]
                if around == "p" or tag in CLOSED_BY.get(around, ()):
                    self.close_to(depth)
                    break
                if around not in INLINE:
                    break
        at = self.open[-1][1]
        if tag in ("html", "body"):  # optional in HTML, so they are no nodes
            return
        if tag in VOID:
            self.run.append(" " if tag == "br" else "")
            return
        names = [_WORD.findall(name) for k, v in attrs if k in ("class", "id", "role") for name in (v or "").lower().split()]
        named = {word for words in names if not STATE_WORDS.intersection(words) for word in words}
        if tag not in INLINE or named & AROUND_WORDS:
            self.flush()
            parent = self.nodes[at]
            self.nodes.append(Node(tag, at, parent.depth + 1, parent.children, named | {tag}))
            parent.children += 1
            at = len(self.nodes) - 1
        else:
            self.nodes[at].tags += 1
        self.open.append((tag, at))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag in INLINE and self.open[depth][1] == self.open[depth - 1][1] and depth == len(self.open) - 1:
                    self.open.pop()
                    self.links -= tag == "a"
                else:
                    self.close_to(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.run.append(data)
            self.run_links += len(data.strip()) if self.links else 0


def parse_page(html: str) -> Page:
    """Parse ``html``. A tag that is cut off at the end of the page is no text."""
    page, last = Page(), html.rfind("<")
    cut = last >= 0 and html.find(">", last) < 0 and re.match(r"<[/!a-zA-Z]|<$", html[last:last + 2])
    page.feed(html[:last] if cut else html)
    page.close()
    page.close_to(1)
    for node in reversed(page.nodes[1:]):
        page.nodes[node.parent].tags += node.tags
    return page


def node_features(page: Page, named: bool = True, deeper: int = 0) -> np.ndarray:
    """A row per node: how the element around it reads, then its own subtree. The last value says what the nearest name on or above it speaks
    of: 1 an article, -1 what surrounds one. Without ``named``, as if nothing had a name. ``deeper`` adds to every node's depth."""
    total = max(1, page.nodes[0].chars)
    says = [0] * len(page.nodes)
    for at, node in enumerate(page.nodes[1:], 1):
        says[at] = -1 if node.words & AROUND_WORDS else 1 if node.words & ARTICLE_WORDS else says[node.parent]
    around = [page.nodes[max(n.parent, 0)] for n in page.nodes]
    return np.array([(
        p.chars / max(1, p.blocks), p.link_chars / max(1, p.chars), math.log1p(n.chars), n.chars / total, n.link_chars / max(1, n.chars), n.tags / max(1, n.chars) * 100,
        n.chars / max(1, n.blocks), n.stops / max(1, n.chars) * 100, n.depth + deeper, n.sibling,
        page.nodes[n.parent].children if n.parent >= 0 else 1, n.children,
        named * says[at]) for at, (n, p) in enumerate(zip(page.nodes, around))])


def with_insert(html: str, page: Page) -> str:
    """``html`` with some of its own text repeated inside the article, under a name for
    what surrounds articles: long comments and notices read like an article. The article
    then ends with a paragraph of a few words, as many do."""
    name = sorted(AROUND_WORDS)[len(html) % len(AROUND_WORDS)]
    texts = [escape(text) for _, text in page.blocks[-4:]]
    insert = f'<div class="{name}"><p>' + "</p><p>".join(texts) + "</p></div>"
    insert += "<p>" + " ".join(texts[0].split()[:2 + len(html) % 9]) + "</p>" if texts else ""
    return re.sub(r"(?=</(?:article|main)>)", lambda _: insert, html, count=1)


def landmark_labels(page: Page) -> np.ndarray | None:
    """1 for each node with article text by the page's own landmark elements, or None without any."""
    inside = np.zeros(len(page.nodes), bool)
    for at, node in enumerate(page.nodes):
        inside[at] = bool(node.words & {"article", "main"}) or (node.parent >= 0 and inside[node.parent])
        inside[at] &= not node.words & AROUND_WORDS
    if not inside.any():
        return None
    holds = inside.copy()
    for at in range(len(page.nodes) - 1, 0, -1):
        holds[page.nodes[at].parent] |= holds[at]
    return holds.astype(float)


@dataclass(frozen=True)
class Trees:
    """Boosted trees as full binary ones: a feature and threshold per inner place, a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of article text for each row."""
        which, at = np.arange(len(self.leaves)), np.zeros((len(rows), len(self.leaves)), int)
        for _ in range(DEPTH):
            right = np.take_along_axis(rows, self.features[which, at], 1) > self.thresholds[which, at]
            at = 2 * at + 1 + right
        return 2 * self.leaves[which, at - (2**DEPTH - 1)].sum(1)


def _flatten(model) -> Trees:
    shape = len(model.trees), 2**DEPTH - 1
    features, thresholds, leaves = np.zeros(shape, int), np.zeros(shape), np.zeros((shape[0], 2**DEPTH))
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        todo = [(tree._call_java("rootNode"), 0)]
        while todo:
            node, at = todo.pop()
            if at >= shape[1]:
                leaves[t, at - shape[1]] = weight * node.prediction()
            elif node.subtreeDepth():
                features[t, at], thresholds[t, at] = node.split().featureIndex(), node.split().threshold()
                todo += [(node.leftChild(), 2 * at + 1), (node.rightChild(), 2 * at + 2)]
            else:
                todo += [(node, 2 * at + 1), (node, 2 * at + 2)]
    return Trees(features, thresholds, leaves)


def fit_trees(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
              training_pages: int = TRAINING_PAGES) -> Trees:
    """Fit boosted trees on the nodes of about ``training_pages`` pages, picked by a hash of their id.

    Pages that mark their article with a landmark element label their own nodes.
    Each page counts three times: as it is; without names, so the trees also learn to
    judge pages whose elements name nothing; and with an insert that only its name
    gives away. With no such page there are no trees,
    and every node stays.
    """
    usable = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).where("html IS NOT NULL")
    sample = usable.where(in_sample(F.col("id"), training_pages, usable.count())).select("html")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (h for batch in batches for h in batch.column(0).to_pylist()):
            page = parse_page(html)
            if (labels := landmark_labels(page)) is not None:
                more = parse_page(with_insert(html, page))
                deeper = len(html) % 5  # layouts wrap the same article in more or fewer elements
                rows = np.vstack([node_features(page, True, deeper), node_features(page, False, deeper),
                                  node_features(more, True, deeper)])
                yield pa.RecordBatch.from_pydict({
                    "label": np.concatenate([labels, labels, landmark_labels(more)]), "row": rows.tolist()})

    found = sample.mapInArrow(nodes, "label double, row array<double>").toPandas()
    if found["label"].nunique() < 2:
        return Trees(np.zeros((1, 2**DEPTH - 1), int), np.zeros((1, 2**DEPTH - 1)), np.ones((1, 2**DEPTH)))
    rows = pages.sparkSession.createDataFrame(found).select("label", array_to_vector("row").alias("features"))
    return _flatten(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(rows.coalesce(2)))


def kept_nodes(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which nothing below a node that is out is in."""
    log_odds = np.where([node.parent < 0 for node in page.nodes], 1e6, log_odds)  # the page itself stays
    taken, left = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    best_in, all_out = taken.copy(), left.copy()
    for at in range(len(page.nodes) - 1, 0, -1):
        parent = page.nodes[at].parent
        best_in[parent] += max(best_in[at], all_out[at])
        all_out[parent] += all_out[at]
    kept = best_in >= all_out
    for at in range(1, len(page.nodes)):
        kept[at] &= kept[page.nodes[at].parent]
    return kept


def main_text(html: str, trees: Trees) -> str:
    """The blocks of article text of one page, a line each."""
    page = parse_page(html)
    kept = kept_nodes(page, trees.log_odds(node_features(page)))
    return "\n".join(text for at, text in page.blocks if kept[at])


def extract_text(pages: DataFrame, trees: Trees, key_cols: tuple[str, ...] = ("page_id", "url"),
                 html_col: str = "html") -> DataFrame:
    """Main text of every page and its length in code points; a null page has none."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def start() -> Callable[[str], tuple]:
        def extract(html: str) -> tuple:
            text = main_text(html, shared.value)
            return text, len(text)

        return extract

    return map_texts(F.struct(*key_cols).alias("key"), F.col(html_col), pages, "text string, n_chars long",
                     start).select("key.*", "text", "n_chars")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the trees on a sample of the pages, then extract the text of all."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return extract_text(pages, fit_trees(pages))
