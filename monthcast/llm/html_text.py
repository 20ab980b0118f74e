"""The main text of web pages, by belief propagation over the document tree.

Every block element of a page is a node that belongs to the article (or holds it) or to something else.
A node's tag, its class words and how much of its text is links speak for one or the other, and a child
mostly follows its parent. Both kinds of evidence are learned from labelled pages. Passing
messages from the leaves to the root and back gives each node's exact marginal; blocks of nodes that more
likely than not belong to the article are its text.

What holds the title and most of the page's text is about the whole page: its class words ("comments-open",
"has-sidebar") describe the layout, not the node, and play no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import exp, log, log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.llm.labelled_pages import PAGES
from monthcast.llm.text import slices

#: Starts of what never shows text of the article. Elements are hidden with all they contain.
HIDDEN = re.compile(r"<(!--)|<svg\b[^<>]*/>|<(script|style|title|template|noscript|textarea|select|button|svg|iframe)(?=[\s/>])|<[!?][^>]*>", re.I)
ENDS = {"!--": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.I) for name in "script style title template noscript textarea select button svg iframe".split()}
#: Hidden elements that hold other elements; without an end, only their tag is markup. Comments and raw text run to the end of the page.
HOLDERS = frozenset("template select button svg".split())
#: A tag's name and attributes; quoted values may hold < and >.
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>""")
NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr link meta param source track".split())
#: What an opening tag closes, if it stands directly around it.
CLOSED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Page:
    """Nodes in page order, parents first. Node 0 is the page."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    attributes: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])
    length: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    titled: set[int] = field(default_factory=set)
    share: list[float] = field(default_factory=list)

    def total(self) -> None:
        """Add up text, links and title of each node with those inside it; ``share`` is of its own text."""
        whole = sum(self.length) or 1
        self.share = [length / whole for length in self.length]
        title = next((self.tags.index(tag) for tag in ("h1", "h2", "h3") if tag in self.tags), 0)
        while title > 0:
            self.titled.add(title)
            title = self.parents[title]
        for node in range(len(self.tags) - 1, 0, -1):
            self.length[self.parents[node]] += self.length[node]
            self.linked[self.parents[node]] += self.linked[node]

    def wraps(self, node: int) -> bool:
        """Whether a node holds the title and half of the page's running text, or without a title nearly all of it."""
        return self.running(node) >= (0.5 if node in self.titled else 0.9)

    def running(self, node: int) -> float:
        """The share of the page's unlinked text that a node holds."""
        return (self.length[node] - self.linked[node]) / max(1, self.length[0] - self.linked[0])

    def features(self, node: int) -> list[str]:
        """What is known of a node: its tag, its class and id words (or that it has none), and its share of linked text."""
        if self.wraps(node):
            return ["<" + self.tags[node], "*wrapper"]
        words = [w.lower() for found in NAMES.findall(self.attributes[node]) for w in WORD.findall("".join(found))] if self.attributes[node] else []
        if not words:
            words.append("*unnamed")
        if self.running(node) >= 0.5:
            words.append("*most")
        if self.length[node]:
            words.append("*linked" if 2 * self.linked[node] > self.length[node] else "*plain")
        return ["<" + self.tags[node], *words]


def shown(html: str) -> str:
    """The page without its hidden parts."""
    parts, at, search, endless = [], 0, 0, set()
    while start := HIDDEN.search(html, search):
        name, stop = (start[1] or start[2] or "").lower(), start.end()
        if name:
            end = None if name in endless else ENDS[name].search(html, stop)
            if end is None and name in HOLDERS:
                endless.add(name)
                search = stop
                continue
            stop = end.end() if end else len(html)
        parts += [html[at : start.start()], " "]
        at = search = stop
    return "".join(parts) + html[at:]


def parse(html: str) -> Page:
    """The page's block elements and text blocks. Any input gives a tree; stray closing tags are ignored."""
    page, open_nodes, parts = Page(), [0], []
    source, at, links = shown(html), 0, 0

    def text(piece: str) -> None:
        parts.append(piece)
        size = len(piece.strip())
        page.length[open_nodes[-1]] += size
        page.linked[open_nodes[-1]] += size * (links > 0)

    def end_block() -> None:
        block = " ".join(unescape("".join(parts)).split())
        if block:
            page.blocks.append((open_nodes[-1], block))
        parts.clear()

    for tag in TAG.finditer(source):
        if tag.start() > at:
            text(source[at : tag.start()])
        at = tag.end()
        closing, name = tag[1], tag[2].lower()
        if name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            elif name == "br":
                parts.append(" ")
            continue
        end_block()
        links = 0
        if closing:
            if name in (page.tags[n] for n in open_nodes[:0:-1]):
                while page.tags[open_nodes.pop()] != name:
                    pass
        elif name not in EMPTY and name not in ("html", "head"):
            while page.tags[open_nodes[-1]] in CLOSED_BY.get(name, {"p"}):
                open_nodes.pop()
            page.parents.append(open_nodes[-1])
            page.tags.append(name)
            page.attributes.append(tag[3])
            page.linked.append(0)
            page.length.append(0)
            open_nodes.append(len(page.tags) - 1)
    if at < len(source):
        text(source[at:])
    end_block()
    page.total()
    return page


#: A node belongs to the article, starts something else (a menu, an advert) or lies inside such a thing.
ARTICLE, OTHER, INSIDE = STATES = (0, 1, 2)


@dataclass
class TreeModel:
    """The potentials of a page's tree, from the features of each node.

    In the article, a child starts something else with odds of exp(``begins``). Inside of something else,
    everything belongs to it; there, a node's potential is exp(``inside``), in proportion to its share of the
    page's text, so that a long list of comments has no more say than a short one.
    """

    start: float
    begins: dict[str, float] = field(default_factory=dict)
    inside: dict[str, float] = field(default_factory=dict)

    def evidence(self, page: Page, node: int) -> tuple[float, float]:
        """The log odds that a node starts something else, and its log potential inside of such a thing."""
        features = page.features(node)
        return self.start + sum(self.begins.get(f, 0.0) for f in features), page.share[node] * sum(self.inside.get(f, 0.0) for f in features)

    def marginals(self, page: Page) -> list[tuple[float, float, float]]:
        """The probability of each node to be in each state, given all evidence on the page.

        Messages are logarithms, so any number of nodes can add to them. ``article`` and ``rest`` sum up
        what a node's children say of it as part of the article and of something else; ``up`` is its own
        message to a parent in the article.
        """
        n = len(page.tags)
        article, rest, up, other = [0.0] * n, [0.0] * n, [0.0] * n, [0.0] * n
        for node in range(n - 1, 0, -1):
            odds, inside = self.evidence(page, node)
            other[node] = odds + rest[node]
            up[node] = _log_sum(article[node], other[node])
            parent = page.parents[node]
            article[parent] += up[node] - _log_sum(0.0, odds)
            rest[parent] += inside + rest[node]
        belief = [(1.0, 0.0, 0.0)] * n
        for node in range(1, n):
            around = belief[page.parents[node]][ARTICLE]
            belief[node] = around * exp(article[node] - up[node]), around * exp(other[node] - up[node]), 1.0 - around
        return belief


def _log_sum(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + log1p(exp(-abs(a - b)))


def train(pages: tuple[str, ...] = PAGES, rounds: int = 200, rate: float = 0.3, decay: float = 0.02) -> TreeModel:
    """Fit the model to pages where data-skip marks what starts something else than the article.

    How often something else starts is counted. The features' weights climb the likelihood of the marked
    states: its gradient is the difference between what the marks show and what the model expects.
    """
    labelled, counts = [], Counter()
    for page in map(parse, pages):
        states = [ARTICLE]
        for node in range(1, len(page.tags)):
            parent = states[page.parents[node]]
            states.append(INSIDE if parent != ARTICLE else OTHER if "data-skip" in page.attributes[node] else ARTICLE)
        counts.update(states)
        labelled.append((page, states, [page.features(node) for node in range(len(page.tags))]))
    model = TreeModel(log(counts[OTHER] / counts[ARTICLE]))
    for _ in range(rounds):
        begins, inside = ({f: -decay * w for f, w in weights.items()} for weights in (model.begins, model.inside))
        for page, states, features in labelled:
            belief = model.marginals(page)
            for node in range(1, len(states)):
                odds, _ = model.evidence(page, node)
                chance, parent = 1 / (1 + exp(-odds)), page.parents[node]
                in_article = (states[parent] == ARTICLE) - belief[parent][ARTICLE]
                for f in features[node]:
                    begins[f] = begins.get(f, 0.0) + (states[node] == OTHER) - belief[node][OTHER] - chance * in_article
                    inside[f] = inside.get(f, 0.0) + page.share[node] * ((states[node] == INSIDE) - belief[node][INSIDE])
        for weights, slopes in ((model.begins, begins), (model.inside, inside)):
            for f, slope in slopes.items():
                weights[f] = weights.get(f, 0.0) + rate * slope
    return model


@lru_cache(maxsize=1)
def _model() -> TreeModel:
    return train()


def main_text(html: str, model: TreeModel | None = None) -> str:
    """The article's blocks in page order, one on each line; empty if there are none."""
    page = parse(html)
    belongs = (model or _model()).marginals(page)
    return "\n".join(block for node, block in page.blocks if belongs[node][ARTICLE] > 0.5)


def extract(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns and text of every page, from the whole html (null: empty). Needs no shuffle."""
    columns = pages.select(F.struct(*keep).alias("page"), F.col(html).alias("html"))
    model = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array([main_text(x, model) for x in batch.column("html").to_pylist()], pa.string())], names=["page", "text"])

    return columns.mapInArrow(run, T.StructType([columns.schema["page"], T.StructField("text", T.StringType())])).select("page.*", "text")
