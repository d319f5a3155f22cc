"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  What it costs to call a block content or
boilerplate comes from a classifier over its text and from telling markup
around it.  Calling neighbours differently costs as well, the more the closer
they are in the page's tree.  The labelling with the least total cost is a
minimum cut, found by maximum flow.

The classifier learns from pages whose markup is telling, and carries over to
blocks without such markup.  Null and empty pages have an empty text; damaged
markup is read as far as it goes.  Rows are independent of each other.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from walltrace.llm.common import table, text_or_empty

# Elements whose text is never shown, and those that stand within a line of text.
HIDDEN = {"head", "script", "style", "template", "noscript", "svg", "iframe", "object"}
# What a head may hold; anything else ends it, as its end tag may be left out.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"}
# Words in class, id and role that mark page furniture.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager",
    "pagination", "popup", "promo", "recommended", "related", "reply", "search", "share", "sidebar", "social", "sponsored", "subscribe"}
# Less than the classifier's greatest score, so that clear text outweighs markup.
MARKUP_COST = 3.0
GREATEST_SCORE = 5.0
# The mark of elements that aren't shown; it outweighs every score.
UNSHOWN = -3
# The mark of a content element with a name of furniture.
EITHER = 2
# An element around this share of a page's text is its frame, whatever it is called.
FRAME_SHARE = 0.9
SMOOTHNESS = 1.0
REACH = 3
LEAST_FLOW = 1e-9


class Block(NamedTuple):
    text: str
    element: int  # the element it stands in
    markup: int  # of the telling elements around it: 1: content, -1: boilerplate, 0: none tells; UNSHOWN within hidden ones
    linked: float  # share of its characters in links
    heading: bool


class Blocks(HTMLParser):
    """Collects the text blocks of a page and the tree of elements around them.

    Elements are numbered in page order from 1; 0 stands for the page.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parent, self.depth, self.marks = [0], [0], [0]
        self.articles: list[int] = []
        self.mains: list[int] = []
        self.open: list[tuple[str, int]] = []  # name, number
        self.names: Counter[str] = Counter()  # of the open elements
        self.hidden = self.links = 0
        self.parts: list[str] = []
        self.in_links = 0
        self.feed(page)
        self.close()
        self.end_block()
        self.mark_blocks()

    def mark_blocks(self) -> None:
        """Mark each block by the telling elements around it.

        What stands in furniture is furniture, an article too, as in lists of
        related pages and of comments.  But a name of furniture tells nothing
        on the page's frame, nor on the largest article and what is around it.
        """
        held = [0] * len(self.parent)
        for block in self.blocks:
            held[block.element] += len(block.text)
        for n in range(len(held) - 1, 0, -1):
            held[self.parent[n]] += held[n]
        largest = max(self.articles, key=held.__getitem__, default=0)
        around = set()
        for n in [largest, *self.mains]:
            while n and n not in around:
                around.add(n)
                n = self.parent[n]
        state = [0] * len(held)
        for n in range(1, len(held)):
            above, mark = state[self.parent[n]], self.marks[n]
            if mark == EITHER:
                mark = 1 if n == largest or n in self.mains else -1
            frame = held[n] >= FRAME_SHARE * held[0] or n in around and 2 * held[n] > held[0]
            if above == UNSHOWN or mark == UNSHOWN:
                state[n] = UNSHOWN
            elif mark == -1 and frame or not mark:
                state[n] = above
            else:
                state[n] = min(mark, -1 if above == -1 else 1)
        self.blocks = [b._replace(markup=state[b.element]) for b in self.blocks]

    def between(self, a: int, b: int) -> int:
        """How many elements are around just one of two."""
        steps = 0
        while a != b:
            if self.depth[a] < self.depth[b]:
                a, b = b, a
            a = self.parent[a]
            steps += 1
        return steps

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.open[-1][1] if self.open else 0, 0, min(1.0, self.in_links / len(text)),
                                     any(self.names[h] for h in HEADINGS)))
        self.parts, self.in_links = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.hidden:
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in {"p", "li", "dt", "dd", "tr", "td", "th", "option"}:  # these end their like
            if self.open and self.open[-1][0] == tag:
                self.names[self.open.pop()[0]] -= 1
        number = len(self.parent)
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[\s_-]+", v.lower())}
        shown = all(k != "hidden" and not (k == "style" and "display:none" in (v or "").replace(" ", "")) for k, v in attrs)
        in_content = any(self.names[name] for name in CONTENT_TAGS)
        furniture = tag in BOILERPLATE_TAGS or names & BOILERPLATE_NAMES or tag == "header" and not in_content
        mark = UNSHOWN if not shown else (EITHER if furniture else 1) if tag in CONTENT_TAGS else -bool(furniture)
        self.parent.append(self.open[-1][1] if self.open else 0)
        self.depth.append(len(self.open) + 1)
        self.marks.append(0 if tag in ("html", "body") else mark)
        if shown and tag in CONTENT_TAGS:
            (self.mains if tag == "main" else self.articles).append(number)
        self.open.append((tag, number))
        self.names[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        self.end_block()
        while self.names[tag]:
            name, _ = self.open.pop()
            self.names[name] -= 1
            self.hidden -= name in HIDDEN
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.in_links += len(data)


def features(block: Block) -> list[float]:
    """What the classifier sees: the text, not the markup that it learns from."""
    words = block.text.split()
    ends = sum(w[-1] in ".,;:!?" for w in words)
    return [math.log1p(len(words)), math.log1p(len(block.text)), ends / len(words), block.linked, float(block.heading),
            float(block.text[-1] in ".!?"), sum(w[0].isupper() for w in words) / len(words), float("©" in block.text)]


def minimum_cut(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling.

    ``content`` and ``boilerplate`` are the costs of calling each node so, the
    edges' weights the costs of labelling their ends differently.  Source and
    sink stand for content and boilerplate.
    """
    n = len(content)
    # What source and sink can still send and take, beyond what flows straight through a node.
    supply = [max(0.0, b - c) for c, b in zip(content, boilerplate)]
    demand = [max(0.0, c - b) for c, b in zip(content, boilerplate)]
    rest: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        rest[a][b] = rest[a].get(b, 0.0) + weight
        rest[b][a] = rest[b].get(a, 0.0) + weight
    # Nodes that the source reaches and that reach no demand: no later flow passes them.
    reached: set[int] = set()
    for start in range(n):
        while supply[start] > LEAST_FLOW and start not in reached:
            came = {start: start}
            queue = deque([start])
            end = None
            while queue and end is None:
                at = queue.popleft()
                if demand[at] > LEAST_FLOW:
                    end = at
                for to, free in rest[at].items():
                    if free > LEAST_FLOW and to not in came and to not in reached:
                        came[to] = at
                        queue.append(to)
            if end is None:
                reached.update(came)
                break
            way, at = [], end
            while at != start:
                way.append((came[at], at))
                at = came[at]
            flow = min([supply[start], demand[end], *[rest[a][b] for a, b in way]])
            supply[start] -= flow
            demand[end] -= flow
            for a, b in way:
                rest[a][b] -= flow
                rest[b][a] += flow
    return [i in reached for i in range(n)]


def closeness(page: Blocks, i: int, j: int) -> float:
    """The smoothness of two blocks: less for each element between them, and for each block."""
    return SMOOTHNESS / (j - i) / (1 + page.between(page.blocks[i].element, page.blocks[j].element))


def label(page: Blocks, weights: np.ndarray) -> list[bool]:
    """Which blocks are content.  ``weights`` are the classifier's, its intercept last.

    A block whose own cost outweighs all its edges keeps its label in every
    minimum cut.  It is decided at once and its edges are added to its
    neighbours' costs, so that only doubtful stretches need a flow.
    """
    blocks = page.blocks
    scores = [float(np.dot(weights[:-1], features(b)) + weights[-1]) if weights.any() else 0.0 for b in blocks]
    scores = [max(-GREATEST_SCORE, min(GREATEST_SCORE, s)) + MARKUP_COST * b.markup for s, b in zip(scores, blocks)]
    edges = [(i, j, closeness(page, i, j)) for i in range(len(blocks)) for j in range(i + 1, min(len(blocks), i + 1 + REACH))]
    pull = [0.0] * len(blocks)
    for i, j, weight in edges:
        pull[i] += weight
        pull[j] += weight
    decided = {i: s > 0 for i, s in enumerate(scores) if abs(s) > pull[i]}
    doubtful = {i: k for k, i in enumerate(i for i in range(len(blocks)) if i not in decided)}
    if not doubtful:
        return [decided[i] for i in range(len(blocks))]
    boilerplate = [max(0.0, scores[i]) for i in doubtful]
    content = [max(0.0, -scores[i]) for i in doubtful]
    inner = []
    for i, j, weight in edges:
        if i in doubtful and j in doubtful:
            inner.append((doubtful[i], doubtful[j], weight))
        elif i in doubtful or j in doubtful:
            mine, other = (i, j) if i in doubtful else (j, i)
            (boilerplate if decided[other] else content)[doubtful[mine]] += weight
    cut = minimum_cut(content, boilerplate, inner)
    return [decided[i] if i in decided else cut[doubtful[i]] for i in range(len(blocks))]


def main_text(page: str, weights: np.ndarray) -> str:
    blocks = Blocks(page)
    return "\n".join(b.text for b, content in zip(blocks.blocks, label(blocks, weights)) if content)


@F.arrow_udf(ArrayType(ArrayType(DoubleType())))
def examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Features of the blocks with telling markup, each followed by 1 for content or 0."""
    for pages in batches:
        yield pa.array([[[*features(b), float(b.markup > 0)] for b in Blocks(page).blocks if b.markup] for page in pages.to_pylist()],
                       pa.list_(pa.list_(pa.float64())))


def fit(pages: DataFrame, html: str = "html") -> np.ndarray:
    """The classifier's weights, from all pages; zeros if their markup tells nothing."""
    size = len(features(Block("a", 0, 0, 0.0, False)))
    rows = pages.select(F.explode(examples(text_or_empty(html))).alias("_e")).select(
        array_to_vector(F.slice("_e", 1, size)).alias("features"), F.get("_e", size).alias("label")).cache()
    if rows.select("label").distinct().count() < 2:
        rows.unpersist()
        return np.zeros(size + 1)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(rows)
    rows.unpersist()
    return np.append(model.coefficients.toArray(), model.intercept)


def extractor(weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function from pages to their main texts."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page, weights) for page in pages.to_pylist()], pa.string())
    return extract


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return pages.select("page_id", "url", extractor(fit(pages))(text_or_empty("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
