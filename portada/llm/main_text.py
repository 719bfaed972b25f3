"""The main text of web pages, by minimum-cut labelling of their blocks.

A page is cut into blocks of text.  A classifier gives each block a cost for being called content
and one for being called boilerplate; these are the capacities of its edges to the two terminals of
a flow network.  Blocks that are neighbours on the page or under one parent are joined by edges that
cost something when their labels differ.  The maximum flow finds the labelling of least total cost.

What the classifier knows about wording and links is learned from blocks whose markup says what
they are; what the markup itself says weighs more.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000
MARKUP = 8.0
NAMED = 5.0
OUTSIDE = 5.0
NEIGHBOURS = 1.0
SIBLINGS = 0.5
#: A block of so many characters without links is taken for running text.
PROSE = 80

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                    re.IGNORECASE)

_UNSEEN = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object",
           "textarea", "select", "button", "canvas", "math"}
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del",
           "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label", "mark", "q", "ruby",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
           "wbr"}
#: Opening one of these ends an open one of the same set.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
         "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "aside", "body"}

_CONTENT = {"article", "main"}
_ASIDE = {"nav", "footer", "aside", "menu", "dialog"}
#: Marks that say nothing about an article inside them, such as a form around the whole page.
_AROUND = {"form", "header"}
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer cookie cookies consent "
    "notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "comment comments disqus respond replies social share sharing related recommended "
    "widget pagination pager toolbar copyright disclaimer complementary contentinfo search"
    .split())
#: Names of a state, such as has-sidebar or comments-open, say what is near, not what is inside.
_STATE = re.compile(r"(?:has|with|no|without|is|not)[-_].*|.*[-_](?:open|closed|enabled|disabled)")


@dataclass
class Mark:
    """An element that says something about what is in it."""

    #: The next such element around it, as a place in the page's marks.
    inside: int
    kind: str
    #: Its names of things aside, and those of them that no element around it has.
    names: frozenset[str]
    new_names: frozenset[str]


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    linked: int
    #: The element around its own one, and how many elements lie between it and the block before.
    parent: int
    apart: int
    mark: int
    hint: float = 0.0


def aside_names(attributes: str) -> frozenset[str]:
    """The classes, ids and roles that have a word for something beside the main text."""
    names = {n for m in _NAMES.findall(attributes) for n in "".join(m).lower().split()}
    return frozenset(n for n in names if not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", n))
                     and not _STATE.fullmatch(n))


def around_all(found: list[Block], marks: list[Mark]) -> set[str]:
    """Names that hold most of a page's text, its first running text included: those of wrappers."""
    aside = [False] * len(marks)
    for i, mark in enumerate(marks[1:], 1):
        aside[i] = mark.kind == "aside" or aside[mark.inside]
    free = [b for b in found if not aside[b.mark]]
    first = next((b for b in free if len(b.text) - b.linked >= PROSE), None)
    if not first:
        return set()
    sizes = [0] * len(marks)
    for block in free:
        sizes[block.mark] += len(block.text) - block.linked
    by_name: dict[str, int] = {}
    for i in range(len(marks) - 1, 0, -1):
        sizes[marks[i].inside] += sizes[i]
        for name in marks[i].new_names:
            by_name[name] = by_name.get(name, 0) + sizes[i]
    around, at = set(), first.mark
    while at:
        around |= marks[at].names
        at = marks[at].inside
    return {name for name in around if 2 * by_name[name] > sizes[0]}


def hints(marks: list[Mark], wrappers: set[str]) -> list[float]:
    """What each mark and those around it say: 1 for content, -1 for an element aside, a smaller cost
    for a mere name.

    An article outweighs the names around it and its own, unless it has one and lies in another
    article or named element, as comments do.
    """
    states, found = [(False, False, False, False)], [0.0]
    for mark in marks[1:]:
        content, named, around, aside = states[mark.inside]
        own = not mark.names <= wrappers
        aside |= mark.kind == "aside"
        if mark.kind == "content" and not (own and (content or named)):
            content, named = True, False
        else:
            named |= own
            around |= mark.kind == "around"
        states.append((content, named, around, aside))
        found.append(-1.0 if aside else -NAMED / MARKUP if named else 1.0 if content
                     else -float(around))
    return found


class Stack:
    """The open elements of a page.

    What is open is also counted within each scope and within each block-level element, so that no
    tag has to search a deep stack in vain.
    """

    def __init__(self):
        self.open: list[tuple[str, int, Counter, Counter]] = []
        self.outer = [0]
        self.marks = [Mark(0, "", frozenset(), frozenset())]
        self.mark = [0]
        self.names, self.all = Counter(), Counter()
        self.scope, self.inline = Counter(), Counter()
        self.seen = self.unseen = 0
        #: How deep the last block lies, and the least depth since then.
        self.depth = self.lowest = 0

    def push(self, tag: str, kind: str, names: frozenset[str]) -> None:
        self.seen += 1
        self.unseen += tag in _UNSEEN
        self.open.append((tag, self.mark[-1], self.scope, self.inline))
        self.all[tag] += 1
        self.scope[tag] += 1
        self.inline[tag] += 1
        if tag in _SCOPES:
            self.scope = Counter()
        if tag not in _INLINE:
            self.inline = Counter()
            self.outer.append(self.seen)
        if kind or names:
            self.marks.append(Mark(self.mark[-1], kind, names,
                                   frozenset(n for n in names if not self.names[n])))
            self.names.update(names)
            self.mark.append(len(self.marks) - 1)

    def pop(self) -> None:
        tag, mark, self.scope, self.inline = self.open.pop()
        self.unseen -= tag in _UNSEEN
        for counts in (self.all, self.scope, self.inline):
            counts[tag] -= 1
        if tag not in _INLINE:
            self.outer.pop()
            self.lowest = min(self.lowest, len(self.outer))
        if self.mark[-1] != mark:
            self.names.subtract(self.marks[self.mark.pop()].names)

    def end(self, tags: set[str], within: Counter) -> None:
        """Close the elements down to the last open one of ``tags``, if ``within`` counts any."""
        if any(within[t] > 0 for t in tags):
            while self.open[-1][0] not in tags:
                self.pop()
            self.pop()

    def block(self, text: str, linked: int) -> Block:
        depth = len(self.outer)
        apart = max(depth, self.depth) - self.lowest
        self.depth = self.lowest = depth
        return Block(text, linked, self.outer[-2] if depth > 1 else 0, apart, self.mark[-1])


def blocks(page: str) -> list[Block]:
    """The blocks of a page in page order, with what the markup around them says."""
    found: list[Block] = []
    stack = Stack()
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split()) if parts else ""
        if text:
            found.append(stack.block(text, linked))
        parts.clear()
        linked = 0

    # No tag ends after the last ">", so none is looked for there.
    at, last = 0, page.rfind(">") + 1
    while True:
        token = _TOKEN.search(page, at, last)
        text = page[at:token.start()] if token else page[at:].partition("<!--")[0]
        if text and not stack.unseen:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) * (stack.all["a"] > 0)
        if not token:
            break
        at = token.end()
        ending, tag, rest = token.group(1, 2, 3) if token[2] else token.group(4, 5, 6)
        if not tag:
            if token[0].startswith("<!--") and not token[0].endswith("-->"):
                break
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if ending:
            stack.end({tag}, stack.inline if tag in _INLINE else stack.all)
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:
            if tag == "body":
                while stack.all["head"] > 0:
                    stack.end({"head"}, stack.all)
            ends = _ENDS.get(tag, {"p"})
            while any(stack.scope[t] > 0 for t in ends):
                stack.end(ends, stack.scope)
        kind = "content" if tag in _CONTENT else "aside" if tag in _ASIDE else \
            "around" if tag in _AROUND else ""
        named = rest and "=" in rest and tag not in ("html", "body")
        stack.push(tag, kind, aside_names(rest) if named else frozenset())
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            stack.pop()
    close()
    said = hints(stack.marks, around_all(found, stack.marks))
    for block in found:
        block.hint = said[block.mark]
    return found


def wording(block: Block) -> list[float]:
    """What the text of a block says about it, whatever its markup."""
    size = len(block.text)
    return [1.0, float(np.log1p(size)), block.linked / size,
            float(block.text[-1] in ".!?…\"'»”"), block.text.count(",") / (1 + size / 50)]


def learn_wording(rows: np.ndarray, content: np.ndarray) -> list[float]:
    """Logistic regression with a small penalty, by Newton's steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (content - p) - weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights.tolist()


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that positive gains of false nodes, negative gains of true nodes and the
    weights of edges between unlike nodes add up to the least: the source side of a minimum cut."""
    n = len(gains)
    out: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def join(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, gain in enumerate(gains):
        join(*((n, i) if gain > 0 else (i, n + 1)), abs(gain), 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[n] = 0
        todo = deque([n])
        while todo:
            a = todo.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    todo.append(to[e])
        if level[n + 1] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        a = n
        while True:
            if a == n + 1:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, a = [], n
            while tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    break
                tried[a] += 1
            else:
                if a == n:
                    break
                a = to[path.pop() ^ 1]
                tried[a] += 1
                continue
            path.append(e)
            a = to[e]


def main_text(page: str | None, weights: list[float]) -> str:
    """The content blocks of a page, one per line."""
    found = blocks(page or "")
    marked = any(b.hint > 0 for b in found)
    gains, edges, last = [], [], {}
    for i, block in enumerate(found):
        learned = sum(w * x for w, x in zip(weights, wording(block)))
        gains.append(MARKUP * block.hint - OUTSIDE * (marked and block.hint == 0)
                     + max(-3.0, min(3.0, learned)))
        if i:
            edges.append((i - 1, i, NEIGHBOURS / (1 + block.apart)))
        if last.get(block.parent, i - 1) != i - 1:
            edges.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    return "\n".join(b.text for b, own in zip(found, minimum_cut(gains, edges)) if own)


def fit_wording(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES
                ) -> list[float]:
    """Learn the wording model from the marked blocks of at most ``sample_pages`` different pages,
    those with the smallest hashes.  Only a few numbers a block reach the driver."""
    @F.pandas_udf("array<array<double>>")
    def rows(texts: pd.Series) -> pd.Series:
        return pd.Series([[[*wording(b), b.hint] for b in blocks(t) if b.hint] for t in texts])

    # Hashes alone are put in order; then only the pages up to the last of them are taken.
    hashed = (pages.select(F.col(html_col).alias("page")).where("page IS NOT NULL")
              .withColumn("hash", F.xxhash64("page")))
    last = (hashed.select("hash").distinct().orderBy("hash").limit(sample_pages)
            .agg(F.max("hash")).first()[0])
    if last is None:
        return [0.0] * 5
    sample = hashed.where(F.col("hash") <= last).dropDuplicates(["hash"]).orderBy("hash")
    found = [row for r in sample.select(rows("page").alias("rows")).collect() for row in r["rows"]]
    if not found:
        return [0.0] * 5
    values = np.array(found)
    return learn_wording(values[:, :-1], (values[:, -1] > 0).astype(float))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out.
    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line ends.  A null or empty page, or one without content, gives an empty text.
    Columns of these two names are replaced.
    """
    weights = fit_wording(pages, html_col)

    @F.pandas_udf("string")
    def extracted(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, weights) for t in texts], dtype=object)

    return (pages.withColumn("text", extracted(F.col(html_col)))
            .withColumn("n_chars", F.char_length("text").cast("long")))
