"""Article extraction from front-page HTML.

One page is parsed in one pass by the standard library's ``html.parser`` driven with a stack of
open elements.  The tree rules are lenient, like a forgiving HTML reader:

* tag and attribute names ignore case; entities are decoded in text and attribute values;
* an end tag closes the nearest open element of its name and everything opened inside it; an end
  tag with no open element of that name is ignored; void elements (``img``, ``br``...) close at
  once; the end of input closes everything;
* ``script`` and ``style`` hold no markup; their content and comments count as no text.

For every ``<article>`` (nested ones too, numbered in start-tag order) the scanner reports:

* ``category``: the text of the first descendant ``TAG`` whose class tokens contain ``CLASS``
  (rule ``TAG.CLASS``), or the article's own attribute ``ATTR`` verbatim (rule ``@ATTR``); null
  when there is no such element or attribute;
* ``titular`` and ``href``: the text and ``href`` of the article's first descendant anchor.  Only
  the first anchor counts.  ``href`` is '' when valueless and null when absent; both are null
  when the article has no anchor.

Text of an element is its descendant text runs, each stripped of white space, joined with
nothing: ``Gana <b>Cali</b> hoy`` reads ``GanaCalihoy``.

The parser is the per-page helper; :func:`explode_articles` runs it on executors over Arrow
batches so Spark partitions the pages and everything before and after stays in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from portada.schemas import ARTICLE_FIELDS

# The scanner runs in executor Python workers.  Pickling this module by value ships its code with
# each task, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content and close as soon as they open.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image",
    "isindex", "nextid", "spacer",
])

# Elements whose text is code, not readable text.
NON_TEXT_ELEMENTS = frozenset(["script", "style"])


def parse_rule(rule: str | None) -> tuple[str | None, str | None, str | None]:
    """Split a site rule into ``(tag, class, attribute)``.

    ``span.category`` -> ``("span", "category", None)``; ``@data-taxonomy`` ->
    ``(None, None, "data-taxonomy")``; a bare ``TAG`` matches the first such element.
    """
    if rule is None:
        return None, None, None
    rule = rule.strip()
    if rule.startswith("@"):
        return None, None, rule[1:].lower() or None
    tag, _, cls = rule.partition(".")
    return (tag.lower() or None), (cls or None), None


# Article rows that a worker gathers before it hands them on.
ROWS_PER_BATCH = 1000


class Collector:
    """Accumulates stripped text runs while one element is open."""

    __slots__ = ("parts", "open")

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.open = True


class _Article:
    __slots__ = ("pos", "nested", "category", "category_text", "anchor", "href", "anchor_seen")

    def __init__(self, pos: int, nested: bool) -> None:
        self.pos = pos
        self.nested = nested
        self.category: str | None = None
        self.category_text: Collector | None = None
        self.anchor: Collector | None = None
        self.href: str | None = None
        self.anchor_seen = False


class ArticleScanner(HTMLParser):
    """Single-pass scanner returning the article rows of one page."""

    def __init__(self, tag: str | None, cls: str | None, attr: str | None,
                 container: str = "article") -> None:
        super().__init__(convert_charrefs=True)
        self.container = container
        self.cat_tag = tag
        self.cat_cls = cls
        self.cat_attr = attr
        self.articles: list[_Article] = []
        # Open elements: (name, collectors closed when this element closes).
        self.stack: list[tuple[str, list[Collector]]] = []
        self.open_counts: dict[str, int] = {}
        self.open_articles: list[_Article] = []
        self.active: list[Collector] = []
        self.pending: list[str] = []
        self.non_text_depth = 0

    # -- text runs -----------------------------------------------------------------------------
    def handle_data(self, data: str) -> None:
        self.pending.append(data)

    def _flush(self) -> None:
        if not self.pending:
            return
        run = "".join(self.pending).strip()
        self.pending.clear()
        if run and self.non_text_depth == 0 and self.active:
            for collector in self.active:
                collector.parts.append(run)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def unknown_decl(self, data: str) -> None:
        self._flush()

    # -- elements ------------------------------------------------------------------------------
    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._flush()
        closers: list[Collector] = []
        attr_map: dict[str, str] = {}
        for name, value in attrs:
            attr_map[name] = "" if value is None else value
        if tag == self.container:
            article = _Article(len(self.articles), bool(self.open_articles))
            if self.cat_attr is not None:
                article.category = attr_map.get(self.cat_attr)
            self.articles.append(article)
        else:
            article = None
        for open_article in self.open_articles:
            if (self.cat_tag is not None and open_article.category_text is None
                    and tag == self.cat_tag and self._class_matches(attr_map)):
                collector = Collector()
                open_article.category_text = collector
                closers.append(collector)
            if tag == "a" and not open_article.anchor_seen:
                open_article.anchor_seen = True
                open_article.href = attr_map.get("href")
                collector = Collector()
                open_article.anchor = collector
                closers.append(collector)
        self.active.extend(closers)
        self.stack.append((tag, closers))
        self.open_counts[tag] = self.open_counts.get(tag, 0) + 1
        if article is not None:
            self.open_articles.append(article)
        if tag in NON_TEXT_ELEMENTS:
            self.non_text_depth += 1
        if tag in VOID_ELEMENTS:
            self._pop_to(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._pop_to(tag)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if tag in VOID_ELEMENTS:
            return
        self._pop_to(tag)

    def _class_matches(self, attr_map: dict[str, str]) -> bool:
        if self.cat_cls is None:
            return True
        return self.cat_cls in attr_map.get("class", "").split()

    def _pop_to(self, tag: str) -> None:
        if not self.open_counts.get(tag):
            return
        while self.stack:
            name, closers = self.stack.pop()
            self.open_counts[name] -= 1
            for collector in closers:
                collector.open = False
            if closers:
                self.active = [c for c in self.active if c.open]
            if name == self.container:
                self.open_articles.pop()
            if name in NON_TEXT_ELEMENTS:
                self.non_text_depth -= 1
            if name == tag:
                return

    def finish(self) -> list[tuple[int, bool, str | None, str | None, str | None]]:
        """Close the document and return ``(pos, nested, category, titular, href)`` rows."""
        self.close()
        self._flush()
        rows = []
        for art in self.articles:
            if art.category_text is not None:
                category = "".join(art.category_text.parts)
            else:
                category = art.category
            titular = "".join(art.anchor.parts) if art.anchor is not None else None
            rows.append((art.pos, art.nested, category, titular, art.href))
        return rows


def scan_articles(html: str | None, rule: str | None = None, container: str = "article"):
    """Article rows of one page under one category rule (an empty list for a null page).

    ``container`` names the element that makes a row (``article`` for news items; ``li`` reads
    list items such as navigation links).
    """
    if html is None:
        return []
    scanner = ArticleScanner(*parse_rule(rule), container=container.lower())
    scanner.feed(html)
    return scanner.finish()


def _article_batches(batches: Iterator[pa.RecordBatch], html_col: str, rule_col: str | None,
                     fixed_rule: str | None, keep: list[str],
                     container: str) -> Iterator[pa.RecordBatch]:
    """Article rows of each batch of pages, with the page's columns in ``keep``.

    Pages become Python strings one at a time and their rows leave in parts, so a worker holds little
    more than the batch itself, however many pages that has.
    """
    for batch in batches:
        pages = batch.column(html_col)
        rules = batch.column(rule_col) if rule_col is not None else None
        take: list[int] = []
        rows: list[tuple] = []
        for i in range(batch.num_rows):
            rule = fixed_rule if rules is None else rules[i].as_py()
            found = scan_articles(pages[i].as_py(), rule, container)
            take += [i] * len(found)
            rows += found
            if len(rows) >= ROWS_PER_BATCH or (rows and i == batch.num_rows - 1):
                yield _article_batch(batch, keep, take, rows)
                take, rows = [], []


def _article_batch(batch: pa.RecordBatch, keep: list[str], take: list[int],
                   rows: list[tuple]) -> pa.RecordBatch:
    indices = pa.array(take, type=pa.int32())
    types = [pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.string()]
    arrays = [batch.column(name).take(indices) for name in keep]
    arrays += [pa.array(values, type=kind) for values, kind in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(arrays, names=keep + [f.name for f in ARTICLE_FIELDS.fields])


def explode_articles(pages: DataFrame, html_col: str = "html", rule_col: str | None = None,
                     rule: str | None = "span.category", container: str = "article") -> DataFrame:
    """One row per ``<article>`` of each page, in document order.

    ``pages`` carries the decoded page text in ``html_col``.  The category rule comes from
    ``rule_col`` per page (site rules joined beforehand) or is the fixed ``rule``.  Every other
    column of ``pages`` is carried to the output; the article fields of
    :data:`portada.schemas.ARTICLE_FIELDS` are appended.  Select only the columns needed before
    calling: filters and pruning do not cross the Python boundary.  ``container`` names the
    element that makes a row (default ``article``).
    """
    keep = [c for c in pages.columns if c != html_col and c != rule_col]
    by_name = {f.name: f for f in pages.schema.fields}
    schema = StructType([by_name[c] for c in keep] + list(ARTICLE_FIELDS.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _article_batches(batches, html_col, rule_col, rule, keep, container)

    return pages.mapInArrow(run, schema)


__all__ = ["ArticleScanner", "explode_articles", "parse_rule", "scan_articles"]
