"""Fetched listing pages to raw row strings, parsed on the executors.

Spark has no HTML reader, so pages go through ``mapInArrow``: each task takes
Arrow batches of (page keys, html), builds a small element tree per page with
the standard library's ``html.parser`` and emits one raw row per ``<tr>``
under the first ``<tbody>``. Only the key columns and ``html`` are shipped to
Python; every record rule after that runs as Spark expressions. A task turns a
few pages at a time into rows and hands them on, so its memory does not grow
with the number of pages. Most markup is plain and read by one pattern; from the
first markup that is not, the standard library's parser reads the page.

Tree building follows the common forgiving behaviour for broken markup: an
end tag closes the most recent open element of that name (and everything
opened inside it), an end tag with nothing to close is ignored, void elements
never take children, and an unclosed element simply holds what follows it.
Text of an element is its text nodes, each stripped, joined with nothing;
comments and script, style and template content are not text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom import schemas

VOID_TAGS = frozenset([
    "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame", "hr", "image",
    "img", "input", "keygen", "link", "menuitem", "meta", "param", "source", "spacer", "track", "wbr",
])
NON_TEXT_TAGS = frozenset(["script", "style", "template"])
PAGES_AT_ONCE = 64

_SPACE = r"[\ \t\n\r\f]"
_ATTRIBUTES = rf"""((?:{_SPACE}++[a-zA-Z][a-zA-Z0-9:_-]*+(?:="[^"<>&]*+"|='[^'<>&]*+')?+)*+){_SPACE}*+"""
# Text and the markup after it, if that is written in a way that leaves no doubt where it ends.
_PLAIN = re.compile(rf"""([^<]*+)<(?:
    /([a-zA-Z][a-zA-Z0-9]*+)>                                               # end tag
    |(?!(?i:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b)
     ([a-zA-Z][a-zA-Z0-9]*+){_ATTRIBUTES}(/?)>                            # start tag
    |(script|style|title){_ATTRIBUTES}>((?:[^<]++|<(?![/!])|</(?!(?i:script|style|title))[a-zA-Z0-9]++>)*+)</\6>
    |(!--)(?:[^>-]++|-(?!-))*+-->
    |!(?i:doctype)\ [^<>]*+>)""", re.VERBOSE)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:="([^"]*)"|='([^']*)')?""")


@dataclass(frozen=True)
class Selectors:
    """Which cells of a listing row hold each field. A multi-word class must
    equal the element's whole class list, in order; a one-word class need
    only be one of its classes."""
    title_cell: str = "views-field views-field-title"
    summary_cell: str = "views-field views-field-body"
    date_cell: str = "views-field views-field-field-fecha--1"
    date_span: str = "date-display-single"


DEFAULT_SELECTORS = Selectors()


@dataclass(slots=True)
class Element:
    tag: str
    attrs: dict  # may be shared with other elements
    children: list = field(default_factory=list)  # Element or str

    def iter(self) -> Iterator["Element"]:
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if not isinstance(c, str)]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack += [c for c in reversed(node.children) if not isinstance(c, str)]

    def find(self, tag: str, cls: str | None = None) -> "Element | None":
        for node in self.iter():
            if node.tag == tag and (cls is None or class_matches(node, cls)):
                return node
        return None

    def find_all(self, tag: str) -> list["Element"]:
        return [node for node in self.iter() if node.tag == tag]

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                s = node.strip()
                if s:
                    parts.append(s)
                continue
            if node.tag in NON_TEXT_TAGS and node is not self:
                continue
            stack.extend(reversed(node.children))
        return "".join(parts)

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)


def class_matches(node: Element, wanted: str) -> bool:
    return _classes_match(node.attrs.get("class") or "", wanted)


@lru_cache(1024)
def _classes_match(found: str, wanted: str) -> bool:
    classes = found.split()
    if " " in wanted.strip():
        return " ".join(classes) == " ".join(wanted.split())
    return wanted in classes


class _TreeBuilder(HTMLParser):
    """Elements do not know their parents, so a tree is freed as soon as it is dropped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.open = [self.root]
        self.buffer: list[str] = []

    def _flush(self):
        if self.buffer:
            self.open[-1].children.append("".join(self.buffer))
            self.buffer.clear()

    def handle_starttag(self, tag, attrs):
        self._flush()
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self.open[-1].children.append(Element(tag, {k: ("" if v is None else v) for k, v in attrs}))

    def handle_endtag(self, tag):
        self._flush()
        if self.open[-1].tag == tag and len(self.open) > 1:
            self.open.pop()
            return
        depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), None)
        if depth is not None:
            del self.open[depth:]

    def handle_data(self, data):
        self.buffer.append(data)

    def handle_comment(self, data):
        self._flush()

    def take_plain(self, html: str) -> int:
        """Reads a page up to the first markup that is not plain, several times as fast as `feed`, and returns its place."""
        at, opened, buffer = 0, self.open, self.buffer
        while found := _PLAIN.match(html, at):
            text, end, tag, attrs, empty, raw, raw_attrs, content, comment = found.groups()
            if content and raw == "title" and "<" in content:
                break
            at = found.end()
            if text:
                buffer.append(unescape(text))
            if end:
                self.handle_endtag(end.lower())
            elif tag:
                if buffer:
                    self._flush()
                node = Element(tag.lower(), _attributes(attrs))
                opened[-1].children.append(node)
                if not empty and node.tag not in VOID_TAGS:
                    opened.append(node)
            elif raw:
                self.handle_starttag(raw, _attributes(raw_attrs).items())
                if content:
                    buffer.append(unescape(content) if raw == "title" else content)
                self.handle_endtag(raw)
            elif comment:
                self._flush()
        return at


@lru_cache(1024)
def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): double or single for name, double, single in _ATTRIBUTE.findall(text)}


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html[builder.take_plain(html):])
    builder.close()
    builder._flush()
    return builder.root


def _first_cells(row: Element, classes: tuple[str, ...]) -> list[Element | None]:
    """The first cell of each class, found in one walk over the row."""
    found: list[Element | None] = [None] * len(classes)
    for node in row.iter():
        if node.tag == "td":
            for i, cls in enumerate(classes):
                if found[i] is None and class_matches(node, cls):
                    found[i] = node
            if None not in found:
                break
    return found


def listing_rows(html: str | None, sel: Selectors = DEFAULT_SELECTORS) -> list[tuple]:
    """(row_num, title_raw, href, summary_raw, date_attr, date_span, date_cell)
    for every ``<tr>`` under the first ``<tbody>``; none without a tbody."""
    if html is None:
        return []
    try:
        root = parse_html(html)
    except Exception:
        return []
    body = root.find("tbody")
    if body is None:
        return []
    out = []
    for i, tr in enumerate(body.find_all("tr"), 1):
        try:
            title_raw = href = summary_raw = date_attr = date_span = date_cell = None
            title, summary, date = _first_cells(tr, (sel.title_cell, sel.summary_cell, sel.date_cell))
            if title is not None:
                a = title.find("a")
                if a is not None:
                    title_raw = a.text()
                    href = a.get("href")
            if summary is not None:
                summary_raw = summary.text()
            if date is not None:
                span = date.find("span", sel.date_span)
                if span is not None:
                    date_attr = span.get("content")
                    date_span = span.text()
                else:
                    date_cell = date.text()
            out.append((i, title_raw, href, summary_raw, date_attr, date_span, date_cell))
        except Exception:
            continue
    return out


def _arrow_schema():
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schemas.PAGE_RAW_ROWS)


def pages_to_raw_rows(pages: DataFrame, sel: Selectors = DEFAULT_SELECTORS,
                      min_partitions: int | None = None) -> DataFrame:
    """One raw row per listing ``<tr>`` of every fetched page.

    ``pages`` needs page_id, run_id, entity_id, page_num and html. Pages
    without html give nothing. Parsing is CPU-bound Python, and a compressed
    page file can arrive as a single split, so an input with fewer than
    ``min_partitions`` partitions (default: twice the default parallelism) is
    spread round-robin first; a large input keeps its own splits.
    """
    keys = ["page_id", "run_id", "entity_id", "page_num"]
    src = pages.where(F.col("html").isNotNull()).select(*keys, "html")
    if not src.isStreaming:
        wanted = min_partitions or 2 * src.sparkSession.sparkContext.defaultParallelism
        if src.rdd.getNumPartitions() < wanted:
            src = src.repartition(wanted)
    out_schema = schemas.PAGE_RAW_ROWS

    def parse(batches):
        arrow_schema = _arrow_schema()
        for batch in (b.slice(i, PAGES_AT_ONCE) for b in batches for i in range(0, b.num_rows, PAGES_AT_ONCE)):
            cols = {name: batch.column(name).to_pylist() for name in keys + ["html"]}
            rows = {f.name: [] for f in out_schema.fields}
            for j, html in enumerate(cols["html"]):
                for parsed in listing_rows(html, sel):
                    for k in keys:
                        rows[k].append(cols[k][j])
                    for name, value in zip(["row_num"] + schemas.RAW_ROW_FIELDS, parsed):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=arrow_schema)

    return src.mapInArrow(parse, out_schema)


def has_table_outside_scripts(html):
    """Whether '<tbody' occurs outside script elements (case-insensitive),
    as a Spark expression."""
    no_scripts = F.regexp_replace(html, r"(?is)<script\b.*?(</script\s*>|$)", "")
    return F.lower(no_scripts).contains("<tbody")
