"""Stored web pages to their tabular parts, parsed on executors.

Each page is parsed once (``mapInArrow``) with the standard-library HTML
parser into a small element tree that tolerates unclosed cells and rows. The
task emits only the parts the page jobs read, as nested arrays of raw text:

- ``kind`` and ``grids``: the statement grid containers of the first kind
  present (``<table>``, else ``role=table``, else ``div.table-wrapper``), each
  as a header row and data rows of cell texts;
- ``sections``: for the profit-loss and balance-sheet sections, the header
  dates and each row's own name text and later cell texts;
- ``row_company_id``, ``hrefs`` and ``onclicks``: attribute values in
  document order.

Cell text follows the usual "strip each text node and join" rule. All rules
about which cells count, and all parsing of dates and amounts, run afterwards
as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that never have content or an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Sections read by the section job, by element id.
SECTION_IDS = ["profit-loss", "balance-sheet"]

PAGE_PARTS_SCHEMA = (
    "page_id bigint, url string, kind string, "
    "grids array<struct<header: array<string>, rows: array<array<string>>>>, "
    "sections array<struct<section: string, dates: array<string>, rows: array<struct<name: string, values: array<string>>>>>, "
    "row_company_id string, hrefs array<string>, onclicks array<string>"
)

_ARROW_SCHEMA = pa.schema([
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("kind", pa.string()),
    ("grids", pa.list_(pa.struct([("header", pa.list_(pa.string())), ("rows", pa.list_(pa.list_(pa.string())))]))),
    ("sections", pa.list_(pa.struct([
        ("section", pa.string()),
        ("dates", pa.list_(pa.string())),
        ("rows", pa.list_(pa.struct([("name", pa.string()), ("values", pa.list_(pa.string()))]))),
    ]))),
    ("row_company_id", pa.string()),
    ("hrefs", pa.list_(pa.string())),
    ("onclicks", pa.list_(pa.string())),
])


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def find_all(self, pred):
        return [n for n in self.iter() if pred(n)]

    def find(self, pred):
        for n in self.iter():
            if pred(n):
                return n
        return None

    def text(self) -> str:
        """Every descendant text node, stripped, joined without separator."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, Node):
                stack.extend(reversed(item.children))
            else:
                s = item.strip()
                if s:
                    out.append(s)
        return "".join(out)

    def own_text(self) -> str:
        """Only this element's direct text nodes, stripped and joined."""
        return "".join(s.strip() for s in self.children if isinstance(s, str) and s.strip())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.current = self.root

    def _close_until(self, names, stop_at=("table",)):
        """Close open elements up to and including the nearest one named in ``names``."""
        node = self.current
        while node is not self.root and node.tag not in stop_at:
            if node.tag in names:
                self.current = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_until({"td", "th"}, stop_at=("tr", "table"))
        elif tag == "tr":
            self._close_until({"tr"})
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root:
            if node.tag == tag:
                self.current = node.parent
                return
            node = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _is(tag):
    return lambda n: n.tag == tag


def _tags(*tags):
    return lambda n: n.tag in tags


def _role(*roles):
    return lambda n: n.attrs.get("role") in roles


def _table_grid(table: Node):
    thead = table.find(_is("thead"))
    header_row = thead if thead is not None else table.find(_is("tr"))
    if header_row is None:
        return None
    header = [c.text() for c in header_row.find_all(_tags("th", "td"))]
    rows = [[c.text() for c in tr.find_all(_tags("td", "th"))] for tr in table.find_all(_is("tr"))[1:]]
    return {"header": header, "rows": rows}


def _aria_grid(table: Node):
    rows = table.find_all(_role("row"))
    if not rows:
        return None
    header = [c.text() for c in rows[0].find_all(_role("columnheader"))]
    body = [[c.text() for c in r.find_all(_role("cell", "rowheader"))] for r in rows[1:]]
    return {"header": header, "rows": body}


def _wrapper_grid(wrapper: Node):
    rows = wrapper.find_all(_is("tr")) or wrapper.find_all(_role("row"))
    if not rows:
        return None
    header_cells = rows[0].find_all(_tags("th", "td")) or rows[0].find_all(_role("columnheader", "cell"))
    body = []
    for r in rows[1:]:
        cells = r.find_all(_tags("td", "th")) or r.find_all(_role("cell", "rowheader"))
        body.append([c.text() for c in cells])
    return {"header": [c.text() for c in header_cells], "rows": body}


def statement_grids(root: Node):
    """(kind, grids) of the first container kind present on the page."""
    tables = root.find_all(_is("table"))
    if tables:
        return "table", [g for g in map(_table_grid, tables) if g is not None]
    aria = root.find_all(_role("table"))
    if aria:
        return "role_table", [g for g in map(_aria_grid, aria) if g is not None]
    wrappers = root.find_all(lambda n: n.tag == "div" and "table-wrapper" in n.attrs.get("class", "").split())
    if wrappers:
        return "table_wrapper", [g for g in map(_wrapper_grid, wrappers) if g is not None]
    return None, []


def page_sections(root: Node):
    out = []
    for section_id in SECTION_IDS:
        section = root.find(lambda n, s=section_id: n.attrs.get("id") == s)
        if section is None:
            continue
        thead = section.find(_is("thead"))
        dates = [th.text() for th in thead.find_all(_is("th"))][1:] if thead is not None else []
        rows = []
        for tr in section.find_all(_is("tr")):
            tds = tr.find_all(_is("td"))
            if not tds:
                continue
            rows.append({"name": tds[0].own_text(), "values": [td.text() for td in tds[1:]]})
        out.append({"section": section_id, "dates": dates, "rows": rows})
    return out


def page_parts_of(page_id, url, html):
    root = parse_html(html)
    kind, grids = statement_grids(root)
    company = root.find(lambda n: "data-row-company-id" in n.attrs)
    return {
        "page_id": page_id,
        "url": url,
        "kind": kind,
        "grids": grids,
        "sections": page_sections(root),
        "row_company_id": company.attrs["data-row-company-id"] if company is not None else None,
        "hrefs": [n.attrs["href"] for n in root.find_all(lambda n: n.tag == "a" and "href" in n.attrs)],
        "onclicks": [n.attrs["onclick"] for n in root.find_all(lambda n: "onclick" in n.attrs)],
    }


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        urls = batch.column("url").to_pylist()
        pages = batch.column("html").to_pylist()
        rows = [page_parts_of(i, u, h) for i, u, h in zip(ids, urls, pages)]
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def page_parts(pages: DataFrame) -> DataFrame:
    """(page_id, url, html) rows to their parsed parts (see module docstring)."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, PAGE_PARTS_SCHEMA)
