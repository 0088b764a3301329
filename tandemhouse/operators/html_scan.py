"""Per-page HTML scanning, run inside Spark tasks.

Archived pages are HTML, not XML (``<br>``, entities, unquoted attributes,
unclosed cells), so Spark's ``xpath`` cannot read them. Each task parses its
pages with the standard library's ``html.parser`` into a light element tree
and returns only the raw pieces the extraction rules index: text nodes,
attribute values and link targets. All field rules (stripping, joining,
defaults and error codes) are then applied as Spark column expressions.

The tree builder is lenient the way browsers and lxml are: void elements
have no children, a new cell or row closes the open one, a new option
closes the open option, and an end tag with no open element is ignored.
No ``tbody`` is inserted, so rows wrapped in one are not direct children of
their table. Text nodes are kept separate wherever a tag intervenes.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Node:
    """An element. It does not know its parent, so a tree has no reference
    cycles and is freed as soon as its page is done."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def elements(self):
        return (c for c in self.children if isinstance(c, Node))

    def texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed(list(self.elements())))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(list(node.elements())))

    def has(self, attr: str, needle: str) -> bool:
        return needle in (self.attrs.get(attr) or "")


# What an end tag cannot close: a stray tag in a cell leaves the table whole.
TABLE_PARTS = {"td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"}}
CELL_BOUNDS = {"td", "th", "tr", "table"}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.new_text = False
        self.root = Node("#document", {})
        self.stack = [self.root]

    def _close_until(self, tags: set[str], stop: set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in stop:
                return
            if tag in tags:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_until({"td", "th"}, {"tr", "table"})
        elif tag == "tr":
            self._close_until({"tr"}, {"table"})
        elif tag == "option" and self.stack[-1].tag == "option":
            self.stack.pop()
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        outer = {"table", "tbody", "thead", "tfoot", "body", "html"}
        self._close_until({tag}, set() if tag in outer else TABLE_PARTS.get(tag, CELL_BOUNDS))

    def handle_comment(self, data):
        self.new_text = True

    def parse_marked_section(self, i, report=1):
        """Read ``<![`` as HTML does: a comment up to the next ``>``."""
        end = self.rawdata.find(">", i)
        self.new_text = True
        return end + 1 if end >= 0 else -1

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.new_text:
            children[-1] += data
        else:
            children.append(data)
        self.new_text = False


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _find(nodes, tag: str, attr: str | None = None, needle: str | None = None) -> list[Node]:
    """``.//tag[contains(@attr, needle)]`` from each node, deduplicated, in
    document order of the given nodes."""
    out, seen = [], set()
    for n in nodes:
        for d in n.descendants():
            if d.tag == tag and (attr is None or d.has(attr, needle)) and id(d) not in seen:
                seen.add(id(d))
                out.append(d)
    return out


def _child_texts(nodes, *path: str) -> list[str]:
    """Text children reached from ``nodes`` through child elements ``path``."""
    level = list(nodes)
    for tag in path:
        level = [c for n in level for c in n.elements() if c.tag == tag]
    return [t for n in level for t in n.texts()]


def _cell_div_texts(row: Node, label: str) -> list[str]:
    """``.//td[contains(@data-th, label)]//td/div/text()``."""
    cells = _find([row], "td", "data-th", label)
    return _child_texts(_find(cells, "td"), "div")


def result_rows(root: Node) -> list[dict]:
    """Raw pieces of each result row: a ``tr`` directly under a table whose
    class contains ``TblSrchResults``, in document order."""
    tables = _find([root], "table", "class", "TblSrchResults")
    listed = {id(row) for table in tables for row in table.elements()}
    rows = [node for node in _find([root], "tr") if id(node) in listed]
    out = []
    for pos, row in enumerate(rows, start=1):
        member = _find([row], "td", "class", "userdata")
        links = _find(member, "a", "href", "MemberInfo")
        small = _find(member, "small")
        desc_cells = _find([row], "td", "data-th", "Description")
        out.append(
            {
                "row_pos": pos,
                "link_texts": [t for a in links for t in a.texts()],
                "link_hrefs": [a.attrs["href"] for a in links],
                "login_texts": _child_texts(small, "font"),
                "img_srcs": [i.attrs["src"] for i in _find(member, "img") if "src" in i.attrs],
                "country_texts": _cell_div_texts(row, "Country(City)"),
                "native_texts": _cell_div_texts(row, "Native Language"),
                "practicing_texts": _cell_div_texts(row, "Practicing Language"),
                "has_description": bool(desc_cells),
                "span_texts": [t for s in _find(desc_cells, "span") for t in s.texts()][:1],
            }
        )
    return out


def select_options(root: Node) -> list[dict]:
    """Options of the country select (``id`` contains selCountry) and the
    sort select (``name`` contains selOrder): kind, select index, 1-based
    position, first text node (or NULL) and value attribute."""
    out = []
    for index, sel in enumerate(s for s in root.descendants() if s.tag == "select"):
        kinds = []
        if sel.has("id", "selCountry"):
            kinds.append("country")
        if sel.has("name", "selOrder"):
            kinds.append("sort")
        options = [c for c in sel.elements() if c.tag == "option"]
        for kind in kinds:
            for pos, opt in enumerate(options, start=1):
                texts = opt.texts()
                out.append(
                    {
                        "kind": kind,
                        "select_index": index,
                        "pos": pos,
                        "text": texts[0] if texts else None,
                        "value": opt.attrs.get("value"),
                    }
                )
    return out


def next_href(root: Node, page_url: str) -> str | None:
    """Target of the last link whose class contains PageArrow, resolved
    against the page's URL."""
    hrefs = [a.attrs["href"] for a in root.descendants()
             if a.tag == "a" and a.has("class", "PageArrow") and "href" in a.attrs]
    if not hrefs:
        return None
    return urljoin(page_url or "", hrefs[-1])


ROW_TYPE = pa.struct(
    [
        ("row_pos", pa.int32()),
        ("link_texts", pa.list_(pa.string())),
        ("link_hrefs", pa.list_(pa.string())),
        ("login_texts", pa.list_(pa.string())),
        ("img_srcs", pa.list_(pa.string())),
        ("country_texts", pa.list_(pa.string())),
        ("native_texts", pa.list_(pa.string())),
        ("practicing_texts", pa.list_(pa.string())),
        ("has_description", pa.bool_()),
        ("span_texts", pa.list_(pa.string())),
    ]
)
OPTION_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("select_index", pa.int32()),
        ("pos", pa.int32()),
        ("text", pa.string()),
        ("value", pa.string()),
    ]
)

ROWS_SCHEMA = (
    "page_id bigint, rows array<struct<row_pos:int, link_texts:array<string>, "
    "link_hrefs:array<string>, login_texts:array<string>, img_srcs:array<string>, "
    "country_texts:array<string>, native_texts:array<string>, "
    "practicing_texts:array<string>, has_description:boolean, span_texts:array<string>>>"
)
OPTIONS_SCHEMA = (
    "page_id bigint, options array<struct<kind:string, select_index:int, pos:int, "
    "text:string, value:string>>"
)
LINKS_SCHEMA = "page_id bigint, next_url string"
ENDS_SCHEMA = "page_id bigint, last_login string, next_url string"


# A batch may hold thousands of pages; so many are parsed at a time.
PAGES_AT_ONCE = 32


def few_pages(batches):
    """The batches in slices of ``PAGES_AT_ONCE`` pages, so that memory does not
    grow with the pages of a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def scan_rows(batches):
    """``mapInArrow`` body: (page_id, html) batches to raw result rows."""
    for batch in few_pages(batches):
        ids = batch.column("page_id").to_pylist()
        htmls = batch.column("html").to_pylist()
        rows = [result_rows(parse_html(h)) for h in htmls]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(rows, pa.list_(ROW_TYPE))],
            names=["page_id", "rows"],
        )


def scan_options(batches):
    """``mapInArrow`` body: (page_id, html) batches to select options."""
    for batch in few_pages(batches):
        ids = batch.column("page_id").to_pylist()
        htmls = batch.column("html").to_pylist()
        opts = [select_options(parse_html(h)) for h in htmls]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(opts, pa.list_(OPTION_TYPE))],
            names=["page_id", "options"],
        )


def scan_links(batches):
    """``mapInArrow`` body: (page_id, url, html) batches to the next link."""
    for batch in few_pages(batches):
        ids = batch.column("page_id").to_pylist()
        urls = batch.column("url").to_pylist()
        htmls = batch.column("html").to_pylist()
        links = [next_href(parse_html(h), u) for u, h in zip(urls, htmls)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(links, pa.string())],
            names=["page_id", "next_url"],
        )


def scan_page_ends(batches):
    """``mapInArrow`` body: (page_id, url, html) batches to the login text of
    each page's last result row and its next link, from one parse."""
    for batch in few_pages(batches):
        logins, links = [], []
        for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
            root = parse_html(html)
            rows = result_rows(root)
            logins.append(next(iter(rows[-1]["login_texts"]), None) if rows else None)
            links.append(next_href(root, url))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), pa.array(logins, pa.string()), pa.array(links, pa.string())],
            names=["page_id", "last_login", "next_url"],
        )
