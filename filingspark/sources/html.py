"""A small HTML tree builder and the page extractors that run inside tasks.

Pages are parsed with the standard library's ``html.parser``.  The builder
applies the HTML rules the pages rely on: a new row closes an unclosed row
of the same table, a new cell closes an unclosed cell of the same row, and
closing a table closes whatever is still open inside it.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}


# An end tag closes nothing beyond the nearest of these elements: a stray one stays within its cell.
END_TAG_REACH = {"table": set(), "thead": {"table"}, "tbody": {"table"}, "tfoot": {"table"}, "tr": {"table"},
                 "td": {"tr", "table"}, "th": {"tr", "table"}}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def text(self) -> str:
        """All text inside the element, in document order."""
        return _ordered_text(self)

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def iter(self):
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))


def _ordered_text(node: Node) -> str:
    out: list[str] = []
    stack: list = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, Node):
            stack.extend(reversed(part.children))
        else:
            out.append(part)
    return "".join(out)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, tags: set[str], stop: set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                del self.stack[i:]
                return
            if tag in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._close_to({"tr"}, {"table"})
        elif tag in ("td", "th"):
            self._close_to({"td", "th"}, {"tr", "table"})
        parent = self.stack[-1]
        node = Node(tag, dict(attrs), parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        parent.children.append(Node(tag, dict(attrs), parent))

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self._close_to({tag}, END_TAG_REACH.get(tag, {"td", "th", "table"}))

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    """The element tree of ``html`` (an empty document for null)."""
    builder = _Builder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def table_rows(table: Node) -> list[Node]:
    """Rows of ``table`` itself (direct or inside thead/tbody/tfoot), in order."""
    rows = []
    for child in table.elements():
        if child.tag == "tr":
            rows.append(child)
        elif child.tag in ("thead", "tbody", "tfoot"):
            rows.extend(c for c in child.elements() if c.tag == "tr")
    return rows


def row_cells(row: Node) -> list[Node]:
    return [c for c in row.elements() if c.tag in ("td", "th")]


SUMMARY_ID = "ctl00_ContentPlaceHolder1_divCFSummary"


def summary_page(html: str | None):
    """Status and raw cells of one annual-summary page.

    Returns ``(status, cells)``; status is 'ok', 'no_summary' or
    'odd_table_count', and each cell is ``(pair, year, row, label, column,
    metric_name, value_text)`` for a data row of a (year table, data table)
    pair.
    """
    root = parse(html)
    div = next((n for n in root.iter() if n.attrs.get("id") == SUMMARY_ID), None)
    if div is None:
        return "no_summary", []
    tables = [c for c in div.elements() if c.tag == "table"]
    if len(tables) % 2:
        return "odd_table_count", []
    cells = []
    for pair in range(len(tables) // 2):
        year_rows = table_rows(tables[2 * pair])
        first = row_cells(year_rows[0]) if year_rows else []
        year = first[1].text().strip() if len(first) > 1 else ""
        data_rows = table_rows(tables[2 * pair + 1])
        if len(data_rows) < 2:
            continue
        metrics = [c.text() for c in row_cells(data_rows[1])[1:]]
        for r, row in enumerate(data_rows[2:], start=3):
            cs = row_cells(row)
            label = cs[0].text().strip() if cs else ""
            for m, name in enumerate(metrics):
                value = cs[m + 1].text() if m + 1 < len(cs) else None
                cells.append((pair, year, r, label, m + 1, name, value))
    return "ok", cells


def anchors(html: str | None):
    """Every anchor of a page with its text, href, onclick and enclosing
    context: ``(text, href, onclick, in_list_text, in_list_subtitle,
    in_outer_table)``."""
    out = []
    stack = [(parse(html), False, False, False)]
    while stack:
        node, list_text, subtitle, outer = stack.pop()
        if node.tag == "a":
            out.append((node.text(), node.attrs.get("href"), node.attrs.get("onclick"), list_text, subtitle, outer))
        list_text = list_text or (node.tag == "td" and node.has_class("listText"))
        subtitle = subtitle or (outer and node.tag == "span" and node.has_class("listSubtitle"))
        outer = outer or node.attrs.get("id") == "outerTable"
        stack.extend((child, list_text, subtitle, outer) for child in reversed(node.elements()))
    return out
