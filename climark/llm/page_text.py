"""Visible text of web pages, laid out as a browser would."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from climark.llm.columns import chunks

HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "audio", "video", "canvas", "svg", "datalist", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Blank lines around a block.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "blockquote", "pre", "table", "figure", "hr"}
BLOCKS = SPACED | {
    *("html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address", "form"),
    *("fieldset", "li", "dt", "dd", "tr", "caption", "figcaption", "details", "summary", "option"),
}
# A start tag ends these open elements, unless one of the second set is nearer.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
} | {tag: ({"tr", "td", "th", "thead", "tbody", "tfoot"}, {"table"}) for tag in ("thead", "tbody", "tfoot")}
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
WHITE_SPACE = re.compile(r"[ \t\n\r\f]+")


# Columns that a cell spans at most.
WIDEST_SPAN = 1000


class Element:
    """A node of the tree: its tag, attributes, and children in order (elements and texts).

    ``shown`` is the text of a table cell or caption, once it is rendered.
    """

    __slots__ = ("tag", "attributes", "children", "shown")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children, self.shown = tag, attributes, [], ""

    def number(self, name: str, default: int) -> int:
        """The value of a numeric attribute."""
        digits = re.match(r"\s*(-?[0-9]{1,9})", self.attributes.get(name) or "")
        return int(digits[1]) if digits else default

    def visible(self) -> bool:
        a = self.attributes
        return self.tag not in HIDDEN and "hidden" not in a and not INVISIBLE.search(a.get("style") or "")


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing elements whose end tags are left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str], limits: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in limits:
                return
            if self.open[i].tag in tags:
                del self.open[i:]
                if tags == {"p"}:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "div", "table", "button"})
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        elif self.open[-1].tag == "head" and tag not in HIDDEN | VOID:
            self.open.pop()
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as the comment that browsers take it for, whatever it holds."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].children.append(data)


class Layout:
    """Collects lines of text with the white space that blocks ask for."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", 0

    def text(self, data: str) -> None:
        data = WHITE_SPACE.sub(" ", data)
        if not self.line or self.line[-1] in " \n":
            data = data.lstrip(" ")
        self.line += data

    def block(self, blank: bool) -> None:
        """End the line; with ``blank``, the next one stands after an empty line."""
        if self.line.strip():
            self.lines += [""] * bool(self.gap and self.lines)
            self.lines.append(self.line.rstrip(" "))
            self.gap = 0
        self.line = ""
        self.gap |= blank

    def result(self) -> str:
        self.block(False)
        return "\n".join(self.lines)


def _table_parts(table: Element) -> tuple[list[str], list[list[tuple[str, int]]], list[tuple[Element | str, Element]]]:
    """Captions of a table, texts of its cells and the columns they span row by row, and all that stands beside cells, with its parent.

    Cells are found through any elements around them, but not in tables inside; those without a row share one.
    """
    parents: dict[int, Element] = {}
    holders: set[int] = set()
    waiting = [table]
    while waiting:
        node = waiting.pop()
        for child in node.children:
            if not isinstance(child, Element) or not child.visible() or child.tag == "table":
                continue
            if child.tag not in ("td", "th", "caption"):
                parents[id(child)] = node
                waiting.append(child)
                continue
            above: Element | None = node
            while above and id(above) not in holders:
                holders.add(id(above))
                above = parents.get(id(above))

    captions, rows, beside = [], [[]], []
    steps: list[tuple[Element | str | None, Element]] = [(c, table) for c in reversed(table.children)]
    while steps:
        node, parent = steps.pop()
        if node is None:
            rows.append([])
        elif isinstance(node, str):
            if node.strip():
                beside.append((node, parent))
        elif not node.visible():
            continue
        elif node.tag == "caption":
            captions.append(node.shown)
        elif node.tag in ("td", "th"):
            rows[-1].append((node.shown, min(max(1, node.number("colspan", 1)), WIDEST_SPAN)))
        elif id(node) in holders:
            if node.tag in ("tr", "thead", "tbody", "tfoot"):
                rows.append([])
                steps.append((None, node))
            steps += [(c, node) for c in reversed(node.children)]
        else:
            beside.append((node, parent))
    return captions, [row for row in rows if row], beside


def _aligned(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Lines of a table with columns of even width; a cell of several lines takes as many."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for cell, span in row:
            if span == 1:
                widths[at] = max([widths.get(at, 0), *map(len, cell.split("\n"))])
            at += span
    lines = []
    for row in rows:
        cells = [(cell.split("\n"), span) for cell, span in row]
        for n in range(max(len(c) for c, _ in cells)):
            parts, at = [], 0
            for c, span in cells:
                width = sum(widths.get(i, 0) for i in range(at, at + span)) + 3 * (span - 1)
                parts.append((c[n] if n < len(c) else "").ljust(width))
                at += span
            lines.append(" | ".join(parts).rstrip())
    return lines


def render(root: Element) -> str:
    """Visible text under an element."""
    out = Layout()
    # Elements are entered and left from a list of steps, so nesting of any depth is fine.
    # The last part tells whether white space counts, as everywhere within ``pre``.
    steps: list[tuple[str, Element | str, Element, bool]] = [("enter", child, root, root.tag == "pre") for child in reversed(root.children)]
    counters: dict[int, int] = {}
    while steps:
        step, node, parent, exact = steps.pop()
        if isinstance(node, str):
            if exact:
                out.line += node
            else:
                out.text(node)
            continue
        if step == "leave":
            out.block(node.tag in SPACED)
            continue
        if not node.visible():
            continue
        if node.tag == "br":
            out.line += "\n" if out.line else ""
            continue
        if node.tag == "img":
            out.text(node.attributes.get("alt") or "")
            continue
        if node.tag in BLOCKS:
            if not (node.tag not in ("li",) and re.fullmatch(r"(?:- |\d+\. )", out.line)):
                out.block(node.tag in SPACED and parent.tag != "li")
            steps.append(("leave", node, parent, exact))
        if node.tag == "table":
            captions, rows, beside = _table_parts(node)
            for line in [*captions, *_aligned(rows)]:
                out.line = line
                out.block(False)
            # What a broken page puts between cells is shown before the next block.
            for child, parent in reversed(beside):
                steps += [("enter", " ", node, False), ("enter", child, parent, exact)]
            continue
        if node.tag == "li":
            counters[id(parent)] = node.number("value", counters.get(id(parent), parent.number("start", 1) - 1) + 1)
            out.line = f"{counters[id(parent)]}. " if parent.tag == "ol" else "- "
        steps += [("enter", child, node, exact or node.tag == "pre") for child in reversed(node.children)]
    return out.result()


def page_text(html: str | None) -> str:
    """Visible text of one page; an empty or missing page has none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    cells, waiting = [], [builder.root]
    while waiting:
        node = waiting.pop()
        cells += [node] * (node.tag in ("td", "th", "caption"))
        waiting += [c for c in node.children if isinstance(c, Element)]
    for cell in reversed(cells):  # those inside others come first, so tables may be nested to any depth
        cell.shown = render(cell)
    return render(builder.root)


def extract_text(pages: DataFrame) -> DataFrame:
    """Visible text of every whole page of ``pages`` (page_id, url, html), as page_id, url and text.

    Scripts, styles, metadata and hidden elements are left out.  Blocks stand on lines of
    their own, list items have marks, and table cells are aligned.  One row per input row,
    repeated ones included; a null or empty page gives an empty text, and broken markup what can be read of it.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            texts = pa.array(map(page_text, part.column("html").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")
