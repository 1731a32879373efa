"""Render HTML as plain text, laid out as a reader sees it.

A tree builder closes the tags that authors leave open; hidden elements are dropped; everything else is
written with blank lines between blocks, marked and indented lists, and tables in aligned columns.
"""

from __future__ import annotations

import re
from html import unescape
from textwrap import wrap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import ship_package

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that show nothing.
UNSEEN = set("head script style template noscript title meta link datalist audio video canvas iframe object svg math".split())
#: Blocks with a blank line around them, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
BLOCKS = SPACED | set("html body div section article header footer nav main aside address li dt dd tr td th thead tbody tfoot "
                      "caption form legend figcaption details summary center option".split())
CELLS = {"td", "th"}
SECTION_ENDS = set("thead tbody tfoot tr td th caption".split())
#: An opening tag closes an open element of these, unless a boundary lies between.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": CELLS, "th": CELLS, "option": {"option"},
               "thead": SECTION_ENDS, "tbody": SECTION_ENDS, "tfoot": SECTION_ENDS, "body": {"head"}}
BOUNDARY = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select", "datalist"}}
TABLE, TABLE_PARTS = {"table"}, set("table tr tbody thead tfoot".split())
PARAGRAPH, PARAGRAPH_BOUNDARY = {"p"}, set("table td th li button".split())
HEAD, BODY = {"head"}, {"body"}
#: Comments, tags (slash, name, attributes), other markup, and markup that the end of the page cuts short.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)([^>=]*+(?:=(?:\s*+(?:"[^"]*"|'[^']*'))?+[^>=]*+)*+)>
    |<[!?/][^>]*+>|<(?:[a-zA-Z!?]|/[^>])[^>]*+\Z""", re.S | re.X)
#: The attributes that change what is shown.
USED_ATTRIBUTES = re.compile("hidden|style|start|colspan|rowspan|open", re.I)
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*+)))?""")
#: Elements whose content holds no tags, with their ends.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in "script style title textarea iframe xmp noembed noframes".split()}
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
#: White space that is not already a single space.
SPACES = re.compile(r"[\t\n\r\f][ \t\n\r\f]*+| [ \t\n\r\f]++")
#: Deeper elements become children of the element at this depth, as browsers do.
DEEPEST = 150
#: Cells before the last column are wrapped at this width.  Only a longer word makes a column wider, and none wider than
#: the second number.
WRAP, WIDEST = 60, 240
#: Most columns and rows that a cell spans, by the HTML standard.
SPANS = {"colspan": 1000, "rowspan": 65534}
BREAK = "\0"


class Element:
    __slots__ = ("tag", "hidden", "attributes", "children")

    def __init__(self, tag: str, attributes: dict | None = None):
        a = self.attributes = attributes or {}
        self.tag, self.children = tag, []
        self.hidden = tag in UNSEEN or tag == "dialog" and "open" not in a or bool(a) and ("hidden" in a or bool(HIDDEN_STYLE.search(a.get("style", ""))))


def _attributes(text: str) -> dict[str, str]:
    """Attributes by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


class TreeBuilder:
    """Builds the element tree of a page below ``root``."""

    def __init__(self, html: str):
        self.root = Element("html")
        self.open = [self.root]
        at = 0
        while markup := MARKUP.search(html, at):
            self._text(html[at:markup.start()])
            at = markup.end()
            slash, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if slash:
                self._end(tag)
                continue
            self._start(tag, _attributes(attributes) if USED_ATTRIBUTES.search(attributes) else None)
            if tag in RAW:
                end = RAW[tag].search(html, at).start()
                self._text(html[at:end], tag in ("title", "textarea"))
                at = end
        self._text(html[at:])

    def _close(self, tags: set[str], boundary: set[str]) -> None:
        """Close the outermost open element of ``tags`` inside the nearest boundary."""
        at = None
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag in boundary:
                break
            if tag in tags:
                at = i
        if at:
            del self.open[at:]

    def _start(self, tag: str, attributes: dict[str, str] | None) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._close(PARAGRAPH, PARAGRAPH_BOUNDARY)
            self._close(HEAD, BODY)
        if tag in IMPLIED_END:
            self._close(IMPLIED_END[tag], BOUNDARY.get(tag, TABLE))
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < DEEPEST:
            self.open.append(element)

    def _end(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Element("br"))
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in ("table", "td", "th") and tag not in TABLE_PARTS:
                return

    def _text(self, text: str, references: bool = True) -> None:
        if text:
            text = unescape(text) if references and "&" in text else text
            self.open[-1].children.append(text.replace(BREAK, ""))


def _lines(element: Element, depth: int = 0) -> list[str]:
    """The lines of a block; an empty string is the margin of a block, also at either end."""
    if element.tag == "table":
        return _table(element)
    if element.tag == "details" and "open" not in element.attributes:
        element.children = [c for c in element.children if isinstance(c, Element) and c.tag == "summary"][:1]
    keep = element.tag in ("pre", "textarea")
    out: list[str] = []
    run: list[str] = []
    number = int(element.attributes["start"]) if re.fullmatch(r"-?\d{1,9}", element.attributes.get("start") or "") else 1

    def add(lines: list[str]) -> None:
        for line in lines:
            if line or out and out[-1] or not out:
                out.append(line)

    def flush() -> None:
        text = "".join(run)
        run.clear()
        if keep:
            out.extend(line or " " for line in text.replace(BREAK, "\n").strip("\n").split("\n"))
        elif text.strip(" \t\n\r\f"):
            out.extend(SPACES.sub(" ", line).strip(" ") for line in text.strip(" \t\n\r\f" + BREAK).split(BREAK))

    def visit(node: Element) -> None:
        nonlocal number
        for child in node.children:
            if isinstance(child, str):
                run.append(child)
            elif child.hidden:
                continue
            elif child.tag == "br":
                run.append(BREAK)
            elif child.tag in BLOCKS:
                flush()
                lines = _lines(child)
                if child.tag == "li":
                    mark = f"{number}. " if element.tag == "ol" else "- "
                    number += 1
                    lines = [(" " * len(mark) if i else mark) + x if x else x for i, x in enumerate(_trimmed(lines))]
                elif child.tag in ("dd", "blockquote"):
                    lines = ["  " + x if x else x for x in _trimmed(lines)]
                inner = element.tag == "li" and child.tag in ("ul", "ol")
                add(_trimmed(lines) if inner else ["", *lines, ""] if lines and child.tag in SPACED else lines)
            else:
                visit(child)

    visit(element)
    flush()
    return out if any(out) else []


def _trimmed(lines: list[str]) -> list[str]:
    """``lines`` without the margins at both ends."""
    a, b = 0, len(lines)
    while a < b and not lines[a]:
        a += 1
    while a < b and not lines[b - 1]:
        b -= 1
    return lines[a:b]


def _span(cell: Element, name: str) -> int:
    digits = re.fullmatch(r"\s*0*([0-9]+).*", cell.attributes.get(name) or "1", re.S)
    return max(1, SPANS[name] if len(digits[1]) > 5 else min(int(digits[1]), SPANS[name])) if digits else 1


def _wrapped(lines: list[str]) -> list[str]:
    return [part for line in lines for part in (wrap(line, WRAP, break_long_words=False, break_on_hyphens=False) if len(line) > WRAP else [line])]


def _table(table: Element) -> list[str]:
    """Rows with their cells in aligned columns; what stands outside of cells comes first."""
    rows: list[list[list[str]]] = []
    outside = Element("div")
    taken: dict[int, int] = {}  # the last row that a cell from above fills, by column

    def walk(node: Element) -> None:
        for child in node.children:
            if isinstance(child, str) or not child.hidden and child.tag not in ("tr", "td", "th", "thead", "tbody", "tfoot", "colgroup"):
                outside.children.append(child)
            elif child.hidden:
                continue
            elif child.tag in ("td", "th"):
                if node.tag != "tr" and not rows:
                    rows.append([])
                row, last = rows[-1], len(rows) - 2 + _span(child, "rowspan")
                while taken.get(len(row), -1) >= len(rows) - 1:
                    row.append([])
                if last >= len(rows):
                    taken.update((len(row) + i, last) for i in range(_span(child, "colspan")))
                row.append(_trimmed(_lines(child)))
                row.extend([] for _ in range(_span(child, "colspan") - 1))
            else:
                if child.tag == "tr":
                    rows.append([])
                walk(child)

    walk(table)
    width = [0] * max(map(len, rows), default=0)
    for row in rows:
        row[:-1] = map(_wrapped, row[:-1])
        for i, cell in enumerate(row):
            width[i] = min(WIDEST, max([width[i], *map(len, cell)]))
    out = _lines(outside)
    for row in rows:
        for at in range(max(map(len, row), default=0)):
            out.append("  ".join((cell[at] if at < len(cell) else "").ljust(width[i]) for i, cell in enumerate(row)).rstrip())
    return out


def html_to_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages give an empty text."""
    return "\n".join(line.rstrip(" ") for line in _trimmed(_lines(TreeBuilder(html or "").root)))


def _texts(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"page_id": batch.column(0), "text": pa.array([html_to_text(h.as_py()) for h in batch.column(1)], pa.string())})


def render_pages(pages: DataFrame) -> DataFrame:
    """``page_id, text`` of every row of ``pages(page_id, html)``, repeats and null ids included."""
    ship_package(pages.sparkSession)
    return pages.select(F.col("page_id").cast("long"), F.col("html").cast("string")).mapInArrow(_texts, "page_id long, text string")
