"""Visible text of HTML pages as a browser would lay it out.

A tree builder adds the end tags that HTML lets authors leave out and drops
what a reader never sees. The renderer then starts a line for every block,
keeps a blank line between paragraphs, marks list items, keeps preformatted
text as it is, and pads table cells so that columns line up.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object datalist audio video canvas desc metadata defs "
             "annotation annotation-xml".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set("html body div section article aside header footer nav main address li dt dd tr caption "
                      "figcaption fieldset form legend details summary center thead tbody tfoot option".split())
# An opening tag ends these open elements, up to the nearest of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})} | {
            part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
CELLS = {"td", "th"}
# Columns are lined up only to this width, so that padding stays in proportion to the page.
WIDEST = 40
# The most columns or rows that one cell spans.
MOST_SPANNED = 100
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)


def number(value: str | None, default: int = 1) -> int:
    return int(value) if re.fullmatch(r"-?\d{1,9}", value or "", re.A) else default


@dataclass
class Node:
    """An element, its children (elements and texts) and whether it shows.

    ``visible`` is None where the element does not say; its parent decides.
    """

    tag: str
    shown: bool = True
    visible: bool | None = None
    start: int = 1
    spans: tuple[int, int] = (1, 1)
    children: list = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; ``open`` holds the elements not yet ended."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        named = dict(attributes)
        if tag in BLOCKS and tag not in ENDS:
            self.end({"p"}, {"table", "td", "th", "li", "div"})
        elif tag in ENDS:
            self.end(*ENDS[tag])
        if tag not in HIDDEN and self.open[-1].tag == "head" and tag not in VOID:
            self.open.pop()
        style = named.get("style") or ""
        shown = tag not in HIDDEN and "hidden" not in named and not _UNSEEN.search(style)
        said = _VISIBILITY.findall(style)
        spans = tuple(min(max(number(named.get(way)), 1), MOST_SPANNED) for way in ("colspan", "rowspan"))
        node = Node(tag, shown, said[-1].lower() == "visible" if said else None, number(named.get("start")), spans)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self.end({tag}, CELLS | {"table"} if tag not in CELLS | {"table", "tr", "body", "html"} else {"table"} - {tag},
                 innermost=True)

    def end(self, tags: set[str], within: set[str], innermost: bool = False) -> None:
        """End the outermost (or ``innermost``) open element among ``tags`` that
        no element of ``within`` separates from here, and all inside it."""
        at = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                at = i
                if innermost:
                    break
            elif self.open[i].tag in within:
                break
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Page:
    """Lines of rendered text; white space folds except in preformatted parts."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap, self.begun, self.filled = 0, False, False

    def text(self, data: str, keep: bool) -> None:
        if keep:
            first, *rest = data.split("\n")
            self.put(first)
            for line in rest:
                self.end_line()
                self.add(line)
            return
        words = data.split()
        if data[:1].isspace() and self.line and self.line[-1][-1] != " ":
            self.add(" ")
        if words:
            self.put(" ".join(words) + (" " if data[-1].isspace() else ""))

    def put(self, words: str) -> None:
        if self.gap and self.begun:
            for _ in range(self.gap - (not self.filled)):
                self.end_line()
        self.gap = 0
        self.add(words)

    def add(self, words: str) -> None:
        if words:
            self.line.append(words)
            self.begun = True
            self.filled = self.filled or not words.isspace()

    def end_line(self) -> None:
        self.lines.append("".join(self.line))
        self.line, self.filled = [], False

    def block(self, spaced: bool) -> None:
        """The next text starts a line, after a blank one if ``spaced``."""
        if self.filled or self.gap:
            self.gap = max(self.gap, 2 if spaced else 1)

    def result(self) -> str:
        return "\n".join(line.rstrip() for line in [*self.lines, "".join(self.line)]).strip("\n")


def render(root: Node) -> str:
    """The text of a tree. Nested elements are walked without recursion, so a
    page may nest to any depth; tables are laid out from the inside out."""
    page, stack = Page(), [(root, iter(root.children), True)]
    pages: list[tuple[Page, list[list[Cell]]]] = []
    keep, depth, counters = 0, 0, []
    while stack:
        node, children, visible = stack[-1]
        child = next(children, None)
        if isinstance(child, str):
            if visible and (node.tag not in ("table", "tr", "thead", "tbody", "tfoot") or child.strip()):
                page.text(child, keep > 0)
            continue
        if child is not None:
            if not child.shown:
                continue
            tag, seen = child.tag, visible if child.visible is None else child.visible
            if tag == "br":
                page.put("")
                page.end_line()
            elif tag == "table":
                page.block(True)
                pages.append((page, []))
            elif tag == "tr" and pages:
                pages[-1][1].append([])
            elif tag in CELLS and pages:
                page = Page()
            elif tag in BLOCKS:
                page.block(tag in SPACED and not (tag in ("ul", "ol") and depth))
            if tag in ("ul", "ol"):
                depth += 1
                counters.append(child.start if tag == "ol" else None)
            elif tag == "li":
                at = counters[-1] if counters else None
                if seen:
                    page.put("  " * (max(depth, 1) - 1) + ("- " if at is None else f"{at}. "))
                if at is not None:
                    counters[-1] += 1
            keep += tag == "pre"
            stack.append((child, iter(child.children), seen))
            continue
        stack.pop()
        tag = node.tag
        keep -= tag == "pre"
        if tag in ("ul", "ol"):
            depth -= 1
            counters.pop()
        if tag in CELLS and pages:
            rows = pages[-1][1]
            if not rows:
                rows.append([])
            rows[-1].append((page.result().split("\n"), *node.spans))
            page = pages[-1][0]
        elif tag == "table" and pages:
            page, rows = pages.pop()
            for line in aligned(rows):
                page.block(False)
                page.put(line)
                if not line:
                    page.end_line()
            page.block(True)
        elif tag in BLOCKS and tag != "tr":
            page.block(tag in SPACED and not (tag in ("ul", "ol") and depth))
    return page.result()


# A cell's lines and how many columns and rows it spans.
Cell = tuple[list[str], int, int]


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table whose cells start where their column does.

    A column is as wide as its widest cell that spans no other, up to
    ``WIDEST``. Cells keep their lines; a cell that spans rows stands in the
    first and leaves its columns free in the others.
    """
    placed, taken, widths = [], {}, {}
    for row in rows:
        column, cells = 0, []
        for lines, wide, high in row:
            while taken.get(column):
                column += 1
            cells.append((column, lines))
            if wide == 1:
                widths[column] = min(max(widths.get(column, 0), *map(len, lines)), WIDEST)
            for own in range(column, column + wide):
                taken[own] = high
            column += wide
        taken = {own: left - 1 for own, left in taken.items() if left > 1}
        placed.append(cells)
    starts, start = {}, 0
    for column in range(max((column for cells in placed for column, _ in cells), default=-1) + 1):
        starts[column] = start
        start += widths[column] + 2 if widths.get(column) else 0
    out = []
    for cells in placed:
        if not any(any(lines) for _, lines in cells):
            continue
        for k in range(max(len(lines) for _, lines in cells)):
            line, end = [], 0
            for column, lines in cells:
                if k < len(lines) and lines[k]:
                    gap = max(starts[column] - end, 2 if end else 0)
                    line += [" " * gap, lines[k]]
                    end += gap + len(lines[k])
            out.append("".join(line))
    return out


def visible_text(html: str) -> str:
    """All text of a page that a reader sees."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def page_text(html: Column | str) -> Column:
    """The visible text of ``html``; null gives null, an empty page ``''``."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text, na_action="ignore")

    return extract(html)
