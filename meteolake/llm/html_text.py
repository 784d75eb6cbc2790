"""Visible text of web pages, laid out as a browser would show it.

A tree of elements is built first, with the end tags that HTML lets authors leave out. The tree is
then rendered: hidden parts are dropped, blocks stand apart, list items carry their marks, and
the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "svg", "canvas", "audio", "video", "datalist"}
#: Blocks with an empty line before and after them, and blocks that only begin a line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "caption", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer", "form",
    "header", "html", "legend", "li", "main", "nav", "search", "section", "summary", "tbody", "td", "tfoot", "th", "thead", "tr",
}
#: A start tag ends open elements of these kinds, up to the nearest element of the second set.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
#: What may stand in a head. Any other start tag ends it, and so does text outside these.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
_HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
#: Visible elements nested deeper add their text to the element around them, without a layout of their own.
MAX_DEPTH = 200
#: Columns are padded as long as that adds at most so many spaces for each character of the table.
PADDING = 20


@dataclass
class Element:
    tag: str
    hidden: bool = False
    start: int = 1
    span: int = 1
    chosen: bool = False
    inside: list[Element | str] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Builds the element tree of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("html")]
        self.tags = Counter()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end goes on to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        ended, within = ENDED_BY.get(tag, (set(), set()))
        if tag in BLOCKS:
            ended, within = ended | {"p"}, within | {"td", "th", "li", "div", "body", "table"} - ended
        self._end(ended, within)
        given = dict(attrs)
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or bool(_HIDING.search(given.get("style") or ""))
        start, span = given.get("start") or "", given.get("colspan") or ""
        element = Element(
            tag,
            hidden or tag in UNSEEN,
            int(start) if re.fullmatch(r"-?\d{1,9}", start, re.A) else 1,
            max(1, int(span)) if re.fullmatch(r"\d{1,3}", span, re.A) else 1,
            "selected" in given or "multiple" in given,
        )
        around = self.open[-1].inside
        if len(self.open) < MAX_DEPTH or element.hidden or tag in VOID:
            around.append(element)
        else:
            if tag in BLOCKS:
                around.append(Element(tag))
            element.inside = around
        if tag not in VOID:
            self.open.append(element)
            self.tags[tag] += 1

    def _close(self, place: int) -> None:
        """Close the open elements from a place on."""
        self.tags.subtract(e.tag for e in self.open[place:])
        del self.open[place:]

    def _end_head(self) -> None:
        """Close an open head, unless one of its own elements is open."""
        if self.open[-1].tag == "head":
            self._close(-1)

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost open element of these kinds below the nearest limit."""
        place = None
        if not any(self.tags[t] for t in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in within:
                break
            if self.open[k].tag in tags:
                place = k
        if place:
            self._close(place)

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self._close(k)
                return
            if self.open[k].tag in ("td", "th", "table") and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\r\n\f"):
            self._end_head()
        self.open[-1].inside.append(data)


class _Lines:
    """Lines of text in the making."""

    def __init__(self) -> None:
        self.lines, self.line, self.gap = [], "", False

    def text(self, data: str, kept: bool) -> None:
        if kept:
            first, *rest = data.split("\n")
            self._add(first)
            for more in rest:
                self.lines.append(self.line)
                self.line = more
            return
        words = re.sub(r"[ \t\r\n\f]+", " ", data)
        self._add(words.lstrip(" ") if not self.line or self.line.endswith(" ") else words)

    def _add(self, text: str) -> None:
        if text and self.gap and not self.line:
            if self.lines:
                self.lines.append("")
            self.gap = False
        self.line += text

    def end(self, spaced: bool = False) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip(" "))
        self.line = ""
        self.gap |= spaced

    def block(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Add finished lines, each indented."""
        self.end()
        for k, line in enumerate(lines):
            self._add((rest if k else first) + line if line or not k else "")
            self.lines.append(self.line.rstrip(" "))
            self.line = ""


def _render(element: Element, out: _Lines, kept: bool = False) -> None:
    number = element.start
    for part in element.inside:
        if isinstance(part, str):
            out.text(part, kept)
        elif part.hidden:
            continue
        elif part.tag == "br":
            out.lines.append(out.line.rstrip(" "))
            out.line = ""
        elif part.tag == "select":
            options = list(_options(part))
            chosen = options if part.chosen else [o for o in options if o.chosen][-1:] or options[:1]
            for option in chosen:
                out.text(" ", False)
                _render(option, out)
        elif part.tag == "table":
            out.end(True)
            out.block(_table(part))
            out.end(True)
        elif part.tag == "li":
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            out.block(_lines(part) or [""], mark, " " * len(mark))
        else:
            spaced = part.tag in SPACED and not (part.tag in ("ul", "ol") and element.tag == "li")
            if part.tag in BLOCKS:
                out.end(spaced)
            _render(part, out, kept or part.tag in ("pre", "textarea"))
            if part.tag in BLOCKS:
                out.end(spaced)


def _options(element: Element) -> Iterator[Element]:
    for part in element.inside:
        if isinstance(part, Element) and not part.hidden:
            yield from [part] if part.tag == "option" else _options(part)


def _lines(element: Element) -> list[str]:
    out = _Lines()
    _render(element, out)
    out.end()
    return out.lines


def _rows(element: Element) -> Iterator[list[Element] | Element]:
    """The rows of a table as lists of cells; other content, such as a caption, as it is."""
    for part in element.inside:
        if isinstance(part, str):
            if part.strip():
                yield Element("div", inside=[part])
        elif part.hidden:
            continue
        elif part.tag in ("thead", "tbody", "tfoot"):
            yield from _rows(part)
        elif part.tag == "tr":
            cells = [c if isinstance(c, Element) else Element("td", inside=[c]) for c in part.inside if isinstance(c, Element) or c.strip()]
            yield [c for c in cells if not c.hidden]
        else:
            yield part


def _table(element: Element) -> list[str]:
    """The lines of a table; a cell that spans columns takes their width."""
    rows, widths, text, height = [], Counter(), 0, 0
    for row in _rows(element):
        if not isinstance(row, list):
            rows.append(_lines(Element("div", inside=[row])))
            continue
        cells, column = [], 0
        for cell in row:
            lines = _lines(cell)
            text += sum(map(len, lines))
            if cell.span == 1:
                widths[column] = max(widths[column], *map(len, lines or [""]), 0)
            cells.append((lines, range(column, column + cell.span)))
            column += cell.span
        rows.append(cells)
        height += max([1, *(len(lines) for lines, _ in cells)])
    if height * widths.total() > PADDING * text + 10_000:
        widths.clear()
    out = []
    for row in rows:
        if not row or isinstance(row[0], str):
            out += row
            continue
        for k in range(max(1, *(len(lines) for lines, _ in row))):
            cells = [(lines[k] if k < len(lines) else "").ljust(sum(widths[c] + 2 for c in columns) - 2) for lines, columns in row]
            out.append("  ".join(cells).rstrip(" "))
    return out


def page_text(html: str) -> str:
    """All visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_lines(builder.open[0])).strip("\n")


def visible_text(html: Column | str) -> Column:
    """The visible text of a page; empty for null, empty and textless pages."""

    @F.arrow_udf("string")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array((page_text(p.as_py() or "") for p in pages), pa.string())

    return render(html)
