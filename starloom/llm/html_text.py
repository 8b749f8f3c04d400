"""Visible text of HTML pages, laid out as a reader sees it.

A tree builder closes elements that the page leaves open. Each element is laid out when
it closes, so a page of any depth needs no recursion: inline text flows together, blocks
start on lines of their own, list items get markers and table cells line up in columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?[a-zA-Z](?:[^>\"']++|\"[^\"]*\"|'[^']*'){0,400}+>|[^<]+|<", re.S)
TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: Deeper elements become siblings, as in browsers; a table has at most so many columns.
MOST_OPEN, MOST_COLUMNS = 512, 1000

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noframes iframe xmp".split())
HIDDEN = frozenset("head script style template title noscript noframes iframe datalist object".split())
#: Elements that may stand in a head; any other start tag, and any text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
BLANK = " \t\n\f\r"
#: Drawings and formulas have rules of their own: parts that only describe or define aren't shown.
DRAWN = frozenset(["svg", "math"])
UNDRAWN = frozenset(
    "annotation annotation-xml defs desc metadata symbol clippath mask pattern marker".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
BLOCK = SPACED | frozenset(
    "html body address article aside details dialog dd div dt fieldset figcaption footer form header hgroup"
    " legend li main nav section summary caption thead tbody tfoot tr option select".split()
)
CELLS = frozenset(["td", "th"])
ROWS = CELLS | {"tr"}
SECTIONS = ROWS | {"thead", "tbody", "tfoot", "caption"}
#: Open elements that a start tag closes, and the elements that shield those outside of them.
CLOSED_BY = (
    {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
    | {"option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, set())}
    | {cell: (CELLS, {"table", "tr"}) for cell in CELLS}
    | {"tr": (ROWS | {"caption"}, {"table"})}
    | {part: (SECTIONS, {"table"}) for part in ("thead", "tbody", "tfoot")}
)
NO_BREAK_SPACE, SPACE, BREAK = "\xa0", "\x01", "\x02"
KEPT_SPACES = str.maketrans({" ": SPACE, "\t": SPACE * 4, "\n": BREAK, "\r": None})
CONTROL = re.compile(r"[\x00-\x08\x0b\x0e-\x1f]")


@dataclass
class Block:
    """Laid-out lines, and whether a blank line parts them from their neighbours."""

    text: str
    spaced: bool


@dataclass
class Cell:
    """Text of a table cell and the columns and rows that it covers."""

    text: str
    columns: int = 1
    rows: int = 1


@dataclass
class Element:
    """An open element; ``veiled`` ones take up room without being seen."""

    tag: str
    hidden: bool = False
    veiled: bool = False
    drawn: bool = False
    number: int = 1
    spans: tuple[int, int] = (1, 1)
    parts: list = field(default_factory=list)
    rows: list = field(default_factory=list)


def _flow(parts: list) -> str:
    """Join inline text and blocks into lines."""
    blocks, inline = [], []
    for part in [*parts, Block("", False)]:
        if isinstance(part, str):
            inline.append(part)
            continue
        if inline:
            words = " ".join("".join(inline).replace(NO_BREAK_SPACE, SPACE).split())
            lines = [line.strip(" ") for line in words.split(BREAK)]
            blocks.append(Block("\n".join(lines).replace(SPACE, " ").strip("\n"), False))
            inline = []
        blocks.append(part)
    shown = [b for b in blocks if b.text.strip()]
    gaps = ["\n\n" if a.spaced or b.spaced else "\n" for a, b in zip(shown, shown[1:])]
    return "".join(b.text + gap for b, gap in zip(shown, [*gaps, ""]))


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """First column, number of columns and lines of the cells in each row.

    A cell that reaches down from a row above keeps its columns there, without text.
    """
    taken: dict[int, int] = {}  # column: rows that a cell above still covers
    placed = []
    for row in rows:
        at, cells, below = 0, [], {column: left - 1 for column, left in taken.items() if left > 1}
        for cell in row:
            while at in taken:
                cells.append((at, 1, [""]))
                at += 1
            wide = 1
            while wide < min(cell.columns, MOST_COLUMNS - at) and at + wide not in taken:
                wide += 1
            cells.append((at, wide, cell.text.split("\n")))
            if cell.rows > 1:
                below |= dict.fromkeys(range(at, at + wide), cell.rows - 1)
            at += wide
        placed.append(cells)
        taken = below
    return placed


def _aligned(rows: list[list[Cell]]) -> str:
    """Cells of a table as columns of equal width; further lines of a cell stand below its first."""
    placed = _placed(rows)
    widths = [0] * max((at + wide for row in placed for at, wide, _ in row), default=0)
    for single in (True, False):  # a cell over several columns only widens the last, if it must
        for at, wide, lines in (cell for row in placed for cell in row if (cell[1] == 1) == single):
            spare = sum(widths[at : at + wide - 1]) + 3 * (wide - 1)
            widths[at + wide - 1] = max(widths[at + wide - 1], max(map(len, lines)) - spare)
    lines = []
    for row in placed:
        for number in range(max((len(text) for _, _, text in row), default=0)):
            cells = [
                (text[number] if number < len(text) else "").ljust(sum(widths[at : at + wide]) + 3 * (wide - 1))
                for at, wide, text in row
            ]
            lines.append(" | ".join(cells).rstrip())
    return "\n".join(lines)


def _count(text: str | None, most: int) -> int:
    """A whole number from 1 to ``most`` in an attribute, else 1."""
    return min(max(int(text), 1), most) if text and re.fullmatch(r"[0-9]{1,9}", text) else 1


class Page:
    """Open elements of a page, the innermost last."""

    def __init__(self):
        self.open = [Element("html")]

    def start(self, tag: str, attributes: str) -> None:
        given = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_last()
        closes, shields = CLOSED_BY.get(tag, (set(), set()))
        if tag in BLOCK and tag not in CLOSED_BY:
            closes, shields = {"p"}, {"td", "th", "li", "table", "button", "object"}
        self.close(closes, shields)
        style = given.get("style", "")
        hidden = "hidden" in given or tag in HIDDEN or bool(NOT_DISPLAYED.search(style))
        visibility = VISIBILITY.search(style)
        veiled = visibility[1].lower() != "visible" if visibility else self.open[-1].veiled
        drawn = tag in DRAWN or self.open[-1].drawn and tag != "foreignobject"
        hidden = hidden or self.open[-1].hidden or drawn and tag in UNDRAWN
        if tag == "br":
            self.text(BREAK)
        elif tag == "hr":
            self.open[-1].parts.append(Block("" if veiled else "---", True))
        elif tag == "img" and not hidden and not veiled:
            self.text(unescape(given.get("alt", "")))
        elif tag not in VOID:
            first = given.get("start", "1")
            first = int(first) if re.fullmatch(r"[0-9]{1,9}", first) else 1
            spans = _count(given.get("colspan"), MOST_COLUMNS), _count(given.get("rowspan"), 65534)
            if len(self.open) >= MOST_OPEN:
                self.close_last()
            self.open.append(Element(tag, hidden, veiled, drawn, first, spans))
            if drawn and attributes.endswith("/"):
                self.close_last()

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip(BLANK):
            self.close_last()
        if not self.open[-1].hidden and not self.open[-1].veiled:
            self.open[-1].parts.append(text)

    def close(self, tags: set[str], shields: set[str]) -> None:
        """Close the outermost open element among ``tags`` inside of the nearest shield."""
        at = len(self.open)
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in shields:
                break
            if self.open[place].tag in tags:
                at = place
        while len(self.open) > at:
            self.close_last()

    def end(self, tag: str) -> None:
        shields = {"table"} if tag not in ("table", "body", "html") else set()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                while len(self.open) > place:
                    self.close_last()
                return
            if self.open[place].tag in shields:
                return

    def close_last(self) -> None:
        """Lay out the innermost element and hand it to its parent."""
        own, parent = self.open.pop(), self.open[-1]
        if own.hidden:
            return
        if own.tag in CELLS and any(e.tag == "table" for e in self.open):
            parent.rows.append(Cell(_flow(own.parts), *own.spans))
            return
        if own.tag == "tr" and own.rows:
            parent.rows.append(own.rows)
        elif own.tag != "table":
            parent.rows += own.rows
        if own.tag == "table":
            rows = [row if isinstance(row, list) else [row] for row in own.rows]
            parent.parts.append(Block("\n".join(filter(None, (_flow(own.parts), _aligned(rows)))), True))
        elif own.tag == "li":
            marker = f"{parent.number}. " if parent.tag == "ol" else "- "
            parent.number += 1
            lines = _flow(own.parts).replace("\n", "\n" + " " * len(marker))
            parent.parts.append(Block(marker + lines if lines else "", False))
        elif own.tag == "text" and own.drawn:  # a label of a drawing
            parent.parts += [" ", *own.parts, " "]
        elif own.tag in BLOCK or own.tag in CELLS:
            nested = own.tag in ("ul", "ol") and parent.tag == "li"
            parent.parts.append(Block(_flow(own.parts), own.tag in SPACED and not nested))
        else:
            parent.parts += own.parts


def visible_text(html: str | None) -> str:
    """All text that a page shows. A null or empty page has none; plain text stays as it is,
    but for white space."""
    page, html, at = Page(), CONTROL.sub("", html or ""), 0
    while match := TOKEN.match(html, at):
        token, at = match[0], match.end()
        name = TAG.match(token)
        if token[0] != "<" or token == "<":
            text = unescape(token)
            kept = any(e.tag == "pre" for e in page.open[1:]) if "\n" in text or "  " in text else False
            page.text(text.translate(KEPT_SPACES) if kept else text)
        elif name and token[1] == "/":
            page.end(name[1].lower())
        elif name:
            tag = name[1].lower()
            page.start(tag, token[name.end() : -1])
            if tag in RAW and page.open[-1].tag == tag:
                end = re.compile(rf"</{tag}\b", re.I).search(html, at)
                stop = end.start() if end else len(html)
                page.text(unescape(html[at:stop]))
                at = stop
    while len(page.open) > 1:
        page.close_last()
    return _flow(page.open[0].parts)


def text_of(html: Column) -> Column:
    """Visible text of an HTML column; see ``visible_text``."""

    @F.arrow_udf("string")
    def render(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py()) for page in pages], pa.string())

    return render(html.cast("string"))
