"""The visible text of HTML pages, laid out as a browser would.

A page is parsed into a tree with the end tags that HTML implies. Rendering walks
the tree: hidden elements are left out, white space collapses outside
preformatted text, blocks start new lines, paragraphs and the like are set off by
a blank line, list items get markers and indents, and the cells of a table's rows
are aligned in columns. Formulas and the labels of drawings are part of the line
that they stand in.
"""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from collections.abc import Generator, Iterator
from html import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import python_ready

WRAPPED = 80  # lines of a table cell are wrapped at this many characters if another cell follows

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*+(?:>|\Z)""", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?""")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)
_SPAN = re.compile(r"\s*(\d{1,5})")
_START = re.compile(r"\s*([-+]?\d{1,9})")

_VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title xmp noembed noframes iframe".split())
_UNSEEN = frozenset("head script style template noscript title meta link datalist noembed noframes iframe object audio video canvas".split()) | {
    *(f"svg {t}" for t in "title desc metadata defs symbol clippath mask pattern marker style script".split()),
    *(f"math {t}" for t in ("annotation", "annotation-xml")),
}
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
_BLOCK = _SPACED | frozenset(
    "html body div section article aside header footer nav main address li dt dd tr td th thead tbody tfoot caption form details summary figcaption legend option center".split()
)
_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())  # all that a head can hold
_CELLS, _ROWS = ("td", "th"), ("thead", "tbody", "tfoot")
# Elements inside <svg> and <math> are named "svg text", "math mi" and so on. These show the text right inside them:
_LABELS = frozenset(("svg text", "svg tspan", "svg textpath", "svg a", "math mi", "math mn", "math mo", "math ms", "math mtext"))
_HTML_INSIDE = frozenset(("svg foreignobject", "svg desc", "svg title", "math mi", "math mn", "math mo", "math ms", "math mtext", "math annotation-xml"))
_APART = frozenset(("svg text", "svg foreignobject", "math mtr", "math mtd"))  # drawn at places of their own
# HTML elements that end an <svg> or <math> left open.
_ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
_UNQUOTED_SLASH = re.compile(r"""=\s*[^\s"']+/\Z""")
# Elements that a start tag closes if they are open, and the elements that such a search doesn't leave.
_CLOSES = {
    "li": (("li",), ("ul", "ol")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(_CELLS, (_CELLS, ("table", "tr"))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(_ROWS, (_ROWS, ("table",))),
    "option": (("option",), ("select",)),
}


def _drawn(name: str) -> bool:
    """Whether the children of an element follow the rules of SVG or MathML instead of HTML's."""
    return name in ("svg", "math") or (" " in name and name not in _HTML_INSIDE)


def parse(html: str) -> list:
    """The tree: an element is [tag, attributes, children], a text a string."""
    root = ["", "", []]
    path, at, size = [root], 0, len(html)
    opened: Counter[str] = Counter()

    def leave(i: int) -> None:
        for element in path[i:]:
            opened[element[0]] -= 1
        del path[i:]

    def close(tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        if not any(opened[t] for t in tags):
            return
        for i in range(len(path) - 1, 0, -1):
            if path[i][0] in tags:
                leave(i)
                return
            if path[i][0] in within:
                return

    while at < size:
        tag = _TAG.search(html, at)
        begin = tag.start() if tag else size
        if begin > at:
            if path[-1][0] == "head" and html[at:begin].strip(" \t\n\r\f"):
                leave(-1)
            if not _drawn(path[-1][0]) or path[-1][0] in _LABELS:
                path[-1][2].append(html[at:begin])
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            if html.startswith("<![CDATA[", begin) and _drawn(path[-1][0]):
                end = html.find("]]>", begin)
                at = end + 3 if end >= 0 else size
                if path[-1][0] in _LABELS:
                    path[-1][2].append(escape(html[begin + 9 : end if end >= 0 else size]))
            continue
        name = tag[2].lower()
        if tag[1]:
            close((name, f"svg {name}", f"math {name}"), () if name in ("table", "body", "html") else ("td", "th", "table"))
            continue
        if _drawn(path[-1][0]):
            if name in _ENDS_DRAWING:
                while _drawn(path[-1][0]):
                    leave(-1)
            else:
                name = f"{path[-1][0].split()[0]} {name}"
        if (name in ("svg", "math") or " " in name) and tag[3].endswith("/") and not _UNQUOTED_SLASH.search(tag[3]):
            path[-1][2].append([name, tag[3], []])
            continue
        if path[-1][0] == "head" and name not in _HEAD:
            leave(-1)
        if name in _BLOCK:
            close(("p",), ("td", "th", "li", "div", "table", "button"))
        if name in _CLOSES:
            close(*_CLOSES[name])
        element = [name, tag[3], []]
        path[-1][2].append(element)
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            element[2].append(html[at : end.start() if end else size])
            at = end.end() if end else size
        elif name not in _VOID:
            path.append(element)
            opened[name] += 1
    return root


def _attributes(element: list) -> dict[str, str]:
    """Values by lower-case name; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(element[1]):
        found.setdefault(name.lower(), unescape("".join(value)))
    return found


def _shown(element: list) -> bool:
    if element[0] in _UNSEEN:
        return False
    if not element[1] or not _MAY_HIDE.search(element[1]):
        return True
    own = _attributes(element)
    return not ("hidden" in own or _HIDING.search(own.get("style", "")) or (element[0] == "input" and own.get("type", "").lower() == "hidden"))


def _placed(element: list) -> bool:
    """Whether an element of a drawing stands at a place of its own, so that its text doesn't join its neighbours'."""
    return element[0] in _APART or (element[0] == "svg tspan" and not _attributes(element).keys().isdisjoint(("x", "y")))


def _with_signs(element: list) -> list:
    """The children of an element of a formula, with the fraction bars and root signs that browsers draw."""
    parts = [c for c in element[2] if not isinstance(c, str) and _shown(c)]
    grouped = [["(", p, ")"] if p[0] == "math mrow" and len(p[2]) > 1 else [p] for p in parts]
    if element[0] == "math mfrac" and len(parts) == 2:
        return [*grouped[0], "/", *grouped[1]]
    if element[0] == "math mroot" and len(parts) == 2:
        return [parts[1], "\u221a", *grouped[0]]
    if element[0] == "math msqrt" and parts:
        return ["\u221a", "(", *parts, ")"] if len(parts) > 1 else ["\u221a", *grouped[0]]
    if element[0] == "svg switch":
        return parts[:1]
    return element[2]


class _Flow:
    """Lines of one block; ``run`` is the text since the last line break."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.run: list[str] = []
        self.gap = False  # a blank line is due before the next line

    def end_line(self) -> None:
        text = _SPACE.sub(" ", unescape("".join(self.run))).strip(" ")
        self.run.clear()
        if text:
            self.add([text], False)

    def add(self, lines: list[str], spaced: bool) -> None:
        if lines:
            if self.lines and (spaced or self.gap):
                self.lines.append("")
            self.lines += lines
            self.gap = spaced


def _span(attributes: dict[str, str], name: str) -> int:
    span = _SPAN.match(attributes.get(name, ""))
    return min(int(span[1]), 1000) if span else 1


def _finish(task: Generator):
    """The result of a generator that yields other such generators for their results: recursion of any depth."""
    stack, value = [task], None
    while stack:
        try:
            stack.append(stack[-1].send(value))
            value = None
        except StopIteration as end:
            stack.pop()
            value = end.value
    return value


def _table(element: list) -> Generator:
    rows, above = [], []

    def collect(parent: list) -> Generator:
        covered: dict[int, int] = {}  # for how many more rows a cell from above takes up a column
        for child in parent[2]:
            if isinstance(child, str) or not _shown(child):
                continue
            if child[0] in _ROWS:
                yield collect(child)
            elif child[0] == "tr":
                cells, free = [], dict(covered)
                for cell in child[2]:
                    if isinstance(cell, str):
                        if not cell.strip():
                            continue
                        lines, own = [_SPACE.sub(" ", unescape(cell)).strip()], {}
                    elif _shown(cell):
                        lines, own = (yield _lines(cell)), _attributes(cell) if cell[0] in _CELLS else {}
                    else:
                        continue
                    while free.get(len(cells)):
                        cells.append([])
                    down = _span(own, "rowspan") or len(parent[2])  # 0 is all rows that are left
                    for k in range(max(1, _span(own, "colspan"))):
                        if down > 1:
                            covered[len(cells)] = down
                        cells.append([] if k else lines)
                covered = {i: n - 1 for i, n in covered.items() if n > 1}
                rows.append(cells)
            else:
                above.extend((yield _lines(child)))
        above.extend(_SPACE.sub(" ", unescape(t)).strip() for t in parent[2] if isinstance(t, str) and t.strip())

    yield collect(element)
    widths = [0] * max(map(len, rows), default=0)
    for cells in rows:
        while cells and not cells[-1]:
            cells.pop()
        for i, cell in enumerate(cells[:-1]):
            cells[i] = [part for line in cell for part in (textwrap.wrap(line, WRAPPED, break_long_words=False, break_on_hyphens=False) if len(line) > WRAPPED else [line])]
            widths[i] = max(widths[i], max(map(len, cells[i]), default=0))
    for cells in rows:
        for k in range(max(map(len, cells), default=0)):
            line = "  ".join((cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(cells, widths, strict=False))
            above.append(line.rstrip())
    return above


def _lines(element: list) -> Generator:
    """An element's visible text as lines."""
    flow, number = _Flow(), 1
    if element[0] == "table":
        return (yield _table(element))
    if element[0] == "ol" and (start := _START.match(_attributes(element).get("start", ""))):
        number = int(start[1])
    numbered = element[0] == "ol"

    def walk(parent: list) -> Generator:
        nonlocal number
        for child in parent[2]:
            if isinstance(child, str):
                flow.run.append(child)
            elif child[0] == "br":
                flow.end_line()
            elif not _shown(child):
                continue
            elif child[0] == "pre":
                flow.end_line()
                flow.add(unescape((yield _plain(child))).strip("\r\n").splitlines(), True)
            elif child[0] in _BLOCK:
                flow.end_line()
                lines = yield _lines(child)
                if child[0] == "li" and lines:
                    mark = f"{number}. " if numbered else "- "
                    number += 1
                    lines = [(" " * len(mark) if i else mark) + line if line else line for i, line in enumerate(lines)]
                elif child[0] in ("dd", "blockquote"):
                    lines = ["  " + line if line else line for line in lines]
                flow.add(lines, child[0] in _SPACED and not (element[0] == "li" and child[0] in ("ul", "ol")))
            elif " " in child[0]:
                edge = " " if _placed(child) else ""
                flow.run.append(edge)
                yield walk([*child[:2], _with_signs(child)])
                flow.run.append(edge)
            else:
                yield walk(child)

    yield walk(element)
    flow.end_line()
    return flow.lines


def _plain(element: list) -> Generator:
    parts = []
    for child in element[2]:
        if isinstance(child, str):
            parts.append(child)
        elif child[0] == "br":
            parts.append("\n")
        elif _shown(child):
            parts.append((yield _plain(child)))
    return "".join(parts)


def visible_text(html: str | None) -> str:
    """The rendered page; empty for a null page or one that shows nothing."""
    return "\n".join(_finish(_lines(parse(html)))) if html else ""


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([visible_text(h) for h in part.column(1).to_pylist()], pa.string())], names=["id", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) for every row of ``pages``, in one pass without a shuffle."""
    columns = python_ready(pages).select(F.col(id_col).cast("bigint"), F.col(html_col).cast("string"))
    return columns.mapInArrow(_render, "id bigint, text string").withColumnRenamed("id", id_col)
