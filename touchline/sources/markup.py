"""Parse the tags and tables of one HTML page. This runs on executors; see `touchline.sources.html` for the Spark API.

Tag and attribute names are case-insensitive. Comments, scripts and styles are skipped. Tags are matched with
regular expressions, because the standard `html.parser` takes five to twenty times as long for the same pages.
"""

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from itertools import product

Grid = list[list[str | None]]

_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_NAME = r"[a-z][^\s/>]*+"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG_END = r"(?:>|\Z)"
_RAW_TEXT = "|".join(
    rf"{tag}(?=[\s/>]).*?(?:</{tag}(?=[\s/>])[^>]*+{_TAG_END}|\Z)"
    for tag in ("script", "style")
)
_IGNORED_MARKUP = rf"!--(?:-?>|.*?(?:-->|\Z))|{_RAW_TEXT}|[!?][^>]*+{_TAG_END}"
# Fast path: most of a page is rows with no spans, styles or nested tags other than links. Match each as one token.
_NON_LAYOUT_ATTRIBUTES = (
    r"""(?:\s++(?!style|colspan|rowspan)[a-z-]++=(?:"[^"<>]*+"|'[^'<>]*+'))*+"""
)
_PLAIN_CELL = rf"<t[dh](?:>|{_NON_LAYOUT_ATTRIBUTES}>)[^<]*+(?:</?a{_NON_LAYOUT_ATTRIBUTES}>[^<]*+)*+(?:</t[dh]>\s*+)?+"
_PLAIN_ROW = (
    rf"<tr{_NON_LAYOUT_ATTRIBUTES}>\s*+(?:{_PLAIN_CELL})++(?:</tr>\s*+|(?=<tr[\s>]))"
)
_PLAIN_TEXT = re.compile(r"<t[dh][^>]*+>([^<]*+)", _FLAGS)
_LINK_TAG = re.compile(r"</?a[^>]*+>", _FLAGS)
_TOKEN = re.compile(
    rf"({_PLAIN_ROW})|<(?:{_IGNORED_MARKUP}|(/?)({_NAME})({_ATTRIBUTES}){_TAG_END})|([^<]++|<)",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", _FLAGS
)
_LAYOUT_ATTRIBUTE = re.compile("style|span", _FLAGS)
_ENTITY = re.compile(r"&(#?[a-z0-9]++[;=]?)", _FLAGS)

# Nesting levels in a table. Opening a section, row or cell closes any open element at the same or a deeper level.
_SECTION, _ROW, _CELL, _INLINE = range(4)
_NESTING_LEVELS = {
    "caption": _SECTION,
    "thead": _SECTION,
    "tbody": _SECTION,
    "tfoot": _SECTION,
}
_NESTING_LEVELS |= {"tr": _ROW, "td": _CELL, "th": _CELL}
# Void elements and span limits, as defined by the HTML standard.
_VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_MAX_COLSPAN, _MAX_ROWSPAN = 1000, 65534


def iter_elements(
    html: str, tag: str, scope: str | None = None
) -> Iterator[tuple[dict[str, str], bool]]:
    """Yield each `tag` element's attributes and whether it is inside the first `scope` element, in document order.

    `scope` is a tag name, optionally followed by a dot and one class, such as `table.stats_table`.
    """
    scope_tag, _, scope_class = (scope or "").partition(".")
    tag_names = "|".join(re.escape(name) for name in (tag, scope_tag) if name)
    # Other tags are matched only to skip their attributes; the lookahead rejects the most common ones early.
    other_tag = rf"{_NAME}\s{_ATTRIBUTES}{_TAG_END}"
    pattern = rf"<(?!/?t[dhr]>)(?:{_IGNORED_MARKUP}|(/?)({tag_names})(?=[\s/>])({_ATTRIBUTES})>|{other_tag})"
    depth, scope_found = 0, False
    for closing, name, attribute_text in re.findall(pattern, html, _FLAGS):
        if not name:
            continue
        name = name.lower()
        if name == tag and not closing:
            yield _parse_attributes(attribute_text), depth > 0
        if name != scope_tag:
            continue
        if depth:
            depth += -1 if closing else 1
        elif not (closing or scope_found):
            scope_found = (
                not scope_class
                or scope_class
                in _parse_attributes(attribute_text).get("class", "").split()
            )
            depth = int(scope_found)


def tables(html: str) -> Iterator[tuple[str, Grid, Grid]]:
    """Yield the text, header rows and data rows of each visible table in document order. Blank cells are None.

    Tables inside hidden elements are skipped. A nested table is returned separately and contributes nothing to its
    parent. As in HTML, a cell spans at most 1,000 columns and 65,534 rows.
    """
    visible_tables: list[_TableParser] = []
    # A root parser treats the page as an outermost table, to track hidden elements outside any table.
    stack = [_TableParser(hidden=False)]
    for plain_row, closing, name, attribute_text, text in _TOKEN.findall(html):
        name = name.lower()
        if name == "table" and closing:
            del stack[max(len(stack) - 1, 1) :]
        elif name == "table":
            table = _TableParser(
                _is_hidden(_parse_attributes(attribute_text)) or stack[-1].hidden
            )
            stack.append(table)
            if not table.hidden:
                visible_tables.append(table)
        elif len(stack) == 1 and (not name or name in _NESTING_LEVELS):
            continue
        elif plain_row:
            stack[-1].add_plain_row(plain_row)
        elif closing:
            stack[-1].close(name)
        elif name:
            stack[-1].open(
                name,
                (
                    _parse_attributes(attribute_text)
                    if _LAYOUT_ATTRIBUTE.search(attribute_text)
                    else {}
                ),
            )
        else:
            stack[-1].add_text(text)
    return (table.finish() for table in visible_tables)


class _Row:
    def __init__(self, in_thead: bool, texts: list[str], has_td: bool):
        self.in_thead = in_thead
        self.texts = texts
        self.has_td = has_td
        self.spans: dict[int, tuple[int, int]] = {}


class _TableParser:
    """Collects the visible rows of one table from its tags, closing rows and cells that lack end tags."""

    def __init__(self, hidden: bool):
        self.hidden = hidden
        # Stack of open elements: (tag name, nesting level, hidden state before the element opened).
        self._open: list[tuple[str, int, bool]] = []
        self._rows: list[_Row] = []
        self._other_text = ""
        self._in_row = self._in_cell = False

    def open(self, name: str, attributes: dict[str, str]) -> None:
        level = _NESTING_LEVELS.get(name, _INLINE)
        if level <= _CELL:
            self._close_level(level)
        if level == _CELL and not self._in_row:
            self.open("tr", {})
        hidden = self.hidden or _is_hidden(attributes)
        if name in _VOID_ELEMENTS:
            self.add_text(" " if name == "br" and not hidden else "")
            return
        self._open.append((name, level, self.hidden))
        self.hidden = hidden
        if level == _ROW:
            self._in_row = True
            if not hidden:
                self._rows.append(_Row(self._in_thead(), [], has_td=False))
        elif level == _CELL and not hidden:
            self._in_cell = True
            row = self._rows[-1]
            if "colspan" in attributes or "rowspan" in attributes:
                colspan = attributes.get("colspan", "")
                rowspan = attributes.get("rowspan", "")
                row.spans[len(row.texts)] = _parse_span(
                    colspan, _MAX_COLSPAN
                ), _parse_span(rowspan, _MAX_ROWSPAN)
            row.texts.append("")
            row.has_td |= name == "td"

    def close(self, name: str) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == name:
                while len(self._open) > depth:
                    self._close_innermost()
                return

    def add_plain_row(self, html: str) -> None:
        self._close_level(_ROW)
        if not self.hidden:
            texts = _PLAIN_TEXT.findall(_LINK_TAG.sub("", html))
            self._rows.append(
                _Row(self._in_thead(), texts, has_td="<td" in html.lower())
            )

    def add_text(self, text: str) -> None:
        if self.hidden:
            return
        if self._in_cell:
            self._rows[-1].texts[-1] += text
        else:
            self._other_text += text

    def finish(self) -> tuple[str, Grid, Grid]:
        has_thead = any(row.in_thead for row in self._rows)
        header: Grid = []
        body: Grid = []
        for row, cells in zip(self._rows, _expand_spans(self._rows)):
            is_header = (
                row.in_thead if has_thead else row.texts and not (row.has_td or body)
            )
            (header if is_header else body).append(cells)
        lines = ["\n".join(filter(None, cells)) for cells in header + body]
        return (
            "\n".join([_normalise_texts([self._other_text])[0] or "", *lines]),
            header,
            body,
        )

    def _in_thead(self) -> bool:
        return bool(self._open) and self._open[0][0] == "thead"

    def _close_level(self, level: int) -> None:
        while self._open and self._open[-1][1] >= level:
            self._close_innermost()

    def _close_innermost(self) -> None:
        _, level, self.hidden = self._open.pop()
        if level == _CELL:
            self._in_cell = False
        elif level == _ROW:
            self._in_row = False


def _expand_spans(rows: list[_Row]) -> Iterator[list[str | None]]:
    """Yield each row's cell texts by position, repeating a spanning cell at every position it covers."""
    grid: list[dict[int, str | None]] = [{} for _ in rows]
    for row_idx, (row, occupied) in enumerate(zip(rows, grid)):
        texts = _normalise_texts(row.texts)
        if not (row.spans or occupied):
            yield texts
            continue
        col_idx = 0
        for cell_idx, text in enumerate(texts):
            while col_idx in occupied:
                col_idx += 1
            colspan, rowspan = row.spans.get(cell_idx, (1, 1))
            for target_row, target_col in product(
                grid[row_idx : row_idx + rowspan], range(col_idx, col_idx + colspan)
            ):
                target_row.setdefault(target_col, text)
        yield [occupied.get(col_idx) for col_idx in range(max(occupied) + 1)]


def _normalise_texts(texts: list[str]) -> list[str | None]:
    return [
        " ".join((unescape(text) if "&" in text else text).split()) or None
        for text in texts
    ]


def _parse_span(text: str, limit: int) -> int:
    digits = re.match(r"\s*0*([0-9]{1,9})", text)
    return min(max(int(digits[1]), 1), limit) if digits else 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "style" in attributes and "display:none" in "".join(
        attributes["style"].split()
    )


def _parse_attributes(text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(text):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(),
            _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value,
        )
    return attributes


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only complete entities, so that a query string such as `?a=1&copy=2` is preserved."""
    return (
        unescape(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )
