"""A slow but simple DOM-based HTML parser, used as a reference for testing the library's parser."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

_IMPLICITLY_CLOSED_TAGS = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_TAGS |= dict.fromkeys(
    ["thead", "tbody", "tfoot"],
    {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"},
)


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def hidden(self) -> bool:
        return "display:none" in self.attributes.get("style", "").replace(" ", "")

    def find(
        self, *tags: str, css_class: str | None = None, visible: bool = False
    ) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element) and not (visible and child.hidden):
                if child.tag in tags and css_class in (
                    None,
                    *child.attributes.get("class", "").split(),
                ):
                    yield child
                yield from child.find(*tags, css_class=css_class, visible=visible)

    def hrefs(self) -> list[str | None]:
        return [anchor.attributes.get("href") for anchor in self.find("a")]

    def text(self) -> str:
        if self.hidden or self.tag in ("script", "style"):
            return ""
        return (
            " "
            if self.tag == "br"
            else "".join(c if isinstance(c, str) else c.text() for c in self.children)
        )


@dataclass
class ParsedTable:
    header: list[list]
    rows: list[list]

    @property
    def headings(self) -> list:
        return self.header[-1] if self.header else []

    def records(self) -> list[dict]:
        """Return each data row as a dict keyed by heading, keeping the first column for duplicate headings."""
        padding = [None] * len(self.headings)
        return [
            dict(reversed(list(zip(self.headings, row + padding)))) for row in self.rows
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("document", {})]

    def handle_starttag(self, tag, attrs):
        open_in_table = list(
            takewhile(lambda element: element.tag != "table", reversed(self.path))
        )
        for element in open_in_table:
            if element.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                del self.path[self.path.index(element) :]
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        for element in reversed(self.path):
            if element.tag == tag:
                del self.path[self.path.index(element) :]
                return

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def parse_table(table: Element) -> ParsedTable:
    rows = list(table.find("tr", visible=True))
    grid = [{} for _ in rows]
    for index, row in enumerate(rows):
        column = 0
        for cell in row.find("td", "th", visible=True):
            while column in grid[index]:
                column += 1
            for spanned_row in grid[
                index : index + int(cell.attributes.get("rowspan", 1))
            ]:
                for offset in range(int(cell.attributes.get("colspan", 1))):
                    spanned_row.setdefault(
                        column + offset, " ".join(cell.text().split()) or None
                    )
    cell_texts = {
        row: [cells.get(i) for i in range(max(cells, default=-1) + 1)]
        for row, cells in zip(rows, grid)
    }
    header = [
        row
        for head in table.find("thead", visible=True)
        for row in head.find("tr", visible=True)
    ]
    if not header:
        header = list(
            takewhile(
                lambda row: {cell.tag for cell in row.find("td", "th", visible=True)}
                == {"th"},
                rows,
            )
        )
    return ParsedTable(
        [cell_texts[row] for row in header],
        [cell_texts[row] for row in rows if row not in header],
    )


def find_first_table(page: Element, phrase: str) -> ParsedTable | None:
    return next(
        (
            parse_table(table)
            for table in page.find("table", visible=True)
            if phrase in table.text()
        ),
        None,
    )
