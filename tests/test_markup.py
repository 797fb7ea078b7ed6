"""Tests for parsing a single HTML page. The malformed markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import page_tree
from touchline.sources import markup


def hrefs(html: str) -> list[str | None]:
    return [attributes.get("href") for attributes, _ in markup.iter_elements(html, "a")]


def parse_tables(html: str) -> list[tuple]:
    return [(header, rows) for _, header, rows in markup.tables(html)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            """<A HREF="/a"><a href='/b'><a href=/c/><a\nhref = "/d" href="/e">""",
            ["/a", "/b", "/c/", "/d"],
        ),
        (
            '<a><a name=top><a href=""><a href><a data-href="/x">',
            [None, None, "", "", None],
        ),
        (
            '<a href=" /a?b=1&amp;c=&#50;&#x33;&copy=4&eacute; ">',
            [" /a?b=1&c=23&copy=4é "],
        ),
        (
            '<!-- <a href=/a> --><script>"<a href=/b>"</script ><STYLE><a href=/c></style><a href=/d>',
            ["/d"],
        ),
        (
            '<abbr href=/a><article><img alt="<a href=/b>"><a title="href=/c >" href=/d>',
            ["/d"],
        ),
        ("1 < 2 <a href=/a><!-- never closed <a href=/b>", ["/a"]),
        ("<a href=/it's>it's</a><a href=/cut", ["/it's"]),
    ],
)
def test_extracts_anchor_hrefs(html, expected):
    assert hrefs(html) == expected


def test_scope_is_first_element_with_exact_class_match():
    html = (
        "<a><table class=stats_key><a></table><table class='x stats'><a><table><a></table><a></table>"
        "<a><table class=stats><a></table>"
    )
    scope_flags = [
        in_scope for _, in_scope in markup.iter_elements(html, "a", "table.stats")
    ]
    assert scope_flags == [False, False, True, True, True, False, False]


@pytest.mark.parametrize(
    ("inner", "header", "rows"),
    [
        (
            "<tr><th>A<th>B<tr><td>1<td>2<tr><th>A<th>B",
            [["A", "B"]],
            [["1", "2"], ["A", "B"]],
        ),
        (
            "<thead><tr><td>A</thead><tr><th>1</th></tr><tfoot><tr><td>sum",
            [["A"]],
            [["1"], ["sum"]],
        ),
        ("<thead><th>A</th></thead><td>1</td>", [["A"]], [["1"]]),
        (
            "<tr><td> a<br>b&nbsp;\n<b>c</b>d </td>stray<td>&nbsp;</td><td>&amp;lt;",
            [],
            [["a b cd", None, "&lt;"]],
        ),
        (
            "<tr><td colspan=2 rowspan=2>a<td>b<tr><td>c<tr><td>d",
            [],
            [["a", "a", "b"], ["a", "a", "c"], ["d"]],
        ),
        (
            "<tr><td>a<td>b<td rowspan=9>c<tr><td>d",
            [],
            [["a", "b", "c"], ["d", None, "c"]],
        ),
        ("<tr><td colspan=x>a<td colspan=0>b<tr></tr>", [], [["a", "b"], []]),
        (
            '<tr style="display:none"><td>x<tr><td style="color:red; display : none">y<td>a',
            [],
            [["a"]],
        ),
        (
            '<tr><td><i style="display:none"><i>x</i>y</i>a<img style="display:none">b',
            [],
            [["ab"]],
        ),
        ("<tr><td>a<!-- <td>x --><script>'</table>'</script>b", [], [["ab"]]),
    ],
)
def test_parses_table_header_and_rows(inner, header, rows):
    assert parse_tables(f"<p>before<TABLE>{inner}</table><td>after") == [(header, rows)]


def test_skips_hidden_tables_and_parses_nested_tables_separately():
    html = '<table style="display:none"><td>x</table><table><td>a<table><td>b</table><td>c</table>'
    assert parse_tables(html) == [([], [["a", "c"]]), ([], [["b"]])]


def test_skips_tables_until_hidden_ancestor_closes():
    html = '<main><div style="display:none"><div></div><table><td>x</table></main></table><table><td>a</table>'
    assert parse_tables(html) == [([], [["a"]])]


def test_colspan_is_capped_at_html_limit():
    assert parse_tables("<table><td colspan=999999999>a<td>b") == [
        ([], [["a"] * 1000 + ["b"]])
    ]


def test_table_text_includes_caption_and_excludes_hidden_content():
    [(text, _, _)] = markup.tables(
        '<table><caption>Scores &amp; <b>Fixtures</b></caption><td style="display:none">x'
    )
    assert "Scores & Fixtures" in text and "x" not in text.replace("Fixtures", "")


_hidden = st.sampled_from(["", "", "", ' style="display: none"'])
_cells = st.builds(
    lambda tag, span, hidden, text, closed: f"<{tag}{span}{hidden}>{text}"
    + (f"</{tag}>\n" if closed else ""),
    st.sampled_from(["td", "td", "th", "TD"]),
    st.sampled_from(["", "", "", " colspan=2", ' rowspan="3"', " rowspan=2 colspan=3"]),
    _hidden,
    st.sampled_from(
        [
            "",
            "a",
            " b  c",
            "d<br>e",
            "&amp;",
            "<a href=x>f</a>",
            '<span style="display:none">g</span>h',
        ]
    ),
    st.booleans(),
)
_rows = st.builds(
    lambda hidden, cells, closed: f"<tr{hidden}>{''.join(cells)}"
    + ("</tr>" if closed else ""),
    _hidden,
    st.lists(_cells, max_size=5),
    st.booleans(),
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(_rows, max_size=2), st.lists(_rows, max_size=6))
def test_parsed_tables_match_reference_dom_parser(head, body):
    html = (
        "<table>"
        + (f"<thead>{''.join(head)}<tbody>" if head else "")
        + "".join(body)
        + "</table>"
    )
    expected = page_tree.parse_table(next(page_tree.parse(html).find("table")))
    assert parse_tables(html) == [(expected.header, expected.rows)]


_html_fragments = "<table> </table> <tr> </tr> <td> </td> <thead> </thead> <b> </b> <a <!-- --> > < \" ' = x".split()
_html_fragments += [
    f'<{tag} style="display:none">' for tag in ("table", "tbody", "tr", "td", "b")
] + ["<td rowspan=2>"]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(_html_fragments), max_size=25))
def test_malformed_markup_does_not_raise(fragments):
    html = "<table>" + "".join(fragments)
    parse_tables(html)
    hrefs(html)
