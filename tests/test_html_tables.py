"""Tests for parsing tables from malformed HTML. All malformed pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopworth.sources.html_tables import (
    NULL_VALUES,
    OversizedTableError,
    parse_attribute_table,
    header_rows,
)
from tests.support.odd_data import make_header_page

TABLE = "<table><tr><th>A<th>B<tr><td>1<td>2</table>"


@pytest.mark.parametrize(
    "before",
    [
        "<!-- <table><tr><td>old</table> -->",
        "<SCRIPT>var t = '<table><tr><td>wait</table>'</script >",
        "<table style='color:red; display : NONE'><tr><td>hidden</table>",
        "<div style=display:none><div></div><table><tr><td>hidden</table></div>",
        "<table><tr><td> <span style='display:none'>sort key</span></table>",
        "<img style='display:none'><p style='display:none'>unclosed",
        "<a title='<table><tr><td>tip'>1 < 2</a>",
        "<b>" * 5000,
    ],
    ids=lambda markup: markup[:20],
)
def test_parses_first_visible_non_empty_table(before):
    assert header_rows(before + TABLE + "<table><tr><td>later</table>") == (
        ["A", "B"],
        [["1", "2"]],
    )


def test_spans_short_rows_and_footer():
    html = """
        <TABLE><thead><tr><th rowspan=2>Player<th colspan="2">Salary<tr><th>2025-26<th>2026-27</thead>
        <tfoot><tr><td>Total<td>9</tfoot>
        <tbody><tr><td rowspan="2">Bo<td colspan=2>Two-Way<td>surplus
        <tr><td>1<td rowspan=9>2<tr style="display: none"><td>Ghost<tr><th>Cy</tbody></TABLE>"""
    expected_rows = [
        ["Bo", "Two-Way", "Two-Way"],
        ["Bo", "1", "2"],
        ["Cy", None, "2"],
        ["Total", "9"],
    ]
    assert header_rows(html) == (["Player", "2025-26", "2026-27"], expected_rows)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<a>Bo</a> <b>Vex</b> Jr.", "Bo Vex Jr."),
        ("&nbsp;Petri&#263; \n\t&amp;amp; Co&nbsp;Ltd ", "Petrić &amp; Co\xa0Ltd"),
        (
            "<span style='display:none'>01<span>2</span>3</span>Bo<!-- x -->b<br>by",
            "Bobby",
        ),
        ("in<table><tr><td>ner</td></tr></table>most", "innermost"),
        ("</span>1,234", "1,234"),
        ("N/A", None),
    ],
)
def test_cell_text(markup, text):
    assert header_rows(f"<table><tr><th>A<th>B<tr><td>{markup}</td><td>2</table>")[
        1
    ] == [[text, "2"]]


def test_pages_without_a_usable_table():
    assert header_rows("<p>Too many requests") is None
    assert header_rows("<table><tr><td>no header</table>") == ([], [[]])
    assert (
        parse_attribute_table(
            "<table id='advanced'><tr><td>no tbody</table>", "advanced"
        )
        is None
    )
    assert (
        parse_attribute_table("<table id='advanced'><tbody></table>", "advanced") == []
    )


def test_attribute_rows():
    html = """
        <table id="advanced_recent" data-id="advanced"><tbody><tr><td data-stat="ws">9</td></tr></tbody></table>
        <table ID=advanced><tbody>
        <tr class="after_thead"><th data-stat="ranker">1</th>
            <td data-stat="name" data-append-csv="p&amp;1"><b><A>Ana</A></b>  <i style="display:none">P</i></td>
            <td data-stat="ws"> 8.0 </td><td data-stat="ws">0.0</td><td data-stat="bpm"></td><td>unkeyed</td></tr>
        <tr class="wide thead"><td data-stat="name">Player<td data-st"""
    assert parse_attribute_table(html, "advanced") == [
        (
            False,
            [
                ("name", "Ana  P", "p&1", True),
                ("ws", "8.0", None, False),
                ("bpm", "", None, False),
            ],
        ),
        (True, [("name", "Player", None, False)]),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text("ab<>&\"'/é 1").map(lambda text: " ".join(text.split())),
            min_size=2,
            max_size=2,
        )
    )
)
def test_render_and_parse_round_trip(rows):
    expected = [[None if text in NULL_VALUES else text for text in row] for row in rows]
    assert header_rows(make_header_page(["A", "B"], rows)) == (["A", "B"], expected)


FRAGMENTS = (
    "<table id=advanced>|</table>|<tbody>|<thead>|</tbody>|<tr>|</tr>|<th>|<td data-stat=x>|</td>|<td>1</td>"
    "|<td rowspan=3 colspan=0>"
    '|<td colspan=99999999999999>|<td style=display:none>|<!--|-->|<script>|<|>|"|=|<a |&#xD800;|&#0;|text'
).split("|") + ["&#" + "9" * 5000 + ";"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_malformed_markup_does_not_raise(html):
    parse_attribute_table(html, "advanced")
    if table := header_rows(html):
        assert all(len(row) <= len(table[0]) for row in table[1])


def test_large_spans_are_not_truncated():
    headers, rows = header_rows("<table><tr><th colspan=1200>A<tr><td colspan=5000>1")
    assert (headers, rows) == (["A"] * 1200, [["1"] * 1200])
    assert header_rows("<table><tr><th>A<tr><td rowspan=70000>1" + "<tr>" * 70_000)[
        1
    ] == [["1"]] * 70_000 + [[]]
    with pytest.raises(OversizedTableError):
        header_rows(
            "<table><tr><th colspan=5000>A<tr><td colspan=5000 rowspan=5000>1"
            + "<tr>" * 5000
        )


@pytest.mark.parametrize(
    "page",
    [
        "<b>" * 70_000 + "</i>" * 70_000 + TABLE,
        "<b>" * 70_000 + "<tr>" * 70_000 + TABLE,
        "<table><tr><td>" * 20_000 + "</table>" * 20_000 + TABLE,
        "<table><tr><th>A<th>B<tr>"
        + "<td colspan=1000 rowspan=65534>x" * 1000
        + "<tr>" * 4000,
    ],
    ids=["stray end tags", "stray rows", "nested tables", "large spans"],
)
def test_pathological_pages_parse_within_time_limit(page):
    start = time.process_time()
    assert header_rows(page)[0] == ["A", "B"]
    assert time.process_time() - start < 5
