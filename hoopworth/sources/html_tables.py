"""Parse a single table from an HTML page.

This is the only per-row Python code in the ingest. It tolerates real-world HTML: mixed-case tags,
missing end tags, markup inside comments and scripts, and truncated input. It tokenizes with a
single regular expression because ``html.parser`` is several times slower, and parsing dominates
load time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape
from itertools import takewhile

# Cell values that are treated as null.
NULL_VALUES = dict.fromkeys(
    ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]
)

_TEXT_PATTERN = r"[^<]*+(?:<(?=[^a-z!?/])[^<]*+)*+"
# Pages consist mostly of plain cells like <td>12.5</td>. A run of them is stored as one td element with
# _CELL_RUN_MARKER as its attributes and the cell texts as its children, which more than halves the work.
_PLAIN_CELL_PATTERN = r"(?-i:td>[!-%'-;=-~]*+(?:</td>|(?=<td>)))"
_CELL_RUN_MARKER = "run"
# Matches one markup token and its trailing text. An element that contains only text is a single token.
_TOKEN_RE = re.compile(
    rf"""<(?: ({_PLAIN_CELL_PATTERN} (?:<{_PLAIN_CELL_PATTERN})*)
            | !--.*?(?:-->|\Z)
            | (script|style)(?=[\s/>]).*?(?:</\2\s*>|\Z)
            | ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >
            | /([a-z][^\s/>]*+) [^>]*+ >
            | [a-z!?/][^>]*+ >? )
         ({_TEXT_PATTERN}) (?: (</\3>) ({_TEXT_PATTERN}) )?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
_WHITESPACE_RE = re.compile(r"\s+", re.ASCII)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SECTION_TAGS = ("thead", "tbody", "tfoot")
# Each of these start tags implicitly closes all open elements inside the nearest of its listed ancestors.
_TABLE_PARENTS = {
    **dict.fromkeys(("td", "th"), ("tr", *_SECTION_TAGS, "table")),
    "tr": (*_SECTION_TAGS, "table"),
    **dict.fromkeys((*_SECTION_TAGS, "caption", "colgroup"), ("table",)),
}
_COMMON_PARENT_CHILD_TAGS = {("tbody", "tr"), ("tr", "th"), ("tr", "td"), ("td", "a")}
# Maps other start tags to the open element that they implicitly close.
_IMPLIED_END_TAGS = {"li": "li", "option": "option", "p": "p", "div": "p", "table": "p"}
# colspan and rowspan can expand a few bytes into any number of cells. Sections that add more than this are rejected.
MAX_SPANNED_CELLS = 2_000_000


class OversizedTableError(ValueError):
    """Raised when a table's spans expand to more than :data:`MAX_SPANNED_CELLS` cells."""


@dataclass(slots=True)
class Element:
    """An HTML element: its tag, unparsed attribute string, and child elements and text nodes."""

    tag: str
    attributes: str
    children: list


def parse_attribute_table(
    html: str, table_id: str
) -> list[tuple[bool, list[tuple]]] | None:
    """Return the rows in the first ``tbody`` of the table with the given ID, or None if not found.

    Each row is (is_header, cells) and each cell is (``data-stat``, text, ``data-append-csv``,
    has_link). If several ``td`` cells in a row share a ``data-stat``, the first is kept.
    """
    get_attributes = cache(_parse_attributes)
    tables = _iter_elements(_parse_html(html, keep_hidden=True), "table")
    table = next(
        (
            table
            for table in tables
            if get_attributes(table.attributes).get("id") == table_id
        ),
        None,
    )
    bodies = _find_children(table, "tbody") if table else []
    if not bodies:
        return None
    rows = []
    for row in _find_children(bodies[0], "tr"):
        cells = {}
        for cell in _find_children(row, "td"):
            cell_attributes = get_attributes(cell.attributes)
            stat = cell_attributes.get("data-stat")
            if stat is not None and stat not in cells:
                has_link = len(cell.children) > 1 and any(_iter_elements(cell, "a"))
                cells[stat] = (
                    stat,
                    _get_text(cell).strip(),
                    cell_attributes.get("data-append-csv"),
                    has_link,
                )
        rows.append(
            (
                "thead" in get_attributes(row.attributes).get("class", "").split(),
                list(cells.values()),
            )
        )
    return rows


def header_rows(html: str) -> tuple[list[str | None], list[list[str | None]]] | None:
    """Return the headers and data rows of the first visible table with text, or None if not found.

    The last header row provides the column names. Rows may be shorter than the headers, but never longer. Spans
    are never truncated to fit the size limit: a table too large to expand raises :class:`OversizedTableError`.
    """
    table = _find_first_table_with_text(_parse_html(html, keep_hidden=False))
    if table is None:
        return None
    sections = {name: [] for name in _SECTION_TAGS}
    for child in _find_children(table, "tr", *_SECTION_TAGS):
        if child.tag == "tr":
            sections["tbody"].append(child)
        else:
            sections[child.tag] += _find_children(child, "tr")
    head, body, foot = (
        [_find_children(row, "td", "th") for row in rows] for rows in sections.values()
    )
    if not head:
        head = list(
            takewhile(
                lambda cells: cells and all(cell.tag == "th" for cell in cells), body
            )
        )
        body = body[len(head) :]
    headers = _build_grid(head, MAX_SPANNED_CELLS + len(html))[-1] if head else []
    return headers, _build_grid(body, len(headers)) + _build_grid(foot, len(headers))


class _OpenElementStack(list[Element]):
    """Stack of open elements, root first, indexed by tag to avoid linear scans."""

    def __init__(self, root: Element):
        super().__init__([root])
        self._depths: dict[str, list[int]] = defaultdict(list)

    def open(self, element: Element) -> None:
        self._depths[element.tag].append(len(self))
        self.append(element)

    def innermost(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        if self[-1].tag in tags:
            return len(self) - 1
        max_depth = 0
        for tag in tags:
            depths = self._depths[tag]
            # Lazy deletion: closed elements are only removed from the index here.
            while depths and (depths[-1] >= len(self) or self[depths[-1]].tag != tag):
                depths.pop()
            if depths and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth


def _parse_html(html: str, keep_hidden: bool) -> Element:
    root = Element("#page", "", [])
    stack = _OpenElementStack(root)
    for cell_run, _, tag, attributes, end_tag, text, closed, tail in _TOKEN_RE.findall(
        html
    ):
        if cell_run:
            _insert_implied_tags(stack, "td")
            stack[-1].children.append(
                Element(
                    "td",
                    _CELL_RUN_MARKER,
                    cell_run[len("td>") :].replace("</td>", "").split("<td>"),
                )
            )
        elif tag:
            tag = tag.lower()
            if (stack[-1].tag, tag) not in _COMMON_PARENT_CHILD_TAGS:
                _insert_implied_tags(stack, tag)
            if tag not in _VOID_TAGS:
                element = Element(
                    tag, attributes, [_decode_entities(text) if "&" in text else text]
                )
                if keep_hidden or not attributes or not _is_hidden(attributes):
                    stack[-1].children.append(element)
                if not closed:
                    stack.open(element)
                text = tail
        elif end_tag == stack[-1].tag:
            stack.pop()
        elif end_tag:
            _handle_end_tag(stack, end_tag.lower())
        if text:
            stack[-1].children.append(_decode_entities(text) if "&" in text else text)
    return root


def _handle_end_tag(stack: _OpenElementStack, tag: str) -> None:
    """Close the matching open element, searching no further than the enclosing table. Ignore unmatched end tags."""
    depth = stack.innermost((tag, "table"))
    if stack[depth].tag == tag:
        del stack[depth:]


def _insert_implied_tags(stack: _OpenElementStack, tag: str) -> None:
    """Insert the implied tags that a page may omit before a start tag."""
    if tag in _TABLE_PARENTS:
        if depth := stack.innermost(_TABLE_PARENTS[tag]):
            del stack[depth + 1 :]
            if tag in ("td", "th") and stack[-1].tag != "tr":
                stack.open(Element("tr", "", []))
                stack[-2].children.append(stack[-1])
    elif stack[-1].tag == _IMPLIED_END_TAGS.get(tag):
        stack.pop()
    elif tag == "table" and stack[-1].tag in _TABLE_PARENTS["td"]:
        _handle_end_tag(stack, "table")


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return unescape(re.sub(r"&#[0-9]{600,};?", "\N{REPLACEMENT CHARACTER}", text))


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE_RE.findall(text))
    }


def _is_hidden(attributes: str) -> bool:
    return bool(
        _HIDDEN_STYLE_RE.search(attributes)
        and _HIDDEN_STYLE_RE.search(_parse_attributes(attributes).get("style", ""))
    )


def _find_children(element: Element, *tags: str) -> list[Element]:
    return [
        child
        for child in element.children
        if type(child) is Element and child.tag in tags
    ]


def _iter_descendants(element: Element) -> Iterator[Element | str]:
    stack = element.children[::-1]
    while stack:
        node = stack.pop()
        yield node
        if type(node) is Element:
            stack += node.children[::-1]


def _iter_elements(element: Element, tag: str) -> Iterator[Element]:
    return (
        node
        for node in _iter_descendants(element)
        if type(node) is Element and node.tag == tag
    )


def _find_first_table_with_text(root: Element) -> Element | None:
    """Return the first table with text. Nested tables are skipped, since those in an empty table are also empty."""
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag != "table":
            stack += (
                child for child in reversed(element.children) if type(child) is Element
            )
        elif any(
            type(node) is str and node.strip() for node in _iter_descendants(element)
        ):
            return element
    return None


def _get_text(cell: Element) -> str:
    if len(cell.children) == 1:
        return cell.children[0]
    return "".join([node for node in _iter_descendants(cell) if type(node) is str])


def _parse_cell_value(cell: Element) -> str | None:
    text = _get_text(cell).strip()
    if "  " in text or not text.isprintable():
        text = _WHITESPACE_RE.sub(" ", text)
    return NULL_VALUES.get(text, text)


def _parse_span(attributes: dict[str, str], name: str) -> int:
    digits = re.match(r"\s*0*([1-9][0-9]{0,17})", attributes.get(name, ""))
    return int(digits[1]) if digits else 1


def _expand_cell_runs(cells: list[Element]) -> Iterator[Element]:
    for cell in cells:
        yield from (
            (Element("td", "", [text]) for text in cell.children)
            if cell.attributes == _CELL_RUN_MARKER
            else [cell]
        )


def _build_grid(rows: list[list[Element]], width: int) -> list[list[str | None]]:
    """Build a grid of a section's first ``width`` columns, repeating values across their colspan and rowspan."""
    grid, n_spanned = [], 0
    # Maps each column covered by a rowspan to (value, exclusive end row index).
    rowspans: dict[int, tuple[str | None, int]] = {}
    for row_index, cells in enumerate(rows):
        active_spans = {
            column: span for column, span in rowspans.items() if span[1] > row_index
        }
        rowspans, values = active_spans.copy(), []
        n_spanned = _check_span_limit(n_spanned + max(active_spans, default=0))
        for cell in _expand_cell_runs(cells) if active_spans else cells:
            while len(values) in active_spans:
                values.append(active_spans[len(values)][0])
            if cell.attributes == _CELL_RUN_MARKER:
                values += map(NULL_VALUES.get, cell.children, cell.children)
            elif "span" not in cell.attributes.lower():
                values.append(_parse_cell_value(cell))
            else:
                value = _parse_cell_value(cell)
                attributes = _parse_attributes(cell.attributes)
                columns = range(
                    len(values),
                    min(len(values) + _parse_span(attributes, "colspan"), width),
                )
                n_spanned = _check_span_limit(n_spanned + len(columns))
                values += [value] * len(columns)
                if (height := _parse_span(attributes, "rowspan")) > 1:
                    rowspans.update(dict.fromkeys(columns, (value, row_index + height)))
        if active_spans:
            values += [
                active_spans[column][0] if column in active_spans else None
                for column in range(len(values), max(active_spans) + 1)
            ]
        grid.append(values[:width])
    return grid


def _check_span_limit(n_spanned: int) -> int:
    if n_spanned > MAX_SPANNED_CELLS:
        raise OversizedTableError
    return n_spanned
