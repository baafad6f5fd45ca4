"""Extract the first data row of the release table from a page's HTML.

Parsing runs in Python because tables can be nested, so a regex alone cannot tell which table a cell belongs to. The
common case, where the first table is a simple release table, uses a single-match fast path. All other pages fall back
to scanning the table tags one by one.
"""

import html
import re
import sys
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbell.functions.text import WHITE_SPACE

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RELEASE_HEADER = "Version"

_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_TABLE_TAG_NAMES = "table|caption|thead|tbody|tfoot|tr|th|td"
# Raw text elements (content is not parsed as markup), the subset that is rendered, and root elements of embedded XML.
_RAW_TEXT = "script|style|title|textarea|xmp|template|noscript|noframes|noembed|iframe"
_VISIBLE_RAW_TEXT = "textarea|xmp"
_FOREIGN_ROOTS = "svg|math"
_NAME_END = r"(?=[\s/>])"
_TAG_END = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+>?+"""

# Tokens that can follow a '<': a regular tag, a raw text element, a comment, or a declaration.
_HTML_TOKEN = "|".join(
    [
        rf"(?!(?:{_RAW_TEXT}|plaintext){_NAME_END})/?[a-z]{_TAG_END}",
        *(
            rf"{name}{_NAME_END}{_TAG_END}.*?(?:</{name}{_NAME_END}[^>]*+>|\Z)"
            for name in _RAW_TEXT.split("|")
        ),
        rf"plaintext{_NAME_END}.*",
        r"!--(?:-?>|.*?(?:--!?>|\Z))",
        r"[!?/][^>]*+>?",
    ]
)
# Unlike in HTML, any element inside SVG or MathML can be self-closing.
_FOREIGN_TOKEN = rf"[a-z][^<>]*+(?<=/)>|{_HTML_TOKEN}"
_FOREIGN_ELEMENT = (
    rf"(?:{_FOREIGN_ROOTS}){_NAME_END}{_TAG_END}(?<!/>)"
    rf"(?:[^<]++|<(?!(?:/(?:{_FOREIGN_ROOTS})|/?(?:{_TABLE_TAG_NAMES})){_NAME_END})(?:{_FOREIGN_TOKEN}|))*+"
)
_MARKUP_TOKEN = f"{_FOREIGN_ELEMENT}|{_HTML_TOKEN}"
_UP_TO_TABLE_TAG = (
    rf"[^<]*+(?:<(?!/?(?:{_TABLE_TAG_NAMES}){_NAME_END})(?:{_MARKUP_TOKEN}|)[^<]*+)*+"
)


def _tag_pattern(tag_names: str) -> str:
    return rf"<(?:{tag_names}){_NAME_END}{_TAG_END}"


def _repeated_tags_pattern(tag_names: str) -> str:
    return rf"{_UP_TO_TABLE_TAG}(?:{_tag_pattern(tag_names)}{_UP_TO_TABLE_TAG})*+"


_VISIBLE_RAW_ELEMENT = rf"(?P<shown>{_VISIBLE_RAW_TEXT}){_NAME_END}{_TAG_END}(?P<text>.*?)(?:</(?P=shown){_NAME_END}[^>]*+>|\Z)"
_MARKUP = re.compile(
    rf"<(?:{_VISIBLE_RAW_ELEMENT}|(?P<foreign>{_FOREIGN_ELEMENT})|{_HTML_TOKEN})",
    _FLAGS,
)
_FOREIGN_MARKUP = re.compile(rf"<(?:{_FOREIGN_TOKEN})", _FLAGS)
_NEXT_TABLE_TAG = re.compile(
    rf"{_UP_TO_TABLE_TAG}(?P<tag>{_tag_pattern(f'(?P<name>/?(?:{_TABLE_TAG_NAMES}))')})",
    _FLAGS,
)
_PLAIN_CELL = rf"{_tag_pattern('td')}({_UP_TO_TABLE_TAG})</td>\s*+"
_DATA_ROW = rf"{_tag_pattern('tr')}\s*+(?=<td{_NAME_END})"
_FAST_PATH_PATTERN = re.compile(
    rf"{_UP_TO_TABLE_TAG}{_tag_pattern('table')}{_repeated_tags_pattern('thead|tr')}{_tag_pattern('th')}\s*+(?-i:{RELEASE_HEADER})\s*+</th>"
    rf"{_UP_TO_TABLE_TAG}(?:(?!{_DATA_ROW}){_tag_pattern('/?(?:th|tr|thead|tbody)')}{_UP_TO_TABLE_TAG})*+"
    rf"{_DATA_ROW}{_PLAIN_CELL}{_PLAIN_CELL}",
    _FLAGS,
)


def _extract_inner_text(markup: re.Match) -> str:
    if markup["shown"]:
        return (
            html.escape(markup["text"])
            if markup["shown"].lower() == "xmp"
            else markup["text"]
        )
    return _FOREIGN_MARKUP.sub("", markup[0]) if markup["foreign"] else ""


def _extract_cell_text(markup: str) -> str:
    return html.unescape(
        _MARKUP.sub(_extract_inner_text, markup) if "<" in markup else markup
    ).strip(WHITE_SPACE)


class _TableParseState:
    """Parser state for an open table. Its top row is the first row containing a td."""

    def __init__(self) -> None:
        self.lists_releases = False
        self.leading_cells: list[str | None] = []
        self.holds_data = False
        self.row_start = 0
        self.top_row_complete = False
        self.open_cell: tuple[str, int] | None = None

    def release_cells(self) -> list[str]:
        """Return the markup of up to two leading td cells in the top row; empty if this is not a release table."""
        return (
            list(takewhile(lambda cell: cell is not None, self.leading_cells))
            if self.lists_releases
            else []
        )

    def read_tag(self, page: str, tag_name: str, start: int, end: int) -> None:
        """Process one of this table's tags. End tags are optional, so any table tag can close the open cell."""
        if self.open_cell:
            cell_tag, content_start = self.open_cell
            if tag_name in ("/td", "/th") and tag_name[1:] != cell_tag:
                return
            if cell_tag == "th":
                self.lists_releases = (
                    self.lists_releases
                    or _extract_cell_text(page[content_start:start]) == RELEASE_HEADER
                )
            if not self.top_row_complete and len(self.leading_cells) < 2:
                self.leading_cells.append(
                    page[content_start:start] if cell_tag == "td" else None
                )
            self.holds_data |= cell_tag == "td"
        self.open_cell = (tag_name, end) if tag_name in ("td", "th") else None
        ends_row = tag_name not in ("td", "th", "/td", "/th")
        if self.holds_data:
            self.top_row_complete |= ends_row or len(self.leading_cells) == 2
        elif ends_row:
            self.row_start, self.leading_cells = start, []


def _iter_table_tags(page: str) -> Iterator[tuple[str, int, int]]:
    position = 0
    while match := _NEXT_TABLE_TAG.match(page, position):
        position = match.end()
        yield match["name"].lower(), match.start("tag"), position


def _find_release_row(page: str) -> list[str] | None:
    tables: list[_TableParseState] = []
    table_stack: list[_TableParseState] = []
    for tag_name, start, end in _iter_table_tags(page):
        if tag_name == "table":
            if table_stack and not table_stack[-1].open_cell:
                table_stack.pop()
            tables.append(_TableParseState())
            table_stack.append(tables[-1])
        if table_stack:
            table_stack[-1].read_tag(page, tag_name, start, end)
            if (
                len(table_stack) == 1
                and table_stack[0].top_row_complete
                and table_stack[0].release_cells()
            ):
                break  # Any remaining candidate would start after this row.
            if tag_name == "/table":
                table_stack.pop()
    else:
        for table in table_stack:
            table.read_tag(page, "/table", len(page), len(page))
    candidate_rows = [
        (table.row_start, cells) for table in tables if (cells := table.release_cells())
    ]
    return min(candidate_rows)[1] if candidate_rows else None


def read_release_row(page: str) -> list[str] | None:
    """Return the text of up to two leading td cells in the first data row of a table with a 'Version' header.

    Tables whose first data row starts with a th are skipped because their columns are misaligned.
    """
    cells = (
        fast_match.groups()
        if (fast_match := _FAST_PATH_PATTERN.match(page))
        else _find_release_row(page)
    )
    return [_extract_cell_text(cell) for cell in cells] if cells else None


def _parse_release_rows(pages: pa.Array) -> pa.Array:
    """Parse each distinct page in the batch only once, since most pages do not change between fetches."""
    encoded = pages.dictionary_encode()
    return pa.array(
        map(read_release_row, encoded.dictionary.to_pylist()), pa.list_(pa.string())
    ).take(encoded.indices)


def release_row(page: Column) -> Column:
    """Apply ``read_release_row`` to a column of pages as an Arrow UDF. Null pages yield null."""
    return F.arrow_udf(_parse_release_rows, "array<string>")(page)
