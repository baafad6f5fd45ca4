"""Tests for the HTML release table parser. The pages are synthetic, and many are intentionally malformed."""

import random
import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from firmbell.functions.release_table import read_release_row

HEADER_ROW = "<tr><th>Version</th><th>Date</th></tr>"
DATA_ROW = "<tr><td>1</td><td>2</td></tr>"
TABLE = f"<table>{HEADER_ROW}{DATA_ROW}</table>"
DECOY_TABLE = f"<table>{HEADER_ROW}<tr><td>no</td><td>no</td></tr></table>"


@pytest.mark.parametrize(
    "page",
    [
        TABLE,
        TABLE + DECOY_TABLE,
        TABLE.upper().replace("VERSION", "Version"),
        f"<!-- {DECOY_TABLE} --><!-->{TABLE}",
        f"<script>x = '{DECOY_TABLE} <!--'</SCRIPT ><style>{DECOY_TABLE}</style><textarea>{DECOY_TABLE}</textarea>{TABLE}",
        f"<a title='{DECOY_TABLE}' b=c'd>1 < 2</a>{TABLE}",
        DECOY_TABLE.replace("Version", "version")
        + DECOY_TABLE.replace("Version", "Tool Version")
        + TABLE,
        f"<table>{HEADER_ROW}</table>{TABLE}",
        "<table><tr><th>Date<th> <b>Ver</b>sion&nbsp;<tr><td>1<td>2<tr><td>no<td>no</table>",
        "<table><th>Version</th></tr><td>1</td><td>2",
        f"<table>{DATA_ROW}<tfoot>{HEADER_ROW}</tfoot></table>",
        f"<table><tr><td>layout</td><td>{TABLE}</td></tr></table>",
        f"<table>{HEADER_ROW}<tr><td>1</td><td>2</td><td>{DECOY_TABLE}</td></tr></table>",
        f"<table>{HEADER_ROW}<tr><td><table><tr><td>1</td></tr></table></td><td>2</td></tr></table>",
        f'<table>{HEADER_ROW}<tr></tr><tr><td x="a>b"><a title=">">&#49;</a><!-- no --></td><td>2</td></tr></table>',
        f"<table>{HEADER_ROW}<tr><td>\n&nbsp;1</td><td></th>2</td></tr></table>",
        f"<table><tr><td>no</td><td>no</td></tr>{TABLE}",
        f"<noframes>{DECOY_TABLE}</noframes><xmp>{DECOY_TABLE}</xmp><noembed>{DECOY_TABLE}</noembed>{TABLE}",
        f"<svg><title/><style /></svg><svg/><title/>{DECOY_TABLE}</title>{TABLE}",
        f"<table>{HEADER_ROW}<tr><td><textarea>&#49;</textarea></td><td><svg><title/><text>2</text></svg></td></tr></table>",
        f"<table>{HEADER_ROW}<tr><th>no</th><td>no</td><td>no</td></tr></table>{TABLE}",
        f"<table>{HEADER_ROW}<tr><td>1</td><td>2</td><th>no</th></tr></table>",
    ],
)
def test_finds_release_row(page):
    assert read_release_row(page) == ["1", "2"]


@pytest.mark.parametrize(
    "page, cells",
    [
        ("", None),
        (HEADER_ROW + DATA_ROW, None),
        (f"<table>{HEADER_ROW}</table><table>{DATA_ROW}</table>", None),
        (f"<!-- never closed {TABLE}", None),
        (f"<plaintext></plaintext>{TABLE}", None),
        (
            f"<table>{HEADER_ROW}<tr><th>1.0</th><td>2025/1/1</td><td>9MB</td></tr>{DATA_ROW}</table>",
            None,
        ),
        ("<table><tr><th>Version</th><td>1</td><td>2</td></tr></table>", None),
        (f"<table>{HEADER_ROW}<tr><td>1</td><th>2</th><td>3</td></tr></table>", ["1"]),
        (
            f"<table>{HEADER_ROW}<tr><td><xmp><b>&amp;</xmp></td><td><textarea><b></textarea></td>",
            ["<b>&amp;", "<b>"],
        ),
        (f"<table>{HEADER_ROW}<tr><td>1</td></tr>{DATA_ROW}</table>", ["1"]),
        (
            f"<table>{HEADER_ROW}<tr><td> </td><td>2</td></tr>{DATA_ROW}</table>",
            ["", "2"],
        ),
        (
            f"<table>{HEADER_ROW}<tr><td>&lt;b&gt; &amp;amp;</td><td>a < b</td></tr></table>",
            ["<b> &amp;", "a < b"],
        ),
    ],
)
def test_incomplete_tables(page, cells):
    assert read_release_row(page) == cells


@pytest.mark.parametrize(
    "filler", ["<p>text</p>", "< ", "<a b=c>", "<table></table>", "<!---->"]
)
def test_long_pages_are_fully_parsed_in_linear_time(filler):
    start_time = time.perf_counter()
    assert read_release_row(filler * 100_000 + TABLE) == ["1", "2"]
    assert time.perf_counter() - start_time < 30


class ReferenceTableParser(HTMLParser):
    """Reference implementation using the standard library parser. Assumes all table tags are closed."""

    def __init__(self, page):
        super().__init__()
        self.rows = []
        self.open = {"table": [], "tr": [], "cell": []}
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        if tag == "table":
            self.open["table"].append([])
        elif tag == "tr":
            self.open["tr"].append([])
            self.rows.append((self.open["table"][-1], self.open["tr"][-1]))
        elif tag in ("td", "th"):
            self.open["cell"].append([])

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            text = "".join(self.open["cell"].pop()).strip()
            self.open["tr"][-1].append(text if tag == "td" else None)
            self.open["table"][-1].append(text if tag == "th" else None)
        elif tag in ("table", "tr"):
            self.open[tag].pop()

    def handle_data(self, data):
        for cell in self.open["cell"]:
            cell.append(data)

    def release_row(self):
        first_row_by_table = {}
        for headers, cells in self.rows:
            if "Version" in headers and any(cell is not None for cell in cells):
                first_row_by_table.setdefault(id(headers), cells[:2])
        candidate_rows = (
            row for row in first_row_by_table.values() if row[0] is not None
        )
        return next(
            ([cell for cell in row if cell is not None] for row in candidate_rows), None
        )


def generate_html_tables(rng, depth):
    def repeat_randomly(make_fragment):
        return "".join(make_fragment() for _ in range(rng.randrange(4)))

    def make_content():
        texts = ["1", " 2 ", "<b>3</b>", "&amp;", f"<!--{TABLE}-->"]
        return (
            generate_html_tables(rng, depth - 1)
            if depth and rng.random() < 0.2
            else rng.choice(texts)
        )

    def make_cell():
        return rng.choice(
            ["<th>Version</th>", "<th>{}</th>", "<td>{}</td>", "<TD a='>'>{}</td>"]
        ).format(repeat_randomly(make_content))

    def make_row():
        return (
            HEADER_ROW
            if rng.random() < 0.3
            else f"<tr>{repeat_randomly(make_cell)}</tr>"
        )

    return repeat_randomly(lambda: f"<table>{repeat_randomly(make_row)}</table>")


def test_matches_reference_parser_on_nested_tables():
    rng = random.Random(0)
    for page in (generate_html_tables(rng, depth=2) for _ in range(3000)):
        assert read_release_row(page) == ReferenceTableParser(page).release_row(), page


def test_matches_reference_parser_on_crawled_pages(data_root):
    pages = (
        pq.read_table(data_root / "sf0.01" / "crawl_pages.parquet")["html"]
        .drop_null()
        .unique()
        .to_pylist()
    )
    assert [read_release_row(page) for page in pages] == [
        ReferenceTableParser(page).release_row() for page in pages
    ]
