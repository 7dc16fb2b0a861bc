"""Test the HTML expressions against Python's HTML parser. All markup is synthetic, much of it deliberately malformed."""

import html
from html.parser import HTMLParser
from random import Random
from xml.etree.ElementTree import Element, SubElement

import pytest
from pyspark.sql.functions import array, element_at, size, struct, transform

from floortally.functions import markup
from tests.support import evaluate_expression


class ReferenceTree(HTMLParser):
    """Parse a page into an element tree, storing each text node as a separate element."""

    def __init__(self, page):
        super().__init__()
        self.root = Element("page")
        self.open = [self.root]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag != "br":
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "text").text = data


def text_of(element):
    return "".join(element.itertext())


class MarkupGenerator(Random):
    """Generate random, well-nested HTML with varied casing, quoting and whitespace."""

    WORDS = (
        "Núñez",
        " ",
        "\r\n",
        "&nbsp;",
        "&amp;lt;",
        "&lt;b&gt;",
        "&#x27;",
        "&#8217;",
        "R & D",
        "1 < 2",
        "<br>",
    )
    WORDS += ("Mu&ntildeoz", "&notit; &ampx")
    IGNORED = ("<!-- <td>x</td></table> -->", "<script>'<tr><td>'</script>", "<BR/>")
    ATTRIBUTES = (
        "",
        " hidden",
        ' title="a > b"',
        " x='1'",
        "\n id=x",
        ' data-href="no"',
        " title='class=\"name\"'",
    )
    ATTRIBUTES += (
        ' title="<!--"',
        ' alt="see <table> <td> below"',
        " x='</span><script>'",
        " y=a='b",
    )

    def tag(self, name, content, attribute=""):
        name = self.choice((name, name.upper()))
        return f"<{name}{self.choice(self.ATTRIBUTES)}{attribute}>{content}</{name}{self.choice(('', ' '))}>"

    def inline(self, depth=3):
        kind = self.randrange(5) if depth else 0
        if kind < 2:
            return "".join(self.choices(self.WORDS + self.IGNORED, k=self.randrange(4)))
        content = "".join(self.inline(depth - 1) for _ in range(self.randrange(4)))
        if kind == 2:
            links = (' href="/x?a=1&amp;b"', " HREF='/Y'", " href = z", ' href=""', "")
            return self.tag("a", content, self.choice(links))
        classes = (
            ' class="name"',
            " CLASS='x name y'",
            " class=name",
            ' class="names"',
            ' class="Name"',
            "",
        )
        return self.tag(
            self.choice(("span", "span", "abbr")), content, self.choice(classes)
        )

    def table(self):
        rows = [
            "".join(
                self.tag(self.choice(("td", "td", "th")), self.inline())
                for _ in range(self.randrange(4))
            )
            for _ in range(self.randrange(4))
        ]
        return self.tag(
            "table", self.tag("thead", "\n".join(self.tag("tr", row) for row in rows))
        )


def test_table_parsing_matches_reference_parser(spark):
    generator = MarkupGenerator(0)
    pages = [
        "".join(generator.inline() + generator.table() for _ in range(i % 3))
        for i in range(500)
    ]
    expected = [
        [
            [
                [text_of(cell).strip() for cell in row.iter("td")]
                for row in table.iter("tr")
            ]
            for table in tables
        ]
        for tables in (ReferenceTree(page).root.iter("table") for page in pages)
    ]

    def parse_table(table):
        return transform(
            markup.rows(table),
            lambda row: transform(markup.data_cells(row), markup.text),
        )

    assert (
        evaluate_expression(
            spark,
            lambda page: transform(
                markup.tables(markup.normalize_html(page)), parse_table
            ),
            pages,
        )
        == expected
    )


def test_element_and_link_extraction_matches_reference_parser(spark):
    generator = MarkupGenerator(1)
    pages = [generator.inline(4) + generator.inline(4) for _ in range(2000)]
    expected = []
    for root in (ReferenceTree(page).root for page in pages):
        name_spans = (
            span
            for span in root.iter("span")
            if "name" in span.get("class", "").split()
        )
        links = (link.get("href") for link in root.iter("a") if "href" in link.attrib)
        expected.append([next(map(text_of, name_spans), None), next(links, None)])

    def extract_name_and_link(body):
        page = markup.normalize_html(body)
        return array(
            markup.strip_tags(
                markup.extract_first_element(page, "span", css_class="name")
            ),
            markup.extract_first_link(page),
        )

    assert evaluate_expression(spark, extract_name_and_link, pages) == expected


def test_entity_decoding_matches_html_unescape(spark):
    texts = [f"&{name} " for name in html.entities.html5]
    texts += [
        "&#65",
        "&#x1F339;",
        "&#150;",
        "&#0;",
        "&#xD800;",
        "&#99999999999999999999;",
        "&#xFFFFFFFFFFFFFFFFFF;",
    ]
    texts += [
        "&",
        "&&",
        "&;",
        "&#;",
        "&#x;",
        "&unknown;",
        "&amp;amp;",
        "&#38;lt;",
        "&#60;b&#62;",
        "$1\\&amp;",
    ]
    decoded = evaluate_expression(
        spark, lambda page: markup.strip_tags(markup.normalize_html(page)), texts
    )
    assert decoded == list(map(html.unescape, texts))


@pytest.mark.parametrize(
    ("page", "grid"),
    [
        ("<table><tr><td>a<td>b<tr><th>c</table>d", [["a", "b"], ["c"]]),
        ("<table><tr><td>a</td><td><b>cut sho", [["a", "cut sho"]]),
        ("<table><tr><td>a</td><td>b</t", [["a", "b"]]),
        ("<table><tr><td>a<!-- never closed</td><td>b</td>", [["a"]]),
        (
            "<table><tr><td>a<table><tr><td>b</td></tr></table>c</td></tr><tr><td>d</td></tr></table>",
            [["abc"], ["d"]],
        ),
    ],
)
def test_parses_malformed_and_nested_tables(spark, page, grid):
    def parse_first_table(body):
        return transform(
            markup.rows(markup.tables(markup.normalize_html(body))[0]),
            markup.cell_texts,
        )

    assert evaluate_expression(spark, parse_first_table, [page]) == [grid]


def test_text_fragments_are_trimmed_individually(spark):
    cases = {
        " 8 <sup> th</sup>\xa0": "8th",
        " At  Large ": "At  Large",
        "a <!-- b --> c": "ac",
    }
    assert evaluate_expression(
        spark, lambda page: markup.tight_text(markup.normalize_html(page)), cases
    ) == list(cases.values())


def test_large_page_is_parsed_without_truncation(spark):
    page = "<table>" + "<tr><td><b>x</b>&nbsp;</td></tr>" * 100_000
    row_counts = evaluate_expression(
        spark,
        lambda body: size(markup.rows(markup.tables(markup.normalize_html(body))[0])),
        [page],
    )
    assert row_counts == [100_000]


@pytest.mark.parametrize("depth", [11, 500])
def test_parses_deeply_nested_elements(spark, depth):
    def nest_tags(opening, content, closing):
        return opening * depth + content + closing * depth

    def extract_span_and_tables(body):
        page = markup.normalize_html(body)
        tables = markup.tables(page)
        outer_table, last_table = (
            transform(markup.rows(element_at(tables, index)), markup.cell_texts)
            for index in (1, -1)
        )
        return struct(
            markup.text(markup.extract_first_element(page, "span")),
            size(tables),
            outer_table,
            last_table,
        )

    inner_tables = nest_tags("<table><tr><td>", "y", "</td></tr></table>")
    page = f"<span>a{nest_tags('<span>', 'b', '</span>')}c</span>d</table>"
    page += f"<table><tr><td>x{inner_tables}z<tr><td>w</table>after<table><tr><td>v"
    assert evaluate_expression(spark, extract_span_and_tables, [page]) == [
        ("abc", depth + 2, [["xyz"], ["w"]], [["v"]])
    ]


def test_entity_without_semicolon_is_not_decoded_mid_url(spark):
    page = '<a href="?a=1&region=2&copy=3&amp;b&para">'
    assert evaluate_expression(
        spark,
        lambda body: markup.extract_first_link(markup.normalize_html(body)),
        [page],
    ) == ["?a=1&region=2&copy=3&b¶"]


def test_truncation_ignores_closing_tags_in_comments_and_attributes(spark):
    prefix = '<!-- </title> --><p x="</title>">1 < 2<title>T'
    assert evaluate_expression(
        spark,
        lambda body: markup.truncate_at_closing_tag(body, "title"),
        [f"{prefix}</TITLE>rest", "x"],
    ) == [prefix, "x"]
