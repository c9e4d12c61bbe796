"""Tests for main text extraction. All pages defined here are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_sentinel_columns_preserved,
    add_sentinel_columns,
    generate_text,
    read_parquet_rows,
)
from tests.support import make_df, rows_of
from tidewatch.llm import queries
from tidewatch.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 80),
    generate_text(3, 45),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(10, 18))
    + "</ul>"
)


def to_html_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>\n" for block in blocks)


BODY = to_html_paragraphs(BLOCKS[1:])
COMMENTS = "".join(
    f'<div><a href="/u">reader {n}</a><p>{generate_text(n, 20)}</p></div>'
    for n in range(20, 24)
)
LONG_COMMENTS = "".join(
    f"<article><p>{generate_text(n, 200)}</p></article>" for n in range(30, 36)
)
BODY_HALVES = to_html_paragraphs(BLOCKS[1:3]), to_html_paragraphs(BLOCKS[3:])
SUBTITLE = f"<h2>{BLOCKS[0]}</h2>"
ANONYMOUS_COMMENTS = to_html_paragraphs([generate_text(n, 90) for n in range(40, 60)])

LAYOUTS = {
    "declared": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><div id="cookieNotice">{generate_text(5, 40)}</div>
        <main><article><header>{TITLE}</header>{BODY_HALVES[0]}<div class="ad-slot">{generate_text(6, 30)}</div>{BODY_HALVES[1]}
        <form><label>Mail</label></form><footer>Tags</footer></article>
        <section class="comments">{LONG_COMMENTS}</section></main><aside>{to_html_paragraphs([generate_text(7, 300)] * 3)}</aside>""",
    "undeclared": f"""<div>{LINKS}</div><div>{generate_text(5, 25)}</div><div><div>{TITLE}{BODY}<div>{LINKS}</div></div>
        <div><h3>About</h3><p>{generate_text(6, 30)}</p>{LINKS}</div></div><div>{COMMENTS}</div><div>{generate_text(7, 12)}</div>""",
    "many comments": f"<div>{LINKS}</div><div>{TITLE}{BODY}</div><div>{COMMENTS * 15}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{'<br><br>'.join(BLOCKS[1:])}<td>{generate_text(5, 10)}</table>",
    "title apart": f'{LINKS}<div><div>{TITLE}</div><div class="t">{BODY}</div><div>{COMMENTS}</div></div>',
    "sections": f"{LINKS}<article>{TITLE}<section>{BODY_HALVES[0]}</section><section>{BODY_HALVES[1]}</section></article>",
    "parts": f"""{LINKS}<div>{TITLE}<div class="q">{BODY_HALVES[0]}</div><div class="z"><a href="/">Buy this</a></div>
        <div class="q">{BODY_HALVES[1]}</div></div>""",
    "form around all": f'<form><nav>{LINKS}</nav><div class="page has-sidebar">{TITLE}{BODY}</div></form>',
    "list": f"{LINKS}<div>{TITLE}<ul>{''.join(f'<li>{block}' for block in BLOCKS[1:])}</ul></div>",
    "unclosed": f"<NAV>{LINKS}</NAV><DIV>{TITLE}{''.join(f'<P><b>{block}<br>' for block in BLOCKS[1:])}",
    "long comments": f"<div>{LINKS}</div><div>{TITLE}{BODY}</div><div>{ANONYMOUS_COMMENTS}</div>",
    "long comments, title apart": f"{LINKS}<div>{TITLE}<div>{BODY}</div></div><div>{ANONYMOUS_COMMENTS}</div>",
    "long comments in main": f"<main><article>{TITLE}{BODY}</article><div>{ANONYMOUS_COMMENTS}</div></main>",
    "labelled comments inside": f"<article>{TITLE}{BODY}<section><h2>20 Comments</h2>{ANONYMOUS_COMMENTS}</section></article>",
    "signed comments inside": f"<div>{LINKS}</div><div>{TITLE}{BODY}<div>{COMMENTS}</div></div>",
    "labelled boxes": f"{TITLE}{BODY_HALVES[0]}<div>Advertisement<p>{generate_text(6, 30)}</div>{BODY_HALVES[1]}<div>&copy; Site</div>",
    "open for comments": f'<div>{LINKS}</div><div class="post comments-open">{SUBTITLE}{BODY}</div><div>End</div>',
    "own header": f"<header><h1>Site</h1>{LINKS}</header><div><header>{TITLE}</header>{BODY}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t="</p><p>x";</script></head>'
    assert (
        extract_page_text(f"{head}<body><!-- <p>old</p> -->{LAYOUTS[layout]}").split(
            "\n"
        )
        == BLOCKS
    )


@pytest.mark.parametrize("title", ["A title | Site", "Site &ndash; A  title"])
def test_title_tag_distinguishes_headline_from_site_name(title):
    site_header = f"<div><h1>Site</h1><p>{generate_text(9, 50)}</p></div>{LINKS}"
    page = f"<title>{title}</title>{site_header}<div>{SUBTITLE}{BODY}</div><div>{ANONYMOUS_COMMENTS}</div>"
    assert extract_page_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "part",
    [
        '<div><h2><a href="#x">Part</a></h2><p>{}</p></div>',
        "<section><h2>Comments on it</h2><p>{}</section>",
    ],
)
def test_preserves_sections_that_resemble_comments(part):
    lines = extract_page_text(
        f"<article>{TITLE}{''.join(map(part.format, BLOCKS[1:]))}</article>"
    ).split("\n")
    assert lines[::2] == BLOCKS


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b<i>c</i> <span>&nbsp;d </span></p>", "a bc d"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x20AC; &nosuch; 1 < 2</p>",
            "<b> &amp; é€ &nosuch; 1 < 2",
        ),
        (
            '<p title="a>b">see <a href="/x">this page</a>.<span hidden>no</span></p>',
            "see this page.",
        ),
        (
            '<div><p>One two three four.</p><p><a href="/x">All a link</a></p></div>',
            "One two three four.\nAll a link",
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};</p>", "A�"),
        ("bare text", "bare text"),
        ("<p>cut short <a hre", "cut short"),
        (f"<nav>{LINKS}</nav><footer>Nothing but furniture</footer>", ""),
        (LINKS, ""),
    ],
    ids=range(9),
)
def test_extracts_blocks_and_decodes_html_entities(markup, text):
    assert extract_page_text(markup) == text


def test_link_text_lowers_composite_density():
    log_base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(101 / 20 * 4 / 2, log_base)
    )
    densities = [
        composite_density(100, 4, link_chars, 2, 0.25)
        for link_chars in (0, 20, 60, 100)
    ]
    assert densities == sorted(densities, reverse=True) and densities[-1] == 0


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<table><tr><td>", "<section>", "<ul><li>"]
)
def test_handles_deeply_nested_html(opening):
    assert extract_page_text(opening * 20_000 + "deep") == "deep"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <div <a <li <h1 <nav <!-- <script <article p div a = ' href x &".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    for separator in ("", " "):
        assert all(
            line == " ".join(line.split())
            for line in extract_page_text(separator.join(fragments)).splitlines()
        )


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = read_parquet_rows(data_dir, "pages", ("page_id", "url", "html"))
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert rows_of(queries.page_texts(spark, data_dir)) == sorted(expected)


def test_handles_edge_cases_column_name_collisions_and_empty_input(spark):
    paragraphs = [generate_text(n, 100) for n in range(2_000)]
    rows = [
        (None, None),
        (1, ""),
        (2, "﻿<p>a"),
        (2, "﻿<p>a"),
        (3, to_html_paragraphs(paragraphs)),
    ]
    pages = make_df(spark, rows, "page_id BIGINT, html STRING")
    actual = extract_main_text(add_sentinel_columns(pages, "text")).collect()
    assert [(row.page_id, row.text) for row in actual] == [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n".join(paragraphs)),
    ]
    assert_sentinel_columns_preserved(actual)
    assert extract_main_text(pages.limit(0)).collect() == []
