"""Tests for HTML main text extraction. All inline pages are synthetic."""

import html
import re
from itertools import count

import pytest
from hypothesis import given, strategies

from pricefeed.llm import queries
from pricefeed.llm.html_text import extract_main_text, parse_main_text
from tests.llm.support import create_df, read_table_rows

LONG_PARAGRAPH = " ".join(
    ["The river rose through the night and the town kept watch."] * 5
)
MENU = (
    "<div>"
    + "".join(f'<div><a href="/{i}">Section {i}</a></div>' for i in range(9))
    + "</div>"
)
COOKIE_NOTICE = "<div><p>This site stores small files on your device to count its visitors.</p></div>"
COMMENT_THREAD = (
    "<div>"
    + f'<div><a href="/reader">Reader</a><p>{LONG_PARAGRAPH}</p></div>' * 3
    + "</div>"
)
TEASER = "<article><h1>Also in the news</h1><p>The mill will open its doors again in the spring.</p></article>"


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"{MENU}<div><h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p></div><div>(c) Paper</div>",
            f"Flood {LONG_PARAGRAPH} Short.",
        ),
        (
            f"<table><tr><td>{MENU}<td>{LONG_PARAGRAPH}<br>End.</table><p>Imprint</p>",
            f"{LONG_PARAGRAPH} End.",
        ),
        (
            f"{MENU}<div><h1>T</h1><div><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>{MENU}<div><p>{LONG_PARAGRAPH}</div></div>",
            f"T {LONG_PARAGRAPH} {LONG_PARAGRAPH} {LONG_PARAGRAPH}",
        ),
        (
            f'<article><p>Brief.</article><div id="userComments"><article><p>{LONG_PARAGRAPH}</article></div>',
            "Brief.",
        ),
        (
            f"<header>Site</header><article><header><h1>T</h1></header><p>{LONG_PARAGRAPH}</p>{MENU}</article>",
            f"T {LONG_PARAGRAPH}",
        ),
        (
            f'<article><p>A<div class="ad">Buy</div><form>Mail</form><aside>See</aside><p hidden>x<p>{LONG_PARAGRAPH}',
            f"A {LONG_PARAGRAPH}",
        ),
        (
            f'<form><div class="with-sidebar"><h1>T</h1><p>{LONG_PARAGRAPH}</p></div></form>',
            f"T {LONG_PARAGRAPH}",
        ),
        (
            '<p>a &amp;amp; &#233;\n\t<b>b</b>c <a href="/">d</a><script>"</p>"</script><!-- e -->',
            "a &amp; é bc d",
        ),
        ("<title>Name</title><style>p{}</style>just text", "just text"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            f"<div>{MENU}{COOKIE_NOTICE}<div><h1>T</h1><p>{LONG_PARAGRAPH}</div>{COMMENT_THREAD}{COOKIE_NOTICE}</div>",
            f"T {LONG_PARAGRAPH}",
        ),
        (
            f"<div>{MENU}{COOKIE_NOTICE}<div><h2>T</h2><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>{COOKIE_NOTICE}</div>",
            f"T {LONG_PARAGRAPH} {LONG_PARAGRAPH}",
        ),
        (
            f"<div><h1>T</h1></div>{MENU}<div><p>{LONG_PARAGRAPH}<div><a href=/>Buy now</a></div></div>",
            f"T {LONG_PARAGRAPH}",
        ),
        (
            f"{MENU}<h1>T</h1><p>{LONG_PARAGRAPH}<p>End.{COOKIE_NOTICE}",
            f"T {LONG_PARAGRAPH} End.",
        ),
        (
            f"{MENU}<div><h1>T</h1><div>{LONG_PARAGRAPH} <b>a</b> <i>b</i> <i>c</i></div><div>End.</div></div>",
            f"T {LONG_PARAGRAPH} a b c End.",
        ),
        (
            f"{MENU}{COOKIE_NOTICE}<article><h1>T</h1><p>Hi.</article>{COMMENT_THREAD}",
            "T Hi.",
        ),
        (
            f'<div id="header">Site</div><div><div class="post-header"><h1>T</h1></div><p>{LONG_PARAGRAPH}</div>',
            f"T {LONG_PARAGRAPH}",
        ),
        (
            f"{MENU}{COOKIE_NOTICE}<div><h2>T</h2><section><p>{LONG_PARAGRAPH}</section><section>End.</div>",
            f"T {LONG_PARAGRAPH} End.",
        ),
        (
            f"{MENU}<div><h1>T</h1><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>{TEASER}",
            f"T {LONG_PARAGRAPH} {LONG_PARAGRAPH}",
        ),
        (
            f"{MENU}{TEASER}<div><h2>T</h2><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>",
            f"T {LONG_PARAGRAPH} {LONG_PARAGRAPH}",
        ),
        (
            f"<div>{TEASER}<div><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div></div>",
            f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}",
        ),
        (f"{TEASER}<div><p>{LONG_PARAGRAPH}</div>", LONG_PARAGRAPH),
        (
            f"{MENU}{TEASER}<div><h1>T</h1><p>{LONG_PARAGRAPH}</div>{COMMENT_THREAD}",
            f"T {LONG_PARAGRAPH}",
        ),
        (MENU, ""),
        ("", ""),
    ],
    ids=count(),
)
def test_parses_main_text_across_layouts(page, expected):
    assert parse_main_text(page) == expected


@given(
    strategies.lists(
        strategies.sampled_from(
            "<p> </p> <a~href=x> </a> <li> <b> </b> <div> </div> <![ <article> <nav> <br> x &# <".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = parse_main_text("".join(fragments).replace("~", " "))
    assert text == " ".join(text.split())


def test_extracts_full_article_from_every_page(spark, sample_dir):
    expected = {}
    for page_id, page in read_table_rows(sample_dir, "pages", "page_id", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    result = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, "old"), (1, "<p>x", None), (1, "<p>x", None)]]
)
def test_handles_empty_input_nulls_and_duplicates(spark, rows):
    pages_df = create_df(spark, rows, "page_id long, html string, text string")
    result_df = extract_main_text(pages_df)
    assert [row.text for row in result_df.collect()] == ["", "x", "x"][: len(rows)]
    assert result_df.columns == pages_df.drop("html").columns
