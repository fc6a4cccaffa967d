"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    run_sample_sql,
)
from tests.support import assert_same_rows, collect_rows, sample_dir
from tillworks.llm import queries
from tillworks.llm.html_text import extract_main_text, main_text

LONG_PARAGRAPH = (
    "The kettle, which was old, boiled slowly. Nobody minded, as the tea was good. " * 3
    + "End."
)
ARTICLE_HTML = f"<h1>Tea</h1><p>{LONG_PARAGRAPH}</p><h2>More</h2><ul><li>milk<li>lemon</ul><p>Yes</p><p>{LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Tea\n{LONG_PARAGRAPH}\nMore\nmilk\nlemon\nYes\n{LONG_PARAGRAPH}"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About us, and more.</a></ul>"
BOILERPLATE_HTML = (
    "<p>We use cookies, as all do. Please accept them, or leave. Thank you.</p>"
)
HTML_FRAGMENTS = [*"<>/!-[]&#;='x ", "<p", "<li>", "<a href>", "</", "<main>", "td"]
LAYOUTS = {
    "semantic tags": f"<header>Site{MENU_HTML}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_HTML * 9}</aside>{BOILERPLATE_HTML}</main><footer>{BOILERPLATE_HTML}</footer>",
    "named divs": f"<div id=siteHeader>{BOILERPLATE_HTML}</div><div class='cookie-bar'>{BOILERPLATE_HTML}</div>"
    f"<div class='post has-sidebar'>{ARTICLE_HTML}</div><div class=comments><p>{LONG_PARAGRAPH * 9}</p></div>",
    "unnamed divs": f"<div class=a>{MENU_HTML}</div><div class=b>{ARTICLE_HTML}</div><div class=c>{BOILERPLATE_HTML}</div>"
    "<div>Made in 2020.</div>",
    "numbered divs": f"<div class=c1>{BOILERPLATE_HTML}</div><div class=c2>{ARTICLE_HTML}</div>",
    "bare divs": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{BOILERPLATE_HTML}</div>",
    "many divs": f"<div>{BOILERPLATE_HTML}</div><div class=post><h1>Tea</h1><div class=a>{LONG_PARAGRAPH}</div>"
    f"<h2>More</h2><div class=b>milk<br>lemon</div><div id=c><p>Yes</div><div>{LONG_PARAGRAPH}</div></div>",
    "tables": f"<table><tr><td>{MENU_HTML}<td class=x>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "a form around everything": f"<form><div>{ARTICLE_HTML}</div><div class=ad>{BOILERPLATE_HTML}</div></form>",
    "a suspect wrapper": f"<div class=sidebar-left><main>{ARTICLE_HTML}</main>{BOILERPLATE_HTML}</div>",
    "noise within the article": f"<article><div class=ad>{BOILERPLATE_HTML}</div>{ARTICLE_HTML}<div>{MENU_HTML}</div>"
    f"<form>{BOILERPLATE_HTML}</form><p hidden>x</p><p style='display: none'>x</p><span class=ad>Buy</span>"
    f"<section id=comments><article>{LONG_PARAGRAPH}</article></section></article>",
    "teasers": f"<article>{ARTICLE_HTML}</article><div><article>{BOILERPLATE_HTML}</article></div>",
    "scripts": f"<title>x</title><script>a='</p><p>no'</script><style>p{{}}</style><!--x-->{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b\n\t&lt;i&gt; caf&eacute;&nbsp;&#x1F600; </p>", "a&b <i> café 😀"),
        (
            "<p>un<b>believ</b>able, <a href=x>see</a> this<br>next",
            "unbelievable, see this\nnext",
        ),
        ("<article><p><b>open<p>again</i></div></article>after", "open\nagain"),
        ("<article><header><h1>Title</h1></header><p>Hi.</p></article>", "Title\nHi."),
        (
            f"<article></article><div class=ad>{LONG_PARAGRAPH}</div><footer>{LONG_PARAGRAPH}</footer>",
            "",
        ),
        ("just 1 < 2 text", "just 1 < 2 text"),
        ("<p>cut <![oops[ x ]]>off<a href='", "cut off"),
    ],
)
def test_handles_block_elements_entities_and_malformed_markup(page, text):
    assert main_text(page) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_parses_with_normalized_whitespace(fragments):
    lines = main_text("".join(fragments)).split("\n")
    assert all(line == " ".join(line.split()) for line in lines)


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(
        f"<article>{f'<p>{LONG_PARAGRAPH}' * 5000}</article>"
    ) == "\n".join([LONG_PARAGRAPH] * 5000)
    assert main_text("<div><b>" * 20_000 + LONG_PARAGRAPH) == LONG_PARAGRAPH
    assert main_text(f"<p>a&#{'9' * 5000};") == "a�"


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [(1, None), (2, ""), (None, "<p>Hi"), (None, "<p>Hi")]
    result = extract_main_text(
        create_corpus_df(spark, rows, "page_id int, html string")
    )
    assert_same_rows(
        result.select("page_id", "text"), [(1, ""), (2, ""), *[(None, "Hi")] * 2]
    )
    assert_extra_columns_preserved(result)


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page_id, url, page in collect_rows(run_sample_sql("FROM pages")):
        article = re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir("sf0.01")), expected)
