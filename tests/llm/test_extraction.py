"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.extraction.main_text import extract_text, main_text
from tests.llm.support import PAGES_SCHEMA, read_rows, table
from tests.support import count_rows_by_value, collect_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower town, its mill and its market lay under water."
SECOND_PARAGRAPH = "Nobody was hurt. The council, which met at noon, promised pumps, sandbags and a new, higher dyke."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nYes\n\n{SECOND_PARAGRAPH}"
LINK_LIST_HTML = (
    "<ul>" + "<li><a href=/x>Another story, well worth reading.</a>" * 9 + "</ul>"
)
COMMENT_HTML = "<div><b>Al</b><p>Sad news, really, for all.</div>"
TEASER_HTML = "<article><h2>Next</h2><p>Read on, dear reader.</article>"
MALFORMED_HTML_FRAGMENTS = (
    "<p> </p> <h1> <li> <td> <b> </b> <div> </div> <svg> <![ <!-- &# < > ] x \0".split(
        " "
    )
)
LONG_COMMENTS_HTML = (
    "<p>Well, I say, this is, quite frankly, a scandal, and I shall write at length about it.</p>"
    * 9
)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<div class=a>{LINK_LIST_HTML}</div><div class=b>{ARTICLE_HTML}</div><div class=c>Buy boots, now.</div>Imprint",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td class=footer>All rights reserved.</table>",
        f"<header><h1>Daily</h1></header><nav>{LINK_LIST_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{LONG_COMMENTS_HTML}</footer>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>Buy, buy.</div>{LINK_LIST_HTML}<aside>{LONG_COMMENTS_HTML}</aside></article>",
        f"<div>{ARTICLE_HTML}</div><div id=readerComments><h2>Comments</h2><article>{LONG_COMMENTS_HTML}</article></div>",
        f"<form><div class='page has-sidebar'>{ARTICLE_HTML}</div><div role=navigation>Home.</div></form>",
        f"<title>x</title><script>'</p>'</script><style>p{{}}</style>{ARTICLE_HTML}<p hidden>x<!-- <p>y -->",
        f"<div>{ARTICLE_HTML}<form><p>Sign up, today.</p><button>Go</button></form><p style='display: none'>x</div>",
        f"<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}</div><div class=z>Yes</div>{SECOND_PARAGRAPH}</article>",
        f"<div class=a>{ARTICLE_HTML}</div><div class=b>{COMMENT_HTML * 6}</div>",
        f"<main><article>{ARTICLE_HTML}</article>{TEASER_HTML * 4}</main>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div class=comments>{LONG_COMMENTS_HTML}</div>",
        f"<div><div class=entry-header><h1>Flood</h1></div><div>{FIRST_PARAGRAPH}</p>Yes</p>{SECOND_PARAGRAPH}</div></div>",
        f"<div class=t><h1>Flood</h1></div><div class=u><p><b>{FIRST_PARAGRAPH}<br><p>Yes<p>{SECOND_PARAGRAPH}",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_text(page) == ARTICLE_TEXT


def test_preserves_lists_quotes_and_tables_in_article():
    page = f"<div>{ARTICLE_HTML}<h2 id=related>More</h2><ul><li>a<li>b</ul><blockquote>c</blockquote><table><td>d"
    assert extract_text(page) == "\n\n".join([ARTICLE_TEXT, "More", *"abcd"])


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> a&amp;b &lt;p&gt;\n\t&#8364;&nbsp;&eacute; un<i>broken</i> <a href=x>link</a><br>end </p>"
    assert extract_text(page) == "a&b <p> € é unbroken link end"


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert extract_text("".join(fragments)) == extract_text("".join(fragments)).strip()


@pytest.mark.parametrize("opening", ["<div>", "<span>", "<p><b>", "<li><ul>"])
def test_deep_nesting_does_not_hit_recursion_limit(opening):
    assert extract_text(opening * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>x</nav>"),
        (None, "u", ARTICLE_HTML),
        (None, "u", ARTICLE_HTML),
    ]
    pages += [
        (4, "u", f"<p>{FIRST_PARAGRAPH}" * 30_000),
        (5, "u", "&#" + "9" * 5000 + ";"),
    ]
    texts_df = table(spark, pages, PAGES_SCHEMA).select("page_id", main_text("html"))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        *[(None, ARTICLE_TEXT)] * 2,
        (4, "\n\n".join([FIRST_PARAGRAPH] * 30_000)),
        (5, "�"),
    ]
    assert count_rows_by_value(texts_df) == count_rows_by_value(expected)
    assert not collect_rows(table(spark, [], PAGES_SCHEMA).select(main_text("html")))


def test_query_returns_article_text_for_each_page(spark, snapshot):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    assert count_rows_by_value(
        queries.page_texts(spark, snapshot)
    ) == count_rows_by_value(map(build_expected_row, read_rows(snapshot, "pages")))
