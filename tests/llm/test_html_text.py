"""Tests for main-text extraction on synthetic HTML pages with a variety of layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.html_text import extract_main_text, extract_page_text
from ledgerlake.llm.queries import page_texts
from tests.comparison import assert_rows_equal
from tests.llm.corpora import read_rows, add_conflicting_columns

FIRST_PARAGRAPH = "The harbour opened again on Monday, after a storm had closed it for a week. Boats left at dawn."
SECOND_PARAGRAPH = (
    "Prices, which had doubled, fell at once; traders expect a calm month, they said."
)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}, more.</a>' for n in range(30))
    + "</ul>"
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = f"<p>{SECOND_PARAGRAPH} I disagree, strongly!</p>" * 9


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article><footer>{FIRST_PARAGRAPH * 5}</footer>",
        f'<div class="a">{MENU_HTML}</div><div class="b">{BODY_HTML}</div><div class="c"><div>Buy now</div></div>',
        f"<table><tr><td>{MENU_HTML}<td><div>{BODY_HTML}</div><tr><td>All rights reserved</table>",
        f'<div id="story">{BODY_HTML}</div><div id="userComments">{COMMENTS_HTML}</div>',
        f'<main><article>{BODY_HTML}<section class="comments"><article>{COMMENTS_HTML}</article></section></article></main>',
        f"<article><header><h1>Title</h1><p>By us.</p></header><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><footer>Tags</footer>",
        f'<body class="has-sidebar"><form><div class="with-sidebar">{BODY_HTML}<aside>{SECOND_PARAGRAPH}</aside></div></form>',
        f'<h1>Title</h1><p><b>{FIRST_PARAGRAPH}<br><div class="ad">Buy. Now.</div><p>{SECOND_PARAGRAPH}<span class="share">Share</span>',
        f'<title>T</title><script>"</p>"</script><style>p{{}}</style>{BODY_HTML}<!-- <p>x --><p hidden>{FIRST_PARAGRAPH}<a href="cut',
        f'<div class="cookie-notice">{FIRST_PARAGRAPH}</div>{BODY_HTML}<form><p>{FIRST_PARAGRAPH}</p><button>Go</button></form><![odd]>',
        f'<div class="a">{BODY_HTML}</div><div class="b">{COMMENTS_HTML}</div>',
        f"<main><article>{BODY_HTML}</article><section>{COMMENTS_HTML}</section></main>",
        f'<div class="a"><h1>Title</h1><div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div></div><div class="b"><p>{FIRST_PARAGRAPH}</div>',
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert extract_page_text(page) == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_short_blocks_within_main_content():
    inner_html = f"<p>{FIRST_PARAGRAPH}<h2>More</h2><ul><li>fish<li>salt</ul><blockquote><p>Good</blockquote><p>See <a href=x>this</a>"
    assert (
        extract_page_text(f"<div>{inner_html}</div><div id=z>{MENU_HTML}</div>")
        == f"{FIRST_PARAGRAPH}\nMore\nfish\nsalt\nGood\nSee this"
    )


def test_selects_container_by_ratios_without_semantic_hints():
    teasers = "<div>Short teaser</div>" * 90
    paragraphs = f"<p>{FIRST_PARAGRAPH}" * 10
    page = f'<div id="a">{teasers}</div><div id="b">{paragraphs}</div><div id="c"><p>{SECOND_PARAGRAPH}</div>'
    assert extract_page_text(page) == "\n".join([FIRST_PARAGRAPH] * 10)


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> a&amp;b\n\t&lt;i&gt; &#233;&#x4E2D;&nbsp; wo<i>r</i>d &amp;lt; </p>"
    assert extract_page_text(page) == "a&b <i> é中 word &lt;"


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![- x",
                "<p>",
                "</p>",
                "<li>",
                "<a>",
                "</a>",
                "<svg>",
                "</div>",
                "9" * 5000,
            ]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav><footer>{FIRST_PARAGRAPH}</footer>", ""),
        ("no tags 🙂", "no tags 🙂"),
        (
            f"<p><b>{FIRST_PARAGRAPH}<br>" * 10_000,
            "\n".join([FIRST_PARAGRAPH] * 10_000),
        ),
        ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ]
    rows = [(page, 0, 0) for page, _ in cases]
    pages = add_conflicting_columns(
        spark.createDataFrame(rows, "html string, text int, n_chars int")
    )
    assert_rows_equal(
        extract_main_text(pages).select("text", "n_chars"),
        [(text, len(text)) for _, text in cases],
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_every_article(spark, large_dir):
    text_by_page_id = {
        row.page_id: row.text for row in page_texts(spark, large_dir).collect()
    }
    for page_id, page in read_rows(large_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        assert text_by_page_id[page_id] == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
