"""Tests for HTML article extraction. All pages and reader comments are synthetic."""

import html
import math
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablecontext.llm.html_extraction import (
    composite_density,
    extract_article,
    main_text,
)
from tablecontext.llm.queries import page_articles
from tests.llm.support import documents
from tests.support import assert_rows_equal, read_arrow_table, to_tuples

SENTENCE_TEMPLATE = (
    "The {} paragraph says at some length what there is to be said, and then ends."
)
ONE, TWO, THREE = map(SENTENCE_TEMPLATE.format, ("first", "second", "third"))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>Short.</p><p>{THREE}</p>"
ARTICLE_TEXT = f"Title {ONE} {TWO} Short. {THREE}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = (
    f"<div><b>Reader</b><p>{'I have a great deal to add to this. ' * 20}</p></div>" * 5
)
COMMENT_ARTICLES_HTML = (
    f'<article class="even comment-body"><p>{ONE * 9}</p></article>' * 3
)
HTML_FRAGMENTS = '< > </ <! <![ <!-- --> <? &# &#x ; p div nav article li td a x = " / <p> </p> <h1>'.split()


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{ONE * 9}</footer>",
        f"<div>{LINKS_HTML}</div><div>We use cookies.</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div><div>© Site</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Printed today</table>",
        f'<main><div class="post">{ARTICLE_HTML}</div><div id="commentList">{COMMENTS_HTML}</div></main>',
        f'<article>{ARTICLE_HTML}<section class="comments"><article>{COMMENTS_HTML}</article></section></article>',
        f'<div class="page has-sidebar"><div>{ARTICLE_HTML}</div><div role="complementary">{COMMENTS_HTML}</div></div>',
        f'<div class="sidebar-layout"><div>{ARTICLE_HTML}</div><div class="sidebar">{ONE}</div></div>',
        f'<div><div class="post-header"><h1>Title</h1></div><p>{ONE}<p>{TWO}<p>Short.<p>{THREE}</div>',
        f'<div><div class="c1">{ARTICLE_HTML}</div><div class="c2">{ONE}{LINKS_HTML}</div></div>',
        f"<div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div><div><a href=/>Buy</a></div><div><p>Short.<p>{THREE}</div>",
        f"{LINKS_HTML}<div><div><h1>Title</h1><p>{ONE}</div><div><p>{TWO}<p>Short.<p>{THREE}</div></div>",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Reader</b><p>{ONE}</p></div>' * 20}</div>",
        f"<div><h1>Site</h1><p>All the news, all the time</p></div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div>{LINKS_HTML}",
        f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div> <h2>5 Comments</h2>{COMMENTS_HTML}</div></div>",
        f"<div>{LINKS_HTML}</div><article>{ARTICLE_HTML}</article><div><h2>Leserbriefe</h2>{COMMENTS_HTML}</div>",
        f"<article>{ARTICLE_HTML}</article><div>{COMMENT_ARTICLES_HTML}</div>",
        f'<article class="tone-comment comments-open">{ARTICLE_HTML}<section>{COMMENT_ARTICLES_HTML}</section></article>',
        f'<div>{ARTICLE_HTML}<div id="disqus_thread">{COMMENTS_HTML}</div><div itemprop="comment">{ONE}</div></div>',
        f'<div aria-label="On cookies">{ARTICLE_HTML}<p aria-label="Advertisement">Buy<fieldset>Vote</fieldset></div>',
        f"<form><fieldset>{ARTICLE_HTML}<noframes>No frames</noframes></fieldset></form>",
        f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
        f"<main><header><h1>Site</h1><p>All the news</p></header><div>{ARTICLE_HTML}</div></main>",
        f'<main><div class="site-header">All the news</div>{ARTICLE_HTML.replace("h1", "h2")}</main>',
        f"<main><header><h1>Title</h1></header><p>{ONE}<p>{TWO}<h1>Short.</h1><p>{THREE}</main>",
        f'<div>{ARTICLE_HTML}<span aria-hidden="true">arrow_upward</span></div>',
        f'<div aria-hidden="true"><article>{ARTICLE_HTML}</article></div><div role="dialog">{ONE}</div>',
        f'<nav>{LINKS_HTML}<div class="ad">Buy now</div><article>{ARTICLE_HTML}</article>',
        f"<article><header><h1>Title</h1></header><div><p>{ONE}<p>{TWO}<p>Short.<p>{THREE}</div></article>",
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}<p>{TWO}<p>Short.<p>{THREE}</div><div>Thanks!</div></div>",
        f"<div><h1>Title</h1><section><p>{ONE}<p>{TWO}</section><section>Short.</section><p>{THREE}</div>{LINKS_HTML}",
        f"<div>{LINKS_HTML}</div><div>Title<br>{ONE}<br><br>{TWO}<hr>Short.<br>{THREE}</div><div>Imprint</div>",
        f'<div>{ARTICLE_HTML}<div class="ad-slot">Buy now</div><form>Write to us</form><div><h3>More</h3>{LINKS_HTML}</div></div>',
        f'<title>Site</title><script>a = "</p>"</script><div>{ARTICLE_HTML}<p hidden>No<p style="display: none">No</div><a hr',
    ],
    ids=lambda page: re.sub(r">[^<]*", ">", page)[:40],
)
def test_extracts_article_across_layouts(page):
    assert extract_article(page) == ARTICLE_TEXT


def test_concatenates_inline_elements_and_separates_block_elements():
    page = (
        '<article><p>un<b>broken</b> <a href="/">link</a>&#39;s\n &lt;b&gt; &amp;amp;'
    )
    page += "<ul><li>a<li>b</ul><table><td>c<td>d"
    assert extract_article(page) == "unbroken link's <b> &amp; a b c d"


def test_keeps_article_section_titled_comments():
    page = (
        f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><p>{ONE}</section></article>"
    )
    assert extract_article(page) == f"{ARTICLE_TEXT} Comments {ONE}"


@pytest.mark.parametrize(
    "opening, nested, repeated",
    [
        ("", "<div>", "<h1></h1>"),
        ("", "<div>", "<main></main>"),
        ("<li><ul>", "<i>", "<li></li>"),
        ("<b><p>", "<i>", "</b>"),
    ],
)
def test_deep_nesting_does_not_take_quadratic_time(opening, nested, repeated):
    start_time = time.process_time()
    assert (
        extract_article(f"{opening}{nested * 30_000}{repeated * 30_000}deep") == "deep"
    )
    assert time.process_time() - start_time < 15


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.3) == pytest.approx(
        25 * math.log(10) / math.log(base)
    )
    assert composite_density(100, 4, 100, 4, 0.3) == 0


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_article("".join(fragments))
    assert text == " ".join(text.split())


def test_main_text_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><footer>Imprint</footer>": "",
        "plain &amp": "plain &",
        "<div>" * 20_000 + "deep": "deep",
        "<p>word" * 30_000: " ".join(["word"] * 30_000),
    }
    assert_rows_equal(
        documents(spark, cases).select("doc_id", main_text("text")),
        enumerate(cases.values()),
    )


def test_page_articles_returns_article_element_text(spark, small):
    def extract_expected_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    articles = [
        (key, url, extract_expected_text(page))
        for key, url, page in to_tuples(read_arrow_table(small, "pages"))
    ]
    assert_rows_equal(
        page_articles(spark, small), [(*row, len(row[-1])) for row in articles]
    )
