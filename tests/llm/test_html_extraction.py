import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import jobs
from tabwright.llm.html_extraction import extract_main_text
from tabwright.llm.html_page import Page
from tests.llm.samples import create_pages_df, collect_sorted_tuples

LONG_TEXT = " ".join(["Many words that readers left below the article."] * 12)
COMMENTS_HTML = f"<div class=c><p>A reader<p>{LONG_TEXT[:140]}</div>" * 2
MENU_HTML = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About</a></ul>"
)


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        (
            "just  text < 3 &amp;&lt;b&gt; &#233;&#x41;&nbsp;&#0000065;",
            "just text < 3 &<b> éA A",
        ),
        (
            "<p>in<b>line</b> <a href='x>y'>link</a><p>two<br>lines",
            "inline link\ntwo\nlines",
        ),
        (
            "<script>a='</p><p>no'</SCRIPT><!-- <p>no --><style>p{}</style><p>yes<!-- open",
            "yes",
        ),
        (f"<nav>{MENU_HTML}</nav><footer>{LONG_TEXT}</footer>", ""),
        (
            f"<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>Body<div class=ad-slot>Buy"
            f"</div><ul><li>a<li>b</ul><p hidden>no<form>Mail <input></form>{MENU_HTML}<section id=comments>{LONG_TEXT}</section>"
            f"</article><aside>{LONG_TEXT}</aside></main>",
            "Title\nBody\na\nb",
        ),
        (
            f"<form><div class='sidebar-layout'><div class='post has-comments'><h1>Title</h1><div class=content>"
            f"<p>{LONG_TEXT}<span class=sponsored>Buy</span></div></div><div class=sidebar>Tags</div></div></form>",
            f"Title\n{LONG_TEXT}",
        ),
        (
            f"<table><tr><td>{MENU_HTML}<td><h2 id=related-work>Part</h2>{LONG_TEXT}<tr><td>(c) us</table>",
            f"Part\n{LONG_TEXT}",
        ),
        (
            f"<div><section><p>{LONG_TEXT}</section><section><p>{LONG_TEXT}</section></div><div>Bye</div>",
            f"{LONG_TEXT}\n{LONG_TEXT}",
        ),
        (
            f"<div class=k><p>Short</div><div class=k><p>{LONG_TEXT}</div><div class=z>Bye</div>",
            f"Short\n{LONG_TEXT}",
        ),
        (
            f"<div><div><h1>Site</h1></div>{MENU_HTML}<div><p>{LONG_TEXT}</div><div>All rights reserved</div></div>",
            LONG_TEXT,
        ),
        (
            f"<main><h1>Title</h1><p>By me<div class=a><p>{LONG_TEXT}</div><div class=b>{COMMENTS_HTML}</div>",
            f"Title\n{LONG_TEXT}",
        ),
        (
            f"<main><div class=a><h1>Title</h1><p>{LONG_TEXT}</div><div class=b>{COMMENTS_HTML * 4}</div>",
            f"Title\n{LONG_TEXT}",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text() == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</i>", "<a href='", "<!--", "<p a=", "&#9", "9", "<script>"],
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    page = Page("<p>start &#" + piece * 30_000 + "end")
    assert page.main_text([page.best_path()]) == page.main_text() != ""


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<div>|</div>|<p>|</p>|<nav>|<li>|<a>|</a>|<td>|<h1>|<span hidden>|x| |<".split(
                "|"
            )
        )
    )
)
def test_extraction_at_best_path_matches_default(fragments):
    page = Page("".join(fragments))
    assert page.main_text([page.best_path() or "body"]) == page.main_text()


def test_paths_ignore_numeric_ids_class_order_and_taxonomy_classes():
    first_path = Page("<div class='post post-17 tag-cats'><p>a</div>").best_path()
    assert (
        first_path
        == Page("<div class='post-4242 category-dogs post'><p>b</div>").best_path()
        == "body div.post.post-#"
    )


def test_host_template_overrides_page_path_when_comments_are_longer_than_article(spark):
    def build_html(article: str, comments: str) -> str:
        return f"<div class=qa><p>{article}</div><div class=qb><p>{comments}</div>"

    typical = [
        (i, f"https://News.example:443/{i}", build_html(LONG_TEXT, "Nice"))
        for i in range(4)
    ]
    comment_heavy = [
        (10, "http://news.example/x", build_html("Brief", LONG_TEXT)),
        (11, "news.example/y", build_html("", LONG_TEXT)),
    ]
    standalone = [
        (20, "http://other.example/", build_html("Brief", LONG_TEXT)),
        (21, None, build_html("Brief", LONG_TEXT)),
    ]
    edge_cases = [
        (30, "http://news.example/z", "<article>Own template</article>"),
        (31, "::", None),
        (None, "", "x"),
    ]
    texts = collect_sorted_tuples(
        extract_main_text(
            create_pages_df(
                spark, [*typical, typical[0], *comment_heavy, *standalone, *edge_cases]
            )
        ).drop("url")
    )
    assert texts[:5] == [(i, LONG_TEXT) for i in (0, 0, 1, 2, 3)]
    assert texts[5:] == [
        (10, "Brief"),
        (11, ""),
        (20, LONG_TEXT),
        (21, LONG_TEXT),
        (30, "Own template"),
        (31, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_job_extracts_article_element_from_sample_pages(spark, tables):
    expected = []
    for page in pq.read_table(f"{tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(jobs.page_main_text(spark, tables)) == sorted(expected)
