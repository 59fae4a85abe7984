"""Tests for main text extraction. The HTML pages defined here are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsgraph.llm.extraction import extract_main_text
from newsgraph.llm.html_page import Page
from newsgraph.llm.queries import main_texts
from tests.llm.support import (
    PAGE_SCHEMA,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

LONG_BOILERPLATE = (
    "Words that are no part of the article, and a great many of them. " * 9
)
MENU_HTML = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>World</a><li><a href=/c>Sport</a></ul>"
)


def text_of(markup):
    page = Page(markup)
    return page.text(page.best_path())


@pytest.mark.parametrize(
    "boilerplate",
    [
        *(
            f"<{tag}><p>{LONG_BOILERPLATE}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form", "noscript")
        ),
        *(
            f'<div class="x {css_class}"><p>{LONG_BOILERPLATE}</div>'
            for css_class in ("ad", "cookie-notice", "sideBar_2", "share_box")
        ),
        f'<section id="comments"><article class="post"><p>{LONG_BOILERPLATE}</p></article></section>',
        f'<div class="sidebar"><div class="content"><p>{LONG_BOILERPLATE}</p></div></div>',
        f'<div style="display: none">{LONG_BOILERPLATE}</div><p hidden>{LONG_BOILERPLATE}</p><div role=navigation>{LONG_BOILERPLATE}</div>',
        f"<script>a = '</p><p>{LONG_BOILERPLATE}'</script><style>p>a{{}}</style><!-- <p>{LONG_BOILERPLATE} -->",
        MENU_HTML,
    ],
    ids=lambda markup: markup[:30],
)
def test_removes_boilerplate_around_and_inside_article(boilerplate):
    markup = f"<body>{boilerplate}<article><h1>Title</h1><p>One.</p>{boilerplate}<p>Two.</p></article>{boilerplate}"
    assert text_of(markup) == "Title\nOne.\nTwo."


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p> a \n\t b&nbsp;&amp;lt; &#x1F600; un<b>bro</b>ken <a href=x>link</a>",
            "a b &lt; 😀 unbroken link",
        ),
        (
            "<P TITLE='a>b'><b>open<br><p>1 < 2<li>x<li>y</ul></span>z",
            "open\n1 < 2\nx\ny\nz",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><pre>d\n e</pre></article>",
            "a\nb\nc\nd e",
        ),
        (
            f'<form><div class="layout sidebar-left">{MENU_HTML}<main><p>Text.</p></main></div></form>',
            "Text.",
        ),
        (
            f"<article><header><h1>T</h1><p>By me</p></header><div><p>{LONG_BOILERPLATE}</p></div></article>",
            f"T\n{LONG_BOILERPLATE.strip()}",
        ),
        (
            "<div><h2>A</h2><section><p>First part.</p></section><section><p>Next part.</p></section></div>",
            "A\nFirst part.\nNext part.",
        ),
        (
            f"<title>T</title><nav>{LONG_BOILERPLATE}</nav><footer>{LONG_BOILERPLATE}</footer>",
            "",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (f"&#{'9' * 5000};", "\ufffd"),
        ("just text", "just text"),
        (
            "<div><p>Notice.</div><div><h1>T</h1><p>The article.</div><div><p>A comment.<p>Another.</div><div>Foot</div>",
            "T\nThe article.",
        ),
        (
            '<div class="col-md-8"><p>The article.</p></div><div class="col-md-4"><p>Beside.</p></div>',
            "The article.",
        ),
        (
            '<div class="c1"><p>Part one.</div><div class="c2"><p>Buy.</div><div class="c1"><p>Two.',
            "Part one.\nTwo.",
        ),
        (
            "<table><tr><td>Home<br>Help<td>The article.<br>More of it.<tr><td>Foot</table>",
            "The article.\nMore of it.",
        ),
        (
            '<main><h2 class="header">A</h2><pre>x <span class="comment"># y</span></pre></main>',
            "A\nx # y",
        ),
        (
            "<article><header><hgroup><h1>T</h1></hgroup><nav><h2>Go</h2></nav></header><p>Text.",
            "T\nText.",
        ),
        (
            '<article class="post comments-open"><p>Text.</p><div class="comments is-open">Mine.</div>',
            "Text.",
        ),
        (
            '<div class="sidebar-left"><div class="k"><h1>T</h1><p>One.<p>Two.</div></div>',
            "T\nOne.\nTwo.",
        ),
        ("<p>Before <svg/>and <span class='share'/>after.", "Before and after."),
        (
            '<main><h2 id="market-share">Market share</h2><p>Text.<h3 id="comments">3 replies',
            "Market share\nText.",
        ),
    ],
    ids=lambda text: text[:30],
)
def test_blocks_are_decoded_trimmed_and_joined(markup, expected):
    assert text_of(markup) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<div> </div> <p </p> > <a href= " <!-- <script> <nav> <td> <article> x &#'.split()
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    assert "\n\n" not in text_of("".join(fragments))


def test_host_consensus_overrides_per_page_content_path(spark, any_size):
    rng, rows, expected = random.Random(15), [], []
    for page_id in range(24):
        host, article_class, boilerplate_class = [
            ("one.example", "k", "z"),
            ("two.example", "z", "k"),
        ][page_id % 2]
        text = (
            ["Short.", ""][page_id // 2]
            if page_id < 4
            else " ".join(generate_text(rng, 30).split())
        )
        markup = f'<div class="{boilerplate_class}"><p>{LONG_BOILERPLATE}</p></div><div class="{article_class} item-{page_id}"><p>{text}</p></div>'
        rows.append((page_id, f"http://{host}/{page_id}", markup))
        expected.append((page_id, text, True, "mine"))
    fallback_rows = [
        (30, "http://one.example/", "<main>Other template.</main>"),
        (31, None, "No host."),
        (None, "x", None),
    ]
    expected += [
        (30, "Other template.", False, "mine"),
        (31, "No host.", False, "mine"),
        (None, "", False, "mine"),
    ] * 2

    result_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, rows + fallback_rows * 2))
    )

    assert collect_sorted_tuples(
        result_df.select("page_id", "text", "by_consensus", "host")
    ) == sorted(expected, key=repr)
    assert text_of(rows[0][2]) != "Short."


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        main_texts(spark, sample_dir).drop("content_path", "by_consensus")
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(extract_main_text(table(spark, PAGE_SCHEMA, []))) == []
