"""Test block classification on synthetic pages and compare text from exported pages with their article elements."""

import html
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fraudlens.llm import plans
from fraudlens.llm.html_blocks import parse_blocks
from fraudlens.llm.html_text import (
    BlockRules,
    BlockLabel,
    extract_main_text,
    classify_by_context,
    extract_page_text,
)
from tests.llm.samples import with_conflicting_columns

SENTENCE = "The keeper of the light was at the top of the tower when the storm came in from the sea."
LONG_PARAGRAPH = " ".join([SENTENCE] * 3)
KEYWORDS = (
    "lighthouse storm keeper tower ocean weather coast ships rescue history photos maps"
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News of the day</a></ul>'
PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("markup", "label"),
    [
        (f"<p>{LONG_PARAGRAPH}", BlockLabel.GOOD),
        (f"<p>{SENTENCE}", BlockLabel.NEAR_GOOD),
        ("<p>The end.", BlockLabel.SHORT),
        (f"<p>{KEYWORDS}", BlockLabel.BAD),
        (f"<article>{KEYWORDS}", BlockLabel.NEAR_GOOD),
        (f'<p>{LONG_PARAGRAPH} <a href="/">{SENTENCE}</a>', BlockLabel.BAD),
        (f'<article>{LONG_PARAGRAPH} <a href="/">{SENTENCE}</a>', BlockLabel.GOOD),
        (f'<div id="cookieBar"><p>{LONG_PARAGRAPH}', BlockLabel.BAD),
        (f'<div class="has-sidebar shadow"><p>{LONG_PARAGRAPH}', BlockLabel.GOOD),
    ],
)
def test_context_free_classification(markup, label):
    assert [BlockRules().label(block) for block in parse_blocks(markup)] == [label]


@pytest.mark.parametrize(
    ("labels", "stays"),
    [
        ("GSSG", "1111"),
        ("GSB", "100"),
        ("BSB", "000"),
        ("GSNB", "1110"),
        ("GNSB", "1100"),
        ("BNB", "000"),
    ],
)
def test_context_sensitive_classification(labels, stays):
    label_by_initial = {label.name[0]: label for label in BlockLabel}
    assert classify_by_context([label_by_initial[initial] for initial in labels]) == [
        digit == "1" for digit in stays
    ]


def test_extracts_text_without_semantic_markup():
    page = (
        f"{MENU_HTML}<div>Log in</div><div>{KEYWORDS}</div><h1>The storm</h1><div>{LONG_PARAGRAPH}</div><div>It held.</div>"
        f"<div>{LONG_PARAGRAPH}</div><div>{SENTENCE}</div><div>Print this</div>{MENU_HTML}<div>{SENTENCE}</div>"
    )
    assert extract_page_text(page).split("\n") == [
        "The storm",
        LONG_PARAGRAPH,
        "It held.",
        LONG_PARAGRAPH,
        SENTENCE,
    ]
    assert extract_page_text(f"{MENU_HTML}<p>{SENTENCE}</p>{MENU_HTML}") == SENTENCE


def test_extracts_article_from_text_heavy_boilerplate():
    page = f"""<title>Title</title><body class="sidebar"><header><h1>Site</h1>{MENU_HTML}</header><p>{LONG_PARAGRAPH}</p>
        <form><main><article><header><h1>The storm</h1><p>By a keeper</p></header>
        <p>{LONG_PARAGRAPH}<span class="share">Share</span><div class="ad">{LONG_PARAGRAPH}</div><p>It held.<aside>{LONG_PARAGRAPH}</aside>
        <table><tr><td>1<td>{KEYWORDS}</table>{MENU_HTML}<p hidden>Unseen<p style="display: none">Unseen</p>
        <form><label>{LONG_PARAGRAPH}</label></form></article>
        <section id="comments"><article>{LONG_PARAGRAPH}</article></section></main></form><footer>{LONG_PARAGRAPH}"""
    assert extract_page_text(page).split("\n") == [
        "The storm",
        LONG_PARAGRAPH,
        "It held.",
        "1",
        KEYWORDS,
    ]


def test_most_explicit_content_marker_sets_article_bounds():
    text = f"<h1>The storm</h1><p>{LONG_PARAGRAPH}</p><p>It held.</p>"
    expected = f"The storm\n{LONG_PARAGRAPH}\nIt held."
    assert (
        extract_page_text(
            f"<main><article>{text}</article><div>{LONG_PARAGRAPH}</div></main>"
        )
        == expected
    )
    assert (
        extract_page_text(
            f'<div>Log in</div><div class="post-body">{text}</div><div>{SENTENCE}</div>'
        )
        == expected
    )
    assert (
        extract_page_text(
            f'<h1>The storm</h1>{MENU_HTML}<div id="content"><p>{LONG_PARAGRAPH}<p>It held.</div>Print this'
        )
        == expected
    )
    assert (
        extract_page_text(f'<h1 class="post-title">The storm</h1><p>{SENTENCE}</p>')
        == f"The storm\n{SENTENCE}"
    )


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="layout sidebar-right"><article>',
        '<div class="content-sidebar-wrap"><div class="entry">',
        '<form><div id="content">',
        '<article class="post comments-open">',
        f"<nav>{MENU_HTML}<article>",
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(opening):
    page = f"""{opening}<h1>The storm</h1><p>{LONG_PARAGRAPH}<span class="share">Share</span><p>It held.</p>
        <div class="comments"><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>"""
    assert extract_page_text(page).split("\n") == [
        "The storm",
        LONG_PARAGRAPH,
        "It held.",
    ]


def test_excludes_boilerplate_with_its_own_heading():
    assert (
        extract_page_text(
            f"<header><h1>Site</h1><p>{LONG_PARAGRAPH}</header><article></article><footer>{LONG_PARAGRAPH}"
        )
        == ""
    )
    assert (
        extract_page_text(
            f"<p>{LONG_PARAGRAPH}</p><aside><article><h1>Read next</h1><p>{SENTENCE}"
        )
        == LONG_PARAGRAPH
    )


def test_heading_anchor_id_is_not_a_boilerplate_marker():
    page = f'<article><h2 id="social-history">Social history</h2><p>{LONG_PARAGRAPH}<h2 id="comments-title">Comments</h2>'
    assert extract_page_text(page).split("\n") == ["Social history", LONG_PARAGRAPH]


def test_teaser_does_not_replace_main_text():
    assert (
        extract_page_text(
            f"<div>{LONG_PARAGRAPH}</div>{MENU_HTML}<article>Read next</article>"
        )
        == LONG_PARAGRAPH
    )


def test_handles_markup_entities_and_whitespace():
    page = """<article><script>let end = "</p></article>";</script><style>p > a {}</style><!-- <p>no</p> -->
        <![odd]><P title="a > b">  caf&eacute;\n\t&amp;amp; <b>bo</b>ld &lt;p&gt; 1 < 2&#x21;<br>same<br> <br>next"""
    assert extract_page_text(page) == "café &amp; bold <p> 1 < 2! same\nnext"


def test_malformed_markup_does_not_raise():
    fragments = "< > </ <! <![ <? <!-- --> <p <a href= \" ' <li> </div> <article> <script> & &# &#xD800; x \0 /"
    rng = random.Random(0)
    for _ in range(3000):
        extract_page_text(
            "".join(rng.choices([" ", *fragments.split()], k=20))
        ).encode()
    assert extract_page_text(f"<article>&#{'9' * 5000};") == "�"


def test_edge_case_rows(spark):
    short_html = "<article>Yes"
    long_html = "<div>" * 5000 + f"<p>{LONG_PARAGRAPH}" * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", MENU_HTML),
        (None, "u", short_html),
        (4, "u", short_html),
        (4, "u", short_html),
    ]
    rows.append((5, "u", long_html))
    result_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)).selectExpr(
            "*", "1 AS text"
        )
    )
    expected_texts = [
        "",
        "",
        "",
        "Yes",
        "Yes",
        "Yes",
        "\n".join([LONG_PARAGRAPH] * 5000),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_report_matches_article_elements(spark, corpus_dir):
    expected = set()
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert set(plans.report_page_texts(spark, corpus_dir).collect()) == expected
