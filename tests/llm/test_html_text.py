"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest

from quarterwatch.llm.html_text import (
    find_dense_spans,
    extract_main_text,
    with_main_text,
)
from quarterwatch.llm.queries import page_texts
from tests.llm.corpora import generate_text
from tests.rows import make_df, collect_sorted_tuples

FIRST, SECOND, THIRD = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{number}">Section number {number}</a></li>' for number in range(30)
)


def test_extracted_text_matches_article_blocks(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:h1|p)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, block_texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, corpus_dir)) == sorted(expected)


def test_finds_dense_span_boundaries():
    weights = [20, 0, 0, 0, 5, 0, 200, 1, 0, 0, 3, 0, 0, 0, 40, 0, 0, 0, 70, 70]
    assert list(find_dense_spans(weights, window_lines=3, surge_chars=120)) == [
        (4, 11),
        (18, 20),
    ]
    assert (
        list(find_dense_spans([0, 0], 3, 120))
        == list(find_dense_spans([], 3, 120))
        == []
    )


def test_text_density_finds_article_without_semantic_markup():
    page = f"""<body><div><div>Site name</div><div><ul>{LINKS}</ul></div></div>
        <div><div><h2>Title</h2><p>{FIRST}<p>Yes.<p>No.<p>Why?<p>So.<div>{SECOND}</div></div></div>
        <div><div>Buy one, get two!</div></div><div><div>© The site</div></div>"""
    assert extract_main_text(page) == "\n\n".join(
        ["Title", FIRST, "Yes.", "No.", "Why?", "So.", SECOND]
    )


def test_tagged_boilerplate_is_removed_regardless_of_length():
    page = f"""<head><title>a <b> title</title><style>p {{}}</style></head><body class="has-sidebar ads">
        <header><p>{THIRD}</p></header><div id=cookie-notice><p>{THIRD}</div>
        <article><header><h1>Title</h1></header><p>{FIRST}</p><div class="box ad"><div>{THIRD}</div>more</div>
        <script>document.write("</p></article>")</script><!-- <p>{THIRD} --><p class="lead header-text">The end.</p>
        <form><p>{THIRD}</form><section id="comments"><article><p>{THIRD}</article></section></article>
        <aside><p>{THIRD}</p></aside><p style="display: none">{THIRD}</p><footer>{THIRD}"""
    assert extract_main_text(page) == f"Title\n\n{FIRST}\n\nThe end."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<P>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;</P>", "a&b <i> é😀 &amp;"),
        (
            "<p> un<b>broken</b>\n\t<a href='x>y'>link</a> 1 < 2 </p>",
            "unbroken link 1 < 2",
        ),
        ("<p>one<br>line<br> <br/>next", "one line\n\nnext"),
        (
            "<ul><li>a<li>b</ul></div></span><table><tr><td>c<td>d</table>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<div class=ad>a much longer advert</div><article>Hi</article><footer>and a footer",
            "Hi",
        ),
        ("<head><meta charset=utf-8><body>no end of head", "no end of head"),
        ("<form>Search<article>wrapped</article><footer>x</footer></form>", "wrapped"),
        (
            "<div class=content-sidebar-wrap><main>wrapped</main><aside>x</aside></div>",
            "wrapped",
        ),
        ("plain text", "plain text"),
        ("<p>cut off <a href=", "cut off"),
        (f"<p>&#{'9' * 5000};", "�"),
        (f"<ul>{LINKS}</ul>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_short_and_malformed_pages(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<!--", "<a b='", "<script>", "<", "</x>", "<b><p>word "]
)
def test_runtime_is_linear_on_adversarial_markup(unit):
    start_time = time.process_time()
    extract_main_text(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_edge_case_rows_are_processed_independently(spark):
    long_page = f"<p>{FIRST}</p>" * 3000
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (2, "<p>a", "x"),
        (2, "<p>a", "x"),
        (3, long_page, "x"),
    ]
    pages_df = make_df(spark, "page_id bigint, html string, text string", rows)
    expected = [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join([FIRST] * 3000)),
    ]
    assert (
        collect_sorted_tuples(with_main_text(pages_df), "page_id", "text") == expected
    )
    assert with_main_text(pages_df.limit(0)).isEmpty()
