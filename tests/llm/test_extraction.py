"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.extraction import (
    extract_host_texts,
    extract_main_text,
    parse_url_host,
)
from holdfast.llm.suffix_array import count_pages_sharing_ngrams, build_suffix_array
from tests.llm.corpus import prose, sorted_rows, with_conflicting_columns

PAGE_COLUMNS = "page_id long, url string, html string"
TOKENS = st.lists(st.integers(0, 2), max_size=20)


def to_html_paragraphs(text: str) -> str:
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


def make_non_semantic_page(text: str, page_index: int = 0) -> str:
    """Build a page with no semantic markup and one of three rotating ads."""
    return (
        "<html><body><div class=a><div>Home</div><div>Contact us</div></div>"
        f"<div class=b>{prose(900 + page_index % 3, 12)}</div><div class=c>{to_html_paragraphs(text)}</div>"
        "<div class=d>All rights reserved</div></body></html>"
    )


def extract_texts(pages: list[str]) -> list[str]:
    return [text for text, *_ in extract_host_texts(pages)]


@settings(deadline=None)
@given(TOKENS)
def test_suffixes_are_sorted(tokens):
    assert build_suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(deadline=None)
@given(st.lists(TOKENS, min_size=1, max_size=4), st.integers(1, 5))
def test_shared_ngram_counts_match_brute_force(streams, ngram_size):
    ngrams = [
        [
            stream[start : start + ngram_size]
            for start in range(len(stream) - ngram_size + 1)
        ]
        for stream in streams
    ]
    expected = [
        [
            max(
                [
                    1,
                    *[
                        sum(ngram in other for other in ngrams)
                        for ngram in page_ngrams[max(pos - ngram_size + 1, 0) : pos + 1]
                    ],
                ]
            )
            for pos in range(len(stream))
        ]
        for stream, page_ngrams in zip(streams, ngrams)
    ]
    assert [
        counts.tolist()
        for counts in count_pages_sharing_ngrams(
            [np.array(stream, int) for stream in streams], ngram_size
        )
    ] == expected


def test_removes_non_semantic_template_and_rotating_ads_by_repetition():
    articles = list(map(prose, range(12)))
    actual = extract_host_texts(
        [make_non_semantic_page(text, i) for i, text in enumerate(articles)]
    )
    assert actual == [(text, 4, 0) for text in articles]


def test_preserves_quotations_and_duplicate_articles():
    articles = [f"{prose(seed)}\n{prose(99, 30)}" for seed in range(3)] + [
        *map(prose, range(3, 8)),
        *[prose(50)] * 4,
    ]
    assert (
        extract_texts(
            [make_non_semantic_page(text, i) for i, text in enumerate(articles)]
        )
        == articles
    )
    duplicate_pages = [
        f"<article>{to_html_paragraphs(prose(1))}</article><footer>Copy {i}</footer>"
        for i in range(9)
    ]
    assert extract_texts(duplicate_pages) == [prose(1)] * 9


def test_removes_notice_repeated_in_every_article():
    notice = "<p>Thank you for reading, and please tell your friends.</p>"
    pages = [
        f"<article>{to_html_paragraphs(prose(seed))}{notice}</article>"
        for seed in range(5)
    ]
    assert extract_texts(pages) == list(map(prose, range(5)))


def test_removes_unique_text_outside_title_container_without_semantic_markup():
    articles = [f"Title {seed}\n{prose(seed)}" for seed in range(4)]
    pages = [
        f"<div class=x><h1>Title {seed}</h1><div class=y>{to_html_paragraphs(prose(seed))}</div></div>"
        f"<div class=z><p>{prose(100 + seed, 20)}</p></div>"
        for seed in range(4)
    ]
    assert extract_texts(pages) == articles


def test_single_page_host_falls_back_to_markup():
    page = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style><script>x = "</p>"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Home<li>About</ul></nav>
        <div id="cookieBanner">We use cookies</div><!-- advert --><div class="ad-slot">Buy now</div>
        <main><article><header><h1>Fish &amp; chips</h1></header>
        <p><b>Un<i>closed</i>   bold
        text<br><p>Caf&eacute;&nbsp;&#8364;5 <a href="/x">with a link</a>.<span hidden>Not shown</span></p>
        <aside>Read also</aside><ul><li>One<li>Two</ul><form><label>Mail</label><button>Send</button></form>
        <section class="comments"><article><p>First!</p></article></section></article>
        <div>Unmarked remark</div></main><footer>&copy; Site</footer>"""
    assert extract_texts([page]) == [
        "Fish & chips\nUnclosed bold text\nCafé €5 with a link.\nOne\nTwo"
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<form><h1>Title</h1><p>A form around the whole page</p></form>",
            "Title\nA form around the whole page",
        ),
        ("<div><a href=a>Home</a> | <a href=b>News</a></div><p>Body</p>", "Body"),
        ("plain < text & more", "plain < text & more"),
        ("<p>Cut off <a href='x", "Cut off"),
        ("</div></p><![odd[ section ]]><p>Stray ends</b></p>", "Stray ends"),
        ("<div>" * 5_000 + "Deep", "Deep"),
    ],
    ids=range(6),
)
def test_handles_unusual_and_malformed_markup(page, expected):
    assert extract_texts([page]) == [expected]


def test_parses_host_from_url(table):
    host_by_url = {
        "https://User@WWW.Example.org:8080/a?b#c": "www.example.org",
        "//a.example?x": "a.example",
    }
    host_by_url |= {"no address": "", None: ""}
    assert (
        dict(
            table("url string", zip(host_by_url))
            .select("url", parse_url_host(F.col("url")))
            .collect()
        )
        == host_by_url
    )


def test_large_host_is_split_across_tasks_and_hosts_are_isolated(table, as_if_large):
    rows = [
        (
            page_id,
            f"https://big.example/{page_id}",
            make_non_semantic_page(prose(page_id), page_id),
        )
        for page_id in range(600)
    ]
    rows.append(
        (600, "https://other.example/", "<div class=d>All rights reserved</div>")
    )
    texts_df = extract_main_text(table(PAGE_COLUMNS, rows), part_pages=50)
    actual = (
        texts_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("page_id")
    )
    assert actual["text"].tolist() == [*map(prose, range(600)), "All rights reserved"]
    assert actual["task"].value_counts().max() < 300


@pytest.mark.parametrize("part_pages", [40, 256, 10_000])
def test_removes_hundreds_of_rotating_blocks_at_any_partition_size(table, part_pages):
    def make_page(page_id: int) -> str:
        return f"<article>{to_html_paragraphs(prose(page_id))}<div class=x>{prose(5_000 + page_id % 200, 12)}</div></article>"

    rows = [
        (page_id, f"https://big.example/{page_id}", make_page(page_id))
        for page_id in range(1_000)
    ]
    actual = extract_main_text(
        table(PAGE_COLUMNS, rows), part_pages=part_pages
    ).collect()
    assert [row[2:] for row in sorted(actual)] == [
        (prose(page_id), 1, 0) for page_id in range(1_000)
    ]


@pytest.mark.parametrize(
    "sizes", [{"part_pages": 1}, {"part_pages": 25}, {"part_bytes": 5_000}]
)
def test_partitioned_host_matches_unpartitioned_on_duplicates_and_partially_shared_blocks(
    table, sizes
):
    def make_page(page_id: int) -> str:
        teaser = f"<div class=t{page_id % 4}>{prose(700 + page_id % 24, 24)} item{page_id}</div>"
        return make_non_semantic_page(prose(page_id), page_id).replace(
            "<body>" if page_id % 2 else "</body>", teaser
        )

    pages = [
        *map(make_page, range(60)),
        *[make_page(60)] * 70,
        *[make_page(61)] * 2,
        "",
        "",
        "<p>Short</p>",
    ]
    rows = [
        (page_id, f"https://{host}.example/{page_id}", page)
        for host in "ab"
        for page_id, page in enumerate(pages)
    ]
    expected = extract_host_texts(pages)
    assert [text for text, *_ in expected[:61]] == list(map(prose, range(61)))
    actual = extract_main_text(table(PAGE_COLUMNS, rows), **sizes).collect()
    assert sorted_rows(actual) == sorted_rows(
        (page_id, url, *expected[page_id]) for page_id, url, _ in rows
    )


def test_returns_text_for_every_edge_case_row(table):
    long_text = prose(0, 100_000)
    url = "http://a.example/"
    rows = [
        (1, url, None, ""),
        (2, url, "", ""),
        (3, url, to_html_paragraphs(long_text), long_text),
        (None, None, None, ""),
    ]
    rows += [(4, url, to_html_paragraphs(prose(4)), prose(4))] * 3 + [
        (5, None, "<p>No address</p>", "No address")
    ]
    pages_df = with_conflicting_columns(table(PAGE_COLUMNS + ", text string", rows))
    actual = extract_main_text(pages_df).select("page_id", "url", "text").collect()
    assert sorted_rows(actual) == sorted_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(table(PAGE_COLUMNS, [])).isEmpty()


def test_page_texts_job_extracts_each_article(spark, small_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = jobs.read_corpus(spark, small_dir, "pages").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(
        row[:4] for row in jobs.page_texts(spark, small_dir).collect()
    ) == sorted(expected)
