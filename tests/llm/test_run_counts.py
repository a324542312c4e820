"""Tests for counting n-grams across the partitions of a large host. All pages are synthetic."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import extraction, markup, run_counts
from holdfast.llm.suffix_array import count_pages_sharing_ngrams
from tests.llm.corpus import prose

PAGES = st.lists(st.sampled_from("abc"), max_size=15)
PARTITIONS = st.lists(st.lists(PAGES, min_size=1, max_size=3), min_size=1, max_size=4)
HTML_FRAGMENTS = [
    *"<p> </p> <b> </b> <h1> </h1> <br> <br/> <DIV> </div> <article> </article> <li> </a> <nav> </nav>".split(),
    *"<script> </script> <title> </title> <textarea> </textarea> <xmp> <!-- --> < > </ &amp; &lt &#x41; & word".split(),
    *[
        '<div class="ad x" id="b">',
        '<a href="/x?a&amp;b">',
        '<a href="">',
        '<p style="display:none">',
        "<p hidden>",
    ],
    *[
        '<div role="MAIN">',
        "<div class=a>",
        '<i title="<p>">',
        '<p class="',
        '"',
        " ",
        "\n",
    ],
]


def simulate_shuffle(
    partition_payloads: list[list[tuple[int, bytes]]], merge_fn
) -> tuple[list[list[bytes]], int]:
    """Return each partition's merge results in range order, and the total bytes shuffled in both directions."""
    payloads_by_range = defaultdict(dict)
    results = [[] for _ in partition_payloads]
    shuffle_bytes = 0
    for partition_id, payloads in enumerate(partition_payloads):
        for range_id, payload in payloads:
            payloads_by_range[range_id][partition_id] = payload
    for _, range_payloads in sorted(payloads_by_range.items()):
        for partition_id, result in zip(
            range_payloads, merge_fn(list(range_payloads.values()))
        ):
            results[partition_id].append(result)
            shuffle_bytes += len(range_payloads[partition_id]) + len(result)
    return results, shuffle_bytes


def compute_sharing_by_partition(
    partitions: list[list[list[str]]],
    ngram_size: int,
    num_buckets: int,
    num_ranges: int,
) -> tuple[list[list[int]], int]:
    encoded_partitions = [
        run_counts.dictionary_encode_tokens(list(map("\n".join, pages)))
        for pages in partitions
    ]
    token_hashes = [run_counts.hash_tokens(*encoded) for encoded in encoded_partitions]
    ngram_buckets = [
        run_counts.compute_ngram_buckets(hashes, ngram_size, num_buckets)
        for hashes in token_hashes
    ]
    ngram_hashes = [
        run_counts.hash_ngrams(hashes, ngram_size) for hashes in token_hashes
    ]
    shared_buckets, bucket_bytes = simulate_shuffle(
        [
            run_counts.serialize_buckets_by_range(buckets, num_buckets, num_ranges)
            for buckets in ngram_buckets
        ],
        run_counts.merged_marks,
    )
    ngram_payloads = [
        run_counts.serialize_ngrams_by_range(
            hashes, [True] * len(hashes), *bucket_args, num_ranges
        )
        for hashes, *bucket_args in zip(ngram_hashes, ngram_buckets, shared_buckets)
    ]
    totals, ngram_bytes = simulate_shuffle(ngram_payloads, run_counts.merged_runs)
    merged_counts = [
        run_counts.merge_cross_partition_counts(
            count_pages_sharing_ngrams(streams, ngram_size),
            hashes,
            partition_totals,
            ngram_size,
        )
        for (streams, _), hashes, partition_totals in zip(
            encoded_partitions, ngram_hashes, totals
        )
    ]
    return [
        page_counts.tolist()
        for partition_counts in merged_counts
        for page_counts in partition_counts
    ], bucket_bytes + ngram_bytes


@settings(deadline=None)
@given(
    PARTITIONS, st.integers(1, 5), st.sampled_from([1, 7, 1 << 40]), st.integers(1, 3)
)
def test_counts_are_exact_despite_bucket_collisions(
    partitions, ngram_size, num_buckets, num_ranges
):
    all_streams, _ = run_counts.dictionary_encode_tokens(
        ["\n".join(page) for pages in partitions for page in pages]
    )
    assert compute_sharing_by_partition(
        partitions, ngram_size, num_buckets, num_ranges
    )[0] == [
        page_counts.tolist()
        for page_counts in count_pages_sharing_ngrams(all_streams, ngram_size)
    ]


def test_shuffles_under_two_bytes_per_unshared_ngram():
    words = np.random.default_rng(0).integers(0, 5_000, (8, 10, 500))
    counts, shuffle_bytes = compute_sharing_by_partition(
        words.astype(str).tolist(), 8, 14 * words.size, 2
    )
    assert np.max(counts) == 1
    assert shuffle_bytes < 2 * words.size


def test_large_host_pages_are_not_materialized(table, monkeypatch):
    materialized_dfs = []
    original_materialize = extraction.materialize

    def spy_materialize(df, **options):
        materialized_dfs.append(original_materialize(df, **options))
        return materialized_dfs[-1]

    monkeypatch.setattr(extraction, "materialize", spy_materialize)
    rows = [
        (page_id, f"https://big.example/{page_id}", f"<p>{prose(page_id, 12)}</p>")
        for page_id in range(30)
    ]
    rows += [
        (page_id, f"https://blank.example/{page_id}", None) for page_id in range(30, 50)
    ]
    texts_df = extraction.extract_main_text(
        table("page_id long, url string, html string", rows), part_pages=10
    )
    assert [row.text for row in sorted(texts_df.collect())] == [
        prose(page_id, 12) for page_id in range(30)
    ] + [""] * 20
    # Only metadata is materialized: the two host sizes, and which partition counts the blank page (it appears in several).
    expected = [(["host", "parts", "host_bytes"], 2), (["host", "digest", "home"], 1)]
    assert [(df.columns, df.count()) for df in materialized_dfs] == expected


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_plain_tag_fast_path_matches_standard_parser(page):
    slots, expected_slots = {}, {}
    with patch.object(markup._PageParser, "_read_plain_markup", lambda *_: None):
        expected = markup.parse_page(page, expected_slots)
    assert (markup.parse_page(page, slots), slots) == (expected, expected_slots)
