"""Suffix-array detection of long token sequences shared across pages."""

from collections.abc import Sequence

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied_indices = np.arange(size)
    keys = tokens.astype(np.int64)
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[tied_indices][sort_order]
        is_group_start = np.diff(keys, prepend=-1) != 0
        suffix_array[tied_indices] = suffixes
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices + 1, 0)
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def count_pages_sharing_ngrams(
    pages: Sequence[np.ndarray], min_length: int
) -> list[np.ndarray]:
    """For each token of each page, return the maximum number of pages sharing an n-gram that covers it.

    Only n-grams of at least ``min_length`` tokens count. Tokens are non-negative integers. A token outside any shared
    n-gram gets 1, regardless of repeats within its own page.
    """
    num_pages = len(pages)
    # Terminate each page with a unique separator so that shared n-grams cannot cross page boundaries.
    tokens = np.concatenate(
        [np.append(page + num_pages, page_id) for page_id, page in enumerate(pages)]
    )
    lengths = np.array([len(page) + 1 for page in pages])
    suffix_array = build_suffix_array(tokens)

    match_indices = np.arange(1, len(suffix_array))
    for offset in range(min_length):
        match_indices = match_indices[
            tokens[suffix_array[match_indices] + offset]
            == tokens[suffix_array[match_indices - 1] + offset]
        ]
    repeated_indices = np.union1d(match_indices - 1, match_indices)
    ngram_ids = np.cumsum(~np.isin(repeated_indices, match_indices))
    starts = suffix_array[repeated_indices]
    page_ids = np.repeat(np.arange(num_pages), lengths)[starts]
    page_counts = np.bincount(np.unique(ngram_ids * num_pages + page_ids) // num_pages)[
        ngram_ids
    ]

    max_page_counts = np.ones(len(tokens), np.int64)
    for offset in range(min_length):
        max_page_counts[starts + offset] = np.maximum(
            max_page_counts[starts + offset], page_counts
        )
    return [
        counts[:-1] for counts in np.split(max_page_counts, np.cumsum(lengths)[:-1])
    ]
