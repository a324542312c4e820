"""Count the pages that share a token n-gram when the pages span multiple partitions.

Most n-grams occur in only one partition, and sending a 64-bit hash for each would take more space than the pages
themselves. Partitions therefore first compare short bucket IDs, which are equal for equal n-grams, and then send full
hashes only for n-grams whose bucket also occurs in another partition. Bucket collisions increase the number of hashes
sent but do not affect the counts.

Both exchanges are range-partitioned. One task merges a range across all partitions and returns a positionally aligned
response to each, so no bucket IDs or hashes are sent back. An n-gram that occurs on every page thus costs only one
entry per partition.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An n-gram is bucketed by the minimum hash of this many sub-n-grams (a minimizer), so neighbors often share a bucket.
_BUCKET_HASH_CHOICES = 3


def dictionary_encode_tokens(
    streams: Sequence[str],
) -> tuple[list[np.ndarray], pa.Array]:
    """Dictionary-encode newline-delimited token streams, returning zero-based IDs per stream and the vocabulary."""
    token_lists = pc.split_pattern(
        pa.array([stream or None for stream in streams], pa.large_string()), "\n"
    )
    encoded = token_lists.flatten().dictionary_encode()
    return (
        np.split(encoded.indices.to_numpy(), token_lists.offsets.to_numpy()[1:-1]),
        encoded.dictionary,
    )


def hash_tokens(
    streams: Sequence[np.ndarray], vocabulary: pa.Array
) -> list[np.ndarray]:
    """Map the token IDs from `dictionary_encode_tokens` to hashes that are consistent across partitions."""
    token_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocabulary_hashes = np.fromiter(map(xxhash.xxh64_intdigest, token_bytes), np.uint64)
    return [vocabulary_hashes[stream] for stream in streams]


def hash_ngrams(streams: Sequence[np.ndarray], ngram_size: int) -> list[np.ndarray]:
    """Hash every n-gram of ``ngram_size`` tokens, in order, for each stream from `hash_tokens`."""
    tokens = np.concatenate(streams)
    hashes = np.zeros(max(len(tokens) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        hashes += tokens[offset : offset + len(hashes)]
    bounds = pairwise(np.cumsum([0, *map(len, streams)]))
    return [hashes[start : max(end - ngram_size + 1, start)] for start, end in bounds]


def compute_ngram_buckets(
    streams: Sequence[np.ndarray], ngram_size: int, num_buckets: int
) -> np.ndarray:
    """Return a bucket ID below ``num_buckets`` per n-gram, in `hash_ngrams` order. Equal n-grams share a bucket."""
    window_size = min(_BUCKET_HASH_CHOICES, ngram_size)

    def rolling_min(sub_hashes: np.ndarray) -> np.ndarray:
        num_ngrams = max(len(sub_hashes) - window_size + 1, 0)
        return reduce(
            np.minimum,
            [sub_hashes[offset : offset + num_ngrams] for offset in range(window_size)],
        )

    return (
        np.concatenate(
            list(map(rolling_min, hash_ngrams(streams, ngram_size - window_size + 1)))
        )
        % num_buckets
    )


def serialize_buckets_by_range(
    buckets: np.ndarray, num_buckets: int, num_ranges: int
) -> Iterator[tuple[int, bytes]]:
    """Serialize a partition's distinct bucket IDs from `compute_ngram_buckets`, yielding ``(range_id, payload)``."""
    sorted_buckets = np.sort(buckets)
    distinct_buckets = sorted_buckets[_is_group_start(sorted_buckets)]
    for range_id, span in _iter_group_slices(
        distinct_buckets // math.ceil(num_buckets / num_ranges)
    ):
        yield range_id, packed(_delta_encode(distinct_buckets[span]))


def merged_marks(lists: Sequence[bytes]) -> list[bytes]:
    """For each `serialize_buckets_by_range` payload in a range, flag the buckets that also occur in another payload."""
    buckets = [np.cumsum(deltas) for (deltas,) in map(unpacked, lists)]
    _, inverse, counts = np.unique(
        np.concatenate(buckets), return_inverse=True, return_counts=True
    )
    return list(map(packed, split_like((counts > 1)[inverse], buckets)))


def serialize_ngrams_by_range(
    page_ngrams: Sequence[np.ndarray],
    count_mask: Sequence[bool],
    buckets: np.ndarray,
    responses: Sequence[bytes],
    num_ranges: int,
) -> Iterator[tuple[int, bytes]]:
    """Yield one payload per hash range with an entry per distinct n-gram and the hashes of those in shared buckets.

    For an n-gram in a shared bucket, the entry is 1 plus the number of pages in ``count_mask`` that contain it;
    otherwise it is 0. ``responses`` holds the partition's `merged_marks` results, ordered by range.
    """
    is_shared = _lookup_by_value(buckets, responses) > 0
    distinct_hashes, inverse = np.unique(
        np.concatenate(page_ngrams), return_inverse=True
    )
    entries = np.ones(len(distinct_hashes), np.int64)
    for page_indices, is_counted in zip(split_like(inverse, page_ngrams), count_mask):
        # NumPy increments a repeated index only once, so each page counts once per distinct n-gram.
        entries[page_indices] += is_counted
    entries[inverse[~is_shared]] = 0
    for range_id, span in _iter_group_slices(
        (distinct_hashes >> 32) * num_ranges >> 32
    ):
        yield range_id, packed(
            entries[span], _delta_encode(distinct_hashes[span][entries[span] > 0])
        )


def merged_runs(lists: Sequence[bytes]) -> list[bytes]:
    """For each `serialize_ngrams_by_range` payload in a range, return its n-gram counts summed over all payloads.

    Entries that were sent without a hash get a count of 0.
    """
    entries, deltas = zip(*map(unpacked, lists))
    totals = np.concatenate(entries)
    shared_indices = np.flatnonzero(totals)
    _, inverse = np.unique(
        np.concatenate(list(map(np.cumsum, deltas))), return_inverse=True
    )
    totals[shared_indices] = np.bincount(inverse, totals[shared_indices] - 1)[inverse]
    return list(map(packed, split_like(totals, entries)))


def merge_cross_partition_counts(
    local_counts: Sequence[np.ndarray],
    page_ngrams: Sequence[np.ndarray],
    responses: Sequence[bytes],
    ngram_size: int,
) -> list[np.ndarray]:
    """Return, per token, the maximum of its local page count and the `merged_runs` counts of n-grams covering it."""
    merged_counts = [counts.copy() for counts in local_counts]
    for counts, totals in zip(
        merged_counts,
        split_like(
            _lookup_by_value(np.concatenate(page_ngrams), responses), page_ngrams
        ),
    ):
        starts = np.flatnonzero(totals > 1)
        np.maximum.at(
            counts,
            (starts[:, None] + np.arange(ngram_size)).ravel(),
            totals[starts].repeat(ngram_size),
        )
    return merged_counts


def split_like(values: np.ndarray, templates: Sequence[Sequence]) -> list[np.ndarray]:
    """Split ``values`` into arrays with the same lengths as ``templates``."""
    return np.split(values, np.cumsum(list(map(len, templates)))[:-1])


def packed(*columns: np.ndarray) -> bytes:
    """Serialize non-negative integer columns, compressing each byte plane separately and omitting leading zero planes."""

    def compress_planes(column: np.ndarray) -> list[bytes]:
        byte_width = math.ceil(int(column.max(initial=0)).bit_length() / 8)
        raw_planes = [
            plane.tobytes()
            for plane in column.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T[:byte_width]
        ]
        return [
            min(plane, pa.compress(plane, "zstd", asbytes=True), key=len)
            for plane in raw_planes
        ]

    return pickle.dumps([(len(column), compress_planes(column)) for column in columns])


def unpacked(content: bytes) -> Iterator[np.ndarray]:
    """Deserialize the columns serialized by `packed`."""
    for size, planes in pickle.loads(content):
        column = np.zeros((size, 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            column[:, byte_index] = np.frombuffer(
                plane if len(plane) == size else pa.decompress(plane, size, "zstd"),
                np.uint8,
            )
        yield column.view("<u8").ravel()


def _lookup_by_value(values: np.ndarray, responses: Sequence[bytes]) -> np.ndarray:
    """Look up the result for each of ``values``, given ``responses`` aligned with the sorted distinct values."""
    results = np.concatenate(
        [np.zeros(0, np.uint64), *[column for (column,) in map(unpacked, responses)]]
    )
    return results.astype(np.int64)[np.unique(values, return_inverse=True)[1]]


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=np.uint64(0))


def _is_group_start(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


def _iter_group_slices(group_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    for start, end in pairwise(
        [*np.flatnonzero(_is_group_start(group_ids)), len(group_ids)]
    ):
        yield int(group_ids[start]), slice(start, end)
