"""Per-batch partial aggregates for pairs of columns. Each row of ``pairs`` holds two column indices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MOMENTS = (
    "n",
    "ab",
    "square_a",
    "square_b",
    "mean_a",
    "mean_b",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)


def compute_pair_moments(batch: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
    """Compute the count, centred sums of products, means, minima and maxima over rows where neither value is null."""
    values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    not_null = ~np.isnan(values)
    stats = np.zeros((len(MOMENTS), len(pairs)))
    for pair, (col_a, col_b) in enumerate(pairs):
        if len(valid := np.flatnonzero(not_null[col_a] & not_null[col_b])):
            a = values[col_a].take(valid)
            b = values[col_b].take(valid)
            mean_a, mean_b = a.mean(), b.mean()
            da, db = a - mean_a, b - mean_b
            stats[:, pair] = (
                len(valid),
                da @ db,
                da @ da,
                db @ db,
                mean_a,
                mean_b,
                a.min(),
                b.min(),
                a.max(),
                b.max(),
            )
    return pa.record_batch(
        [np.arange(len(pairs)), *stats], names=["pair", *MOMENTS]
    ).filter(stats[0] > 0)


def count_value_pairs(batch: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
    """Count the occurrences of each combination ``(a, b)`` of non-null values in each column pair."""
    encoded = [column.dictionary_encode() for column in batch.columns]
    values = [column.dictionary.to_numpy() for column in encoded]
    codes = [
        column.indices.fill_null(-1).to_numpy().astype(np.int64) for column in encoded
    ]
    pair_counts = []
    for pair, (a, b) in enumerate(pairs):
        stride = max(len(values[b]), 1)
        keys, counts = np.unique(
            (codes[a] * stride + codes[b])[(codes[a] >= 0) & (codes[b] >= 0)],
            return_counts=True,
        )
        pair_counts.append(
            [
                np.full(len(keys), pair),
                values[a][keys // stride],
                values[b][keys % stride],
                counts,
            ]
        )
    return pa.record_batch(
        list(np.hstack(pair_counts)), names=["pair", "a", "b", "observed"]
    )


def count_value_pairs_by_group(
    batch: pa.RecordBatch, pairs: np.ndarray, group_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Group by ``group_cols``, apply `count_value_pairs` to the remaining columns and append the group keys."""
    if not group_cols:
        yield count_value_pairs(batch, pairs)
        return
    indexed = pa.table(
        [*batch.select(group_cols).columns, np.arange(len(batch))], [*group_cols, "row"]
    )
    for row_indices in indexed.group_by(group_cols, use_threads=False).aggregate(
        [("row", "list")]
    )["row_list"]:
        group_batch = batch.take(row_indices.values)
        counts = count_value_pairs(group_batch.drop_columns(group_cols), pairs)
        group_keys = [
            pa.repeat(group_batch[name][0], len(counts)) for name in group_cols
        ]
        yield pa.record_batch(
            [*counts.columns, *group_keys], names=[*counts.schema.names, *group_cols]
        )
