"""Tests for bitset-based traversal of isolation trees."""

import tracemalloc

import numpy as np
import pytest

from holdfast.kernels import isolation_trees


def reference_path_length(tree: np.ndarray, row: np.ndarray) -> float:
    node = 1
    while node < tree.shape[1]:
        node = 2 * node + (row[int(tree[0, node])] > tree[1, node])
    return tree[2, node - tree.shape[1]]


@pytest.mark.parametrize("sample_size", [2, 256, 600])
@pytest.mark.parametrize("count", [0, 1, 65, isolation_trees.ROW_BATCH_SIZE + 3])
def test_bitset_traversal_matches_row_by_row_traversal(sample_size, count):
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(5, sample_size, 3)).round(1)
    forest = np.stack(
        [isolation_trees.build_isolation_tree(sample, rng) for sample in samples]
    )
    rows = rng.choice(
        [*forest[:, 1, 1], *rng.normal(size=20), np.nan, np.inf, -np.inf], (count, 3)
    )
    expected = [
        np.mean([reference_path_length(tree, row) for tree in forest]) for row in rows
    ]
    assert isolation_trees.mean_path_lengths(forest, rows).tolist() == expected


def test_each_value_is_read_once_regardless_of_tree_count():
    read_sizes = []

    class ReadCountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            read_sizes.append(self.size)
            return getattr(ufunc, method)(*map(np.asarray, inputs), **kwargs)

    rng = np.random.default_rng(0)
    rows = rng.normal(size=(300, 4))
    forest = np.stack(
        [isolation_trees.build_isolation_tree(rows[:256], rng) for _ in range(20)]
    )
    isolation_trees.mean_path_lengths(forest, rows.view(ReadCountingArray))
    assert sum(read_sizes) == rows.size


def test_equivalent_splits_share_one_bitset():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 2, (isolation_trees.ROW_BATCH_SIZE, 12)).astype(float)
    forest = np.stack(
        [
            isolation_trees.build_isolation_tree(rows[start : start + 256], rng)
            for start in range(300)
        ]
    )
    tracemalloc.start()
    try:
        actual = isolation_trees.mean_path_lengths(forest, rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual[:20].tolist() == [
        np.mean([reference_path_length(tree, row) for tree in forest])
        for row in rows[:20]
    ]
    assert peak_bytes < np.isfinite(forest[:, 1]).sum() * len(rows) / 8
