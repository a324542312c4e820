"""Build isolation trees on small samples and score rows with an isolation forest (Liu, Ting and Zhou 2008).

A tree is an array with three rows. The first two hold each internal node's feature and threshold, with the
root at 1 and the children of ``i`` at ``2i`` and ``2i + 1``. The third holds the path length at each
position of the deepest level. Shallower leaves are padded with infinite thresholds, which route rows left.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from holdfast.kernels.leaves import Bounds, narrow_bounds

ROW_BATCH_SIZE = 2048
_ROWS_PER_WORD = 64
# Small enough for one level's row bitsets to fit in the CPU cache.
_TREE_BATCH_SIZE = 32


class _TreeLevel(NamedTuple):
    """The splits at one depth of a batch of trees, ordered by tree.

    ``sources`` indexes each split's input rows among the previous level's bitsets (left children, then right).
    ``places`` holds each split's threshold index, and ``firsts`` the offset of the first split of each of ``trees``.
    """

    sources: np.ndarray
    places: np.ndarray
    trees: np.ndarray
    firsts: np.ndarray


def expected_path_length(num_rows: int) -> float:
    """Return the average depth at which a fully grown tree isolates one of ``num_rows`` rows."""
    if num_rows <= 2:
        return float(max(num_rows - 1, 0))
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def build_isolation_tree(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Build a tree by splitting random non-constant features at random thresholds, up to a balanced tree's depth."""
    max_depth = (len(sample) - 1).bit_length()
    width = 1 << max_depth
    tree = np.zeros((3, width))
    tree[1] = np.inf
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        if depth < max_depth and len(rows) > 1:
            low, high = rows.min(axis=0), rows.max(axis=0)
            if len(candidates := np.flatnonzero(low < high)):
                feature = candidates[rng.integers(len(candidates))]
                threshold = rng.uniform(low[feature], high[feature])
                tree[:2, node] = feature, threshold
                is_right = rows[:, feature] > threshold
                stack += [
                    (2 * node, depth + 1, rows[~is_right]),
                    (2 * node + 1, depth + 1, rows[is_right]),
                ]
                continue
        tree[2, (node << max_depth - depth) - width] = depth + expected_path_length(
            len(rows)
        )
    return tree


def iter_leaves(tree: np.ndarray) -> Iterator[tuple[float, Bounds]]:
    """Yield the path length and feature bounds of each leaf."""
    features, thresholds, path_lengths = tree.tolist()
    stack = [(1, {})]
    while stack:
        node, bounds = stack.pop()
        if node >= len(path_lengths):
            yield path_lengths[node - len(path_lengths)], bounds
        elif thresholds[node] == math.inf:
            stack.append((2 * node, bounds))
        else:
            split = int(features[node]), thresholds[node]
            stack += [
                (2 * node + is_right, narrow_bounds(bounds, *split, is_right))
                for is_right in (False, True)
            ]


def _index_split_thresholds(
    forest: np.ndarray,
) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Return each feature's sorted thresholds, and the global threshold index per tree and node (-1 if no split)."""
    features = np.where(forest[:, 1] < np.inf, forest[:, 0], -1).astype(np.int32)
    feature_thresholds = {}
    threshold_ids = np.full(features.shape, -1)
    offset = 0
    for feature in np.unique(features[:, 1:][features[:, 1:] >= 0]):
        mask = features == feature
        feature_thresholds[feature], ranks = np.unique(
            forest[:, 1][mask], return_inverse=True
        )
        threshold_ids[mask] = offset + ranks
        offset += len(feature_thresholds[feature])
    return feature_thresholds, threshold_ids


def _iter_levels(threshold_ids: np.ndarray) -> Iterator[_TreeLevel]:
    num_trees, width = threshold_ids.shape
    tree_ids = np.arange(num_trees)
    nodes = np.ones(num_trees, int)
    sources = np.zeros(num_trees, int)
    for _ in range(width.bit_length() - 1):
        is_split = threshold_ids[tree_ids, nodes] >= 0
        tree_ids = tree_ids[is_split]
        nodes = nodes[is_split]
        offsets = np.flatnonzero(np.diff(tree_ids, prepend=-1))
        yield _TreeLevel(
            sources[is_split],
            threshold_ids[tree_ids, nodes],
            tree_ids[offsets],
            offsets,
        )
        sources = np.arange(2 * len(nodes)).reshape(2, len(nodes)).T.ravel()
        tree_ids = tree_ids.repeat(2)
        nodes = (2 * nodes[:, None] + [0, 1]).ravel()


def _build_left_bitsets(
    feature_thresholds: dict[int, np.ndarray], rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row bitsets and, for each threshold, the index of the bitset of rows that go left.

    A feature's bitsets are cumulative, and thresholds with no row between them share a bitset.
    """
    num_words = math.ceil(len(rows) / _ROWS_PER_WORD)
    word_idx, bit_idx = np.divmod(np.arange(len(rows)), _ROWS_PER_WORD)
    row_bits = np.uint64(1) << bit_idx.astype(np.uint64)
    bitsets = [np.empty((0, num_words), "<u8")]
    bitset_ids = [np.empty(0, int)]
    offset = 0
    for feature, thresholds in feature_thresholds.items():
        ranks = thresholds.searchsorted(np.fmax(rows[:, feature], -np.inf))
        dense_ranks = (np.bincount(ranks, minlength=len(thresholds) + 1) > 0).cumsum()
        increments = np.zeros((dense_ranks[-1] + 1, num_words), "<u8")
        np.add.at(
            increments.ravel(), dense_ranks[ranks] * num_words + word_idx, row_bits
        )
        bitsets.append(increments.cumsum(axis=0, out=increments))
        bitset_ids.append(offset + dense_ranks[:-1])
        offset += len(increments)
    return np.concatenate(bitsets), np.concatenate(bitset_ids)


def _traverse_levels(
    levels: Sequence[_TreeLevel],
    bitsets: np.ndarray,
    bitset_ids: np.ndarray,
    positions: np.ndarray,
) -> None:
    """Fill the zero-initialized ``positions`` in place with the deepest-level position per tree and row."""
    (num_trees, num_rows), num_words = positions.shape, bitsets.shape[1]
    node_bitsets = ~np.zeros((1, num_words), "<u8")
    for level in levels:
        right = node_bitsets.take(level.sources, axis=0)
        left = bitsets.take(bitset_ids.take(level.places), axis=0)
        left &= right
        right ^= left
        goes_right = np.zeros((num_trees, num_words), "<u8")
        goes_right[level.trees] = np.bitwise_or.reduceat(right, level.firsts)
        positions += positions
        positions += np.unpackbits(
            goes_right.view(np.uint8), axis=1, count=num_rows, bitorder="little"
        )
        node_bitsets = np.concatenate([left, right])


def mean_path_lengths(forest: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute each row's mean path length over all trees, using bitsets to route 64 rows per operation."""
    num_trees, _, width = forest.shape
    feature_thresholds, threshold_ids = _index_split_thresholds(forest)
    tree_batches = [
        slice(offset, offset + _TREE_BATCH_SIZE)
        for offset in range(0, num_trees, _TREE_BATCH_SIZE)
    ]
    levels_by_batch = [
        list(_iter_levels(threshold_ids[tree_batch])) for tree_batch in tree_batches
    ]
    path_lengths = forest[:, 2].ravel()
    tree_offsets = np.arange(num_trees) * width
    means = [np.empty(0)]
    for start in range(0, len(rows), ROW_BATCH_SIZE):
        batch = rows[start : start + ROW_BATCH_SIZE]
        left_bitsets = _build_left_bitsets(feature_thresholds, batch)
        positions = np.zeros((num_trees, len(batch)), np.min_scalar_type(width - 1))
        for tree_batch, levels in zip(tree_batches, levels_by_batch):
            _traverse_levels(levels, *left_bitsets, positions[tree_batch])
        for offset in range(0, len(batch), _ROWS_PER_WORD):
            means.append(
                path_lengths.take(
                    positions.T[offset : offset + _ROWS_PER_WORD].copy() + tree_offsets
                ).mean(axis=1)
            )
    return np.concatenate(means)
