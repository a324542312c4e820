"""Compute Shapley values and ICE curves from a tree ensemble's leaves without materializing perturbed rows.

A leaf is an axis-aligned box: its value applies to rows with ``low < row[feature] <= high`` for all its features.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

Bounds = Mapping[int, tuple[float, float]]

ROW_BATCH_SIZE = 1024


class AdditiveTreeModel(NamedTuple):
    """A model that sums the values of the ``leaves`` containing a row, then applies an optional ``link`` function."""

    leaves: Sequence[tuple[float, Bounds]]
    link: Callable[[np.ndarray], np.ndarray] | None = None


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def narrow_bounds(
    bounds: Bounds, feature: int, threshold: float, is_right: bool
) -> Bounds:
    """Return the bounds of the left or right child of a split."""
    low, high = bounds.get(feature, (-math.inf, math.inf))
    return {
        **bounds,
        feature: (
            (max(low, threshold), high) if is_right else (low, min(high, threshold))
        ),
    }


def _replace_non_finite(values: np.ndarray) -> np.ndarray:
    return np.nan_to_num(values, nan=np.finfo(float).max)


def _iter_leaf_exclusion_masks(
    model: AdditiveTreeModel, rows: np.ndarray
) -> Iterator[tuple[float, Bounds, np.ndarray]]:
    """Yield each leaf's value, bounds and per-feature mask of out-of-bounds rows.

    The latest mask for each feature is cached because adjacent leaves share most of their bounds.
    """
    columns = np.ascontiguousarray(_replace_non_finite(rows).T)
    cache = {}
    for value, bounds in model.leaves:
        excluded = np.empty((len(bounds), len(rows)), bool)
        for i, (feature, limits) in enumerate(bounds.items()):
            if feature not in cache or cache[feature][0] != limits:
                cache[feature] = limits, (columns[feature] <= limits[0]) | (
                    columns[feature] > limits[1]
                )
            excluded[i] = cache[feature][1]
        yield value, bounds, excluded


def _unique_columns(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique columns of a boolean matrix with few rows, and the inverse indices."""
    bits = (1 << np.arange(len(mask))).astype(np.min_scalar_type((1 << len(mask)) - 1))[
        :, None
    ]
    codes = np.bitwise_or.reduce(mask.view(np.uint8) * bits, axis=0)
    if codes.itemsize > 2:
        unique_codes, inverse = np.unique(codes, return_inverse=True)
    else:
        is_present = np.bincount(codes) > 0
        unique_codes = np.flatnonzero(is_present)
        inverse = (is_present.cumsum() - 1).take(codes)
    return (unique_codes & bits) > 0, inverse


def _compute_leaf_transitions(
    target_masks: np.ndarray, baseline_masks: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return, per feature, target and baseline, 1 where the permutation path enters a leaf and -1 where it exits.

    The masks come from `_iter_leaf_exclusion_masks`. The path enters at the last feature that excludes the
    baseline and exits at the first feature that excludes the target.
    """
    entry_rank = np.where(baseline_masks, ranks, -1).max(axis=0)
    sentinel = ~target_masks * ranks.dtype.type(np.iinfo(ranks.dtype).max)
    exit_rank = (ranks[:, None, :] | sentinel[:, :, None]).min(axis=0)
    transitions = (ranks == entry_rank).view(np.int8)[:, None, :] - (
        ranks[:, None, :] == exit_rank
    ).view(np.int8)
    return transitions * (entry_rank < exit_rank).view(np.int8)


def _sum_marginal_contributions(
    model: AdditiveTreeModel, rows: np.ndarray, baselines: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sum the marginal contributions per feature and row over all permutations.

    Permutations only need to be tracked separately when the model has a link function.
    """
    num_perms = len(baselines)
    ranks = np.ascontiguousarray(ranks.T, np.min_scalar_type(-rows.shape[1] - 1))
    base_margins = np.zeros(num_perms)
    deltas = np.zeros((*rows.T.shape, num_perms) if model.link else rows.T.shape)
    ones = np.ones(num_perms, np.float32)
    for value, bounds, excluded in _iter_leaf_exclusion_masks(
        model, np.concatenate([baselines, rows])
    ):
        if model.link:
            base_margins += value * ~excluded[:, :num_perms].any(axis=0)
        if bounds:
            unique_masks, inverse = _unique_columns(excluded[:, num_perms:])
            transitions = _compute_leaf_transitions(
                unique_masks, excluded[:, :num_perms], ranks[list(bounds)]
            )
            lookup_tables = np.float64(value) * (
                transitions if model.link else transitions @ ones
            )
            for feature, table in zip(bounds, lookup_tables):
                deltas[feature] += table.take(inverse, axis=0, mode="clip")
    if not model.link:
        return deltas
    totals = np.zeros(rows.T.shape)
    deltas_by_perm = deltas.transpose(0, 2, 1).copy()
    for perm, order in enumerate(ranks.argsort(axis=0).T):
        margins = np.vstack(
            [np.full(len(rows), base_margins[perm]), deltas_by_perm[order, perm]]
        ).cumsum(axis=0)
        totals[order] += np.diff(model.link(margins), axis=0)
    return totals


def compute_shapley_contributions(
    model: AdditiveTreeModel, rows: np.ndarray, baselines: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Estimate Shapley values per row and feature as the mean marginal contribution over all ``baselines``.

    Each baseline's features are replaced with the row's values in the permutation order given by ``ranks``.
    """
    batch_size = ROW_BATCH_SIZE if model.link else 16 * ROW_BATCH_SIZE
    totals = np.zeros(rows.shape)
    for start in range(0, len(rows), batch_size):
        totals[start : start + batch_size] = _sum_marginal_contributions(
            model, rows[start : start + batch_size], baselines, ranks
        ).T
    return totals / max(len(baselines), 1)


def compute_ice_curves(
    model: AdditiveTreeModel, rows: np.ndarray, feature: int, grid: Sequence[float]
) -> np.ndarray:
    """Compute individual conditional expectation curves: each row's output with ``feature`` set to each grid value."""
    grid = _replace_non_finite(np.array(grid, float))
    base_margins = np.zeros(len(rows))
    deltas_by_mask = defaultdict(lambda: np.zeros(len(rows)))
    for value, bounds, excluded in _iter_leaf_exclusion_masks(model, rows):
        contribution = value * ~excluded[[other != feature for other in bounds]].any(
            axis=0
        )
        if feature in bounds:
            low, high = bounds[feature]
            deltas_by_mask[(grid > low).tobytes()] += contribution
            deltas_by_mask[(grid > max(low, high)).tobytes()] -= contribution
        else:
            base_margins += contribution
    grid_masks = np.frombuffer(b"".join(deltas_by_mask), bool).reshape(
        len(deltas_by_mask), len(grid)
    )
    margins = (
        base_margins[:, None]
        + np.array(list(deltas_by_mask.values()))
        .reshape(len(deltas_by_mask), len(rows))
        .T
        @ grid_masks
    )
    return model.link(margins) if model.link else margins
