"""Tricube-weighted local linear regression (LOWESS) over a bounded number of bins (Cleveland 1979)."""

import numpy as np
import pandas as pd

FIT_BATCH_SIZE = 256


def compute_bandwidths(
    endpoints: np.ndarray, counts: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return, for each of the ascending ``endpoints``, the radius that contains ``num_neighbours`` points."""
    cumulative_counts = np.cumsum(counts)
    stop_idx = np.searchsorted(
        cumulative_counts, cumulative_counts - counts + max(num_neighbours, 1)
    )
    starts = endpoints[stop_idx < len(endpoints)]
    stops = endpoints[stop_idx[stop_idx < len(endpoints)]]
    next_window = np.searchsorted((starts + stops) / 2, endpoints)
    windows = np.clip([next_window - 1, next_window], 0, len(starts) - 1)
    return np.maximum(endpoints - starts[windows], stops[windows] - endpoints).min(
        axis=0
    )


def fit_bin_endpoints(bins: pd.DataFrame, num_neighbours: int) -> np.ndarray:
    """Return the fitted values at both endpoints of each sorted bin, or NaN if fewer than two points have weight.

    Each bin holds the weighted sums ``w, wd, wdd, wy, wdy``, where ``d`` is a point's offset from ``anchor``.
    """
    endpoints = bins[["low", "high"]].to_numpy().ravel()
    bandwidths = compute_bandwidths(
        endpoints, np.repeat(bins["points"].to_numpy() / 2, 2), num_neighbours
    )
    weighted_bins = bins[bins["w"] > 0]
    anchor, num_weighted, w, wd, wdd, wy, wdy = (
        weighted_bins[["anchor", "weighted", "w", "wd", "wdd", "wy", "wdy"]]
        .to_numpy()
        .T
    )
    centroid = anchor + wd / w
    sxx = wdd - wd * wd / w
    sxy = wdy - wd * wy / w

    fitted = np.empty(len(endpoints))
    for start in range(0, len(endpoints), FIT_BATCH_SIZE):
        batch = slice(start, start + FIT_BATCH_SIZE)
        dx = centroid - endpoints[batch, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            kernel = (
                np.fmax(1 - (np.abs(dx) / bandwidths[batch, None] + 1e-12) ** 3, 0) ** 3
            )
            total_weight = kernel @ w
            mean_dx, mean_y = (
                kernel * dx
            ) @ w / total_weight, kernel @ wy / total_weight
            dx -= mean_dx[:, None]
            slope = ((kernel * dx) @ wy + kernel @ sxy) / (
                (kernel * dx * dx) @ w + kernel @ sxx
            )
            fitted[batch] = np.where(
                (kernel > 0) @ num_weighted > 1, mean_y - slope * mean_dx, np.nan
            )
    return fitted.reshape(-1, 2)
