"""Find the correlation at which a binned bivariate normal has a given chi-square (Baak et al. 2020)."""

import math

import numpy as np

# The distribution is binned over this many standard deviations either side of the mean.
INTEGRATION_LIMIT = 5.0
INTEGRATION_STEPS = 512


def chi_square_curve(rows: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Return chi-square as a fraction of its maximum, and the matching correlations, for a contingency table shape.

    With the correlation written as sin(angle), the joint CDF exceeds its value under independence by
    the integral of a smooth density over the angle, so one cumulative integration gives the whole curve.
    """
    row_edges = np.linspace(-INTEGRATION_LIMIT, INTEGRATION_LIMIT, rows + 1)
    col_edges = np.linspace(-INTEGRATION_LIMIT, INTEGRATION_LIMIT, columns + 1)
    marginals = [
        np.diff([math.erf(edge / math.sqrt(2)) / 2 for edge in edges])
        for edges in (row_edges, col_edges)
    ]
    expected = np.outer(*marginals)
    squares = np.add.outer(row_edges**2, col_edges**2)
    products = np.outer(row_edges, col_edges)

    step = math.pi / 2 / INTEGRATION_STEPS
    cdf_delta = np.zeros_like(squares)
    curve = [0.0]
    for angle in (np.arange(INTEGRATION_STEPS) + 0.5) * step:
        cdf_delta += (
            np.exp(
                (2 * products * math.sin(angle) - squares) / (2 * math.cos(angle) ** 2)
            )
            * step
            / math.tau
        )
        curve.append(
            np.sum(np.diff(np.diff(cdf_delta, axis=0), axis=1) ** 2 / expected)
        )
    return np.array(curve) / curve[-1], np.sin(np.arange(INTEGRATION_STEPS + 1) * step)


def correlation_from_chi_square(
    rows: np.ndarray, columns: np.ndarray, normalized_chi2: np.ndarray
) -> np.ndarray:
    """Invert `chi_square_curve` for multiple contingency tables. Return NaN where ``normalized_chi2`` is NaN."""
    result = np.full(len(normalized_chi2), np.nan)
    is_valid = ~np.isnan(normalized_chi2)
    for shape in set(zip(rows[is_valid], columns[is_valid])):
        shape_mask = is_valid & (rows == shape[0]) & (columns == shape[1])
        result[shape_mask] = np.interp(
            normalized_chi2[shape_mask], *chi_square_curve(*map(int, shape))
        )
    return result
