"""Shared classifier utilities: bounded label sampling, and logistic regression on a matrix or aggregated statistics."""

import math
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import quoted
from holdfast.sources.storage import materialize

MAX_ITERATIONS = 100
TOLERANCE = 1e-7


def sample_labels(labels: DataFrame, key: str, label: str, limit: int) -> DataFrame:
    """Return ``key`` and a boolean ``label`` for the ``limit`` labeled keys with the lowest hashes.

    Null keys and labels other than 0 and 1 are ignored. A key that has both labels counts as 1.
    """
    label_value = F.col(quoted(label)).try_cast("double")
    valid_df = labels.filter(label_value.isin(0, 1) & F.col(quoted(key)).isNotNull())
    deduplicated_df = materialize(
        valid_df.groupBy(F.col(quoted(key)).alias("key")).agg(
            F.max(label_value == 1).alias("label")
        )
    )
    return sample_by_lowest_hash(
        deduplicated_df, F.xxhash64("key"), limit, deduplicated_df.count()
    )


def sample_by_lowest_hash(
    df: DataFrame, row_hash: Column, limit: int, row_count: int
) -> DataFrame:
    """Return the ``limit`` rows with the lowest 64-bit ``row_hash``, pruning unlikely candidates before the sort."""
    fraction = (limit + 10 * math.sqrt(limit) + 50) / max(row_count, 1)
    return (
        df.filter(row_hash.cast("double") <= (fraction - 0.5) * 2.0**64)
        .orderBy(row_hash)
        .limit(limit)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression by Newton's method with step halving. Return the coefficients and intercept."""
    design = np.column_stack([features, np.ones(len(targets))])
    ridge = np.append(np.full(features.shape[1], penalty), TOLERANCE)

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ coefficients**2 / 2
        )

    params = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        probabilities = sigmoid(design @ params)
        current_loss = compute_loss(params)
        gradient = design.T @ (weights * (probabilities - targets)) + ridge * params
        weighted_design = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        if gradient @ step <= TOLERANCE * (1 + current_loss):
            break
        while compute_loss(params - step) > current_loss:
            step /= 2
        params -= step
    return params[:-1], float(params[-1])


def compute_logistic_stats(
    design: np.ndarray, targets: np.ndarray, weights: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and Hessian as one flat vector, which can be summed across batches of rows."""
    logits = design @ params
    probabilities = sigmoid(logits)
    weighted_design = (
        design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
    )
    loss = weights @ (np.logaddexp(0, logits) - targets * logits)
    return np.concatenate(
        [
            [loss],
            design.T @ (weights * (probabilities - targets)),
            (weighted_design.T @ weighted_design).ravel(),
        ]
    )


def fit_logistic_from_stats[K](
    stats_fn: Callable[[Mapping[K, np.ndarray]], Mapping[K, np.ndarray]],
    initial_params: Mapping[K, np.ndarray],
    ridge_penalties: Mapping[K, np.ndarray],
) -> dict[K, np.ndarray]:
    """Fit several models at once like `fit_logistic`, using only aggregated `compute_logistic_stats` output.

    ``stats_fn`` is called once per iteration with the parameters of all models that have not yet converged.
    """
    best_params = dict(initial_params)
    trial_params = dict(initial_params)
    best_losses = dict.fromkeys(initial_params, math.inf)
    for _ in range(MAX_ITERATIONS):
        for name, stats in stats_fn(dict(trial_params)).items():
            params = trial_params.pop(name)
            ridge = ridge_penalties[name]
            (loss,), gradient, hessian = np.split(stats, [1, 1 + len(params)])
            loss = loss + ridge @ params**2 / 2
            gradient = gradient + ridge * params
            if loss > best_losses[name]:
                trial_params[name] = (best_params[name] + params) / 2
                continue
            best_params[name], best_losses[name] = params, loss
            step = np.linalg.solve(
                hessian.reshape(len(params), -1) + np.diag(ridge), gradient
            )
            if gradient @ step > TOLERANCE * (1 + loss):
                trial_params[name] = params - step
        if not trial_params:
            break
    return best_params


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the slopes and intercept that map score columns to log-odds. Label smoothing keeps them finite."""
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    return fit_logistic(scores, targets, weights, penalty=1e-3)
