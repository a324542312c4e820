"""Build the intermediate rows on permutation paths from a background row to the rows being explained."""

import numpy as np
import pyarrow as pa

NO_FEATURE = -1


def build_permutation_steps(
    targets: np.ndarray,
    background: np.ndarray,
    feature_ranks: np.ndarray,
    is_relevant: np.ndarray,
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Build the path from ``background`` to each target, switching one feature at a time in ``feature_ranks`` order.

    Only features that differ from the background and are set in ``is_relevant`` get a step. Returns each step's
    target index, and its ``inputs`` along with the ``last`` feature switched and the ``next`` one to switch.
    """
    order = np.argsort(feature_ranks)
    is_step = np.column_stack(
        [((targets != background) & is_relevant)[:, order], np.ones(len(targets), bool)]
    )
    target_indices, step_ranks = np.nonzero(is_step)
    next_features = np.append(order, NO_FEATURE)[step_ranks]
    step_rows = np.where(
        feature_ranks < step_ranks[:, None], targets[target_indices], background
    )
    inputs = pa.ListArray.from_arrays(
        np.arange(len(target_indices) + 1, dtype=np.int32) * len(feature_ranks),
        step_rows.ravel(),
    )
    # Every path ends with next = NO_FEATURE, so rolling by one also starts every path with last = NO_FEATURE.
    return target_indices, {
        "last": pa.array(np.roll(next_features, 1)),
        "next": pa.array(next_features),
        "inputs": inputs,
    }
