"""K-prototypes kernels: assign a task's rows to the nearest prototype and aggregate per-cluster statistics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from holdfast.kernels.arrays import list_array_to_matrix

# A prototype's numeric means and the codes of its categorical modes.
Centroid = tuple[np.ndarray, np.ndarray]

BLOCK_SCHEMA = pa.schema(
    {
        "digests": pa.binary(),
        "numbers": pa.binary(),
        "cells": pa.binary(),
        "positions": pa.list_(pa.int64()),
        "categories": pa.list_(pa.string()),
        "codes": pa.list_(pa.int64()),
    }
)
CLUSTER_STATS_SCHEMA = pa.schema(
    {
        "cluster": pa.int64(),
        "position": pa.int64(),
        "category": pa.string(),
        "n": pa.int64(),
        "total": pa.float64(),
        "digest": pa.int64(),
    }
)


def packed_block(profiles: pa.RecordBatch) -> pa.RecordBatch:
    """Pack profiles into one feature-major `BLOCK_SCHEMA` row, with ``cells`` indexing its distinct categories."""
    codes = list_array_to_matrix(profiles["codes"]).T
    categories = profiles["categories"].flatten()
    cells = np.empty(codes.shape, np.int64)
    positions = []
    first_indices = []
    for position, column in enumerate(codes):
        _, first_rows, inverse = np.unique(
            column, return_index=True, return_inverse=True
        )
        cells[position] = inverse + len(first_indices)
        positions += [position] * len(first_rows)
        first_indices += (first_rows * len(codes) + position).tolist()
    cells = cells.astype(np.min_scalar_type(len(first_indices)))
    first_indices = np.array(first_indices, np.int64)
    matrices = (
        profiles["digest"].to_numpy(),
        list_array_to_matrix(profiles["numbers"]).T,
        cells,
    )
    dictionary = (
        positions,
        categories.take(first_indices).to_pylist(),
        codes.T.take(first_indices),
    )
    return pa.record_batch(
        [*([part.tobytes()] for part in matrices), *([part] for part in dictionary)],
        schema=BLOCK_SCHEMA,
    )


def compute_cluster_stats(
    block: dict, centroids: Sequence[Centroid], mismatch_cost: float
) -> pa.RecordBatch:
    """Assign each row of a `packed_block` to its nearest centroid and return partial statistics per cluster.

    ``position`` indexes the categorical features first, then the numeric ones. -1 marks the membership digest.
    """
    digests = np.frombuffer(block["digests"], np.int64)
    positions = np.array(block["positions"], np.int64)
    numeric_features = np.frombuffer(block["numbers"]).reshape(-1, len(digests))
    cells = np.frombuffer(block["cells"], np.min_scalar_type(len(positions))).reshape(
        -1, len(digests)
    )
    codes = np.array(block["codes"], np.int64)
    costs = []
    for means, modes in centroids:
        mode_indices = np.flatnonzero(codes == modes[positions])
        mode_cells = np.full((len(cells), 1), len(positions), cells.dtype)
        mode_cells[positions[mode_indices], 0] = mode_indices
        mismatches = (cells != mode_cells).sum(
            axis=0, dtype=np.min_scalar_type(len(cells))
        )
        costs.append(
            np.square(numeric_features - means[:, None]).sum(axis=0)
            + float(mismatch_cost) * mismatches
        )
    clusters = np.argmin(costs, axis=0)

    counts = np.bincount(
        (clusters * len(positions) + cells).ravel(),
        minlength=len(centroids) * len(positions),
    )
    totals = [np.bincount(clusters, column) for column in numeric_features]
    stats = []
    for cluster, size in enumerate(np.bincount(clusters).tolist()):
        if size:
            category_counts = zip(
                block["positions"],
                block["categories"],
                counts[cluster * len(positions) :].tolist(),
            )
            stats += [
                (cluster, position, category, n, 0.0, 0)
                for position, category, n in category_counts
                if n
            ]
            stats += [
                (cluster, position, None, size, total[cluster], 0)
                for position, total in enumerate(totals, len(cells))
            ]
            stats.append(
                (
                    cluster,
                    -1,
                    None,
                    size,
                    0.0,
                    np.bitwise_xor.reduce(digests * (clusters == cluster)),
                )
            )
    return pa.record_batch(list(zip(*stats)), schema=CLUSTER_STATS_SCHEMA)
