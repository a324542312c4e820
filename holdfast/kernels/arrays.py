"""Conversions between Arrow data and NumPy arrays."""

import numpy as np
import pyarrow as pa


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    values = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    ).flatten()
    if values.null_count:
        raise ValueError("The features hold nulls. Fill them before this stage.")
    return values.to_numpy().reshape(
        len(list_array), len(values) // max(len(list_array), 1)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of `list_array_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def bytes_to_matrix(data: pa.BinaryScalar, dtype: type, num_columns: int) -> np.ndarray:
    """Deserialize a binary value into a matrix with ``num_columns`` columns."""
    return np.frombuffer(data.as_buffer(), dtype).reshape(-1, num_columns)
