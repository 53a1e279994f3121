"""Zero-copy conversion of fixed-length array columns between Arrow and NumPy."""

import numpy as np
import pyarrow as pa

from coverlens.session import register_module_by_value

register_module_by_value(__name__)


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an array column without nulls to a matrix with one row per array."""
    list_array = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def as_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an array column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
