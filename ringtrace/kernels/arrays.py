"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_vector(column) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per non-null list."""
    return to_vector(pc.list_flatten(column)).reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def index_in(values, value_set) -> np.ndarray:
    """Return the index of each element of ``values`` in the column ``value_set``."""
    return to_vector(pc.index_in(values, value_set))


def explode_column(table: pa.Table, column: str) -> pa.Table:
    """Explode a list column into one row per element."""
    rows = table.drop_columns(column).take(
        pc.list_parent_indices(table[column].combine_chunks())
    )
    return rows.append_column(column, pc.list_flatten(table[column]))
