"""Arrow and numpy helpers for use inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows gathered per step of a segmented sum; small enough to fit in the CPU cache.
_GATHER_ROWS = 256


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a float64 matrix. Null or wrong-length lists become rows of NaN."""
    is_valid = pc.equal(pc.list_value_length(lists), width).fill_null(False)
    if is_valid.false_count == 0:
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return values.reshape(-1, width).astype(np.float64, copy=False)
    matrix = np.full((len(lists), width), np.nan)
    matrix[is_valid.to_numpy(zero_copy_only=False)] = to_matrix(
        lists.filter(is_valid), width
    )
    return matrix


def to_list_column(matrix: np.ndarray, null: np.ndarray | None = None) -> pa.ListArray:
    """Convert a matrix to a list array. Rows selected by the ``null`` mask become null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if null is None else pa.array(null)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def extend(rows: pa.RecordBatch, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Append columns to a batch. NaN in a numpy column becomes null."""
    for name, values in columns.items():
        array = (
            pa.array(values, from_pandas=True)
            if isinstance(values, np.ndarray)
            else values
        )
        rows = rows.append_column(name, array)
    return rows


def run_lengths(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the length of each run of equal keys in a non-empty batch. Nulls compare equal."""
    is_boundary = np.zeros(rows.num_rows - 1, dtype=bool)
    for key in keys:
        codes = pc.dictionary_encode(
            rows[key], null_encoding="encode"
        ).indices.to_numpy()
        is_boundary |= codes[1:] != codes[:-1]
    return np.diff(np.flatnonzero(is_boundary) + 1, prepend=0, append=rows.num_rows)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each row of ``left`` with the corresponding row of ``right``."""
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows with a zero or non-finite norm become NaN."""
    norms = np.sqrt(rowwise_dot(matrix, matrix))
    norms[~np.isfinite(norms) | (norms == 0)] = np.nan
    return matrix / norms[:, None]


def segment_sums(
    matrix: np.ndarray, sizes: np.ndarray, indices: np.ndarray | None = None
) -> np.ndarray:
    """Sum consecutive row segments of ``matrix``, or of ``matrix[indices]``, in double precision.

    Segments of equal size are summed together, which is ten times faster than ``np.add.reduceat``.
    """
    sums = np.zeros((len(sizes), matrix.shape[1]))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        segments = np.flatnonzero(sizes == size)
        row_indices = starts[segments, None] + np.arange(size)
        if indices is not None:
            row_indices = indices[row_indices]
        step = max(1, _GATHER_ROWS // size)
        for start in range(0, len(segments), step):
            for offset in range(0, size, _GATHER_ROWS):
                chunk = row_indices[
                    start : start + step, offset : offset + _GATHER_ROWS
                ]
                sums[segments[start : start + step]] += matrix[chunk].sum(
                    axis=1, dtype=np.float64
                )
    return sums
