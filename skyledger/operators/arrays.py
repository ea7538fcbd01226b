"""Small NumPy helpers for the operators that work on blocks of points inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Distance matrices are processed in chunks of about this many entries so that they fit in the CPU cache.
_MAX_MATRIX_ENTRIES = 1 << 16


def as_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    combined = (
        points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def as_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], lengths.cumsum()]), pa.int32()), values
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between ``left`` and ``right``; exactly 0 for equal points."""
    total = np.zeros((len(left), len(right)))
    for left_coords, right_coords in zip(left.T, np.ascontiguousarray(right.T)):
        diff = left_coords[:, None] - right_coords
        total += np.square(diff, out=diff)
    return total


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices that split an ``n_rows`` by ``n_columns`` matrix into chunks of bounded size."""
    chunk_size = max(16, _MAX_MATRIX_ENTRIES // max(n_columns, 1))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))
