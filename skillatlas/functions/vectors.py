"""Vectorized NumPy operations on a batch of points, for use inside Spark tasks."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances are computed for about this many pairs at a time, so that a batch fits in the CPU cache.
MAX_PAIRS_PER_BATCH = 1 << 18

# Squared distances within this relative tolerance are treated as ties.
TIE_TOLERANCE = 1e-12


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_slices(num_rows: int, pairs_per_row: int):
    batch_size = max(1, MAX_PAIRS_PER_BATCH // max(1, pairs_per_row))
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances from ``points`` to ``targets`` using a matrix product."""
    sq_dists = points @ (-2 * targets.T)
    sq_dists += squared_norms(targets)
    sq_dists += squared_norms(points)[:, None]
    return sq_dists


def euclidean_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances.

    Very small distances lose precision in the matrix product, so they are recomputed directly.
    """
    sq_dists = squared_distances(points, targets)
    row_idx, col_idx = np.divmod(
        np.flatnonzero(sq_dists <= 1e-6 * squared_norms(points)[:, None]), len(targets)
    )
    sq_dists[row_idx, col_idx] = squared_norms(points[row_idx] - targets[col_idx])
    return np.sqrt(sq_dists, out=sq_dists)


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Near-ties in the matrix product are recomputed from direct differences. Remaining ties are
    broken by the lowest index.
    """
    labels = np.empty(len(points), dtype=np.int32)
    for row_slice in iter_row_slices(len(points), len(centres)):
        batch = points[row_slice]
        sq_dists = squared_distances(centres, batch)
        min_sq_dists = sq_dists.min(axis=0)
        is_close = sq_dists <= min_sq_dists + TIE_TOLERANCE * (
            np.abs(min_sq_dists) + squared_norms(batch)
        )
        if np.count_nonzero(is_close) > len(batch):
            centre_idx, point_idx = np.nonzero(is_close)
            sq_dists[centre_idx, point_idx] = squared_norms(
                batch[point_idx] - centres[centre_idx]
            )
            sq_dists[~is_close] = np.inf
            is_close = sq_dists <= sq_dists.min(axis=0) * (1 + TIE_TOLERANCE)
        labels[row_slice] = is_close.argmax(axis=0)
    return labels, squared_norms(points - centres[labels])


def sum_by_label(values: np.ndarray, labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the rows of ``values`` grouped by label, returning ``num_labels`` rows."""
    num_cols = values.shape[1]
    flat_idx = labels.astype(np.int64)[:, None] * num_cols + np.arange(num_cols)
    return np.bincount(flat_idx.ravel(), values.ravel(), num_labels * num_cols).reshape(
        num_labels, num_cols
    )
