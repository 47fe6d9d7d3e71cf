"""Prune nearest-cluster candidates using bounds on a point's mean distance to each cluster.

Each cluster is split into small cells. By Jensen's inequality, the mean distance from a point to a
cell's members is at least its distance d to their centre and at most sqrt(d^2 + their variance).
A cluster whose lower bound exceeds another cluster's upper bound cannot be the nearest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from skillatlas.functions.vectors import (
    to_matrix,
    euclidean_distances,
    iter_row_slices,
    squared_norms,
    sum_by_label,
)

# Limit on the total cell count across all clusters, so the cells are safe to send to every task.
MAX_CELLS = 16_384

# With fewer points per cell, computing the bounds would cost nearly as much as the distances saved.
POINTS_PER_CELL = 8

# Well above the relative rounding error of a bound.
_BOUND_TOLERANCE = 1e-8
_CELL_SCHEMA = "cluster_id bigint, centre array<double>, variance double, weight double"


def build_cluster_cells(
    points_df: DataFrame, block_id: Column, num_blocks: int
) -> pa.Table:
    """Summarize weighted points, in ``num_blocks`` groups of bounded size, as ``_CELL_SCHEMA`` rows."""

    def split_into_cells(group: pa.Table) -> pa.Table:
        """Repeatedly bisect each cell at its centre along its highest-variance axis."""
        features = to_matrix(group["features"])
        weights = group["weight"].to_numpy()[:, None]
        max_cells = max(1, min(MAX_CELLS // num_blocks, len(group) // POINTS_PER_CELL))
        split_ids = np.zeros(len(group), dtype=np.int64)
        for _ in range(max_cells.bit_length()):
            cell_ids, cell_idx = np.unique(split_ids, return_inverse=True)
            cell_weights = sum_by_label(weights, cell_idx, len(cell_ids))
            centres = (
                sum_by_label(features * weights, cell_idx, len(cell_ids)) / cell_weights
            )
            offsets = features - centres[cell_idx]
            variances = (
                sum_by_label(offsets**2 * weights, cell_idx, len(cell_ids))
                / cell_weights
            )
            split_axes = variances.argmax(axis=1)[cell_idx]
            split_ids = 2 * cell_idx + (offsets[np.arange(len(group)), split_axes] > 0)
        return pa.table(
            {
                "cluster_id": group["cluster_id"][: len(cell_ids)].cast(pa.int64()),
                "centre": centres.tolist(),
                "variance": variances.sum(axis=1),
                "weight": cell_weights.ravel(),
            }
        )

    blocks_df = points_df.select(
        "cluster_id", "features", "weight", block_id.alias("block")
    )
    return (
        blocks_df.groupBy("cluster_id", "block")
        .applyInArrow(split_into_cells, _CELL_SCHEMA)
        .toArrow()
    )


def candidate_nearest_clusters(cells: pa.Table) -> Column:
    """Return an array column of each row's own cluster and all candidates for its nearest other one.

    Reads the ``features`` and ``cluster_id`` columns.
    """
    labels = cells["cluster_id"].to_numpy()
    centres = to_matrix(cells["centre"])
    variances = cells["variance"].to_numpy()
    weights = cells["weight"].to_numpy()
    cluster_ids = np.unique(labels)
    cells_by_cluster = [
        (centres[mask], variances[mask], weights[mask] / weights[mask].sum())
        for mask in labels == cluster_ids[:, None]
    ]

    @arrow_udf("array<bigint>")
    def find_candidates(features: pa.Array, cluster_id: pa.Array) -> pa.Array:
        points = to_matrix(features)
        lower_bounds, upper_bounds = np.empty((2, len(points), len(cluster_ids)))
        for cluster_idx, (cell_centres, cell_variances, cell_weights) in enumerate(
            cells_by_cluster
        ):
            for rows in iter_row_slices(len(points), len(cell_centres)):
                distances = euclidean_distances(points[rows], cell_centres)
                lower_bounds[rows, cluster_idx] = distances @ cell_weights
                distances *= distances
                distances += cell_variances
                upper_bounds[rows, cluster_idx] = (
                    np.sqrt(distances, out=distances) @ cell_weights
                )
        is_own_cluster = cluster_id.to_numpy()[:, None] == cluster_ids
        threshold = upper_bounds.min(axis=1, where=~is_own_cluster, initial=np.inf)
        threshold += _BOUND_TOLERANCE * (threshold + np.sqrt(squared_norms(points)))
        is_candidate = is_own_cluster | ~(lower_bounds > threshold[:, None])
        list_offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, cluster_ids[np.nonzero(is_candidate)[1]]
        )

    return find_candidates("features", "cluster_id")
