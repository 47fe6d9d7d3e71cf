"""Exact grid-based DBSCAN (Ester et al., 1996), following Gan and Tao (2015).

Cells are sized so that all points in the same cell are neighbours. A cell with at least
``min_points`` points is therefore dense: all its points are core points, with no distance
computation needed. Neighbours are counted only for points in sparse cells, and clusters are the
connected components of a graph of cells rather than points. As a result, the densest regions are
the cheapest to process.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    when,
)

from skillatlas.functions.literals import array_literal
from skillatlas.plans.components import connected_components
from skillatlas.plans.joins import attach, tiled_join
from skillatlas.plans.lineage import materialize, measure
from skillatlas.plans.ranking import add_row_numbers

# The number of neighbouring cells grows exponentially with the number of dimensions.
MAX_DIMENSIONS = 4
NOISE = -1


@dataclass(frozen=True)
class _CellGrid:
    radius: float
    dimensions: int

    @property
    def side(self) -> float:
        return self.radius / math.sqrt(self.dimensions) * (1 - 1e-9)

    def per_axis(self, axis_fn) -> Column:
        return array(*[axis_fn(axis) for axis in range(self.dimensions)])

    def cell(self) -> Column:
        return self.per_axis(lambda axis: floor(col("features")[axis] / self.side))

    def offsets(self) -> list[tuple[int, ...]]:
        """Return the offsets to all cells that may contain a neighbour, including offset zero."""
        max_offset = int(self.radius / self.side) + 1
        return [
            offset
            for offset in itertools.product(
                range(-max_offset, max_offset + 1), repeat=self.dimensions
            )
            if math.hypot(*[max(abs(delta) - 1, 0) * self.side for delta in offset])
            <= self.radius
        ]

    def points_touch(self, left: Column, right: Column) -> Column:
        return self._is_short(
            [left[axis] - right[axis] for axis in range(self.dimensions)]
        )

    def boxes_touch(self, *corner_cols: str) -> Column:
        """Check whether two bounding boxes (low and high corner each) are within the radius."""
        low, high, other_low, other_high = map(col, corner_cols)
        return self._is_short(
            [
                greatest(
                    low[axis] - other_high[axis], other_low[axis] - high[axis], lit(0.0)
                )
                for axis in range(self.dimensions)
            ]
        )

    def _is_short(self, deltas: list[Column]) -> Column:
        return sum(delta * delta for delta in deltas) <= self.radius**2


def dbscan(
    df: DataFrame, key: str = "skill", radius: float = 0.5, min_points: int = 5
) -> DataFrame:
    """Return ``key``, ``cluster_id`` and ``point_type`` ('core', 'border' or 'noise') for each row.

    A point counts as its own neighbour. Clusters are numbered from 0 in order of their smallest
    core point key. Border points get the lowest cluster id among their core neighbours, and noise
    points get -1.
    """
    measured_input = measure(
        df.select(key, "features"), dimensions=F.max(size("features"))
    )
    grid = _CellGrid(radius, measured_input.totals["dimensions"] or 1)
    if grid.dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"The grid suits at most {MAX_DIMENSIONS} dimensions, not {grid.dimensions}."
        )

    points_df = materialize(
        measured_input.frame.groupBy("features")
        .agg(count("*").alias("weight"), F.min(key).alias("first_key"))
        .withColumn("cell", grid.cell())
    )
    cells_df = materialize(_compute_cell_stats(points_df, grid, min_points))
    cell_pairs_df = materialize(_find_neighbouring_cells(cells_df, grid))
    core_neighbours_df = materialize(
        _find_core_neighbours(points_df, cell_pairs_df, grid, min_points)
    )
    components_df = _find_cell_components(
        points_df, cell_pairs_df, core_neighbours_df.where("is_core"), grid
    )

    cell_lookup = measure(
        cells_df.join(components_df, "cell", "left").select(
            "cell", "is_dense", coalesce("component", "cell").alias("component")
        )
    )
    sparse_cores_df = (
        core_neighbours_df.where("is_core").select("features", "is_core").distinct()
    )
    core_points_df = materialize(
        attach(points_df, cell_lookup, "cell")
        .join(sparse_cores_df, "features", "left")
        .where(col("is_dense") | col("is_core"))
        .select("features", "component", "first_key")
    )
    min_keys_df = core_points_df.groupBy("component").agg(
        F.min("first_key").alias("first_key")
    )
    cluster_ids = measure(
        add_row_numbers(min_keys_df, [], ["first_key"]).select(
            "component", (col("rank") - 1).cast("int").alias("cluster_id")
        )
    )
    border_cells_df = core_neighbours_df.where(~col("is_core")).select(
        "features", col("other_cell").alias("cell")
    )
    border_labels_df = (
        attach(attach(border_cells_df, cell_lookup, "cell"), cluster_ids, "component")
        .groupBy("features")
        .agg(F.min("cluster_id").alias("cluster_id"), lit("border").alias("point_type"))
    )
    core_labels_df = attach(core_points_df, cluster_ids, "component").select(
        "features", "cluster_id", lit("core")
    )
    return (
        attach(
            measured_input.frame,
            border_labels_df.union(core_labels_df),
            "features",
            "left",
        )
        .fillna({"cluster_id": NOISE, "point_type": "noise"})
        .drop("features")
    )


def _compute_cell_stats(
    points_df: DataFrame, grid: _CellGrid, min_points: int
) -> DataFrame:
    """Compute each cell's ``is_dense`` flag, bounding box and extreme points along each axis."""
    features = col("features")
    extreme_points = concat(
        grid.per_axis(lambda axis: min_by(features, features[axis])),
        grid.per_axis(lambda axis: max_by(features, features[axis])),
    )
    return points_df.groupBy("cell").agg(
        (F.sum("weight") >= min_points).alias("is_dense"),
        grid.per_axis(lambda axis: F.min(features[axis])).alias("low"),
        grid.per_axis(lambda axis: F.max(features[axis])).alias("high"),
        extreme_points.alias("outermost"),
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({column: f"other_{column}" for column in df.columns})


def _find_neighbouring_cells(cells_df: DataFrame, grid: _CellGrid) -> DataFrame:
    """Return the pairs of cells whose bounding boxes are within the radius.

    ``surely_touch`` marks pairs where an extreme point of one cell neighbours one of the other.
    """
    exploded_df = cells_df.withColumn(
        "step", explode(array_literal(grid.offsets(), "array<bigint>"))
    )
    neighbour_cell = grid.per_axis(lambda axis: col("cell")[axis] + col("step")[axis])
    extremes_within_radius = exists(
        "outermost",
        lambda left: exists(
            "other_outermost", lambda right: grid.points_touch(left, right)
        ),
    )
    return (
        exploded_df.withColumn("other_cell", neighbour_cell)
        .join(_add_other_prefix(cells_df), "other_cell")
        .where(grid.boxes_touch("low", "high", "other_low", "other_high"))
        .withColumn("surely_touch", extremes_within_radius)
        .drop("step", "outermost", "other_outermost")
    )


def _find_core_neighbours(
    points_df: DataFrame, cell_pairs_df: DataFrame, grid: _CellGrid, min_points: int
):
    """For each point in a sparse cell, return ``is_core`` and every cell with a core neighbour.

    Each point is compared only with the points of nearby sparse cells, which hold fewer than
    ``min_points`` points each, so the cost stays linear however dense its own cell is.
    """
    sparse_pairs_df = cell_pairs_df.where(~col("is_dense")).select(
        "cell", "other_cell", "other_is_dense"
    )
    query_points_df = attach(
        points_df.select("features", "cell"), sparse_pairs_df, "cell"
    )
    sparse_other = when(~col("other_is_dense"), col("other_features")).alias(
        "sparse_other"
    )
    neighbours_df = (
        attach(
            _add_other_prefix(points_df.drop("first_key")),
            query_points_df,
            "other_cell",
        )
        .where(grid.points_touch(col("features"), col("other_features")))
        .groupBy("features", "cell", "other_cell", sparse_other)
        .agg(F.sum("other_weight").alias("weight"))
    )
    is_core = F.sum("weight").over(Window.partitionBy("features")) >= min_points
    neighbours_df = materialize(neighbours_df.withColumn("is_core", is_core))
    sparse_cores_df = (
        neighbours_df.where("is_core")
        .select(col("features").alias("sparse_other"))
        .distinct()
    )
    dense_neighbours_df = neighbours_df.where(isnull("sparse_other"))
    core_neighbours_df = dense_neighbours_df.unionByName(
        neighbours_df.join(sparse_cores_df, "sparse_other", "semi")
    )
    return core_neighbours_df.select(
        "features", "cell", "is_core", "other_cell"
    ).distinct()


def _find_cell_components(
    points_df: DataFrame,
    cell_pairs_df: DataFrame,
    core_edges_df: DataFrame,
    grid: _CellGrid,
):
    """Return ``(cell, component)`` for cells whose core points neighbour those of another cell.

    Comparing extreme points resolves nearly all edges between dense cells. Pairwise comparison is
    limited to cell pairs that are still in different components after that, and to points within
    the radius of the other cell's bounding box.
    """

    def find_components(edges_df: DataFrame) -> DataFrame:
        return connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
            "node", "cell"
        )

    pair_cols = ["cell", "other_cell"]
    dense_pairs_df = cell_pairs_df.where(col("is_dense") & col("other_is_dense"))
    known_edges_df = core_edges_df.select(*pair_cols).union(
        dense_pairs_df.where("surely_touch").select(*pair_cols)
    )
    initial_components_df = materialize(find_components(known_edges_df))
    unresolved_pairs = measure(
        dense_pairs_df.where(~col("surely_touch"))
        .join(initial_components_df, "cell", "left")
        .join(_add_other_prefix(initial_components_df), "other_cell", "left")
        .select(
            *pair_cols,
            "other_low",
            "other_high",
            coalesce("component", "cell").alias("a"),
            coalesce("other_component", "other_cell").alias("b"),
        )
        .where(col("a") != col("b"))
    )
    if unresolved_pairs.rows == 0:
        return initial_components_df

    candidates_df = materialize(
        attach(points_df.select("features", "cell"), unresolved_pairs, "cell")
        .where(grid.boxes_touch("features", "features", "other_low", "other_high"))
        .select(*pair_cols, "features", "a", "b")
    )
    is_forward_pair = col("cell") < col("other_cell")
    reversed_df = candidates_df.where(~is_forward_pair).select(
        col("other_cell").alias("cell"),
        col("cell").alias("other_cell"),
        col("features").alias("other_features"),
    )
    new_edges_df = (
        tiled_join(candidates_df.where(is_forward_pair), reversed_df, pair_cols)
        .where(grid.points_touch(col("features"), col("other_features")))
        .select("a", "b")
    )
    merged_components_df = materialize(find_components(new_edges_df))
    component_mapping_df = merged_components_df.toDF("component", "merged")
    relabelled_df = attach(
        initial_components_df, component_mapping_df, "component", "left"
    ).select("cell", coalesce("merged", "component").alias("component"))
    # Previously isolated cells appear in the new edges under their own id, so add them separately.
    newly_linked_df = merged_components_df.join(
        initial_components_df.select("cell"), "cell", "anti"
    )
    return relabelled_df.unionByName(newly_linked_df)
