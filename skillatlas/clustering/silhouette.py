"""Exact or estimated Euclidean silhouette (Rousseeuw, 1987). MLlib's uses squared distances.

A point's silhouette needs its mean distance to every cluster. Pairs are never materialized as rows:
blocks of probes (the points being scored) are crossed with blocks of points in bounded-size tiles,
and each tile yields one distance sum per probe and cluster. Using all points as probes is exact and
quadratic. Using a fixed number of probes, each still compared with every point, is linear.

A probe's silhouette depends only on its own cluster and the nearest other one. For large clusters,
``candidate_nearest_clusters`` prunes those that are provably farther, without affecting the result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from skillatlas.clustering.near_clusters import (
    build_cluster_cells,
    candidate_nearest_clusters,
)
from skillatlas.clustering.points import deterministic_uniform
from skillatlas.functions.vectors import to_matrix, euclidean_distances, iter_row_slices
from skillatlas.plans.joins import attach, get_shuffle_partitions
from skillatlas.plans.lineage import Measured, materialize, measure
from skillatlas.sources.tables import create_local_df

PROBES_PER_TILE = 4_096
POINTS_PER_TILE = 65_536
SUMS_PER_TILE = 1 << 22

# Pruning bounds are tight and cheap only if clusters average dozens of cells and far more points.
MAX_CLUSTERS_FOR_PRUNING = 256
LARGE_CLUSTER_POINTS = 1_024

# Silhouettes have a standard deviation of about 0.25, so these sample sizes give standard errors
# of about 0.002 overall and 0.005 per cluster.
DEFAULT_PROBES = 16_384
MIN_PROBES_PER_CLUSTER = 2_500

_SMALL_PROBE_COUNT = 128
_SEED = 42
_ZERO_TOLERANCE = 1e-9
_PROBE_COLUMNS = ("point", "counts_for")
_GRID_SCHEMA = "cluster bigint, first_tile bigint, probe_blocks int, point_blocks int"
_TILE_SUMS_SCHEMA = "point bigint, counts_for double, is_own boolean, cluster bigint, total double, members double"


def compute_exact_silhouettes(rows: DataFrame, key: str = "skill") -> DataFrame:
    """Return ``key``, ``cluster_id``, ``silhouette`` and the overall ``mean_silhouette`` per row.

    ``rows`` needs ``features`` and ``cluster_id``. Scores are null with fewer than two clusters.
    """
    rows = materialize(rows.select(key, "features", "cluster_id"))
    points = _add_point_ids(_deduplicate_with_weights(rows))
    probes = points.frame.withColumn("counts_for", col("weight").cast("double"))
    scores = materialize(_compute_probe_silhouettes(probes, points.rows, points))
    point_scores = points.frame.join(scores.drop("cluster_id"), "point").select(
        "features",
        "cluster_id",
        _snap_to_zero(col("silhouette")).alias("silhouette"),
        scores.select(_weighted_mean()).scalar().alias("mean_silhouette"),
    )
    return attach(rows, point_scores, ["features", "cluster_id"]).drop("features")


def estimate_cluster_silhouettes(
    rows: DataFrame,
    num_probes: int = DEFAULT_PROBES,
    probes_per_cluster: int = MIN_PROBES_PER_CLUSTER,
) -> DataFrame:
    """Return each cluster's ``num_skills`` and estimated mean silhouette, plus the overall mean.

    Samples about ``num_probes`` skills overall, and at least ``probes_per_cluster`` per cluster,
    and compares each with every point. The error shrinks with the square root of the sample size.
    """
    points = _add_point_ids(_deduplicate_with_weights(rows))
    cluster_sizes = measure(
        points.frame.groupBy("cluster_id").agg(F.sum("weight").alias("num_skills")),
        total=F.sum("num_skills"),
    )
    overall_rate = num_probes / (cluster_sizes.totals["total"] or 1)
    sample_rate = greatest(probes_per_cluster / col("num_skills"), lit(overall_rate))
    probes = measure(
        _sample_probes(attach(points.frame, cluster_sizes, "cluster_id"), sample_rate)
    )
    cluster_means = materialize(
        _compute_probe_silhouettes(probes.frame, probes.rows, points)
        .groupBy("cluster_id")
        .agg(_weighted_mean().alias("cluster_silhouette"))
        .join(cluster_sizes.frame, "cluster_id")
    )
    overall_mean = cluster_means.select(
        _weighted_mean("cluster_silhouette", "num_skills")
    ).scalar()
    return cluster_means.select(
        "cluster_id",
        "num_skills",
        "cluster_silhouette",
        overall_mean.alias("mean_silhouette"),
    )


def _deduplicate_with_weights(rows: DataFrame) -> DataFrame:
    return rows.groupBy("features", "cluster_id").agg(count("*").alias("weight"))


def _add_point_ids(points: DataFrame) -> Measured:
    with_ids = points.withColumn("point", monotonically_increasing_id())
    return measure(with_ids, kinds=approx_count_distinct("cluster_id"))


def _sample_probes(points: DataFrame, sample_rate: Column) -> DataFrame:
    """Sample points in proportion to weight; ``counts_for`` is the inverse-probability weight."""
    probability = least(col("weight") * sample_rate, lit(1.0))
    sampled = points.where(deterministic_uniform(_SEED) <= probability)
    return sampled.withColumn("counts_for", col("weight") / probability)


def _snap_to_zero(score: Column) -> Column:
    return when(F.abs(score) <= _ZERO_TOLERANCE, 0.0).otherwise(score)


def _weighted_mean(score: str = "silhouette", weight: str = "counts_for") -> Column:
    """Return a weighted mean aggregate, rounded so that it does not depend on row order."""
    decimal_weight = col(weight).cast("decimal(28,12)")
    weighted_sum = F.sum((col(score) * col(weight)).cast("decimal(28,12)")).cast(
        "double"
    )
    return _snap_to_zero(
        F.round(weighted_sum / F.sum(decimal_weight).cast("double"), 11)
    )


def _compute_probe_silhouettes(
    probes: DataFrame, probe_count: int, points: Measured
) -> DataFrame:
    """Return the ``cluster_id`` and ``silhouette`` of each probe."""
    num_clusters = points.totals["kinds"]
    if (
        2 < num_clusters <= MAX_CLUSTERS_FOR_PRUNING
        and points.rows >= num_clusters * LARGE_CLUSTER_POINTS
    ):
        distance_sums = _sum_distances_to_near_clusters(probes, probe_count, points)
    else:
        distance_sums = _sum_distances_to_all_clusters(probes, probe_count, points)

    is_own = col("is_own")
    intra_dist = col("inner")
    inter_dist = col("outer")
    mean_distances = distance_sums.groupBy(*_PROBE_COLUMNS).agg(
        F.max(when(is_own, col("cluster"))).alias("cluster_id"),
        F.max(when(is_own, try_divide("total", col("members") - 1))).alias("inner"),
        F.min(when(~is_own, col("total") / col("members"))).alias("outer"),
    )
    score = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    return mean_distances.select(
        *_PROBE_COLUMNS,
        "cluster_id",
        when(inter_dist.isNotNull(), score).alias("silhouette"),
    )


def _sum_distances_to_all_clusters(
    probes: DataFrame, probe_count: int, points: Measured
) -> DataFrame:
    """Sum distances using a single tile grid that pairs every probe with every point."""
    point_blocks = max(1, math.ceil(points.rows / POINTS_PER_TILE))
    num_cores = probes.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(
        num_cores // point_blocks, probe_count // _SMALL_PROBE_COUNT
    )
    clusters_per_tile = min(POINTS_PER_TILE, max(1, points.totals["kinds"]))
    probes_per_tile = min(PROBES_PER_TILE, SUMS_PER_TILE // clusters_per_tile)
    probe_blocks = max(
        1, blocks_for_parallelism, math.ceil(probe_count / probes_per_tile)
    )
    grid_columns = {
        "first_tile": lit(0),
        "probe_blocks": lit(probe_blocks),
        "point_blocks": lit(point_blocks),
    }
    tile_inputs = probes.withColumns(grid_columns), points.frame.withColumns(
        grid_columns
    )
    return _compute_tile_sums(*tile_inputs, probe_blocks * point_blocks, [point_blocks])


def _sum_distances_to_near_clusters(
    probes: DataFrame, probe_count: int, points: Measured
) -> DataFrame:
    """Sum distances using one tile grid per cluster.

    Each grid receives only the cluster's own probes and those it may be the nearest cluster to.
    A tile then yields a single sum per probe and can be square, which minimizes row replication.
    """
    spark = probes.sparkSession
    block_size = (PROBES_PER_TILE + POINTS_PER_TILE) // 2
    cluster_sizes = dict(sorted(points.frame.groupBy("cluster_id").count().collect()))
    point_blocks = {
        cluster: math.ceil(size / block_size) for cluster, size in cluster_sizes.items()
    }
    grid_rows, num_tiles = [], 0
    for cluster, size in cluster_sizes.items():
        core_share = spark.sparkContext.defaultParallelism * size / points.rows
        blocks_for_parallelism = min(
            core_share / point_blocks[cluster], probe_count // _SMALL_PROBE_COUNT
        )
        probe_blocks = math.ceil(
            max(1, blocks_for_parallelism, probe_count / block_size)
        )
        grid_rows.append((cluster, num_tiles, probe_blocks, point_blocks[cluster]))
        num_tiles += probe_blocks * point_blocks[cluster]
    grids = broadcast(create_local_df(spark, grid_rows, _GRID_SCHEMA))

    cluster_points = attach(
        points.frame.withColumn("cluster", col("cluster_id")), grids, "cluster"
    )
    cells = build_cluster_cells(
        cluster_points, _block_id("point_blocks"), sum(point_blocks.values())
    )
    # Spark sizes tasks by bytes; no task should compute more bounds than a full tile has distances.
    num_partitions = math.ceil(
        2 * probe_count * len(cells) / (PROBES_PER_TILE * POINTS_PER_TILE)
    )
    if num_partitions > 1:
        probes = probes.repartition(num_partitions, "point")
    candidates = probes.withColumn(
        "cluster", explode(candidate_nearest_clusters(cells))
    )
    return _compute_tile_sums(
        attach(candidates, grids, "cluster"),
        cluster_points,
        num_tiles,
        [*point_blocks.values()],
    )


def _block_id(blocks: str) -> Column:
    return pmod(xxhash64("point"), col(blocks))


def _compute_tile_sums(
    probes: DataFrame, points: DataFrame, tiles: int, point_blocks: list[int]
) -> DataFrame:
    """Compute the distance sums per probe and cluster, as ``_TILE_SUMS_SCHEMA`` rows.

    Both inputs must include their grid's shape columns. ``point_blocks`` has one entry per grid.
    """

    def replicate_to_tiles(df: DataFrame, weight_col: str, is_probe: bool) -> DataFrame:
        """Replicate each probe across one row of tiles, or each point across one column."""
        block_cols = ("probe_blocks", "point_blocks")
        own_blocks_col, other_blocks_col = block_cols if is_probe else block_cols[::-1]
        block_id = _block_id(own_blocks_col)
        replica_id = col("copy")
        tile_row, tile_column = (
            (block_id, replica_id) if is_probe else (replica_id, block_id)
        )
        tile_id = (
            col("first_tile")
            + tile_row.cast("bigint") * col("point_blocks")
            + tile_column
        )
        return df.withColumn(
            "copy", explode(sequence(lit(0), col(other_blocks_col) - 1))
        ).select(
            "point",
            "features",
            col("cluster_id").cast("bigint"),
            col(weight_col).cast("double").alias("mass"),
            lit(is_probe).alias("is_probe"),
            tile_id.alias("tile"),
        )

    # Tiles are small in bytes but expensive to compute, so assign them to partitions round-robin.
    num_cores = probes.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        tiles, max(num_cores, get_shuffle_partitions(probes), sum(point_blocks))
    )
    tile_sums = (
        replicate_to_tiles(probes, "counts_for", True)
        .union(replicate_to_tiles(points, "weight", False))
        .withColumn("task", (col("tile") % num_partitions).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "tile")
        .applyInArrow(_make_tile_kernel(), _TILE_SUMS_SCHEMA)
    )
    if max(point_blocks) == 1:
        return tile_sums
    return tile_sums.groupBy(*_PROBE_COLUMNS, "is_own", "cluster").agg(
        F.sum("total").alias("total"), F.sum("members").alias("members")
    )


def _make_tile_kernel():
    """Build the UDF that reduces a tile to one ``_TILE_SUMS_SCHEMA`` row per probe and cluster."""

    def sum_distances(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        features = to_matrix(tile["features"])
        labels = tile["cluster_id"].to_numpy()
        weights = tile["mass"].to_numpy()
        probe_idx = np.flatnonzero(is_probe)
        point_idx = np.flatnonzero(~is_probe)
        point_idx = point_idx[np.argsort(labels[point_idx])]
        clusters, cluster_offsets = np.unique(labels[point_idx], return_index=True)
        totals = np.zeros((len(probe_idx), len(clusters)))
        point_features = features[point_idx]
        point_weights = weights[point_idx]
        for row_slice in iter_row_slices(
            len(probe_idx) if len(point_idx) else 0, len(point_idx)
        ):
            weighted_distances = euclidean_distances(
                features[probe_idx[row_slice]], point_features
            )
            weighted_distances *= point_weights
            totals[row_slice] = np.add.reduceat(
                weighted_distances, cluster_offsets, axis=1
            )

        pair_probes = np.repeat(probe_idx, len(clusters))
        pair_clusters = np.tile(clusters, len(probe_idx))
        return pa.table(
            {
                "point": tile["point"].to_numpy()[pair_probes],
                "counts_for": weights[pair_probes],
                "is_own": labels[pair_probes] == pair_clusters,
                "cluster": pair_clusters,
                "total": totals.ravel(),
                "members": np.tile(
                    np.add.reduceat(point_weights, cluster_offsets), len(probe_idx)
                ),
            }
        )

    return sum_distances
