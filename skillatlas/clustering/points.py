"""A distributed set of weighted points and the aggregation pass that K-Means runs over it."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    floor,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from skillatlas.functions.vectors import to_matrix, find_nearest_centres
from skillatlas.plans.lineage import measure

POINTS_PER_TASK = 4_096

# Up to this many partial sums are collected directly. Beyond that, a shuffle aggregates them first.
PARTIAL_SUMS = 1 << 20


@dataclass(frozen=True)
class Points:
    """The distinct ``features`` of a DataFrame, each with its row count as ``weight``.

    Duplicates are combined map-side before the shuffle, so even a point that makes up a third of
    the data causes no skew.
    """

    frame: DataFrame
    distinct: int
    total: int
    partitions: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Points":
        weighted_df = rows.groupBy("features").agg(F.count("*").alias("weight"))
        measured = measure(weighted_df, total=F.sum("weight"))
        repartitioned_df = measured.spread(POINTS_PER_TASK)
        partitioned = (
            measured
            if repartitioned_df is measured.frame
            else measure(repartitioned_df)
        )
        return cls(
            partitioned.frame,
            measured.rows,
            measured.totals["total"] or 0,
            partitioned.partitions,
        )

    def add_up(
        self, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple
    ) -> np.ndarray:
        """Sum ``batch_fn(points, weights)`` over all batches into an array of the given shape."""

        def sum_partition(batches):
            total = np.zeros(shape)
            for batch in batches:
                total += batch_fn(
                    to_matrix(batch["features"]), batch["weight"].to_numpy()
                )
            indices = np.flatnonzero(total)
            yield pa.record_batch({"slot": indices, "value": total.ravel()[indices]})

        size = math.prod(shape)
        sums_df = self.frame.mapInArrow(sum_partition, "slot bigint, value double")
        if self.partitions * size > PARTIAL_SUMS:
            sums_df = sums_df.groupBy("slot").agg(F.sum("value").alias("value"))
        indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
        return np.bincount(indices, values, size).reshape(shape)

    def top(self, priority: Column, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``count`` points with the highest positive priority, and their weights."""
        ranked_df = self.frame.withColumn("priority", priority).orderBy(
            desc("priority"), "features"
        )
        top_rows = ranked_df.limit(count).toArrow()
        is_positive = top_rows["priority"].to_numpy() > 0
        return (
            to_matrix(top_rows["features"])[is_positive],
            top_rows["weight"].to_numpy()[is_positive],
        )


def deterministic_uniform(seed: int) -> Column:
    """Hash each point to a uniform value in (0, 1], rounding first to absorb floating-point noise."""
    quantized = transform("features", lambda value: floor(value * 1e6 + 0.5))
    return (shiftrightunsigned(xxhash64(lit(seed), quantized), 11) + 1) / float(1 << 53)


def nearest(centres: np.ndarray) -> Column:
    """Return a struct with the ``cluster_id`` and ``distance`` of the centre nearest to ``features``."""

    @arrow_udf("cluster_id int, distance double")
    def assign_cluster(features: pa.Array) -> pa.Array:
        labels, sq_dists = find_nearest_centres(to_matrix(features), centres)
        return pa.StructArray.from_arrays(
            [labels, np.sqrt(sq_dists)], ["cluster_id", "distance"]
        )

    return assign_cluster("features")
