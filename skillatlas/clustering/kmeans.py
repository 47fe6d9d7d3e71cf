"""Distributed K-Means that fits all values of k and all restarts in shared passes over the data.

MLlib fits one model at a time, supports neither restarts nor custom initial centres, and its result
depends on partitioning. Sweeping seven values of k with ten restarts would scan the data 70 times
per iteration. This implementation scans it once and collects only per-cluster sums from the
executors.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from skillatlas.clustering.points import Points, nearest
from skillatlas.clustering.seeding import Candidates
from skillatlas.functions.literals import array_literal
from skillatlas.functions.vectors import (
    find_nearest_centres,
    squared_norms,
    sum_by_label,
)


@dataclass(frozen=True)
class KMeansSettings:
    """K-Means initialization and convergence settings.

    A run has converged when updating the centres to their cluster means would shift no coordinate
    by more than ``max_shift`` and reassign at most a fraction ``max_moved_share`` of the points.
    """

    starts: int = 10
    seed: int = 42
    max_iterations: int = 300
    max_shift: float = 0.005
    max_moved_share: float = 0.005


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centres, indexed by cluster id, and the inertia on the training data."""

    centres: tuple[tuple[float, ...], ...]
    inertia: float

    @property
    def k(self) -> int:
        return len(self.centres)

    def cluster_id(self):
        """Return the id of the centre nearest to ``features``, breaking ties by lowest id."""
        return nearest(np.array(self.centres))["cluster_id"]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster_id``, that cluster's ``centre`` and the ``distance`` to it."""
        centre = get(
            array_literal(self.centres, "array<double>"), col("_nearest.cluster_id")
        )
        return rows.withColumn("_nearest", nearest(np.array(self.centres))).select(
            *rows.columns,
            "_nearest.cluster_id",
            centre.alias("centre"),
            "_nearest.distance"
        )


@dataclass(frozen=True)
class _IterationResult:
    """Cluster statistics from one iteration with one set of centres."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float
    moved: float

    @property
    def shift(self) -> float:
        return float(np.abs(self.means - self.centres).max())

    @property
    def is_fixed_point(self) -> bool:
        return np.allclose(self.means, self.centres, rtol=1e-12, atol=1e-12)

    def model(self, renumber: bool) -> KMeansModel:
        centres = [tuple(centre) for centre in self.centres.tolist()]
        if renumber:
            non_empty_centres = [
                centre for centre, size in zip(centres, self.sizes) if size
            ]
            centres = sorted(
                non_empty_centres,
                key=lambda centre: (np.round(centre, 6).tolist(), centre),
            )
        return KMeansModel(tuple(centres), self.inertia)


def fit_kmeans(
    points: Points, k_values: Iterable[int], settings: KMeansSettings = KMeansSettings()
) -> dict[int, KMeansModel]:
    """Fit K-Means and return the best model for each k.

    Every restart runs to convergence on the full dataset, and the one with the lowest inertia is
    selected. With fewer than k distinct points, each gets its own cluster. Cluster ids follow the
    sort order of the centres.
    """
    k_values = list(k_values)
    if not k_values or points.distinct == 0:
        return {k: KMeansModel((), 0.0) for k in k_values}
    candidates = Candidates.draw(points, settings.seed)
    # Deduplicate restarts with the same initial centres, since they would give the same result.
    runs: dict[tuple, np.ndarray] = {}
    for k in k_values:
        for restart in range(settings.starts):
            rng = np.random.default_rng([settings.seed, k, restart])
            centres = candidates.start(k, rng, settings.max_iterations)
            runs.setdefault((k, frozenset(map(bytes, centres))), centres)
    final_results = _iterate_until_converged(
        points, _take_steps(points, list(runs.values())), settings, refill=True
    )

    def select_best_run(k: int) -> _IterationResult:
        results_for_k = [
            result for (run_k, _), result in zip(runs, final_results) if run_k == k
        ]
        # Compare in float32 to mask summation error, so tied restarts rank deterministically.
        return min(
            results_for_k,
            key=lambda result: (
                -np.count_nonzero(result.sizes),
                np.float32(result.inertia),
            ),
        )

    return {k: select_best_run(k).model(renumber=True) for k in k_values}


def fit_from_centres(
    points: Points, centres: Sequence[Sequence[float]], max_iterations: int = 300
) -> KMeansModel:
    """Fit from the given centres until no point is reassigned. Empty clusters keep their ids."""
    exact_settings = KMeansSettings(
        max_iterations=max_iterations, max_shift=0.0, max_moved_share=0.0
    )
    initial_results = _take_steps(points, [np.array(centres, dtype=float)])
    return _iterate_until_converged(
        points, initial_results, exact_settings, refill=False
    )[0].model(renumber=False)


def _iterate_until_converged(
    points: Points,
    results: list[_IterationResult],
    settings: KMeansSettings,
    refill: bool,
) -> list[_IterationResult]:
    """Iterate all runs together until each converges or reaches ``max_iterations``."""
    results = list(results)
    active_runs = range(len(results))
    for _ in range(settings.max_iterations - 1):
        new_centres = {
            run: _update_centres(points, results[run], refill) for run in active_runs
        }
        new_centres = {
            run: centres for run, centres in new_centres.items() if centres is not None
        }
        if not new_centres:
            break
        new_results = _take_steps(
            points,
            list(new_centres.values()),
            [results[run].centres for run in new_centres],
        )
        active_runs = []
        for run, new_result in zip(new_centres, new_results):
            has_converged = (
                results[run].sizes.all()
                and results[run].shift <= settings.max_shift
                and new_result.moved <= settings.max_moved_share * points.total
            )
            if not has_converged:
                results[run] = new_result
                active_runs.append(run)
    return results


def _update_centres(
    points: Points, result: _IterationResult, refill: bool
) -> np.ndarray | None:
    """Return the cluster means as the next centres, or None if the run is at a fixed point.

    With ``refill``, one empty cluster is reinitialized at the point farthest from its nearest mean.
    """
    if refill and not result.sizes.all():
        nearest_distance = nearest(result.means[result.sizes > 0])["distance"]
        farthest, _ = points.top(nearest_distance, 1)
        if len(farthest):
            centres = result.means.copy()
            centres[np.argmin(result.sizes)] = farthest[0]
            return centres
    return None if result.is_fixed_point else result.means


def _take_steps(
    points: Points, runs: list[np.ndarray], earlier: list[np.ndarray] | None = None
) -> list[_IterationResult]:
    """Assign points and aggregate cluster statistics for all runs in a single pass over the data.

    If given, ``earlier`` holds each run's previous centres and is used to count reassigned points.
    """

    def aggregate_batch(batch: np.ndarray, weights: np.ndarray) -> np.ndarray:
        values = np.c_[weights, np.zeros((len(batch), 2)), batch * weights[:, None]]
        totals = []
        for run, centres in enumerate(runs):
            labels, squared_distances = find_nearest_centres(batch, centres)
            values[:, 1] = weights * squared_distances
            if earlier:
                values[:, 2] = weights * (
                    labels != find_nearest_centres(batch, earlier[run])[0]
                )
            totals.append(sum_by_label(values, labels, len(centres)))
        return np.vstack(totals)

    end_offsets = np.cumsum([len(centres) for centres in runs])
    all_totals = points.add_up(
        aggregate_batch, (int(end_offsets[-1]), 3 + runs[0].shape[1])
    )
    results = []
    for centres, totals in zip(runs, np.split(all_totals, end_offsets[:-1])):
        sizes = totals[:, 0]
        costs = totals[:, 1]
        reassigned = totals[:, 2]
        sums = totals[:, 3:]
        means = np.divide(
            sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        inertia = max(0.0, float(costs.sum() - sizes @ squared_norms(means - centres)))
        results.append(
            _IterationResult(centres, sizes, means, inertia, float(reassigned.sum()))
        )
    return results
