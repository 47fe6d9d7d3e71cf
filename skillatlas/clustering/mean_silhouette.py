"""Estimate mean silhouette scores using a fixed number of distance computations per point.

Every point is scored against a reference sample from each cluster. Importance sampling gives points
far from their centre a higher probability and a lower weight (Bachem, Lucic and Krause, 2018), which
bounds the relative variance of a mean distance regardless of data size and dimensionality. The mean
*squared* distance to a cluster is known exactly, and using it as a control variate removes most of
the remaining error. A jackknife over the reference points estimates the rest. Small clusters are
included in full, so their distances are exact.
"""

import logging
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from skillatlas.clustering.kmeans import KMeansModel
from skillatlas.clustering.points import Points, deterministic_uniform
from skillatlas.functions.vectors import (
    to_matrix,
    euclidean_distances,
    find_nearest_centres,
    iter_row_slices,
    squared_norms,
    sum_by_label,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

MAX_ERROR = 0.01

# Reference sample size per clustering at ``MAX_ERROR``. It is allocated in proportion to cluster
# size, with at least one eighth per cluster. Halving the error requires four times the sample size.
REFERENCES = 4_096

_MIN_SAMPLE_FRACTION = 1 / 8
_NUM_FOLDS = 12
_STANDARD_ERROR_MULTIPLIER = 4
_SEED = 1987


class SilhouetteEstimate(NamedTuple):
    """A mean silhouette score, its error margin (four standard errors) and the reference count."""

    score: float | None = None
    error: float | None = None
    references: int = 0


def estimate_mean_silhouettes(
    points: Points, models: Sequence[KMeansModel], max_error: float = MAX_ERROR
) -> list[SilhouetteEstimate]:
    """Estimate each model's mean silhouette score to within ``max_error``.

    Models with fewer than two clusters get an empty estimate. All models share the same distance
    computations. If the measured error is too large, the sample size is scaled up accordingly and
    the reference points are resampled.
    """
    if max_error <= 0:
        raise ValueError("max_error must be positive.")
    valid_models = [model for model in models if model.k > 1]
    if not valid_models:
        return [SilhouetteEstimate()] * len(models)
    clusters = _compute_cluster_stats(
        points, [np.array(model.centres) for model in valid_models]
    )
    sample_size = REFERENCES * (MAX_ERROR / max_error) ** 2
    while True:
        sample = _sample_reference_points(points, clusters, sample_size)
        totals = points.add_up(sample.tally, (1 + _NUM_FOLDS, len(valid_models)))
        scores, replicates = totals[0] / points.total, totals[1:] / points.total
        errors = (
            _STANDARD_ERROR_MULTIPLIER
            * math.sqrt(_NUM_FOLDS - 1)
            * replicates.std(axis=0)
        )
        # Round off the digits that depend on floating-point summation order.
        scores, errors = (np.round([scores, errors], 11) + 0.0).tolist()
        log.info(
            "%d references give silhouettes to within %.2g", len(sample), max(errors)
        )
        if max(errors) <= max_error:
            estimates = {
                m: SilhouetteEstimate(*e, len(sample))
                for m, *e in zip(valid_models, scores, errors)
            }
            return [estimates.get(model, SilhouetteEstimate()) for model in models]
        sample_size *= 1.5 * min(max(errors) / max_error, 2) ** 2


@dataclass(frozen=True)
class _ClusterStats:
    """Exact per-cluster statistics, concatenated across clusterings with one slot per cluster.

    ``radii`` and ``squares`` are the mean distance and mean squared distance to the cluster centre.
    """

    groupings: list[np.ndarray]
    distinct: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    squares: np.ndarray
    centroids: np.ndarray
    variances: np.ndarray

    def chances(
        self, batch: np.ndarray, weights: np.ndarray, sample_size: float
    ) -> np.ndarray:
        """Return inclusion probabilities by point and slot, with 0 outside a point's own clusters."""
        fractions = self.distinct / (self.distinct.sum() / len(self.groupings))
        quotas = np.ceil(sample_size * np.maximum(fractions, _MIN_SAMPLE_FRACTION))
        probs = np.zeros((len(batch), len(self.sizes)))
        for slots, sq_dists in _assign_cluster_slots(batch, self.groupings):
            importance = _safe_divide(
                sq_dists**0.5, self.radii[slots]
            ) + _safe_divide(sq_dists, self.squares[slots])
            prob = np.minimum(
                quotas[slots] * weights / self.sizes[slots] * (2 + importance) / 4, 1
            )
            is_fully_sampled = (self.distinct <= quotas)[slots]
            probs[np.arange(len(batch)), slots] = np.where(is_fully_sampled, 1, prob)
        return probs


@dataclass(frozen=True)
class _ReferenceSample:
    """The sampled points (``places``) of each fold and their per-slot sampling weights (``counts``).

    The last fold holds the points with inclusion probability 1 and is never left out by the jackknife.
    """

    clusters: _ClusterStats
    places: list[np.ndarray]
    counts: list[np.ndarray]

    def __len__(self) -> int:
        return sum(map(len, self.places))

    def tally(self, batch: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum each clustering's silhouettes for the full sample and for each jackknife replicate."""
        totals = np.zeros((1 + _NUM_FOLDS, len(self.clusters.groupings)))
        for rows in iter_row_slices(
            len(batch), len(self) // 4 + _NUM_FOLDS * len(self.clusters.sizes)
        ):
            mean_dists = self._mean_distances(batch[rows])
            offset = 0
            for model_idx, centres in enumerate(self.clusters.groupings):
                slots = slice(offset, offset + len(centres))
                offset = offset + len(centres)
                labels = find_nearest_centres(batch[rows], centres)[0]
                scores = _compute_silhouettes(
                    labels, self.clusters.sizes[slots], mean_dists[..., slots]
                )
                totals[:, model_idx] += scores @ weights[rows]
        return totals

    def _mean_distances(self, batch: np.ndarray) -> np.ndarray:
        """Return mean distances by replicate, point and slot. Exact results have a single replicate."""
        if not any(map(len, self.places[:_NUM_FOLDS])):
            totals = euclidean_distances(batch, self.places[-1]) @ self.counts[-1]
            return _safe_divide(totals, self.clusters.sizes)[None]

        sums = np.zeros((5, _NUM_FOLDS + 1, len(batch), len(self.clusters.sizes)))
        for fold, (ref_points, ref_weights) in enumerate(zip(self.places, self.counts)):
            if len(ref_points):
                sums[0, fold], distances, power = (
                    ref_weights.sum(axis=0),
                    euclidean_distances(batch, ref_points),
                    1,
                )
                for exponent in range(1, 5):
                    power = power * distances
                    sums[exponent, fold] = power @ ref_weights
        certain_sums = sums[:, _NUM_FOLDS:]
        sampled_sums = sums[:, :_NUM_FOLDS].sum(axis=1, keepdims=True)
        jackknife_sums = (sampled_sums - sums[:, :_NUM_FOLDS]) * (
            _NUM_FOLDS / (_NUM_FOLDS - 1)
        )
        count, *power_sums = certain_sums + np.concatenate(
            [sampled_sums, jackknife_sums], axis=1
        )
        mean, moment2, moment3, moment4 = (
            _safe_divide(total, count) for total in power_sums
        )

        exact_moment2 = (
            euclidean_distances(batch, self.clusters.centroids) ** 2
            + self.clusters.variances
        )
        slope = np.clip(
            _safe_divide(moment3 - mean * moment2, moment4 - moment2**2),
            0,
            _safe_divide(1, mean),
        )
        estimate = np.clip(
            mean + slope * (exact_moment2 - moment2), 0, np.sqrt(exact_moment2)
        )
        return np.where(count > 0, estimate, np.sqrt(exact_moment2))


def _compute_cluster_stats(
    points: Points, clusterings: list[np.ndarray]
) -> _ClusterStats:
    centres = np.vstack(clusterings)

    def sum_moments(batch: np.ndarray, weights: np.ndarray) -> np.ndarray:
        totals = 0
        for slots, sq_dists in _assign_cluster_slots(batch, clusterings):
            moments = np.c_[1 / weights, np.ones(len(batch)), sq_dists**0.5, sq_dists]
            values = np.c_[moments, batch - centres[slots]] * weights[:, None]
            totals += sum_by_label(values, slots, len(centres))
        return totals

    sums = points.add_up(sum_moments, (len(centres), 4 + centres.shape[1]))
    means = sums[:, 2:] / np.maximum(sums[:, 1:2], 1)
    (radii, mean_sq_dists), offsets = means[:, :2].T, means[:, 2:]
    variances = np.maximum(mean_sq_dists - squared_norms(offsets), 0)
    distinct_counts, sizes = sums[:, :2].round().T
    return _ClusterStats(
        clusterings,
        distinct_counts,
        sizes,
        radii,
        mean_sq_dists,
        centres + offsets,
        variances,
    )


def _sample_reference_points(
    points: Points, clusters: _ClusterStats, sample_size: float
) -> _ReferenceSample:
    """Sample reference points using one random draw per point, so clusterings share most of them."""

    def sample_batches(batches):
        for batch in batches:
            features = to_matrix(batch["features"])
            weights = batch["weight"].to_numpy()
            max_probs = clusters.chances(features, weights, sample_size).max(axis=1)
            yield batch.filter(pa.array(batch["lot"].to_numpy() <= max_probs))

    candidates_df = points.frame.withColumns(
        {
            "lot": deterministic_uniform(_SEED),
            "fold": (deterministic_uniform(_SEED + 1) * _NUM_FOLDS).cast("int"),
        }
    )
    sample = (
        candidates_df.mapInArrow(sample_batches, candidates_df.schema)
        .toArrow()
        .sort_by("lot")
    )
    features = to_matrix(sample["features"])
    weights, draws, folds = (
        sample[name].to_numpy() for name in ("weight", "lot", "fold")
    )
    probs = clusters.chances(features, weights, sample_size)
    sample_weights = _safe_divide(weights[:, None] * (draws[:, None] <= probs), probs)
    folds = np.where(probs == 1, _NUM_FOLDS, folds[:, None] % _NUM_FOLDS)
    weights_by_fold = [
        sample_weights * (folds == fold) for fold in range(_NUM_FOLDS + 1)
    ]
    return _ReferenceSample(
        clusters,
        [features[fold_weights.any(axis=1)] for fold_weights in weights_by_fold],
        [fold_weights[fold_weights.any(axis=1)] for fold_weights in weights_by_fold],
    )


def _assign_cluster_slots(batch: np.ndarray, clusterings: list[np.ndarray]):
    """For each clustering, yield each point's slot and squared distance to its nearest centre."""
    offset = 0
    for centres in clusterings:
        labels, sq_dists = find_nearest_centres(batch, centres)
        yield offset + labels, sq_dists
        offset += len(centres)


def _compute_silhouettes(
    labels: np.ndarray, sizes: np.ndarray, mean_dists: np.ndarray
) -> np.ndarray:
    """Compute per-point silhouettes from cluster labels and mean distances to each cluster.

    The mean distance to a point's own cluster must include the point itself.
    """
    is_own_cluster = labels[:, None] == np.arange(len(sizes))
    intra_dist = mean_dists[:, is_own_cluster] * _safe_divide(
        sizes[labels], sizes[labels] - 1
    )
    inter_dist = np.where(is_own_cluster | (sizes == 0), np.inf, mean_dists).min(axis=2)
    is_defined = (sizes[labels] > 1) & np.isfinite(inter_dist)
    return _safe_divide(
        inter_dist - intra_dist,
        np.where(is_defined, np.maximum(intra_dist, inter_dist), 0),
    )


def _safe_divide(numerator, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive."""
    return np.divide(
        numerator,
        denominator,
        out=np.zeros(np.broadcast(numerator, denominator).shape),
        where=denominator > 0,
    )
