"""Select the number of clusters by silhouette score or the elbow method."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skillatlas.clustering.kmeans import KMeansModel, KMeansSettings, fit_kmeans
from skillatlas.clustering.mean_silhouette import MAX_ERROR, estimate_mean_silhouettes
from skillatlas.clustering.points import Points
from skillatlas.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Candidate values of k for the routine job and for a full training run.
JOB_K_RANGE = range(3, 8)
TRAINING_K_RANGE = range(3, 10)


@dataclass(frozen=True)
class ScoredClustering:
    """A fitted model with its mean silhouette score and error margin.

    Without a model, all points are assigned to cluster 0.
    """

    model: KMeansModel | None = None
    silhouette: float | None = None
    silhouette_error: float | None = None

    @property
    def num_clusters(self) -> int:
        return self.model.k if self.model else 1

    def label(self, features_df: DataFrame) -> DataFrame:
        """Add ``cluster_id``, ``num_clusters`` and ``silhouette_score`` to rows with ``features``."""
        return features_df.withColumns(
            {
                "cluster_id": self.model.cluster_id() if self.model else lit(0),
                "num_clusters": lit(self.num_clusters),
                "silhouette_score": lit(self.silhouette).cast("double"),
            }
        )


@dataclass(frozen=True)
class InertiaCurvePoint:
    """One value of k on the inertia curve. The second difference is None at both endpoints."""

    k: int
    model: KMeansModel
    second_difference: float | None
    is_elbow: bool


def run_silhouette_sweep(
    points: Points,
    k_values: Iterable[int],
    settings: KMeansSettings = KMeansSettings(),
    max_error: float = MAX_ERROR,
) -> dict[int, ScoredClustering]:
    """Fit and score each k for which the silhouette is defined, in ascending order."""
    valid_k_values = sorted(
        k for k in set(k_values) if 2 <= k <= points.distinct and k < points.total
    )
    models = fit_kmeans(points, valid_k_values, settings)
    estimates = dict(
        zip(models, estimate_mean_silhouettes(points, list(models.values()), max_error))
    )
    for k, (score, error, _) in estimates.items():
        log.info("k=%d has silhouette %s, to within %s", k, score, error)
    return {
        k: ScoredClustering(models[k], score, error)
        for k, (score, error, _) in estimates.items()
        if score is not None
    }


def best_k(sweep: dict[int, ScoredClustering]) -> int | None:
    """Return the k with the highest silhouette score, preferring the smallest on ties."""
    return max(sorted(sweep), key=lambda k: sweep[k].silhouette, default=None)


def build_silhouette_margin_table(
    spark: SparkSession, sweep: dict[int, ScoredClustering]
) -> DataFrame:
    """Return the silhouette score and error margin for each k.

    ``could_be_best`` is true unless another k leads by more than the sum of their error margins.
    """
    scores = [
        (k, result.silhouette, result.silhouette_error) for k, result in sweep.items()
    ]
    best_lower_bound = max((score - error for _, score, error in scores), default=0)
    rows = [
        (k, score, error, score + error >= best_lower_bound)
        for k, score, error in scores
    ]
    schema = (
        "k int, silhouette_score double, silhouette_error double, could_be_best boolean"
    )
    return create_local_df(spark, rows, schema)


def choose_by_silhouette(
    points: Points,
    k_values: Iterable[int] = JOB_K_RANGE,
    settings: KMeansSettings = KMeansSettings(),
    max_error: float = MAX_ERROR,
) -> ScoredClustering:
    sweep = run_silhouette_sweep(points, k_values, settings, max_error)
    return sweep.get(best_k(sweep), ScoredClustering())


def compute_inertia_curve(
    points: Points,
    k_values: Iterable[int] = TRAINING_K_RANGE,
    settings: KMeansSettings = KMeansSettings(),
) -> list[InertiaCurvePoint]:
    """Fit each k up to the number of distinct points. The elbow has the largest second difference."""
    models = fit_kmeans(
        points, sorted(k for k in set(k_values) if k <= points.distinct), settings
    )
    fitted_k_values = list(models)
    second_diffs = {
        k: models[prev_k].inertia - 2 * models[k].inertia + models[next_k].inertia
        for prev_k, k, next_k in zip(
            fitted_k_values, fitted_k_values[1:], fitted_k_values[2:]
        )
    }
    elbow_k = max(second_diffs, key=second_diffs.get, default=None)
    for k in fitted_k_values:
        log.info("k=%d has inertia %s", k, models[k].inertia)
    return [
        InertiaCurvePoint(k, models[k], second_diffs.get(k), k == elbow_k)
        for k in fitted_k_values
    ]


def build_inertia_curve_table(
    spark: SparkSession, curve: list[InertiaCurvePoint]
) -> DataFrame:
    rows = [
        (point.k, point.model.inertia, point.second_difference, point.is_elbow)
        for point in curve
    ]
    return create_local_df(
        spark, rows, "k int, inertia double, second_difference double, is_elbow boolean"
    )


def choose_by_elbow(
    points: Points,
    k_values: Iterable[int] = TRAINING_K_RANGE,
    settings: KMeansSettings = KMeansSettings(),
    max_error: float = MAX_ERROR,
) -> ScoredClustering:
    """Return the clustering at the elbow, or at the smallest k if the curve is too short to have one."""
    curve = compute_inertia_curve(points, k_values, settings)
    if not curve:
        return ScoredClustering()
    model = next((point for point in curve if point.is_elbow), curve[0]).model
    (estimate,) = estimate_mean_silhouettes(points, [model], max_error)
    return ScoredClustering(model, estimate.score, estimate.error)
