"""Cluster employees by their skill assessment scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skillatlas.clustering.kmeans import fit_from_centres, fit_kmeans
from skillatlas.clustering.points import Points
from skillatlas.clustering.scaling import assemble_features
from skillatlas.operators.assessments import ASSESSED_SKILLS, score_column

# Typical Python, AWS, SQL and ML scores for an engineer and an analyst, respectively.
DEFAULT_INITIAL_CENTRES = ((5.0, 4.5, 2.5, 4.5), (1.5, 1.5, 4.5, 1.0))


def cluster_employees(
    wide_df: DataFrame,
    skills: Sequence[str] = ASSESSED_SKILLS,
    k: int = 2,
    centres: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Run K-Means on the unscaled scores (nulls as 0) and add ``cluster_id`` and ``centre``.

    If given, ``centres`` are used as the initial centres and cluster ids follow their order.
    """
    features_df = assemble_features(
        wide_df, [score_column(skill) for skill in skills], fill=0.0
    )
    points = Points.of(features_df)
    model = fit_from_centres(points, centres) if centres else fit_kmeans(points, [k])[k]
    return model.transform(features_df).drop("features", "distance")
