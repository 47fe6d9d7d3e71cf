"""Fit, save, load and apply the end-to-end skill clustering model."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit

from skillatlas.clustering.kmeans import KMeansModel, KMeansSettings, fit_kmeans
from skillatlas.clustering.names import NameVectorizer
from skillatlas.clustering.points import Points
from skillatlas.clustering.scaling import Scaler
from skillatlas.operators.profiles import METRIC_TYPES, skill_profile
from skillatlas.operators.snapshots import (
    dates_literal,
    snapshot_date_in,
    get_snapshot_dates,
)
from skillatlas.plans.lineage import materialize
from skillatlas.sources.tables import create_local_df
from skillatlas.sources.text_files import read_json, write_json
from skillatlas.sources.versions import get_current_and_next_paths

DEFAULT_K = 5

# Models are saved as a single JSON record so that any tool can read them.
_SAVED_MODEL_SCHEMA = (
    "scaler struct<means array<double>, deviations array<double>>, "
    "clustering_model struct<centres array<array<double>>, inertia double>, "
    "vectorizer struct<terms array<string>, idf array<double>>"
)


@dataclass(frozen=True)
class SkillModel:
    """A scaler, a K-Means model fitted on its z-scores, and an optional name vectorizer."""

    scaler: Scaler
    clustering_model: KMeansModel
    vectorizer: NameVectorizer | None = None

    @classmethod
    def fit(
        cls,
        profile_df: DataFrame,
        k: int = DEFAULT_K,
        settings: KMeansSettings = KMeansSettings(),
    ) -> "SkillModel":
        """Fit the model on a skill profile. The input is read twice, so materialize it first."""
        scaler = Scaler.fit(profile_df)
        return cls(
            scaler,
            fit_kmeans(Points.of(scaler.transform(profile_df)), [k], settings)[k],
        )

    def transform(self, profile_df: DataFrame) -> DataFrame:
        """Scale a profile with the fitted scaler and assign each skill to its nearest cluster."""
        scaled_df = self.scaler.transform(
            profile_df if self.clustering_model.k else profile_df.limit(0)
        )
        return self.clustering_model.transform(scaled_df).drop("features")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the cluster centres in original units: employee count, mean score and mean years."""
        rows = [
            (cluster_id, *self.scaler.unscale(centre))
            for cluster_id, centre in enumerate(self.clustering_model.centres)
        ]
        metrics_schema = ", ".join(f"{metric} double" for metric in METRIC_TYPES)
        return create_local_df(spark, rows, f"cluster_id int, {metrics_schema}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version under ``path``. The previous one stays current until the write completes."""
        model_df = create_local_df(spark, [astuple(self)], _SAVED_MODEL_SCHEMA)
        write_json(model_df.coalesce(1), get_current_and_next_paths(spark, path)[1])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SkillModel":
        current_path, _ = get_current_and_next_paths(spark, path)
        if not current_path:
            raise FileNotFoundError(f"{path} holds no completely saved model.")
        stages = zip(
            (Scaler, KMeansModel, NameVectorizer),
            read_json(spark, current_path, _SAVED_MODEL_SCHEMA).first(),
        )
        return cls(
            *[
                stage_cls(*map(_lists_to_tuples, fields)) if fields else None
                for stage_cls, fields in stages
            ]
        )


def _lists_to_tuples(value):
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def compute_cluster_drift(history_df: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Track each skill's cluster across snapshots, using a model fitted on the earliest snapshot."""
    profiles_df = materialize(skill_profile(history_df, by=["snapshot_date"]))
    dates = get_snapshot_dates(profiles_df)
    clustered_df = SkillModel.fit(
        profiles_df.where(snapshot_date_in(*dates[:1])), k
    ).transform(profiles_df)

    snapshot_index = array_position(dates_literal(dates), col("snapshot_date"))
    previous_window = (
        Window.partitionBy("skill").orderBy(snapshot_index).rangeBetween(-1, -1)
    )
    with_previous_df = clustered_df.withColumn(
        "previous_cluster_id", F.max("cluster_id").over(previous_window)
    )
    cluster_changed = coalesce(
        col("cluster_id") != col("previous_cluster_id"), lit(False)
    )
    return with_previous_df.select(
        "snapshot_date",
        "skill",
        "employee_count",
        "cluster_id",
        "centre",
        "previous_cluster_id",
        cluster_changed.alias("moved"),
    )
