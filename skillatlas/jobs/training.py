"""Train and save a clustering model, and score new data with it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from skillatlas.clustering.model import SkillModel
from skillatlas.clustering.names import NameVectorizer
from skillatlas.clustering.points import Points
from skillatlas.clustering.scaling import Scaler
from skillatlas.clustering.selection import (
    TRAINING_K_RANGE,
    ScoredClustering,
    best_k,
    run_silhouette_sweep,
)
from skillatlas.operators.cleaning import clean_records
from skillatlas.operators.profiles import skill_profile_by_rows
from skillatlas.plans.lineage import materialize
from skillatlas.sources.folders import overwrite_writer
from skillatlas.sources.headers import naming_unreadable_files
from skillatlas.sources.text_files import RecordFiles, read_csv_infer_schema

log = logging.getLogger(__name__)

_TRIAL_SCHEMA = (
    "struct<k int, cluster_id int, silhouette_score double, is_best boolean>"
)


@dataclass(frozen=True)
class TrainingRun:
    """Clustering results for each k evaluated on the scaled ``skills``."""

    skills: DataFrame
    sweep: dict[int, ScoredClustering]

    @property
    def best_k(self) -> int | None:
        return best_k(self.sweep)

    @property
    def scores(self) -> dict[int, float]:
        return {k: clustering.silhouette for k, clustering in self.sweep.items()}

    def assignments(self) -> DataFrame:
        """Return each skill's cluster for every k, with the silhouette score and a best-k flag."""
        trials = [
            struct(
                lit(k).alias("k"),
                clustering.model.cluster_id().alias("cluster_id"),
                lit(clustering.silhouette).alias("silhouette_score"),
                lit(k == self.best_k).alias("is_best"),
            )
            for k, clustering in self.sweep.items()
        ]
        trials_df = self.skills.withColumn(
            "trials", array(*trials).cast(f"array<{_TRIAL_SCHEMA}>")
        )
        return trials_df.select("skill", inline("trials")).select(
            "k", "skill", "cluster_id", "silhouette_score", "is_best"
        )


def load_training_rows(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Load scored rows from CSV files with headers.

    Files that are already scored are read with schema inference. Raw files are read as strings and
    cleaned, because inference would turn an ID such as 007 into a number.
    """
    files = RecordFiles(spark, path)
    if not files.is_scored:
        return clean_records(files.read(multi_line))
    if not files.is_uniform:
        raise ValueError(
            f"The scored files under {path} do not all have the same header."
        )
    files.refuse_mute_files()
    typed_df = read_csv_infer_schema(spark, path, multi_line)
    return typed_df.withColumn("skill", col("skill").cast("string"))


def run_training(
    spark: SparkSession,
    data_path: str,
    output_path: str,
    k_values=TRAINING_K_RANGE,
    multi_line: bool = False,
) -> TrainingRun:
    """Train on the CSV files at ``data_path`` and save the best model under ``output_path``."""
    with naming_unreadable_files():
        return train(
            load_training_rows(spark, data_path, multi_line), output_path, k_values
        )


def train(
    scored_df: DataFrame, output_path: str, k_values=TRAINING_K_RANGE
) -> TrainingRun:
    """Evaluate each k and save the best model with its scaler and a skill name vectorizer.

    Skill names are not used as clustering features. If no k can be evaluated, nothing is saved.
    """
    profile_df = materialize(skill_profile_by_rows(scored_df))
    scaler = Scaler.fit(profile_df)
    scaled_df = scaler.transform(profile_df)
    run = TrainingRun(scaled_df, run_silhouette_sweep(Points.of(scaled_df), k_values))
    if run.best_k is not None:
        model = SkillModel(
            scaler, run.sweep[run.best_k].model, NameVectorizer.fit(profile_df)
        )
        model.save(scored_df.sparkSession, output_path)
        log.info("Saved the model for k=%d to %s", run.best_k, output_path)
    return run


def run_scoring(profile_df: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Assign a profile's skills to a saved model's clusters, then write and return the result."""
    spark = profile_df.sparkSession
    assignments_df = SkillModel.load(spark, model_path).transform(profile_df)
    overwrite_writer(assignments_df).parquet(output_path)
    return spark.read.schema(assignments_df.schema).parquet(output_path)
