"""Shared input datasets for the report queries."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.operators import clusters, profiles
from skillatlas.operators.cleaning import clean_records
from skillatlas.operators.snapshots import (
    Dates,
    build_history,
    get_non_empty_uploads,
    get_boundary_uploads,
    scored_snapshots,
)
from skillatlas.plans.lineage import materialize
from skillatlas.sources.tables import read_input


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "skill_records")


def requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "skill_requirements")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "skill_uploads")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(records(spark, data_dir))


def materialize_clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the employee ID, skill and ``columns`` of the cleaned records for reuse."""
    return materialize(clean(spark, data_dir).select("employee_id", "skill", *columns))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.skill_profile(clean(spark, data_dir))


def materialize_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(profile(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_history(uploads(spark, data_dir))


def boundary_history(
    spark: SparkSession, data_dir: str, oldest: int = 0, newest: int = 0
) -> DataFrame:
    """Return the history for only the first ``oldest`` and last ``newest`` snapshot dates."""
    uploads_df = uploads(spark, data_dir)
    return build_history(uploads_df, get_boundary_uploads(uploads_df, oldest, newest))


def history_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with duplicates, for reports that deduplicate in an existing shuffle."""
    return scored_snapshots(uploads(spark, data_dir))


def history_and_dates(
    spark: SparkSession, data_dir: str, with_repeats: bool = False
) -> tuple[DataFrame, Dates]:
    """Return the history, optionally with duplicates, and its dates, using one narrow pre-scan."""
    uploads_df = uploads(spark, data_dir)
    uploads_by_date = get_non_empty_uploads(uploads_df)
    return (scored_snapshots if with_repeats else build_history)(
        uploads_df, uploads_by_date
    ), list(uploads_by_date)


def curated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.curated_labels(read_input(spark, data_dir, "skill_catalog"))


def curated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.curated_names(read_input(spark, data_dir, "skill_groups"))


def curated_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.attach_clusters(
        profile(spark, data_dir), curated_labels(spark, data_dir)
    )
