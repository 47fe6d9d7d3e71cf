"""Queries for skill co-occurrence, spelling variants and employee backups."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.operators import affinity, backups, spelling
from skillatlas.plans.lineage import materialize
from skillatlas.queries import inputs


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of skills held by the same employees."""
    return affinity.skill_cooccurrence(inputs.materialize_clean(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group skills into communities by holder overlap."""
    return affinity.skill_communities(inputs.materialize_clean(spark, data_dir))


def skill_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely misspelled skills with their suggested corrections."""
    holder_counts_df = inputs.profile(spark, data_dir).select("skill", "employee_count")
    return spelling.find_spelling_variants(materialize(holder_counts_df))


def employee_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best backup for each employee with a similarly skilled colleague (exact search)."""
    return backups.find_employee_backups(inputs.clean(spark, data_dir), exact=True)


def approx_employee_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a backup for each employee with a similarly skilled colleague (approximate search)."""
    return backups.find_employee_backups(inputs.clean(spark, data_dir))
