"""Queries for cleaning, validating and browsing the current skill records."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.jobs.etl import publish_processed
from skillatlas.operators import browsing, cleaning, quality
from skillatlas.operators.browsing import RecordFilter
from skillatlas.plans.lineage import new_temp_dir
from skillatlas.queries import inputs
from skillatlas.schemas import RECORD_KEY, PROCESSED_TABLE

# One example of each filter type that the dashboard supports.
SAVED_FILTERS = {
    1: RecordFilter(department="Insight Lab"),
    2: RecordFilter(skill=" python "),
    3: RecordFilter(department="Core Platforms", search="ré"),
}


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the skill, proficiency and department of every record."""
    return cleaning.normalize_text(inputs.records(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw records with a null employee ID or skill."""
    return cleaning.drop_null_keys(inputs.records(spark, data_dir))


def proficiency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a proficiency score from 1 to 4 to every normalized record."""
    return cleaning.score_proficiency(normalize_text(spark, data_dir))


def years_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's years of experience as an integer, or null if unparseable."""
    return cleaning.parse_years(inputs.records(spark, data_dir))


def dedup_employee_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records, deduplicated to the top-ranked row per employee and skill."""
    return inputs.clean(spark, data_dir)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the processed table, then return its size and columns."""
    publish_processed(inputs.records(spark, data_dir), new_temp_dir(spark, "processed"))
    return quality.dataset_summary(spark.table(PROCESSED_TABLE))


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that cleaning drops, defaults or fails to parse, per department."""
    return quality.quality_report(inputs.records(spark, data_dir))


def conflicting_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records with conflicting values, which cleaning resolves silently."""
    return quality.find_conflicting_claims(inputs.records(spark, data_dir))


def employee_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee IDs associated with multiple names or departments."""
    return quality.find_identity_conflicts(inputs.records(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 cleaned records, ordered by employee ID and skill."""
    return browsing.preview(inputs.clean(spark, data_dir), by=RECORD_KEY)


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching cleaned records for each saved dashboard filter."""
    return browsing.apply_filters(inputs.clean(spark, data_dir), SAVED_FILTERS)
