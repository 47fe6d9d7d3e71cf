"""Queries that profile employee skills by skill and by department."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.jobs.analyst_sql import write_profile
from skillatlas.jobs.etl import publish_processed
from skillatlas.operators import assessments, profiles
from skillatlas.operators.cleaning import normalize_and_score
from skillatlas.plans.lineage import new_temp_dir
from skillatlas.queries import inputs
from skillatlas.schemas import WIDE_TABLE
from skillatlas.sources.tables import publish_table, read_input


def skill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holder count, mean score and mean years of experience per skill.

    Publishes the processed table and runs the stored profile query against it.
    """
    temp_dir = new_temp_dir(spark, "profile")
    publish_processed(inputs.records(spark, data_dir), f"{temp_dir}/processed")
    return write_profile(spark, f"{temp_dir}/result")


def skill_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill profile used for training, which counts rows including duplicates."""
    return profiles.skill_profile_by_rows(
        normalize_and_score(inputs.records(spark, data_dir))
    )


def skill_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 skills by employee count."""
    return profiles.skill_distribution(inputs.clean(spark, data_dir))


def proficiency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's holder counts by proficiency level and median years of experience."""
    return profiles.proficiency_distribution(inputs.clean(spark, data_dir))


def approx_experience_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of years of experience per skill and proficiency level."""
    return profiles.experience_quantiles(inputs.clean(spark, data_dir))


def team_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's skills and the share of its employees who hold them."""
    clean_df = inputs.materialize_clean(
        spark, data_dir, "department", "proficiency_score"
    )
    return profiles.team_composition(clean_df)


def department_signature_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top five skills by lift."""
    clean_df = inputs.materialize_clean(
        spark, data_dir, "department", "proficiency_score"
    )
    return profiles.signature_skills(clean_df)


def employee_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, register and return the wide table with one score column per assessed skill."""
    matrix_df = assessments.build_employee_matrix(inputs.clean(spark, data_dir))
    return publish_table(matrix_df, WIDE_TABLE, new_temp_dir(spark, WIDE_TABLE))


def employee_training_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's low-scoring or missing core skills."""
    return assessments.training_needs(
        assessments.build_employee_matrix(inputs.clean(spark, data_dir))
    )


def training_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend training for each assessed employee's first below-threshold core skill."""
    return assessments.add_training_recommendation(
        read_input(spark, data_dir, "employee_scores")
    )


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount and mean core skill assessment scores per department."""
    return assessments.department_summary(
        read_input(spark, data_dir, "employee_scores")
    )


def department_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap of mean assessment scores by department and skill."""
    return assessments.department_heatmap(
        read_input(spark, data_dir, "employee_scores")
    )
