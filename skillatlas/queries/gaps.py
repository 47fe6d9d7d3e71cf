"""Skill gap and staffing reports."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.jobs.dashboard import export_gaps, read_gap_export
from skillatlas.operators import gaps, redeployment, staffing
from skillatlas.operators.profiles import count_holders
from skillatlas.operators.spelling import find_spelling_variants
from skillatlas.plans.lineage import materialize, new_temp_dir
from skillatlas.queries import inputs
from skillatlas.sources.tables import read_input


def _load_skills_and_requirements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.clean(spark, data_dir), inputs.requirements(spark, data_dir)


def _load_skills_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.clean(spark, data_dir), read_input(
        spark, data_dir, "analysis_requests"
    )


def _materialize_scored_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.materialize_clean(
        spark, data_dir, "department", "proficiency_score", "years_experience"
    )


def gap_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export required versus available headcount per skill to CSV and read it back."""
    path = new_temp_dir(spark, "gap-export")
    export_gaps(
        gaps.build_gap_table(*_load_skills_and_requirements(spark, data_dir)), path
    )
    return read_gap_export(spark, path)


def missing_critical_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required skills that no employee has."""
    return gaps.missing_critical_skills(*_load_skills_and_requirements(spark, data_dir))


def missing_skills_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required skills that each department lacks."""
    return gaps.missing_skills_by_department(
        *_load_skills_and_requirements(spark, data_dir)
    )


def department_gap_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill gaps per department."""
    return gaps.department_gaps(*_load_skills_and_requirements(spark, data_dir))


def hire_or_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each skill gap into the headcount to train and the headcount to hire."""
    return gaps.hire_or_train(*_load_skills_and_requirements(spark, data_dir))


def training_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select employees to train for each skill with a gap."""
    return gaps.training_candidates(
        _materialize_scored_skills(spark, data_dir),
        inputs.requirements(spark, data_dir),
    )


def redeployment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers between departments that fill gaps without creating or widening others."""
    return redeployment.plan_redeployment(
        *_load_skills_and_requirements(spark, data_dir)
    )


def mentor_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match training candidates with potential mentors."""
    return gaps.mentor_matches(
        _materialize_scored_skills(spark, data_dir),
        inputs.requirements(spark, data_dir),
    )


def misspelled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that are overstated because some employees misspelled the skill name."""
    clean_df = inputs.materialize_clean(spark, data_dir)
    employee_counts = materialize(
        count_holders(clean_df).withColumnRenamed("holders", "employee_count")
    )
    requirements = inputs.requirements(spark, data_dir)
    return gaps.misspelled_gaps(
        clean_df, requirements, find_spelling_variants(employee_counts)
    )


def key_person_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose departure would leave a required skill uncovered."""
    return gaps.key_person_risk(*_load_skills_and_requirements(spark, data_dir))


def cluster_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate skill gaps by curated topic."""
    return gaps.cluster_gap_summary(
        gaps.build_gap_table(*_load_skills_and_requirements(spark, data_dir)),
        inputs.curated_labels(spark, data_dir),
        inputs.curated_names(spark, data_dir),
    )


def threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide coverage for each skill in the analysis requests."""
    return staffing.threshold_coverage(*_load_skills_and_requests(spark, data_dir))


def request_staffing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employees who individually meet all of a request's requirements."""
    return staffing.staffing_matches(*_load_skills_and_requests(spark, data_dir))


def team_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small team for each request that collectively meets its requirements."""
    return staffing.form_teams(*_load_skills_and_requests(spark, data_dir))
