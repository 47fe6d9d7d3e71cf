"""Reports on the wide table, with one row per employee and a ``<skill>_score`` column per skill."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    get,
    lit,
    size,
    when,
)

from skillatlas.functions.exact import rounded_mean
from skillatlas.functions.fields import QUALIFIED_SCORE, normalized
from skillatlas.operators.browsing import sort_by_size_desc

# The skills on the assessment sheet, and the subset that every employee is expected to have.
ASSESSED_SKILLS = ("Python", "AWS", "SQL", "ML")
CORE_SKILLS = ("Python", "AWS", "SQL")


def to_column_prefix(skill: str) -> str:
    """Convert a skill name to a column prefix, e.g. 'CI/CD' to 'ci_cd'."""
    return re.sub(r"\W+", "_", skill.strip().lower())


def score_column(skill: str) -> str:
    return f"{to_column_prefix(skill)}_score"


def build_employee_matrix(
    clean_df: DataFrame,
    skills: Sequence[str] = ASSESSED_SKILLS,
    fill: int | None = None,
) -> DataFrame:
    """Pivot cleaned records to the wide table, using ``fill`` for missing skills.

    An employee listed under several departments is assigned the alphabetically first one.
    """
    columns = [score_column(skill) for skill in skills]
    if len(set(columns)) < len(columns):
        raise ValueError(f"Two of the skills {list(skills)} would share one column.")

    def max_score(skill: str) -> Column:
        score = when(col("skill") == normalized(lit(skill)), col("proficiency_score"))
        return coalesce(F.max(score), lit(fill).cast("int"))

    return clean_df.groupBy("employee_id").agg(
        F.min("department").alias("department"),
        *[max_score(skill).alias(column) for skill, column in zip(skills, columns)],
    )


def _training_message(skill: Column) -> Column:
    return concat(lit("Needs "), skill, lit(" Training"))


def add_training_recommendation(
    wide_df: DataFrame,
    skills: Sequence[str] = CORE_SKILLS,
    threshold: int = QUALIFIED_SCORE,
) -> DataFrame:
    """Recommend training in the first of ``skills`` scored below the threshold, ignoring nulls."""
    below_threshold = {skill: col(score_column(skill)) < threshold for skill in skills}
    first_gap = coalesce(
        *[when(condition, skill) for skill, condition in below_threshold.items()]
    )
    needs_training = lit(False)
    for condition in below_threshold.values():
        needs_training |= condition
    return wide_df.where(needs_training).select(
        "employee_id",
        "department",
        _training_message(first_gap).alias("recommendation"),
    )


def training_needs(
    wide_df: DataFrame,
    skills: Sequence[str] = CORE_SKILLS,
    threshold: int = QUALIFIED_SCORE,
) -> DataFrame:
    """List each employee's skill gaps. Unscored skills appear in both ``needs`` and ``missing``."""

    def filter_skills(predicate) -> Column:
        return array_compact(
            array(*[when(predicate(col(score_column(s))), s) for s in skills])
        )

    with_needs = wide_df.withColumns(
        {
            "needs": filter_skills(lambda score: score.isNull() | (score < threshold)),
            "missing": filter_skills(lambda score: score.isNull()),
        }
    )
    return with_needs.where(size("needs") > 0).select(
        "employee_id",
        "department",
        _training_message(get("needs", 0)).alias("recommendation"),
        "needs",
        "missing",
    )


def department_summary(
    wide_df: DataFrame, skills: Sequence[str] = CORE_SKILLS
) -> DataFrame:
    """Return the distinct employee count and mean scores per department, largest first."""
    summary = wide_df.groupBy("department").agg(
        count_distinct("employee_id").alias("employee_count"),
        *[
            avg(score_column(skill)).alias(f"avg_{to_column_prefix(skill)}")
            for skill in skills
        ],
    )
    return sort_by_size_desc(summary, "employee_count", "department")


def department_heatmap(
    wide_df: DataFrame, skills: Sequence[str] = ASSESSED_SKILLS
) -> DataFrame:
    """Return mean scores (two decimals) and the row count per department, largest first."""
    heatmap = wide_df.groupBy("department").agg(
        *[
            rounded_mean(score_column(skill), 2).alias(to_column_prefix(skill))
            for skill in skills
        ],
        count("*").alias("employees"),
    )
    return sort_by_size_desc(heatmap, "employees", "department")


def cluster_profile(
    clustered_df: DataFrame, skills: Sequence[str] = CORE_SKILLS
) -> DataFrame:
    """Return the row count and mean scores (two decimals) per cluster, sorted by cluster ID."""
    means = [
        rounded_mean(score_column(s), 2).alias(f"avg_{to_column_prefix(s)}")
        for s in skills
    ]
    employee_count = count("*").alias("employee_count")
    return (
        clustered_df.groupBy("cluster_id")
        .agg(employee_count, *means)
        .orderBy("cluster_id")
    )
