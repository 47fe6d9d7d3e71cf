"""Skill-level and department-level metrics computed from cleaned records.

Cleaned records are unique by employee and skill, so a skill's row count equals its holder count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    isnan,
    isnotnull,
    lit,
    percentile_approx,
    raise_error,
    when,
)

from skillatlas.functions.exact import fraction_sort_key
from skillatlas.functions.fields import PROFICIENCY_SCORES, empty_as_null
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize
from skillatlas.plans.ranking import top_k_overall, top_k_per_group

# Profile metrics and their data types, in the feature order used for clustering.
METRIC_TYPES = {
    "employee_count": "bigint",
    "avg_proficiency": "double",
    "avg_experience": "double",
}

_LEVEL_COUNT_COLUMNS = dict(
    zip(
        ("beginners", "intermediates", "advanced", "experts"),
        PROFICIENCY_SCORES.values(),
    )
)
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}


def headcount(clean_df: DataFrame) -> Column:
    """Return the distinct employee count as a scalar subquery usable in any DataFrame."""
    return clean_df.select(count_distinct("employee_id")).scalar()


def count_holders(clean_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``holders`` of each skill within each ``by`` group."""
    return clean_df.groupBy(*by, "skill").agg(count("*").alias("holders"))


def skill_profile(clean_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute holder count, mean proficiency and mean experience per skill and ``by`` group."""
    return _aggregate_profile(clean_df, by, count("*"))


def skill_profile_by_rows(scored_df: DataFrame) -> DataFrame:
    """Profile scored records without deduplicating, counting rows with a non-null employee ID."""
    return _aggregate_profile(
        scored_df.where(isnotnull("skill")), (), count("employee_id")
    )


def _aggregate_profile(
    df: DataFrame, by: Sequence[str], count_expr: Column
) -> DataFrame:
    return df.groupBy(*by, "skill").agg(
        count_expr.alias("employee_count"),
        avg("proficiency_score").alias("avg_proficiency"),
        avg("years_experience").alias("avg_experience"),
    )


def parse_metrics(profile: DataFrame) -> DataFrame:
    """Cast string metrics to numbers. Empty strings become null; invalid values raise an error."""

    def parse_metric(column: str, data_type: str) -> Column:
        text = empty_as_null(column)
        number = text.try_cast(data_type)
        error_message = concat(lit(f"{column} is not a number: "), text)
        is_invalid = text.isNotNull() & (number.isNull() | isnan(number))
        return when(is_invalid, raise_error(error_message)).otherwise(number)

    return profile.withColumns(
        {name: parse_metric(name, dtype) for name, dtype in METRIC_TYPES.items()}
    )


def skill_distribution(clean_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` skills by holder count in rank order, with their share of employees."""
    top_skills = top_k_overall(
        count_holders(clean_df), [desc("holders"), "skill"], k, "skill_rank"
    )
    return top_skills.select(
        "skill_rank",
        "skill",
        col("holders").alias("employee_count"),
        (col("holders") / headcount(clean_df)).alias("employee_share"),
    ).orderBy("skill_rank")


def proficiency_distribution(clean_df: DataFrame) -> DataFrame:
    """Compute each skill's holders per level, defaulted score count and exact median experience.

    The median is computed from a histogram, so the window processes one row per distinct
    ``years_experience`` value instead of one per holder.
    """
    score = col("proficiency_score")
    has_valid_level = coalesce(col("proficiency").isin(*PROFICIENCY_SCORES), lit(False))
    histogram = clean_df.groupBy("skill", "years_experience").agg(
        *[
            count_if(score == level).alias(name)
            for name, level in _LEVEL_COUNT_COLUMNS.items()
        ],
        count_if(~has_valid_level).alias("defaulted"),
        count("years_experience").alias("stated"),
    )
    skill_window = Window.partitionBy("skill")
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum("stated").over(
                skill_window.orderBy("years_experience")
            ),
            "all_stated": F.sum("stated").over(skill_window),
        }
    )
    midpoint_offset = 2 * col("up_to_here") - col("all_stated")
    years = col("years_experience").cast("double")
    middle_sum = F.min(when(midpoint_offset >= 0, years)) + F.min(
        when(midpoint_offset > 0, years)
    )
    return cumulative_counts.groupBy("skill").agg(
        *[F.sum(name).alias(name) for name in (*_LEVEL_COUNT_COLUMNS, "defaulted")],
        (middle_sum / 2).alias("median_years"),
    )


def experience_quantiles(clean_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate experience quantiles per skill and score, within ``1 / accuracy`` rank error."""
    estimates = percentile_approx(
        "years_experience", list(_QUANTILES.values()), accuracy
    )
    return (
        clean_df.where(isnotnull("years_experience"))
        .groupBy("skill", "proficiency_score")
        .agg(
            count("*").alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def team_composition(clean_df: DataFrame) -> DataFrame:
    """Compute holder count, mean proficiency and headcount share per department and skill."""
    skill_stats = clean_df.groupBy("department", "skill").agg(
        count("*").alias("holders"), avg("proficiency_score").alias("avg_proficiency")
    )
    headcounts = clean_df.groupBy("department").agg(
        count_distinct("employee_id").alias("headcount")
    )
    return attach(skill_stats, headcounts, "department").withColumn(
        "share", col("holders") / col("headcount")
    )


def signature_skills(
    clean_df: DataFrame, k: int = 5, min_holders: int = 3
) -> DataFrame:
    """Return each department's top ``k`` skills by lift over the company-wide baseline."""
    teams = materialize(team_composition(clean_df))
    company_totals = teams.groupBy("skill").agg(F.sum("holders").alias("all_holders"))
    holders = col("holders")
    all_holders = col("all_holders")
    candidates = attach(
        teams.where(holders >= min_holders),
        company_totals.where(all_holders >= min_holders),
        "skill",
    )
    # Within a department, lift is proportional to the department's share of the skill's holders.
    order = [fraction_sort_key(holders, all_holders).desc(), holders.desc(), "skill"]
    lift = col("share") / (all_holders / headcount(clean_df))
    return top_k_per_group(candidates, "department", order, k, "skill_rank").select(
        "department", "skill_rank", "skill", "holders", lift.alias("lift")
    )
