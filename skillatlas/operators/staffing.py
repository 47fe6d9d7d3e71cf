"""Match employees to staffing requests, each a list of skills and a minimum proficiency score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skillatlas.functions.fields import QUALIFIED_SCORE, normalized
from skillatlas.operators.profiles import headcount
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import Measured, materialize, measure
from skillatlas.plans.ranking import top_k_per_group
from skillatlas.sources.tables import create_local_df

_TEAM_SCHEMA = (
    "request_id bigint, pick_no int, employee_id string, "
    "covered_skills array<string>, remaining int"
)


def explode_requested_skills(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, threshold, n_skills, skill)`` for each distinct skill in a request."""
    skills = array_distinct(array_compact(transform("skill_categories", normalized)))
    threshold = coalesce("threshold", lit(QUALIFIED_SCORE))
    normalized_requests = requests.select(
        "request_id", threshold.alias("threshold"), skills.alias("skills")
    )
    return normalized_requests.select(
        "request_id",
        "threshold",
        size("skills").alias("n_skills"),
        explode("skills").alias("skill"),
    )


def threshold_coverage(clean_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Count employees per request and skill who meet the threshold, miss it or lack the skill."""
    level_counts = clean_df.groupBy("skill", "proficiency_score").count()
    meets_threshold = col("proficiency_score") >= col("threshold")
    counts = (
        attach(explode_requested_skills(requests), level_counts, "skill", "left")
        .groupBy("request_id", "skill", "threshold")
        .agg(
            F.sum(when(meets_threshold, col("count")).otherwise(0)).alias(
                "at_or_above"
            ),
            F.sum(when(~meets_threshold, col("count")).otherwise(0)).alias(
                "below_threshold"
            ),
        )
    )
    holders = col("at_or_above") + col("below_threshold")
    return counts.withColumn("without_skill", headcount(clean_df) - holders)


def _get_qualified_skills(clean_df: DataFrame, requests: DataFrame) -> DataFrame:
    employee_skills = clean_df.select(
        "employee_id", "skill", "proficiency_score", "years_experience"
    )
    matching_skills = attach(
        employee_skills, explode_requested_skills(requests), "skill"
    )
    return matching_skills.where(col("proficiency_score") >= col("threshold"))


def staffing_matches(
    clean_df: DataFrame, requests: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` of the ``n_matches`` employees qualified in all skills per request."""
    matches = materialize(
        _get_qualified_skills(clean_df, requests)
        .groupBy("request_id", "n_skills", "employee_id")
        .agg(
            count("*").alias("covered"),
            F.sum("proficiency_score").alias("total_score"),
            coalesce(F.sum("years_experience"), lit(0)).alias("total_years"),
        )
        .where(col("covered") == col("n_skills"))
    )
    order = [desc("total_score"), desc("total_years"), "employee_id"]
    match_counts = matches.groupBy("request_id").agg(count("*").alias("n_matches"))
    return (
        top_k_per_group(matches, "request_id", order, k, "match_rank")
        .join(match_counts, "request_id")
        .select(
            "request_id",
            "match_rank",
            "employee_id",
            "total_score",
            "total_years",
            "n_matches",
        )
    )


def form_teams(clean_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a small team for each request using greedy set cover.

    Each iteration picks the employee covering the most remaining skills, for all requests in one
    pass. Ties are broken by higher total score, then lower ID. Candidates with identical skills
    and scores are interchangeable, so they are deduplicated, keeping the lowest ID.
    """
    skill_scores = sort_array(collect_list(struct("skill", "proficiency_score")))
    candidates = _deduplicate_candidates(
        _get_qualified_skills(clean_df, requests)
        .groupBy("request_id", col("n_skills").alias("remaining"), "employee_id")
        .agg(skill_scores.alias("offer"))
    )
    teams = create_local_df(clean_df.sparkSession, [], _TEAM_SCHEMA)
    pick_no = 0
    while candidates.rows:
        pick_no += 1
        selected = measure(_select_best_candidates(candidates.frame))
        teams = teams.unionByName(selected.frame.withColumn("pick_no", lit(pick_no)))
        coverage = selected.select("request_id", "covered_skills", "remaining")
        uncovered_skills = F.filter(
            "offer", lambda x: ~array_contains("covered_skills", x.skill)
        )
        candidates = _deduplicate_candidates(
            attach(candidates.frame.drop("remaining"), coverage, "request_id")
            .withColumn("offer", uncovered_skills)
            .where(size("offer") > 0)
        )
    return teams


def _deduplicate_candidates(candidates: DataFrame) -> Measured:
    deduplicated = candidates.groupBy("request_id", "remaining", "offer").agg(
        F.min("employee_id").alias("employee_id")
    )
    return measure(deduplicated, as_table=True)


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    total_score = aggregate("offer", lit(0), lambda acc, x: acc + x.proficiency_score)
    sort_key = struct(-size("offer"), -total_score, "employee_id", "offer")
    return (
        candidates.groupBy("request_id", "remaining")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "request_id",
            "best.employee_id",
            col("best.offer.skill").alias("covered_skills"),
            (col("remaining") - size("best.offer")).alias("remaining"),
        )
    )
