"""Skill gap analysis: compare required headcount with current headcount.

Supply and demand are each aggregated to one row per skill before they are joined, so popular
skills do not skew these joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_mod,
    when,
)

from skillatlas.functions.fields import QUALIFIED_SCORE, normalized, trim_spaces
from skillatlas.operators.profiles import count_holders
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import Measured, materialize, measure
from skillatlas.plans.ranking import add_row_numbers
from skillatlas.schemas import RECORD_KEY

# Minimum gap sizes for High and Medium priority. Smaller gaps are Low.
HIGH_GAP_THRESHOLD = 5
MEDIUM_GAP_THRESHOLD = 3
PRIORITIES = ("Low", "Medium", "High")

_CLAIM_DETAIL_COLUMNS = (
    "employee_id",
    "department",
    "proficiency_score",
    "years_experience",
)


def clean_requirements(requirements: DataFrame) -> DataFrame:
    """Normalize requirements, dropping rows without a skill or a required headcount."""
    return requirements.where((col("skill") != "") & isnotnull("required")).select(
        normalized("skill").alias("skill"),
        "required",
        trim_spaces("department").alias("department"),
    )


def required_totals(requirements: DataFrame) -> DataFrame:
    """Return ``(skill, required)`` with the required headcount summed across departments."""
    return (
        clean_requirements(requirements)
        .groupBy("skill")
        .agg(F.sum("required").alias("required"))
    )


def critical_skills(requirements: DataFrame) -> DataFrame:
    """Return the skills whose total required headcount is positive."""
    return required_totals(requirements).where(col("required") > 0)


def gap_priority(
    gap: Column, high: int = HIGH_GAP_THRESHOLD, medium: int = MEDIUM_GAP_THRESHOLD
) -> Column:
    return when(gap >= high, "High").when(gap >= medium, "Medium").otherwise("Low")


def add_gap_and_priority(
    staffing: DataFrame,
    high: int = HIGH_GAP_THRESHOLD,
    medium: int = MEDIUM_GAP_THRESHOLD,
) -> DataFrame:
    """Add ``gap`` and ``priority`` to rows with ``required`` and a nullable ``current``."""
    current = coalesce("current", lit(0))
    gap = greatest(col("required") - current, lit(0))
    return staffing.withColumns(
        {"current": current, "gap": gap, "priority": gap_priority(gap, high, medium)}
    )


def build_gap_table(
    clean: DataFrame,
    requirements: DataFrame,
    min_score: int | None = None,
    high: int = HIGH_GAP_THRESHOLD,
    medium: int = MEDIUM_GAP_THRESHOLD,
) -> DataFrame:
    """Return the required and current headcount, gap and priority for each required skill.

    If ``min_score`` is set, only holders with at least that score are counted.
    """
    eligible = (
        clean
        if min_score is None
        else clean.where(col("proficiency_score") >= min_score)
    )
    supply = count_holders(eligible).withColumnRenamed("holders", "current")
    return add_gap_and_priority(
        required_totals(requirements).join(supply, "skill", "left"), high, medium
    )


def gap_sort_order() -> Sequence[Column]:
    """Return the sort order for gaps: largest gap, then fewest holders, then skill name."""
    return [desc("gap"), asc("current"), asc("skill")]


def missing_critical_skills(clean: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return critical skills with no holders, and the number of departments that require each."""
    demand = (
        clean_requirements(requirements)
        .groupBy("skill")
        .agg(
            F.sum("required").alias("required"),
            count_distinct("department").alias("departments"),
        )
    )
    return demand.where(col("required") > 0).join(
        clean.select("skill").distinct(), "skill", "anti"
    )


def missing_skills_by_department(
    clean: DataFrame, requirements: DataFrame
) -> DataFrame:
    """For each department, return the company-wide critical skills that it has no holders of.

    Departments are indexed, and each skill explodes only the indices of the departments that do
    not hold it, so the cost scales with the output size.
    """
    holder_counts = materialize(count_holders(clean, ["department"]))
    department_counts = holder_counts.where(isnotnull("department"))
    departments = measure(
        add_row_numbers(
            department_counts.select("department").distinct(), [], ["department"], "no"
        )
    )
    company_totals = holder_counts.groupBy("skill").agg(
        F.sum("holders").alias("holders_elsewhere")
    )
    critical = (
        critical_skills(requirements).join(company_totals, "skill", "left").fillna(0)
    )

    # Split the indices into blocks to bound the collected array size for any number of departments.
    block_size = 1024
    indices_by_block = (
        attach(department_counts, departments, "department")
        .groupBy("skill", floor((col("no") - 1) / block_size).alias("block"))
        .agg(collect_list("no").alias("holding"))
    )
    block_ids = lit(list(range(-(-departments.rows // block_size)))).cast(
        "array<bigint>"
    )
    block_start = col("block") * block_size + 1
    block_indices = sequence(
        block_start, least(block_start + block_size - 1, lit(departments.rows))
    )
    missing_skills = (
        critical.withColumn("block", explode(block_ids))
        .join(indices_by_block, ["skill", "block"], "left")
        .withColumn(
            "no", explode(array_except(block_indices, coalesce("holding", array())))
        )
        .select("no", "skill", "required", "holders_elsewhere")
    )
    return attach(missing_skills, departments, "no").select(
        "department", "skill", "required", "holders_elsewhere"
    )


def department_gaps(clean: DataFrame, requirements: DataFrame) -> DataFrame:
    """Compute skill gaps per department, including the number of holders outside it."""
    demand = (
        clean_requirements(requirements)
        .where(isnotnull("department"))
        .groupBy("department", "skill")
        .agg(F.sum("required").alias("required"))
    )
    holder_counts = materialize(count_holders(clean, ["department"]))
    staffing = demand.join(
        holder_counts.withColumnRenamed("holders", "current"),
        ["department", "skill"],
        "left",
    )
    company_totals = holder_counts.groupBy("skill").agg(
        F.sum("holders").alias("all_holders")
    )
    holders_elsewhere = coalesce("all_holders", lit(0)) - col("current")
    return add_gap_and_priority(
        attach(staffing, company_totals, "skill", "left")
    ).select(
        "department",
        "skill",
        "required",
        "current",
        holders_elsewhere.alias("holders_elsewhere"),
        "gap",
        "priority",
    )


def hire_or_train(
    clean: DataFrame, requirements: DataFrame, threshold: int = QUALIFIED_SCORE
) -> DataFrame:
    """Split each skill's shortfall of qualified employees into headcount to train and to hire."""
    is_qualified = col("proficiency_score") >= threshold
    supply = clean.groupBy("skill").agg(
        count_if(is_qualified).alias("qualified"),
        count_if(~is_qualified).alias("trainable"),
    )
    return (
        required_totals(requirements)
        .join(supply, "skill", "left")
        .fillna(0)
        .withColumn("shortfall", col("required") - col("qualified"))
        .where(col("shortfall") > 0)
        .withColumn("to_train", least("shortfall", "trainable"))
        .withColumn("to_hire", col("shortfall") - col("to_train"))
    )


def training_candidates(
    clean: DataFrame, requirements: DataFrame, threshold: int = QUALIFIED_SCORE
) -> DataFrame:
    """Return the employees to train for each skill with a shortfall, ranked by proficiency.

    One skill's candidates may be a large part of the company, so the ranking is distributed.
    """
    return _rank_trainees(
        clean, _compute_training_slots(clean, requirements, threshold), threshold
    ).select("skill", "candidate_rank", *_CLAIM_DETAIL_COLUMNS)


def mentor_matches(
    clean: DataFrame, requirements: DataFrame, threshold: int = QUALIFIED_SCORE
) -> DataFrame:
    """Assign each training candidate a qualified holder of the skill as a mentor, if one exists.

    Candidates are assigned round-robin, starting with the most proficient mentor, so mentor loads
    differ by at most one. Both sides are ranked and joined on position to avoid a cross join.
    """
    training_slots = _compute_training_slots(clean, requirements, threshold)
    qualified_holders = attach(
        clean.where(col("proficiency_score") >= threshold), training_slots, "skill"
    )
    remaining_trainees = col("to_train") - col("turn")
    mentors = (
        _rank_by_proficiency(qualified_holders, "turn")
        .where(remaining_trainees >= 0)
        .select(
            "skill",
            "turn",
            col("employee_id").alias("mentor_id"),
            col("department").alias("mentor_department"),
            col("proficiency_score").alias("mentor_score"),
            (call_function("div", remaining_trainees, col("qualified")) + 1).alias(
                "mentor_load"
            ),
        )
    )
    mentor_rank = try_mod(col("candidate_rank") - 1, "qualified") + 1
    trainees = _rank_trainees(clean, training_slots, threshold).select(
        "skill",
        "candidate_rank",
        "employee_id",
        "department",
        mentor_rank.alias("turn"),
    )
    return attach(trainees, mentors, ["skill", "turn"], "left").drop("turn")


def _compute_training_slots(
    clean: DataFrame, requirements: DataFrame, threshold: int
) -> Measured:
    shortages = hire_or_train(clean, requirements, threshold)
    return measure(
        shortages.where(col("to_train") > 0).select("skill", "to_train", "qualified")
    )


def _rank_trainees(
    clean: DataFrame, training_slots: Measured, threshold: int
) -> DataFrame:
    candidates = attach(
        clean.where(col("proficiency_score") < threshold), training_slots, "skill"
    )
    ranked = _rank_by_proficiency(candidates, "rank").where(
        col("rank") <= col("to_train")
    )
    return ranked.withColumn("candidate_rank", col("rank").cast("int"))


def _rank_by_proficiency(holders: DataFrame, rank_column: str) -> DataFrame:
    order = [
        desc("proficiency_score"),
        desc_nulls_last("years_experience"),
        "employee_id",
    ]
    projected = holders.select("skill", "to_train", "qualified", *_CLAIM_DETAIL_COLUMNS)
    return add_row_numbers(projected, "skill", order, rank_column)


def misspelled_gaps(
    clean: DataFrame, requirements: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the gaps that correcting typos would reduce, with original and corrected values.

    ``variants`` maps a misspelled ``skill`` to its ``suggested_skill``; names in ``requirements``
    are never treated as typos. ``hidden_holders`` counts the employees who list a skill only under
    a misspelled name.
    """
    gaps = materialize(build_gap_table(clean, requirements))
    typos = variants.select("skill", "suggested_skill").join(gaps, "skill", "anti")
    hidden_holder_counts = (
        attach(clean, typos, "skill")
        .select("employee_id", col("suggested_skill").alias("skill"))
        .distinct()
        .join(clean, list(RECORD_KEY), "anti")
        .groupBy("skill")
        .agg(count("*").alias("hidden_holders"))
    )
    corrected_gap = greatest(col("gap") - col("hidden_holders"), lit(0))
    return (
        gaps.where(col("gap") > 0)
        .join(hidden_holder_counts, "skill")
        .withColumns(
            {
                "corrected_gap": corrected_gap,
                "corrected_priority": gap_priority(corrected_gap),
            }
        )
    )


def key_person_risk(
    clean: DataFrame, requirements: DataFrame, threshold: int = QUALIFIED_SCORE
) -> DataFrame:
    """Return employees who are the only qualified holder of a critical skill, with those skills."""
    is_qualified = col("proficiency_score") >= threshold
    supply = clean.groupBy("skill").agg(
        count("*").alias("holders"),
        count_if(is_qualified).alias("qualified"),
        F.min(when(is_qualified, col("employee_id"))).alias("employee_id"),
    )
    return (
        supply.where(col("qualified") == 1)
        .join(critical_skills(requirements), "skill", "semi")
        .groupBy("employee_id")
        .agg(
            sort_array(collect_list("skill")).alias("skills"),
            count("*").alias("n_skills"),
            count_if(col("holders") == 1).alias("n_without_understudy"),
        )
    )


def cluster_gap_summary(
    gaps: DataFrame, labels: DataFrame, names: DataFrame
) -> DataFrame:
    """Aggregate a gap table by cluster, grouping unlabelled skills under a null ``cluster_id``."""
    widest_gap_skill = F.min(struct(-col("gap"), "skill"))["skill"]
    totals = (
        gaps.join(labels, "skill", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("required_skills"),
            count_if(col("priority") == "High").alias("high_priority_skills"),
            F.sum("required").alias("total_required"),
            F.sum("gap").alias("total_gap"),
            when(F.sum("gap") > 0, widest_gap_skill).alias("widest_gap_skill"),
        )
    )
    return totals.join(names, "cluster_id", "left").select(
        "cluster_id", "name", *totals.columns[1:]
    )
