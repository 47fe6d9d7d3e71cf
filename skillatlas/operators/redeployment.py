"""Plan moves between departments that fill skill gaps without widening any gap at the source.

Matching is iterative. Each eligible employee is proposed for one unmet requirement, each
requirement accepts its top candidates, and moves are capped by the surplus of the requirements at
the source. The top candidate overall always moves, and the loop ends when no candidates remain.
Departments have low cardinality and are collected into arrays, which avoids producing a row for
every holder-requirement pair.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from skillatlas.operators.gaps import department_gaps
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import Measured, materialize_as_table, measure
from skillatlas.plans.ranking import add_row_numbers

_NEED_KEY = ["department", "skill"]


def plan_redeployment(clean_df: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return one row per redeployed employee, such that no further move is possible.

    An employee must hold the required skill and cannot move to a department listed in any of their
    records. A move removes all their skills from the source, and no requirement loses more holders
    than its surplus. Candidates are ranked by descending proficiency, then ascending ID, so the
    result does not depend on row order.
    """
    employee_skills = materialize_as_table(
        clean_df.select("employee_id", *_NEED_KEY, "proficiency_score")
    )
    surplus = greatest(col("current") - col("required"), lit(0)).alias("spare")
    gaps = measure(
        department_gaps(employee_skills, requirements).select(
            *_NEED_KEY, "gap", surplus
        ),
        as_table=True,
    )
    plan = None
    for iteration in count():
        proposals = measure(
            _propose_moves(employee_skills, gaps, iteration), as_table=True
        )
        if proposals.rows == 0:
            plan = plan or proposals.frame
            return plan.withColumnRenamed("department", "to_department")
        candidate_skills = attach(
            employee_skills, proposals.select("employee_id"), "employee_id", "semi"
        )
        moves = _accept_moves(proposals.frame, candidate_skills, gaps)
        plan = plan.unionByName(moves.frame) if plan else moves.frame
        moved_skills = attach(candidate_skills, moves, "employee_id", "semi")
        gaps = measure(
            _subtract_headcount(
                _subtract_headcount(gaps.frame, "gap", moves.frame),
                "spare",
                moved_skills,
            ),
            as_table=True,
        )
        employee_skills = materialize_as_table(
            attach(candidate_skills, moves, "employee_id", "anti")
        )


def _propose_moves(
    employee_skills: DataFrame, gaps: Measured, iteration: int
) -> DataFrame:
    """Propose one unmet requirement per eligible employee, chosen pseudo-randomly by hash.

    Employees without a proposal cannot become eligible in a later iteration.
    """
    eligible_employees = (
        attach(employee_skills, gaps.select(*_NEED_KEY, "spare"), _NEED_KEY, "left")
        .groupBy("employee_id")
        .agg(collect_set("department").alias("homes"), F.min("spare").alias("spare"))
        .where("spare is null or spare > 0")
    )
    gap_departments = (
        gaps.frame.where("gap > 0")
        .groupBy("skill")
        .agg(sort_array(collect_list("department")).alias("wanting"))
    )
    matching_skills = attach(
        attach(employee_skills, measure(gap_departments), "skill"),
        eligible_employees,
        "employee_id",
    )
    options = matching_skills.withColumn(
        "open", array_except("wanting", "homes")
    ).where(size("open") > 0)
    selection_hash = xxhash64(lit(iteration), "employee_id", "skill")
    proposal = struct(
        selection_hash.alias("lot"),
        "skill",
        col("department").alias("from_department"),
        get("open", pmod(selection_hash, size("open")).cast("int")).alias("department"),
        "proficiency_score",
    )
    proposals = options.groupBy("employee_id").agg(F.min(proposal).alias("application"))
    return proposals.select("employee_id", "application.*").drop("lot")


def _accept_moves(
    proposals: DataFrame, employee_skills: DataFrame, gaps: Measured
) -> Measured:
    """Accept proposals that fit the target gap and the surplus of every source requirement."""
    priority_order = [desc("proficiency_score"), "employee_id"]
    ranked = attach(
        add_row_numbers(proposals, _NEED_KEY, priority_order), gaps, _NEED_KEY
    )
    tentative_moves = measure(ranked.where("rank <= gap").select(*proposals.columns))
    outgoing_skills = attach(
        employee_skills.drop("proficiency_score"),
        tentative_moves.select("employee_id", "proficiency_score"),
        "employee_id",
    )
    rejected = add_row_numbers(
        attach(outgoing_skills, gaps, _NEED_KEY), _NEED_KEY, priority_order
    ).where("rank > spare")
    return measure(
        attach(tentative_moves.frame, rejected, "employee_id", "anti"), as_table=True
    )


def _subtract_headcount(
    gaps: DataFrame, column: str, employees: DataFrame
) -> DataFrame:
    with_counts = attach(gaps, employees.groupBy(*_NEED_KEY).count(), _NEED_KEY, "left")
    return with_counts.withColumn(column, col(column) - coalesce("count", lit(0))).drop(
        "count"
    )
