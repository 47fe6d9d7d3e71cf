"""Derive skill transitions from snapshot history and recommend learning paths that close gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    array_prepend,
    asc,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    get,
    greatest,
    inline,
    lit,
    log1p,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from skillatlas.operators.gaps import build_gap_table
from skillatlas.operators.recommendations import (
    SHRINKAGE,
    select_top_options,
    select_top_missing_skills,
)
from skillatlas.operators.snapshots import (
    Dates,
    repartition_by_claim,
    dates_literal,
    get_snapshot_dates,
)
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize, materialize_as_table
from skillatlas.plans.pairs import count_cross_cooccurrences
from skillatlas.plans.ranking import add_row_numbers, top_k_per_group
from skillatlas.schemas import RECORD_KEY

# Number of snapshot intervals that fit in one 64-bit bitmask word without using the sign bit.
STEPS_PER_WORD = 63

# Relative tolerance, well above the floating-point error from multiplying in a different order.
_EPSILON = 1e-9


def compute_skill_transitions(
    history: DataFrame, dates: Dates = None, min_employees: int = 3
) -> DataFrame:
    """Count transitions from a skill held in one snapshot to a skill gained by the next.

    ``employees`` counts the employees who ever made the transition, and ``could_have`` those who
    held ``from_skill`` in any snapshot but the last. Snapshot intervals are encoded as bitmasks,
    so each employee has one row per skill regardless of the history length.
    """
    dates = get_snapshot_dates(history, dates)
    num_intervals = len(dates) - 1
    word_offsets = range(0, max(1, num_intervals), STEPS_PER_WORD)
    date_index = (
        array_position(dates_literal(dates), col("snapshot_date")).cast("int") - 1
    )

    def build_bitmask(interval: Column, offset: int) -> Column:
        bit = call_function("shiftleft", lit(1).cast("bigint"), interval - offset)
        is_in_word = interval.between(
            offset, min(offset + STEPS_PER_WORD, num_intervals) - 1
        )
        return bit_or(when(is_in_word, bit).otherwise(0))

    held_masks = [build_bitmask(date_index, offset) for offset in word_offsets]
    gained_masks = [
        build_bitmask(date_index - 1, offset).bitwiseAND(bitwise_not(mask))
        for offset, mask in zip(word_offsets, held_masks)
    ]
    skill_masks = materialize_as_table(
        repartition_by_claim(history)
        .groupBy(col("employee_id").alias("holder"), col("skill").alias("item"))
        .agg(array(*held_masks).alias("held"), array(*gained_masks).alias("gained"))
    )

    def select_nonzero(mask_column: str) -> DataFrame:
        return skill_masks.where(array_max(mask_column) > 0).select(
            "holder", "item", col(mask_column).alias("at")
        )

    overlap_masks = [
        col("at_a")[word].bitwiseAND(col("at_b")[word])
        for word in range(len(word_offsets))
    ]
    has_overlap = greatest(lit(0), *overlap_masks) > 0
    return count_cross_cooccurrences(
        select_nonzero("held"), select_nonzero("gained"), min_employees, has_overlap
    ).select(
        col("item_a").alias("from_skill"),
        col("item_b").alias("to_skill"),
        col("shared").alias("employees"),
        col("holders_a").alias("could_have"),
    )


def next_skills(
    history: DataFrame, dates: Dates = None, k: int = 3, min_employees: int = 3
) -> DataFrame:
    """For each skill, return the ``k`` skills that its holders most often learned next."""
    transitions = compute_skill_transitions(history, dates, min_employees)
    ranked = top_k_per_group(
        transitions, "from_skill", [desc("employees"), "to_skill"], k, "step_rank"
    )
    return ranked.select("from_skill", "step_rank", "to_skill", "employees")


def build_learning_paths(
    clean: DataFrame,
    history: DataFrame,
    requirements: DataFrame,
    max_goals: int = 2,
    max_steps: int = 3,
    dates: Dates = None,
) -> DataFrame:
    """Build an ordered learning path for each employee to up to ``max_goals`` skills with a gap.

    A route starts at a skill the employee holds and follows observed transitions. Its
    ``likelihood`` is the product of the transition probabilities. Routes are ranked by
    ``likelihood * log1p(gap)`` so that one very large gap does not dominate. Employees with no
    route fall back to the largest-gap skill they do not hold. ``fills_gap`` flags the ``gap`` most
    likely employees for each goal.
    """
    employee_skills = materialize_as_table(clean.select(*RECORD_KEY))
    gaps = materialize(
        build_gap_table(employee_skills, requirements)
        .where(col("gap") > 0)
        .select("skill", "gap")
    )
    # A skill's top ``depth`` goals are enough, even after excluding those the employee holds.
    depth = max_goals + F.count("gap")
    employee_depths = (
        attach(employee_skills, gaps, "skill", "left")
        .groupBy("employee_id")
        .agg(depth.alias("depth"))
    )
    start_skills = materialize_as_table(
        attach(employee_skills, employee_depths, "employee_id")
    )
    routes = find_routes_to_gaps(
        compute_skill_transitions(history, dates), gaps, start_skills, max_steps
    )
    top_routes = select_top_options(
        start_skills, routes, "goal", _route_sort_order(), max_goals
    )
    assigned_routes = materialize_as_table(
        top_routes.withColumnRenamed("rank", "goal_no")
    )
    unrouted = attach(
        employee_skills,
        assigned_routes.select("employee_id").distinct(),
        "employee_id",
        "anti",
    )
    all_routes = assigned_routes.unionByName(
        _fallback_routes(unrouted, gaps), allowMissingColumns=True
    )
    ranked_routes = add_row_numbers(
        all_routes, "goal", [desc_nulls_last("likelihood"), "employee_id"], "turn"
    )
    steps = (
        ranked_routes.select(
            "*", posexplode(F.slice("path", 2, max_steps)).alias("position", "skill")
        )
        .join(employee_skills, list(RECORD_KEY), "anti")
        .withColumn("builds_on", get("path", col("position")))
    )
    step_order = ["goal_no", "position"]
    return top_k_per_group(steps, RECORD_KEY, step_order, 1).select(
        "employee_id",
        row_number()
        .over(Window.partitionBy("employee_id").orderBy(*step_order))
        .alias("step_no"),
        "skill",
        "builds_on",
        col("goal").alias("goal_skill"),
        col("gap").alias("goal_gap"),
        "likelihood",
        (col("turn") <= col("gap")).alias("fills_gap"),
    )


def _fallback_routes(employee_skills: DataFrame, gaps: DataFrame) -> DataFrame:
    """Give each employee a one-step route, with no prerequisite, to their top missing skill."""
    ranked_gaps = add_row_numbers(gaps, [], [desc("gap"), "skill"], "place")
    return select_top_missing_skills(employee_skills, ranked_gaps, 1).select(
        "employee_id",
        col("skill").alias("goal"),
        "gap",
        array(lit(None).cast("string"), "skill").alias("path"),
        col("rank").alias("goal_no"),
    )


def _route_score() -> Column:
    return col("likelihood") * log1p("gap")


def _route_sort_order() -> list[Column]:
    return [_route_score().desc(), size("path").asc(), asc("path")]


def find_routes_to_gaps(
    transitions: DataFrame, gaps: DataFrame, start_skills: DataFrame, max_steps: int
) -> DataFrame:
    """For each ``(skill, depth)`` in ``start_skills``, rank the best routes to ``depth`` goals.

    Routes are built backwards from the goals with one join per hop, keeping one route per goal. A
    goal outside an intermediate skill's top results cannot reach the starting skill's top results
    through that skill, so each skill keeps only as many goals as its predecessors need.
    """
    probability = col("employees") / (col("could_have") + SHRINKAGE)
    transitions = materialize(
        transitions.select(
            "from_skill", col("to_skill").alias("skill"), probability.alias("share")
        )
    )
    goals = gaps.select(
        "skill",
        col("skill").alias("goal"),
        "gap",
        array("skill").alias("path"),
        lit(1.0).alias("likelihood"),
    )
    routes = goals.limit(0).withColumn("place", lit(0))
    for hop in reversed(_get_steps_by_hop(transitions, start_skills, max_steps)):
        direct_routes = _prepend_step(attach(hop, goals, "skill"))
        candidates = direct_routes.unionByName(
            _prepend_step(_prune_route_candidates(hop, direct_routes, routes))
        )
        best_per_goal = top_k_per_group(
            candidates, ["skill", "goal"], _route_sort_order(), 1
        ).drop("rank")
        rank = row_number().over(
            Window.partitionBy("skill").orderBy(*_route_sort_order())
        )
        routes = (
            best_per_goal.withColumn("place", rank)
            .where("place <= depth")
            .drop("depth")
        )
    return routes


def _prepend_step(joined: DataFrame) -> DataFrame:
    """Prepend ``from_skill`` to each route, dropping routes where it would create a cycle."""
    return joined.where(~array_contains("path", col("from_skill"))).select(
        col("from_skill").alias("skill"),
        "goal",
        "gap",
        array_prepend("path", col("from_skill")).alias("path"),
        (col("likelihood") * col("share")).alias("likelihood"),
        "depth",
    )


def _prune_route_candidates(
    hop: DataFrame, direct_routes: DataFrame, routes: DataFrame
) -> DataFrame:
    """Join each transition to the onward routes that can rank in its source's top ``depth``.

    Any ``depth`` distinct goals, reached either directly or all through this transition, give a
    lower bound on the score. Routes below it are filtered out right after the join, so they are
    never sorted or shuffled.
    """
    rank = row_number().over(Window.partitionBy("skill").orderBy(*_route_sort_order()))
    lower_bounds = direct_routes.withColumn("place", rank).where("place = depth")
    lower_bounds = lower_bounds.select(
        col("skill").alias("from_skill"), _route_score().alias("bar")
    )
    route_struct = struct(
        "place", _route_score().alias("promise"), "goal", "gap", "path", "likelihood"
    )
    routes_by_skill = routes.groupBy("skill").agg(
        sort_array(collect_list(route_struct)).alias("routes")
    )
    joined = attach(
        attach(hop, lower_bounds, "from_skill", "left"), routes_by_skill, "skill"
    ).withColumn(
        "routes",
        F.filter(
            "routes", lambda route: ~array_contains(route.path, col("from_skill"))
        ),
    )
    cutoff_route = get("routes", (col("depth") - 1).cast("int"))
    lower_bound = greatest("bar", cutoff_route.promise * col("share"), lit(0.0))
    return (
        joined.withColumn("bar", lower_bound * (1 - _EPSILON))
        .select("from_skill", "share", "depth", "bar", inline("routes"))
        .where(col("promise") * col("share") >= col("bar"))
    )


def _get_steps_by_hop(
    transitions: DataFrame, frontier: DataFrame, count: int
) -> list[DataFrame]:
    """Return the transitions reachable at each of ``count`` hops, with the required ``depth``."""
    hops = []
    for _ in range(count):
        max_depths = frontier.groupBy("skill").max("depth").toDF("from_skill", "depth")
        frontier = materialize_as_table(attach(transitions, max_depths, "from_skill"))
        hops.append(frontier)
    return hops
