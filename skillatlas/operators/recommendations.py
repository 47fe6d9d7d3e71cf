"""Skill recommendations using item-based collaborative filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skillatlas.operators.affinity import to_holder_item_pairs
from skillatlas.operators.profiles import count_holders
from skillatlas.operators.snapshots import (
    Dates,
    repartition_by_claim,
    snapshot_date_in,
    get_snapshot_dates,
)
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize, materialize_as_table, measure
from skillatlas.plans.pairs import count_cooccurrences
from skillatlas.plans.ranking import SortOrder, add_row_numbers, top_k_per_group
from skillatlas.plans.sizing import repartition_for_rows
from skillatlas.schemas import RECORD_KEY

# Smoothing term added to the denominator of the co-occurrence rate to down-weight rare skills.
SHRINKAGE = 5

# Strength of the popularity penalty applied to a recommended skill.
_POPULARITY_EXPONENT = 0.25

# Each skill's options are batched into arrays (pages) of this size.
OPTIONS_PER_PAGE = 16

# Employees who need more options per skill than this are processed across multiple tasks.
BROAD_DEPTH = 512


def recommend_skills(
    clean_df: DataFrame, k: int = 5, training_df: DataFrame | None = None
) -> DataFrame:
    """Recommend ``k`` skills per employee, ranked by the highest vote from any skill they hold.

    The model uses every skill pair with enough shared holders. It is fitted on ``training_df`` if
    given, which has one row per employee and skill ever held. Employees with too few results are
    padded with the most popular skills they lack. The input is scanned multiple times.
    """
    employee_skills = clean_df.select(*RECORD_KEY)
    neighbours = compute_skill_neighbours(
        employee_skills if training_df is None else training_df
    )
    if training_df is not None:
        current_skills = employee_skills.select(col("skill").alias("other")).distinct()
        neighbours = attach(neighbours, current_skills, "other", "semi")
    ranked = add_row_numbers(neighbours, "skill", [desc("vote"), "other"], "place")
    # This many neighbours per skill is enough to find k that the employee lacks, if k exist.
    depths = employee_skills.groupBy("employee_id").agg(
        (count("*") + k - 1).alias("depth")
    )
    skills_with_depth = attach(employee_skills, depths, "employee_id")
    top_options = select_top_options(
        skills_with_depth, ranked, "other", [desc("vote"), "other"], k
    )
    recommendations = materialize_as_table(
        top_options.select("employee_id", col("other").alias("skill"), "rank")
    )
    return _fill_with_popular_skills(recommendations, employee_skills, k).select(
        "employee_id", col("rank").alias("recommendation_rank"), "skill"
    )


def select_top_options(
    employee_skills: DataFrame,
    options: DataFrame,
    target: str,
    order: SortOrder,
    k: int,
) -> DataFrame:
    """Select each employee's top ``k`` options by ``order``, at most one per skill they lack.

    Each held ``skill`` contributes its options from ``place`` 1 to the employee's ``depth``. The
    ``target`` column holds the candidate skill. Candidates are grouped by employee in one shuffle,
    with partitions sized by candidate count. The result includes a ``rank`` column.
    """
    is_broad = col("depth") > BROAD_DEPTH
    measured_skills = measure(
        employee_skills.select(*RECORD_KEY, "depth"),
        as_table=True,
        offers=F.sum(when(~is_broad, col("depth") + 1)),
        broad=count_if(is_broad),
    )
    option_columns = [
        column for column in options.columns if column not in ("skill", "place")
    ]
    pages = materialize_as_table(
        options.groupBy("skill", _page_index("place").alias("page")).agg(
            sort_array(collect_list(struct("place", *option_columns))).alias("options")
        )
    )
    # Employee IDs often share a prefix, so sorting by their hash first is much faster.
    employee_key = ["id_hash", "employee_id"]

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        # A null sentinel represents the held skill and outranks every option that targets it.
        options_with_sentinel = concat(coalesce("options", array()), array(lit(None)))
        exploded = candidates.select(
            *employee_key, "skill", explode(options_with_sentinel).alias("option")
        ).select(
            *employee_key,
            isnull("option").alias("is_held"),
            coalesce(f"option.{target}", "skill").alias(target),
            *[f"option.{column}" for column in option_columns if column != target],
        )
        deduplicated = top_k_per_group(
            exploded, [*employee_key, target], [desc("is_held"), *order], 1
        )
        top_options = top_k_per_group(
            deduplicated.where(~col("is_held")), employee_key, order, k
        )
        return top_options.select("employee_id", *option_columns, "rank")

    candidates = _join_option_pages(measured_skills.frame.where(~is_broad), pages)
    top_options = rank_candidates(
        repartition_for_rows(
            candidates, measured_skills.totals["offers"] or 0, "id_hash"
        )
    )
    if measured_skills.totals["broad"]:
        top_options = top_options.unionByName(
            rank_candidates(
                _join_option_pages(measured_skills.frame.where(is_broad), pages)
            )
        )
    return top_options


def _page_index(rank_column: str) -> Column:
    return floor((col(rank_column) - 1) / OPTIONS_PER_PAGE)


def _join_option_pages(employee_skills: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each held ``skill`` to its ``options`` up to the row's ``depth``, one page per row.

    The join key includes the page to avoid joining every holder of a popular skill to all of its
    options.
    """
    needs_extra_pages = col("depth") > OPTIONS_PER_PAGE
    last_pages = (
        pages.where("page > 0").groupBy("skill").agg(F.max("page").alias("last"))
    )
    extra_page = explode(sequence(lit(1), least(_page_index("depth"), "last")))
    requested_pages = employee_skills.withColumn("page", lit(0)).unionByName(
        attach(employee_skills.where(needs_extra_pages), last_pages, "skill")
        .withColumn("page", extra_page)
        .drop("last")
    )
    slice_length = least(
        col("depth") - col("page") * OPTIONS_PER_PAGE, lit(OPTIONS_PER_PAGE)
    )
    return attach(
        requested_pages, pages.hint("merge"), ["skill", "page"], "left"
    ).select(
        xxhash64("employee_id").alias("id_hash"),
        *RECORD_KEY,
        F.slice("options", 1, slice_length.cast("int")).alias("options"),
    )


def compute_skill_neighbours(clean_df: DataFrame, min_shared: int = 3) -> DataFrame:
    """Build the item-item model: a ``vote`` from each ``skill`` to each co-occurring ``other``."""

    def build_edge(source: str, target: str) -> Column:
        confidence = col("shared") / (col(f"holders_{source}") + SHRINKAGE)
        vote = confidence / F.pow(f"holders_{target}", _POPULARITY_EXPONENT)
        return struct(
            col(f"item_{source}").alias("skill"),
            col(f"item_{target}").alias("other"),
            vote.alias("vote"),
        )

    pairs = count_cooccurrences(to_holder_item_pairs(clean_df), min_shared)
    return materialize(
        pairs.select(inline(array(build_edge("a", "b"), build_edge("b", "a"))))
    )


def _fill_with_popular_skills(
    recommendations: DataFrame, employee_skills: DataFrame, k: int
) -> DataFrame:
    excluded_skills = employee_skills.withColumn("rank", lit(0)).unionByName(
        recommendations
    )
    recommendation_counts = excluded_skills.groupBy("employee_id").agg(
        F.max("rank").alias("filled")
    )
    employees_to_fill = measure(recommendation_counts.where(col("filled") < k))
    if employees_to_fill.rows == 0:
        return recommendations
    popularity = add_row_numbers(
        count_holders(employee_skills), [], [desc("holders"), "skill"], "place"
    )
    fallback_skills = select_top_missing_skills(
        attach(excluded_skills, employees_to_fill, "employee_id", "semi"), popularity, k
    )
    return recommendations.unionByName(
        attach(fallback_skills, employees_to_fill, "employee_id")
        .select(*RECORD_KEY, (col("filled") + col("rank")).alias("rank"))
        .where(col("rank") <= k)
    )


def select_top_missing_skills(
    excluded_skills: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` remaining skills by ``place`` for each employee in ``excluded_skills``.

    Each result is either in the first ``k`` positions or at most ``k`` after an excluded one, so
    each input row generates a bounded number of candidates regardless of the ranking's size.
    """
    ranked = measure(ranking)
    excluded_positions = attach(
        excluded_skills.select(*RECORD_KEY),
        ranked.select("skill", "place"),
        "skill",
        "left",
    )
    position = coalesce("place", lit(0))
    candidate_positions = array_union(
        sequence(lit(1), lit(k)), sequence(position, position + k)
    )
    available_positions = (
        excluded_positions.select(
            "employee_id",
            position.alias("own"),
            explode(candidate_positions).alias("place"),
        )
        .groupBy("employee_id", "place")
        .agg(bool_or(col("own") == col("place")).alias("is_taken"))
        .where(~col("is_taken"))
        .drop("is_taken")
    )
    return attach(
        top_k_per_group(available_positions, "employee_id", ["place"], k),
        ranked,
        "place",
    )


def backtest_recommendations(
    history: DataFrame, dates: Dates = None, k: int = 5
) -> DataFrame:
    """Recommend skills as of the second-to-last snapshot and flag those ``acquired`` by the last.

    The model is trained on all snapshots before the last. The history may contain duplicate claims.
    """
    dates = get_snapshot_dates(history, dates)
    claims = materialize_as_table(
        repartition_by_claim(history)
        .groupBy(*RECORD_KEY)
        .agg(
            bool_or(snapshot_date_in(*dates[:-1])).alias("is_past"),
            bool_or(snapshot_date_in(*dates[-2:-1])).alias("is_base"),
            bool_or(snapshot_date_in(*dates[-1:])).alias("acquired"),
        )
    )
    ground_truth = claims.where("acquired").select(*RECORD_KEY, "acquired")
    return (
        recommend_skills(claims.where("is_base"), k, claims.where("is_past"))
        .join(ground_truth, list(RECORD_KEY), "left")
        .fillna({"acquired": False})
        .select("employee_id", "recommendation_rank", "skill", "acquired")
    )
