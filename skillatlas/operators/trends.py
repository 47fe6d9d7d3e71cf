"""Trends and forecasts for skills and gaps across snapshot dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from skillatlas.functions.exact import fraction_sort_key
from skillatlas.operators.gaps import (
    gap_priority,
    add_gap_and_priority,
    required_totals,
)
from skillatlas.operators.profiles import METRIC_TYPES, count_holders, skill_profile
from skillatlas.operators.snapshots import (
    dates_literal,
    snapshot_date_in,
    get_snapshot_dates,
)
from skillatlas.plans.lineage import materialize
from skillatlas.plans.ranking import top_k_per_group

# Sketches of 2^14 registers have a standard error of 0.8%, and count small sets exactly.
HLL_LG_CONFIG_K = 14

# Exponential decay factor: the weight of each change in a trend relative to the following one.
TREND_DECAY = 0.7

# Holder count at which a skill's own trend and company-wide growth are weighted equally.
TREND_SHRINKAGE_HOLDERS = 5


def _densify_dates(skills: DataFrame, metrics: DataFrame) -> DataFrame:
    """Expand ``skills`` to one row per snapshot date in ``metrics`` and left join the metrics."""
    grid = skills.withColumn(
        "snapshot_date", explode(dates_literal(get_snapshot_dates(metrics)))
    )
    return grid.join(metrics, ["snapshot_date", "skill"], "left")


def _diff_from_previous(column: str):
    return col(column) - F.lag(column).over(
        Window.partitionBy("skill").orderBy("snapshot_date")
    )


def skill_trend(history: DataFrame) -> DataFrame:
    """Compute each skill's profile per snapshot, with changes in holder count and mean score."""
    profiles = materialize(skill_profile(history, by=["snapshot_date"]))
    dense_profiles = _densify_dates(profiles.select("skill").distinct(), profiles)
    return dense_profiles.fillna({"employee_count": 0}).select(
        "snapshot_date",
        "skill",
        *METRIC_TYPES,
        _diff_from_previous("employee_count").alias("count_change"),
        _diff_from_previous("avg_proficiency").alias("proficiency_change"),
    )


def gap_trend(history: DataFrame, requirements: DataFrame) -> DataFrame:
    """Compute gaps against current requirements per snapshot, with changes from the prior one."""
    supply = materialize(count_holders(history, ["snapshot_date"]))
    staffing = _densify_dates(required_totals(requirements), supply)
    gaps = add_gap_and_priority(staffing.withColumnRenamed("holders", "current"))
    return gaps.withColumn("gap_change", _diff_from_previous("gap"))


def gap_forecast(history: DataFrame, requirements: DataFrame) -> DataFrame:
    """Forecast each required skill's next holder count and gap, assuming evenly spaced snapshots.

    The forecast blends the skill's recent trend with overall growth, giving its own trend less
    weight when it has few holders. ``backtest_holders`` is the same forecast made one snapshot
    earlier, or null if there is no earlier snapshot. An empty history returns no rows.
    """
    supply = materialize(count_holders(history, ["snapshot_date"]))
    totals_by_date = dict(
        supply.groupBy("snapshot_date").agg(F.sum("holders")).collect()
    )
    dates = sorted(totals_by_date)
    counts = supply.groupBy("skill").agg(
        map_from_entries(collect_list(struct("snapshot_date", "holders"))).alias(
            "by_date"
        )
    )
    series = transform(
        dates_literal(dates), lambda day: coalesce(col("by_date")[day], lit(0))
    )
    required_skills = required_totals(requirements).where(lit(bool(dates)))
    skill_series = required_skills.join(counts, "skill", "left").withColumn(
        "series", series
    )
    total_counts = [totals_by_date[day] for day in dates]
    forecast = _forecast_next_count(total_counts)
    gap = greatest(col("required") - forecast, lit(0))
    return skill_series.select(
        "skill",
        "required",
        try_element_at("series", lit(-1)).alias("current"),
        _forecast_next_count(total_counts[:-1]).alias("backtest_holders"),
        forecast.alias("forecast_holders"),
        gap.alias("forecast_gap"),
        gap_priority(gap).alias("forecast_priority"),
    )


def _forecast_next_count(total_counts: list[int]) -> Column:
    """Forecast the next holder count from the first ``len(total_counts)`` values of ``series``.

    ``total_counts`` contains the holder count summed over all skills for each of those dates.
    """
    if not total_counts:
        return lit(None).cast("bigint")
    weights = [TREND_DECAY**lag for lag in range(len(total_counts) - 1)]

    def compute_trend(counts):
        deltas = (counts[-1 - lag] - counts[-2 - lag] for lag in range(len(weights)))
        return sum(delta * weight for delta, weight in zip(deltas, weights)) / (
            sum(weights) or 1
        )

    skill_counts = [col("series")[i] for i in range(len(total_counts))]
    skill_weight = skill_counts[-1] / (skill_counts[-1] + TREND_SHRINKAGE_HOLDERS)
    delta = skill_weight * compute_trend(skill_counts) + (
        1 - skill_weight
    ) * skill_counts[-1] * (compute_trend(total_counts) / total_counts[-1])
    return greatest(F.round(skill_counts[-1] + delta), lit(0)).cast("bigint")


def rising_and_fading(
    history: DataFrame, k: int = 20, min_holders: int = 10
) -> DataFrame:
    """Return the top ``k`` growing and declining skills between the first and latest snapshots.

    Growth is the difference between the two holder counts divided by their sum, from -1 to 1.
    """
    dates = get_snapshot_dates(history)
    is_first_date = snapshot_date_in(*dates[:1])
    is_last_date = snapshot_date_in(*dates[-1:])
    counts = (
        history.where(is_first_date | is_last_date)
        .groupBy("skill")
        .agg(
            count_if(is_first_date).alias("first_count"),
            count_if(is_last_date).alias("last_count"),
        )
    )
    first_count = col("first_count")
    last_count = col("last_count")
    changed_skills = counts.where(
        (greatest(first_count, last_count) >= min_holders) & (first_count != last_count)
    ).withColumns(
        {
            "direction": when(last_count > first_count, "rising").otherwise("fading"),
            "growth": (last_count - first_count) / (last_count + first_count),
        }
    )
    abs_change = F.abs(last_count - first_count)
    order = [
        fraction_sort_key(abs_change, first_count + last_count).desc(),
        abs_change.desc(),
        "skill",
    ]
    return top_k_per_group(changed_skills, "direction", order, k, "skill_rank").select(
        "direction", "skill_rank", "skill", "first_count", "last_count", "growth"
    )


def holder_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of holders per date and skill. Duplicate rows do not affect it."""
    sketch = hll_sketch_agg("employee_id", HLL_LG_CONFIG_K)
    return history.groupBy("snapshot_date", "skill").agg(sketch.alias("holders"))


def estimate_skill_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate all-time distinct holders per skill, with first and last dates."""
    return sketches.groupBy("skill").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        hll_sketch_estimate(hll_union_agg("holders")).alias("reach"),
    )
