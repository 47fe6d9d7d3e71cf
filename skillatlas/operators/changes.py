"""Detect changes to employees and their skills between consecutive snapshots.

The score operators accept either a cleaned history or the scored rows it is built from. They
deduplicate by keeping the highest score, as cleaning does, which avoids a shuffle to clean first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from skillatlas.operators.snapshots import Dates, dates_literal, get_snapshot_dates
from skillatlas.schemas import RECORD_KEY
from skillatlas.sources.tables import create_local_df

# Maximum number of date-to-date steps per timeline, which bounds the row width.
STEPS_PER_TIMELINE = 12


def build_timelines(
    rows: DataFrame, keys: Sequence[str], state: Column, dates: Sequence[date]
) -> DataFrame:
    """Pivot each key's maximum ``state`` per date into arrays of ``dates`` and ``states``.

    A long history is split into several timelines, each starting on the previous one's last date.
    """
    num_steps = max(1, min(STEPS_PER_TIMELINE, len(dates) - 1))
    calendar_rows = [
        (day, start, offset)
        for start in range(0, len(dates) - 1, num_steps)
        for offset, day in enumerate(dates[start : start + num_steps + 1])
    ]
    calendar = create_local_df(
        rows.sparkSession, calendar_rows, "snapshot_date date, start int, offset int"
    )
    states = [
        F.max(when(col("offset") == offset, state)) for offset in range(num_steps + 1)
    ]
    timeline_dates = F.slice(dates_literal(dates), col("start") + 1, num_steps + 1)
    return (
        rows.join(broadcast(calendar), "snapshot_date")
        .groupBy(*keys, "start")
        .agg(array(*states).alias("states"))
        .select(*keys, timeline_dates.alias("dates"), "states")
    )


def build_score_timelines(history: DataFrame, dates: Dates = None) -> DataFrame:
    return build_timelines(
        history,
        RECORD_KEY,
        col("proficiency_score"),
        get_snapshot_dates(history, dates),
    )


def compare_consecutive_dates(timelines: DataFrame) -> DataFrame:
    """Explode timelines into a row per key and pair of consecutive dates, if present on either.

    ``old`` is the state on ``previous_date`` and ``new`` is the state on ``snapshot_date``. Null
    means the key is absent on that date.
    """
    keys, step = timelines.columns[:-2], col("step")
    return (
        timelines.select("*", posexplode("dates").alias("step", "snapshot_date"))
        .where(step > 0)
        .select(
            *keys,
            "snapshot_date",
            get("dates", step - 1).alias("previous_date"),
            get("states", step - 1).alias("old"),
            get("states", step).alias("new"),
        )
        .where(isnotnull("old") | isnotnull("new"))
    )


def build_change_log(history: DataFrame, dates: Dates = None) -> DataFrame:
    """Return each employee's 'added', 'removed', 'raised' and 'lowered' skills per snapshot."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(new > old, "raised")
        .otherwise("lowered")
    )
    return (
        compare_consecutive_dates(build_score_timelines(history, dates))
        .where(~old.eqNullSafe(new))
        .select(
            "snapshot_date",
            "previous_date",
            *RECORD_KEY,
            change_type.alias("change_type"),
            old.alias("old_score"),
            new.alias("new_score"),
        )
    )


def proficiency_transitions(history: DataFrame, dates: Dates = None) -> DataFrame:
    """Count score transitions for employees present on two consecutive dates (0 means not held).

    Skills are pre-aggregated by employee and score pair, so a window partition has at most 24 rows.
    """
    per_employee = (
        compare_consecutive_dates(build_score_timelines(history, dates))
        .groupBy(
            "snapshot_date",
            "employee_id",
            coalesce("old", lit(0)).alias("from_score"),
            coalesce("new", lit(0)).alias("to_score"),
        )
        .count()
    )
    employee_window = Window.partitionBy("snapshot_date", "employee_id")
    on_both_dates = (
        least(
            F.max("from_score").over(employee_window),
            F.max("to_score").over(employee_window),
        )
        > 0
    )
    totals = (
        per_employee.withColumn("on_both_dates", on_both_dates)
        .where("on_both_dates")
        .groupBy("snapshot_date", "from_score", "to_score")
        .agg(F.sum("count").alias("transitions"))
    )
    from_score_total = F.sum("transitions").over(
        Window.partitionBy("snapshot_date", "from_score")
    )
    return totals.withColumn("share", col("transitions") / from_score_total)


def build_validity_intervals(history: DataFrame, dates: Dates = None) -> DataFrame:
    """Compact a cleaned history into SCD Type 2 intervals of unchanged score and department.

    ``valid_to`` is exclusive, and null for an interval that includes the latest date. Each window
    partition holds the dates of a single key.
    """
    dates = get_snapshot_dates(history, dates)
    calendar = create_local_df(
        history.sparkSession,
        list(zip([None, *dates], dates, [*dates[1:], None])),
        "previous_date date, snapshot_date date, next_date date",
    )
    tracked_columns = ["proficiency_score", "department"]
    key_window = Window.partitionBy(*RECORD_KEY).orderBy("snapshot_date")

    def matches_adjacent(offset_fn, date_col: str) -> Column:
        expected = struct(col(date_col).alias("snapshot_date"), *tracked_columns)
        return (
            offset_fn(struct("snapshot_date", *tracked_columns))
            .over(key_window)
            .eqNullSafe(expected)
        )

    boundaries = (
        history.select("snapshot_date", *RECORD_KEY, *tracked_columns)
        .join(broadcast(calendar), "snapshot_date")
        .withColumns(
            {
                "starts": ~matches_adjacent(lag, "previous_date"),
                "ends": ~matches_adjacent(lead, "next_date"),
            }
        )
        .where(col("starts") | col("ends"))
    )
    valid_from = when(col("starts"), col("snapshot_date")).otherwise(
        lag("snapshot_date").over(key_window)
    )
    return (
        boundaries.withColumn("valid_from", valid_from)
        .where("ends")
        .select(
            *RECORD_KEY,
            "valid_from",
            col("next_date").alias("valid_to"),
            *tracked_columns,
            isnull("next_date").alias("is_current"),
        )
    )


def as_of(intervals: DataFrame, day: date) -> DataFrame:
    """Filter validity intervals to the skills that employees held on ``day``."""
    has_not_ended = col("is_current") | (col("valid_to") > lit(day))
    return intervals.where((col("valid_from") <= lit(day)) & has_not_ended)


def department_turnover(history: DataFrame, dates: Dates = None) -> DataFrame:
    """Count each department's joiners, leavers and transfers between dates of a cleaned history."""
    employees = history.groupBy("snapshot_date", "employee_id").agg(
        F.min("department").alias("department"), count("*").alias("skills")
    )
    state = struct("department", "skills")
    compared = compare_consecutive_dates(
        build_timelines(
            employees, ["employee_id"], state, get_snapshot_dates(history, dates)
        )
    )

    # Emit two rows per employee: one for the earlier department and one for the later one.
    is_later = col("is_later")
    exploded = compared.withColumn("is_later", explode(lit([False, True]))).withColumns(
        {
            "here": when(is_later, col("new")).otherwise(col("old")),
            "there": when(is_later, col("old")).otherwise(col("new")),
        }
    )
    absent_on_other_date = isnull("there")
    is_transfer = ~absent_on_other_date & ~col("here.department").eqNullSafe(
        col("there.department")
    )
    skills_lost = when(~is_later & absent_on_other_date, col("here.skills")).otherwise(
        0
    )
    return (
        exploded.where(isnotnull("here"))
        .groupBy("snapshot_date", col("here.department").alias("department"))
        .agg(
            count_if(~is_later).alias("previous_headcount"),
            count_if(is_later).alias("headcount"),
            count_if(is_later & absent_on_other_date).alias("joiners"),
            count_if(~is_later & absent_on_other_date).alias("leavers"),
            count_if(is_later & is_transfer).alias("moved_in"),
            count_if(~is_later & is_transfer).alias("moved_out"),
            F.sum(skills_lost).alias("skills_lost"),
        )
    )
