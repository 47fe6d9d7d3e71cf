"""Queries that track changes in employees, skills and gaps across snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skillatlas.jobs import archive, retention
from skillatlas.jobs.history_tables import (
    publish_intervals,
    estimate_distinct_holders,
    write_holder_sketches,
)
from skillatlas.operators import changes, learning, recommendations, snapshots, trends
from skillatlas.plans.lineage import new_temp_dir
from skillatlas.queries import inputs
from skillatlas.streaming.history import HistoryTable


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from the latest upload for each snapshot date."""
    return snapshots.scan_snapshots(inputs.uploads(spark, data_dir))


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's profile by snapshot date."""
    return trends.skill_trend(inputs.history(spark, data_dir))


def gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each required skill's gap by snapshot date."""
    return trends.gap_trend(
        inputs.history(spark, data_dir), inputs.requirements(spark, data_dir)
    )


def skill_gap_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each required skill's next holder count and gap, and backtest the last forecast."""
    requirements_df = inputs.requirements(spark, data_dir)
    return trends.gap_forecast(inputs.history(spark, data_dir), requirements_df)


def rising_and_fading_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing and 20 fastest-declining skills."""
    return trends.rising_and_fading(
        inputs.boundary_history(spark, data_dir, oldest=1, newest=1)
    )


def approx_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's all-time distinct holder count from stored per-date sketches."""
    path = new_temp_dir(spark, "holder-sketches")
    write_holder_sketches(inputs.history_with_duplicates(spark, data_dir), path)
    return estimate_distinct_holders(spark, path)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of skill additions, removals and score changes."""
    return changes.build_change_log(
        *inputs.history_and_dates(spark, data_dir, with_repeats=True)
    )


def skill_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the validity intervals of each skill record."""
    history_df, dates = inputs.history_and_dates(spark, data_dir)
    return publish_intervals(history_df, new_temp_dir(spark, "intervals"), dates)


def proficiency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return proficiency level transitions for employees retained between snapshots."""
    return changes.proficiency_transitions(
        *inputs.history_and_dates(spark, data_dir, with_repeats=True)
    )


def department_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joiners, leavers and transfers per department and snapshot date."""
    return changes.department_turnover(*inputs.history_and_dates(spark, data_dir))


def next_skill_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three skills most often acquired after each skill."""
    return learning.next_skills(
        *inputs.history_and_dates(spark, data_dir, with_repeats=True)
    )


def skill_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five skills per employee and backtest them against the following snapshot."""
    return recommendations.backtest_recommendations(
        *inputs.history_and_dates(spark, data_dir, with_repeats=True)
    )


def learning_path_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered learning path per employee to help close company-wide skill gaps."""
    history_df, dates = inputs.history_and_dates(spark, data_dir, with_repeats=True)
    clean_df = inputs.clean(spark, data_dir)
    requirements_df = inputs.requirements(spark, data_dir)
    return learning.build_learning_paths(
        clean_df, history_df, requirements_df, dates=dates
    )


def leaver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees a purge would erase, with their first and last snapshot dates."""
    history_df, dates = inputs.history_and_dates(spark, data_dir, with_repeats=True)
    return retention.find_leavers(
        history_df, inputs.clean(spark, data_dir), max(dates, default=date.min)
    )


def leaver_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table, purge its leavers and return skill statistics by snapshot date."""
    table = HistoryTable(spark, new_temp_dir(spark, "history"))
    table.absorb(inputs.uploads(spark, data_dir), version=1)
    retention.purge_leavers(table, inputs.clean(spark, data_dir))
    return retention.compute_skill_stats(table)


def upload_archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive uploads with round-robin compression codecs, then restore and summarize each one."""
    temp_dir = new_temp_dir(spark, "uploads")
    compression = archive.round_robin_compression(archive.COMPRESSIONS)
    archive.archive_uploads(
        inputs.uploads(spark, data_dir), f"{temp_dir}/archive", compression
    )
    return archive.restore_uploads(
        spark, f"{temp_dir}/archive", f"{temp_dir}/restored"
    ).uploads()
