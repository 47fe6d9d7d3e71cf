"""Queries that run the streaming jobs over all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.plans.lineage import new_temp_dir
from skillatlas.queries import inputs
from skillatlas.schemas import INPUT_SCHEMAS
from skillatlas.sources.arrivals import stream_parquet
from skillatlas.sources.tables import input_path
from skillatlas.streaming.activity import ActivityTable
from skillatlas.streaming.audit import UploadLog
from skillatlas.streaming.edits import EditedProfile, UpsertTable, GapMonitor
from skillatlas.streaming.history import HistoryTable
from skillatlas.streaming.intake import LandingTable


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def _apply_updates(table: UpsertTable, data_dir: str) -> None:
    table.start_from(inputs.clean(table.spark, data_dir))
    table.follow(_read_input_stream(table.spark, data_dir, "skill_updates"))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table incrementally from each date's latest upload, after cleaning."""
    table = HistoryTable(spark, new_temp_dir(spark, "history"))
    table.follow(_read_input_stream(spark, data_dir, "skill_uploads"))
    return table.read()


def stream_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of each upload's size and whether it was late, replaced or unusable."""
    log = UploadLog(spark, new_temp_dir(spark, "upload-log"))
    log.follow(_read_input_stream(spark, data_dir, "skill_uploads"))
    return log.read()


def stream_upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table with each ingested file's cleaned records or quarantine reason."""
    table = LandingTable(spark, new_temp_dir(spark, "landing"))
    table.follow(_read_input_stream(spark, data_dir, "skill_csv_lines"))
    return table.read()


def stream_skill_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table after applying all updates."""
    table = UpsertTable(spark, new_temp_dir(spark, "edited-table"))
    _apply_updates(table, data_dir)
    return table.read()


def stream_skill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill profile after applying all updates."""
    table = EditedProfile(spark, new_temp_dir(spark, "edited-profile"))
    _apply_updates(table, data_dir)
    return table.profile()


def stream_gap_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill gaps after applying all updates, with alerts for priority increases."""
    monitor = GapMonitor(
        spark, new_temp_dir(spark, "gap-monitor"), inputs.requirements(spark, data_dir)
    )
    _apply_updates(monitor, data_dir)
    return monitor.gaps()


def stream_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates per day and department."""
    table = ActivityTable(spark, new_temp_dir(spark, "activity"))
    table.follow(_read_input_stream(spark, data_dir, "skill_updates"))
    return table.read()
