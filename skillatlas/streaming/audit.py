"""Upload audit log, updated incrementally as uploads arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from skillatlas.functions.fields import date_in_file_name, normalized
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize, measure, scratch_folder
from skillatlas.plans.sizing import repartition_for_rows
from skillatlas.schemas import RECORD_KEY, UPLOAD_LOG_TABLE
from skillatlas.streaming.follower import Follower

_UPLOAD_KEY = ["file_name", "uploaded_at"]
_KEY_COUNTS_SCHEMA = "file_name string, uploaded_at timestamp_ntz, employee_id string, skill string, copies bigint"
_UPLOAD_LOG_SCHEMA = (
    "file_name string, uploaded_at timestamp_ntz, snapshot_date date, raw_rows bigint, "
    "clean_rows bigint, employees bigint, status string, first_version int"
)


def count_upload_keys(uploads: DataFrame, staging_path: str) -> DataFrame:
    """Count rows per upload and record key as ``copies``, grouping invalid rows under a null key.

    The uploads are scanned once, and their keys are staged in ``staging_path`` before aggregation.
    """
    is_valid = (col("employee_id") != "") & (col("skill") != "")
    key_counts = uploads.select(
        *_UPLOAD_KEY,
        when(is_valid, col("employee_id")).alias("employee_id"),
        when(is_valid, normalized("skill")).alias("skill"),
        lit(1).cast("bigint").alias("copies"),
    )
    staged = measure(key_counts, within=staging_path)
    return _merge_key_counts(staged.frame, staged.rows)


def _merge_key_counts(key_counts: DataFrame, row_count: int) -> DataFrame:
    """Sum ``copies`` per upload and record key, using partitions of bounded size.

    Valid keys are mostly unique, so they are shuffled without partial aggregation. Null keys can
    make up all of a malformed upload, so they are aggregated before the shuffle to avoid skew.
    """
    key = [*_UPLOAD_KEY, *RECORD_KEY]
    copies = F.sum("copies").alias("copies")
    valid_df = repartition_for_rows(
        key_counts.where(isnotnull("skill")), row_count, *_UPLOAD_KEY, "employee_id"
    )
    invalid_df = key_counts.where(isnull("skill"))
    return (
        valid_df.groupBy(*key)
        .agg(copies)
        .unionByName(invalid_df.groupBy(*key).agg(copies))
    )


def summarize_uploads(key_counts: DataFrame) -> DataFrame:
    """Return each upload's snapshot date, raw row count, and clean row and employee counts."""
    summary_df = key_counts.groupBy(*_UPLOAD_KEY).agg(
        F.sum("copies").alias("raw_rows"),
        count("skill").alias("clean_rows"),
        count_distinct("employee_id").alias("employees"),
    )
    return summary_df.withColumn("snapshot_date", date_in_file_name("file_name"))


def with_upload_status(log_df: DataFrame) -> DataFrame:
    """Add a ``status`` column: 'undated', 'replaced', 'late' or 'on_time'.

    The unpartitioned window and the broadcast stay small because both hold one row per date.
    """
    later_dates = Window.orderBy(desc("snapshot_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    date_stats = (
        log_df.groupBy("snapshot_date")
        .agg(F.min("uploaded_at").alias("first"), F.max("uploaded_at").alias("last"))
        .select(
            "snapshot_date",
            "last",
            F.min("first").over(later_dates).alias("overtaken_at"),
        )
    )
    status = (
        when(isnull("snapshot_date"), "undated")
        .when(col("uploaded_at") < col("last"), "replaced")
        .when(col("uploaded_at") > col("overtaken_at"), "late")
        .otherwise("on_time")
    )
    return log_df.join(broadcast(date_stats), "snapshot_date", "left").select(
        *log_df.columns, status.alias("status")
    )


class UploadLog(Follower):
    """Audit log with one row per upload. Earlier batches are reread only for multi-batch uploads."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._claims = self._versions("claims", _KEY_COUNTS_SCHEMA)
        self._log = self._versions("log", _UPLOAD_LOG_SCHEMA)

    def read(self) -> DataFrame:
        return self._log.latest().drop("first_version")

    def views(self) -> dict[str, DataFrame]:
        return {UPLOAD_LOG_TABLE: self.read()}

    def absorb(self, batch: DataFrame, version: int) -> None:
        with scratch_folder(self.spark, "claims") as staging_path:
            self._claims.write_once(
                version, lambda: count_upload_keys(batch, staging_path)
            )
        self._log.write_once(
            version, lambda: with_upload_status(materialize(self._entries(version)))
        )

    def _entries(self, version: int) -> DataFrame:
        key_counts = self._claims.read([version])
        previous_log = self._log.latest(before=version).drop("status")
        batch_uploads = materialize(key_counts.select(*_UPLOAD_KEY).distinct())
        first_version = (
            previous_log.join(batch_uploads, _UPLOAD_KEY, "semi")
            .agg(F.min("first_version"))
            .first()[0]
        )
        if first_version is not None:
            stored_df = self._claims.read(range(first_version, version + 1))
            key_counts = _merge_key_counts(
                attach(stored_df, batch_uploads, _UPLOAD_KEY, "semi"), stored_df.count()
            )
        summary_df = summarize_uploads(key_counts).withColumn(
            "first_version", lit(first_version or version)
        )
        return previous_log.join(batch_uploads, _UPLOAD_KEY, "anti").unionByName(
            summary_df
        )
