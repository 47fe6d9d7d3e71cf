"""Purge former employees (leavers) from the history while preserving past skill statistics."""

import logging
from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from skillatlas.operators.snapshots import snapshot_date_in
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import Measured, measure, scratch_folder
from skillatlas.plans.sieve import with_suspects
from skillatlas.schemas import HISTORY_SCHEMA, PURGE_REPORT_SCHEMA
from skillatlas.session import clone_session
from skillatlas.sources.folders import overwrite_writer
from skillatlas.sources.tables import create_local_df
from skillatlas.streaming.history import HistoryTable

log = logging.getLogger(__name__)

_TOTALS_KEY_COLUMNS = ("snapshot_date", "skill")
_SUM_COLUMNS = ("rows", "score_sum", "years_sum", "years_count")
_PII_COLUMNS = ("employee_id", "name", "department", "proficiency")

# The history is already partitioned by date. With these settings each task reads only a few files
# and writes to its few output partitions concurrently, avoiding both a shuffle and a sort.
_REWRITE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


@dataclass(frozen=True)
class PurgeReport:
    erased_rows: int
    rewritten_dates: int


def find_leavers(history: DataFrame, current: DataFrame, newest: date) -> DataFrame:
    """Return each ``employee_id`` that is absent from both the ``newest`` snapshot and ``current``.

    ``first_date`` and ``last_date`` give its date range in the history. IDs are compared exactly,
    without normalization.
    """
    date_ranges_df = history.groupBy("employee_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )
    absent_df = date_ranges_df.where(
        col("last_date") < lit(newest.isoformat()).cast("date")
    )
    return absent_df.join(
        current.select("employee_id").distinct(), "employee_id", "anti"
    )


def purge_leavers(history: HistoryTable, current: DataFrame) -> PurgeReport:
    """Delete leavers from all history files, retaining their aggregates by date and skill.

    ``current`` holds today's cleaned rows. Only date partitions containing a leaver are rewritten:

    * their rows are staged in ``<path>/pending``, with the leavers' PII set to null;
    * the leavers' aggregates are written, which commits the purge;
    * the partitions are overwritten with the remaining rows, and the purge is marked complete.

    A rerun after an interruption finishes the committed purge, so no row is lost or double-counted.
    An upload that replaces a date reintroduces its leavers until the next purge.
    """
    spark = clone_session(history.spark, _REWRITE_CONF)
    pending_path = f"{history.path}/pending"
    purge_id = max(history.purges.numbers(), default=0) + 1
    history.empty_spare_copies()
    report = PurgeReport(0, 0)
    uploads = history.uploads()
    if history.erased.has(purge_id) or _stage_affected_dates(
        spark, history, list(uploads), current, pending_path
    ):
        pending_df = spark.read.schema(HISTORY_SCHEMA).parquet(
            pending_path, recursiveFileLookup=True
        )
        totals_df = _aggregate_totals(pending_df.where(isnull("employee_id")))
        active_uploads_df = _get_active_uploads(spark, uploads)
        history.erased.write_once(
            purge_id, lambda: totals_df.join(active_uploads_df, "snapshot_date")
        )

        erased_df = history.erased.read([purge_id])
        erased_count, dates = erased_df.agg(
            F.sum("rows"), collect_set("snapshot_date")
        ).first()
        retained_df = pending_df.where(
            isnotnull("employee_id") & snapshot_date_in(*dates)
        )
        # Each staged file covers only a few dates, so the rows are written back without a shuffle.
        history.empty_dates({*dates} - history.write_dates(retained_df, False))
        report = PurgeReport(erased_count, len(dates))
        report_df = create_local_df(spark, [astuple(report)], PURGE_REPORT_SCHEMA)
        history.purges.write_once(purge_id, lambda: report_df)
        log.info(
            "Erased %d rows from %d dates of %s", erased_count, len(dates), history.path
        )
    overwrite_writer(create_local_df(spark, [], HISTORY_SCHEMA)).parquet(pending_path)
    return report


def compute_skill_stats(history: HistoryTable) -> DataFrame:
    """Return ``kept_rows``, ``erased_rows`` and the averages over both, per date and skill.

    Aggregates of purged rows are included only while the upload they came from is still the active
    upload for their date.
    """
    if history.erased.numbers() != history.purges.numbers():
        raise RuntimeError(
            f"A purge of {history.path} has stopped halfway; run it again first."
        )
    erased_df = history.erased.read(history.purges.numbers())
    active_uploads_df = _get_active_uploads(history.spark, history.uploads())
    totals_df = erased_df.join(
        active_uploads_df, ["snapshot_date", "uploaded_at"], "semi"
    ).unionByName(_aggregate_totals(history.read()), allowMissingColumns=True)
    erased_rows = F.sum(when(isnotnull("uploaded_at"), col("rows")).otherwise(0))
    return totals_df.groupBy(*_TOTALS_KEY_COLUMNS).agg(
        (F.sum("rows") - erased_rows).alias("kept_rows"),
        erased_rows.alias("erased_rows"),
        (F.sum("score_sum") / F.sum("rows")).alias("avg_proficiency"),
        try_divide(F.sum("years_sum"), F.sum("years_count")).alias("avg_experience"),
    )


def _stage_affected_dates(
    spark: SparkSession,
    history: HistoryTable,
    dates: list[date],
    current: DataFrame,
    path: str,
) -> bool:
    """Stage the date partitions that may contain leavers, with the leavers' rows anonymized.

    Return False if there are no leavers.
    """
    if not dates:
        return False
    date_range_aggs = {"first": F.min("first_date"), "last": F.max("last_date")}
    with scratch_folder(history.spark, "leavers") as scratch_path:
        leavers = measure(
            find_leavers(history.read(), current, dates[-1]),
            within=scratch_path,
            **date_range_aggs,
        )
        if not leavers.rows:
            return False
        affected_dates = [
            day
            for day in dates
            if leavers.totals["first"] <= day <= leavers.totals["last"]
        ]
        _write_split_by_leaver(
            HistoryTable(spark, history.path)
            .read()
            .where(snapshot_date_in(*affected_dates)),
            leavers,
            path,
        )
    return True


def _write_split_by_leaver(rows: DataFrame, leavers: Measured, path: str) -> None:
    """Scan the rows once, writing anonymized leaver rows to a separate partition from most others.

    Aggregating the leavers can then skip the other files. If the leavers are too large to
    broadcast, a pre-filter selects candidate rows, and only those are re-read and shuffled.
    """

    def write_partitioned(
        df: DataFrame, partition_value: str, condition: Column
    ) -> None:
        partition_col = when(condition, partition_value).otherwise("kept").alias("part")
        overwrite_writer(df.select(*rows.columns, partition_col)).parquet(
            path, partitionBy="part"
        )

    if leavers.fits_broadcast:
        write_partitioned(
            _anonymize_leavers(rows, leavers), "checked", isnull("employee_id")
        )
        return
    write_partitioned(
        with_suspects(rows, leavers.frame, ["employee_id"]),
        "suspects",
        col("is_suspect"),
    )
    staged_df = rows.sparkSession.read.schema(f"{HISTORY_SCHEMA}, part string").parquet(
        path
    )
    checked_df = _anonymize_leavers(
        staged_df.where(col("part") == "suspects").drop("part"), leavers
    )
    # The join spreads each date across tasks. Rebalance so that the pre-filter's false positives
    # are not written back as many small files.
    overwrite_writer(checked_df.hint("rebalance", "snapshot_date")).parquet(
        f"{path}/part=checked"
    )
    overwrite_writer(create_local_df(rows.sparkSession, [], HISTORY_SCHEMA)).parquet(
        f"{path}/part=suspects"
    )


def _anonymize_leavers(rows: DataFrame, leavers: Measured) -> DataFrame:
    """Return all rows, with the PII columns set to null for leavers."""
    joined_df = attach(rows, leavers, "employee_id", "left")
    masked_columns = {
        column: when(isnull("last_date"), col(column)) for column in _PII_COLUMNS
    }
    return joined_df.withColumns(masked_columns).select(*rows.columns)


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    years_column = "years_experience"
    agg_exprs = (
        count("*"),
        F.sum("proficiency_score"),
        F.sum(years_column),
        count(years_column),
    )
    return rows.groupBy(*_TOTALS_KEY_COLUMNS).agg(
        *[expr.alias(name) for expr, name in zip(agg_exprs, _SUM_COLUMNS)]
    )


def _get_active_uploads(
    spark: SparkSession, uploads: dict[date, datetime]
) -> DataFrame:
    """Return the active upload for each date. One row per date is small enough to broadcast."""
    schema = "snapshot_date date, uploaded_at timestamp_ntz"
    return broadcast(create_local_df(spark, list(uploads.items()), schema))
