"""Merge CSV deliveries from sites into the processed table.

Each delivery writes only its own rows. Pending changes are compacted into the base table once they
exceed a fraction of its size, which keeps write amplification bounded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from skillatlas.operators.cleaning import clean_records
from skillatlas.operators.deliveries import triage, upsert, add_upsert_outcome
from skillatlas.plans.lineage import materialize_as_table, scratch_folder
from skillatlas.schemas import CLEAN_SCHEMA, PROCESSED_TABLE
from skillatlas.sources.folders import (
    is_complete,
    is_within,
    qualified,
    overwrite_writer,
)
from skillatlas.sources.processed import ProcessedTable
from skillatlas.sources.text_files import write_json

COMPACTION_THRESHOLD = 0.1


def merge_delivery(
    lines_df: DataFrame,
    table_path: str,
    delivery_folder: str,
    table: str = PROCESSED_TABLE,
    fold_share: float = COMPACTION_THRESHOLD,
) -> DataFrame:
    """Upsert one delivery into the table and return the table's rows with their ``outcome``.

    ``delivery_folder`` must be unique to this delivery. These outputs are written to it in order:

    * ``quarantine``: rejected files and records, with file name, line and reason;
    * ``accepted``: the cleaned rows, each marked 'inserted' or 'replaced';
    * ``merged``, if compaction is due: the full new table, staged before the old one is modified;
    * ``report``: delivered row counts per outcome, written once the table contains the rows.

    Rerunning with the same folder after an interruption resumes from the last completed step.
    Catalog tables are always compacted. Set ``fold_share``, the compaction threshold, to 0 to do
    the same for other readers.
    """
    spark = lines_df.sparkSession
    target = _open_table(spark, table_path, delivery_folder)
    accepted_path = f"{delivery_folder}/accepted"
    report_path = f"{delivery_folder}/report"
    if not is_complete(spark, accepted_path):
        _stage_delivery(lines_df, target, delivery_folder)
    accepted_df = spark.read.schema(f"{CLEAN_SCHEMA}, outcome string").parquet(
        accepted_path
    )

    if not is_complete(spark, report_path):
        should_compact = (
            "." in table
            or is_complete(spark, f"{delivery_folder}/merged")
            or accepted_df.count() + target.changes().count()
            > fold_share * target.folded().count()
        )
        if should_compact:
            _compact_table(target, delivery_folder, accepted_df)
        else:
            target.add(accepted_df, qualified(spark, delivery_folder))
        write_json(accepted_df.groupBy("outcome").count(), report_path)
    return upsert(target.register(table), accepted_df)


def compact_deliveries(spark: SparkSession, table_path: str, folder: str) -> DataFrame:
    """Compact all pending deliveries into the base table and return it.

    ``folder`` must be unique to this compaction. Rerun with the same folder to resume after an
    interruption.
    """
    target = _open_table(spark, table_path, folder)
    if not is_complete(spark, f"{folder}/report"):
        _compact_table(target, folder)
        write_json(target.folded().groupBy().count(), f"{folder}/report")
    return target.register()


def _open_table(spark: SparkSession, table_path: str, folder: str) -> ProcessedTable:
    if is_within(spark, folder, table_path):
        raise ValueError(
            "The delivery's folder must lie outside the table that it replaces."
        )
    return ProcessedTable(spark, table_path)


def _stage_delivery(
    lines_df: DataFrame, target: ProcessedTable, delivery_folder: str
) -> None:
    """Write the quarantined and accepted rows without modifying the target table."""
    with scratch_folder(lines_df.sparkSession, "triage") as scratch_path:
        records_df = materialize_as_table(triage(lines_df), within=scratch_path)
        rejected_df = records_df.where(isnotnull("reason"))
        quarantine_df = rejected_df.select(
            "file_name", "line_no", "line_text", "reason"
        )
        overwrite_writer(quarantine_df).parquet(f"{delivery_folder}/quarantine")
        valid_df = records_df.where(isnull("reason"))
        clean_df = materialize_as_table(clean_records(valid_df), within=scratch_path)
        overwrite_writer(add_upsert_outcome(clean_df, target.read())).parquet(
            f"{delivery_folder}/accepted"
        )


def _compact_table(
    target: ProcessedTable, folder: str, accepted_df: DataFrame | None = None
) -> None:
    merged_path = f"{folder}/merged"
    if not is_complete(target.spark, merged_path):
        merged_df = (
            target.read() if accepted_df is None else upsert(target.read(), accepted_df)
        )
        overwrite_writer(merged_df.drop("outcome")).parquet(merged_path)
    overwrite_writer(
        target.spark.read.schema(CLEAN_SCHEMA).parquet(merged_path)
    ).parquet(target.path)
