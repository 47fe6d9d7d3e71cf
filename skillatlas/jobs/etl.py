"""ETL job that cleans employee-skill CSV files and writes the processed table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skillatlas.operators.cleaning import clean_records
from skillatlas.schemas import PROCESSED_TABLE
from skillatlas.sources.folders import is_within
from skillatlas.sources.headers import naming_unreadable_files
from skillatlas.sources.tables import register_table, write_parquet
from skillatlas.sources.text_files import read_records_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlReport:
    rows: int
    columns: tuple[str, ...]


def run_etl(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    table: str = PROCESSED_TABLE,
    multi_line: bool = False,
) -> EtlReport:
    """Clean the CSV files at ``source_path`` and overwrite the Parquet table at ``output_path``.

    The output is registered as ``table``. Any file system and compression codec that the session
    can read is supported. All headers are validated before anything is written, and a corrupt file
    raises ``UnreadableFileError``. The job is idempotent, so it is safe to rerun after a failure.
    """
    if is_within(spark, source_path, output_path):
        raise ValueError(
            f"Replacing {output_path} would delete the input {source_path}."
        )
    with naming_unreadable_files():
        return publish_processed(
            read_records_csv(spark, source_path, multi_line), output_path, table
        )


def publish_processed(
    raw_df: DataFrame, output_path: str, table: str = PROCESSED_TABLE
) -> EtlReport:
    """Clean raw records from any source and publish them, using one shuffle and one write."""
    row_count = write_parquet(clean_records(raw_df), output_path)
    report = EtlReport(
        row_count,
        tuple(register_table(raw_df.sparkSession, table, output_path).columns),
    )
    log.info(
        "Wrote %d rows to %s with the columns %s",
        row_count,
        output_path,
        ", ".join(report.columns),
    )
    return report
