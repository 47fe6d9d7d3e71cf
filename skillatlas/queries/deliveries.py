"""Ingestion reports for the CSV files delivered by sites."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.jobs.deliveries import merge_delivery
from skillatlas.jobs.etl import publish_processed
from skillatlas.operators import deliveries
from skillatlas.plans.lineage import new_temp_dir
from skillatlas.queries import inputs
from skillatlas.sources.tables import read_input


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "skill_csv_lines")


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered record into six string columns, mapped by its file's header names."""
    return deliveries.parse_records(_lines(spark, data_dir))


def csv_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of each delivered file and report any errors."""
    return deliveries.validate_format(_lines(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each delivered file."""
    return deliveries.infer_types(_lines(spark, data_dir))


def csv_drop_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid delivered records into the processed table and return the merged table."""
    temp_dir = new_temp_dir(spark, "delivery")
    publish_processed(inputs.records(spark, data_dir), f"{temp_dir}/processed")
    return merge_delivery(
        _lines(spark, data_dir), f"{temp_dir}/processed", f"{temp_dir}/merge"
    )
