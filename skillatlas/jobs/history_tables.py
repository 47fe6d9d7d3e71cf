"""Compact tables derived from the history for fast queries."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.operators.changes import build_validity_intervals
from skillatlas.operators.snapshots import Dates
from skillatlas.operators.trends import holder_sketches, estimate_skill_reach
from skillatlas.sources.folders import exists
from skillatlas.sources.tables import (
    publish_table,
    overwrite_date_partitions,
    create_local_df,
)

INTERVAL_TABLE = "skill_intervals"
_SKETCH_SCHEMA = "snapshot_date date, skill string, holders binary"


def publish_intervals(
    history_df: DataFrame, path: str, dates: Dates = None
) -> DataFrame:
    """Write and register the validity intervals, and return the stored table."""
    return publish_table(
        build_validity_intervals(history_df, dates), INTERVAL_TABLE, path
    )


def write_holder_sketches(history_df: DataFrame, path: str) -> None:
    """Write one sketch per date and skill, overwriting only the dates in ``history_df``."""
    overwrite_date_partitions(holder_sketches(history_df), path)


def estimate_distinct_holders(spark: SparkSession, path: str) -> DataFrame:
    """Estimate all-time distinct holders per skill from sketches, without scanning the history."""
    if not exists(spark, path):
        return estimate_skill_reach(create_local_df(spark, [], _SKETCH_SCHEMA))
    return estimate_skill_reach(spark.read.schema(_SKETCH_SCHEMA).parquet(path))
