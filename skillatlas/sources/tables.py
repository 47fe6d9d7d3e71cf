"""Helpers for reading, writing and registering Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillatlas.schemas import INPUT_SCHEMAS
from skillatlas.sources.folders import overwrite_writer


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a local DataFrame from a few rows, such as parameters or a fitted model.

    Reading it does not launch any Spark tasks.
    """
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def write_parquet(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` and return the row count observed during the write."""
    observation = Observation()
    overwrite_writer(df.observe(observation, count("*").alias("rows"))).parquet(path)
    return observation.get["rows"]


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register or refresh a Parquet directory as a table, inferring the schema from its files.

    An unqualified name creates a temporary view in this session. ``database.table`` creates an
    external catalog table that is visible to other sessions.
    """
    df = spark.read.parquet(path)
    database, _, _ = name.rpartition(".")
    if not database:
        df.createOrReplaceTempView(name)
        return df

    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it would delete data."
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(name, path, "parquet")
    if spark.catalog.listColumns(name)[-1].isPartition:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df``, register it under ``name`` and return the stored table."""
    overwrite_writer(df).parquet(path)
    return register_table(df.sparkSession, name, path)


def overwrite_date_partitions(df: DataFrame, path: str, shuffle: bool = True) -> None:
    """Overwrite only the ``snapshot_date`` partitions that are present in ``df``.

    Without ``shuffle``, each task writes one file per date, so each should contain few dates.
    """
    output_df = df.hint("rebalance", "snapshot_date") if shuffle else df
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("snapshot_date").parquet(path)
