"""Truncate lineage using shared storage, so losing an executor only reruns its active tasks.

Each process writes its temporary tables to its own run directory. They must exist for as long as
any DataFrame derived from them is in use; call ``cleanup_temp_dirs`` to delete them afterwards.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from skillatlas.sources.folders import resolve_hadoop_path, qualified

_RUN_ID = f"run-{uuid.uuid4().hex}"
_FIELD_OVERHEAD_BYTES = 16
_UNIT_BYTES = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made the context's checkpoint folder too.

    Only a single-machine session may leave it unset, and then works in its warehouse folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
        )
    if not current_dir or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_run_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/{_RUN_ID}"


def new_temp_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's run directory."""
    return f"{get_run_dir(spark)}/{label}-{uuid.uuid4().hex}"


def cleanup_temp_dirs(spark: SparkSession) -> None:
    """Delete this process's temporary directories, invalidating DataFrames that read from them."""
    _delete_dir(spark, get_run_dir(spark))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_temp_dir`` and delete the directory on exit."""
    path = new_temp_dir(spark, label)
    try:
        yield path
    finally:
        _delete_dir(spark, path)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(
    frame: DataFrame, partition_by: str | None = None, within: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving Spark accurate size statistics.

    Iterative algorithms need this because a checkpoint inherits a size estimate that compounds
    with every join. Readers also get column pruning, predicate pushdown and partition pruning.
    The table is written under ``within`` (a ``scratch_folder`` path) if given, and otherwise
    under the run directory.
    """
    path = f"{within or get_run_dir(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_as_bucketed_table(
    frame: DataFrame, key: str, num_buckets: int, within: str, shuffle: bool = True
) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so later steps on that key avoid a shuffle.

    Bucketing metadata requires a catalog table, so an external table is created, loaded and then
    dropped. With ``shuffle=False`` each task writes one file per bucket it has rows for, which
    suits a small number of large rows.
    """
    spark = frame.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    output_df = frame.repartition(num_buckets, key) if shuffle else frame
    writer = output_df.write.bucketBy(num_buckets, key).sortBy(key)
    writer.saveAsTable(
        table_name, "parquet", path=f"{qualified(spark, within)}/{table_name}"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count, estimated memory size and custom aggregates."""

    frame: DataFrame
    rows: int
    size_bytes: int
    partitions: int
    totals: dict

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns, keeping the measured size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> "Measured":
        """Filter rows, keeping the measured row count and size as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def spread(self, rows_per_task: int) -> DataFrame:
        """Repartition the DataFrame if needed to parallelize expensive per-row work.

        Spark sizes partitions by bytes, so it would process a small DataFrame in one or two tasks.
        """
        parallelism = self.frame.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(parallelism, self.rows // rows_per_task)
        return (
            self.frame.repartition(num_partitions)
            if num_partitions > self.partitions
            else self.frame
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether it is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
        threshold = self.frame.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        number, unit = re.match(r"(-?\d+)([kmgt]?)", threshold.strip().lower()).groups()
        return self.size_bytes <= int(number) * _UNIT_BYTES[unit]


def measure(
    frame: DataFrame,
    as_table: bool = False,
    within: str | None = None,
    **totals: Column,
) -> Measured:
    """Materialize a DataFrame and collect its row count, size and named aggregates in one pass."""
    fixed_bytes = lit(_FIELD_OVERHEAD_BYTES * len(frame.columns)).cast("bigint")
    lengths = [_variable_length_bytes(field) for field in frame.schema]
    row_bytes = sum(
        (coalesce(n, lit(0)) for n in lengths if n is not None), fixed_bytes
    )
    size_metrics = {
        "rows": count("*"),
        "size_bytes": F.sum(row_bytes),
        "partitions": F.max(spark_partition_id() + 1),
    }
    metrics = size_metrics | totals
    observation = Observation()
    observed = frame.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    is_table = as_table or within is not None
    materialized = (
        materialize_as_table(observed, within=within)
        if is_table
        else materialize(observed)
    )
    metric_values = dict(observation.get)
    return Measured(
        materialized,
        *[metric_values.pop(name) or 0 for name in size_metrics],
        metric_values,
    )


def _delete_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _variable_length_bytes(field: StructField) -> Column | None:
    """Estimate a field's variable-length size in bytes, or return None for fixed-width types."""
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 8 * array_size(field.name)
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType, StructType)):
        return octet_length(col(field.name).cast("string"))
    return None
