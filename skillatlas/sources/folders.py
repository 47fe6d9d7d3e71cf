"""Path utilities for any file system Spark can access. None of these functions delete data."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualified(spark, path)}/".startswith(f"{qualified(spark, folder)}/")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[list[str]]:
    """Return the paths matching a glob pattern, as lists of components relative to ``parent``."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(parent)}/{pattern}"
    )
    statuses = file_system.globStatus(hadoop_path) or []
    return [
        status.getPath().toString().split("/")[-1 - pattern.count("/") :]
        for status in statuses
    ]


def list_complete_folders(
    spark: SparkSession, parent: str, prefix: str, marker_subdir: str = ""
) -> list[str]:
    """List the fully written directories in ``parent`` that start with ``prefix``, stripping it.

    A directory written in several steps is complete once its ``marker_subdir`` is complete.
    """
    marker = f"{marker_subdir}/{_SUCCESS_MARKER}" if marker_subdir else _SUCCESS_MARKER
    matches = glob_paths(spark, parent, f"{prefix}*/{marker}")
    return sorted(folder[len(prefix) :] for folder, *_ in matches)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that forces a full overwrite of its target and a ``_SUCCESS`` marker."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
