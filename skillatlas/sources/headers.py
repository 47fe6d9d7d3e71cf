"""Read the header of each CSV file once, using Spark's built-in readers.

This supports every storage system and compression codec the session can read, and reuses the
session's credentials.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    isnotnull,
    isnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from skillatlas.functions.csv_cells import parse_header
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import Measured
from skillatlas.schemas import RECORD_COLUMNS
from skillatlas.session import clone_session
from skillatlas.sources.tables import create_local_df

# If a file is large or there are few files, each gets its own task that stops at the header. Many
# small files share tasks and are scanned in full, which is cheaper than launching a task per file.
LARGE_FILE_BYTES = 1 << 20
FEW_FILES = 32

# Override the session defaults: on corruption, a strict read fails and a lenient read skips the
# rest of the file.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
LENIENT_READ_OPTIONS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}

_A_TASK_FOR_EACH_FILE = {
    "spark.sql.files.maxPartitionBytes": str(1 << 38),
    "spark.sql.files.openCostInBytes": str(1 << 38),
    "spark.sql.files.maxPartitionNum": str((1 << 31) - 1),
    # If no file yields a line, AQE would prune the scan along with its observation.
    "spark.sql.adaptive.enabled": "false",
}
_FAILED_READ_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S*] Encountered error while reading file (\S+)\. "
)

Paths = str | list[str]


class UnreadableFileError(OSError):
    """Raised when a file is corrupt, truncated or missing. ``file_path`` is its URI."""

    def __init__(self, file_path: str):
        super().__init__(f"{unquote(file_path)} cannot be read to its end.")
        self.file_path = file_path


@contextmanager
def naming_unreadable_files() -> Iterator[None]:
    """Re-raise strict read failures inside the block as ``UnreadableFileError``."""
    try:
        yield
    except Exception as error:
        if match := _FAILED_READ_PATTERN.search(str(error)):
            raise UnreadableFileError(
                match.group(1).replace(":///", ":/", 1)
            ) from error
        raise


def list_files(spark: SparkSession, paths: Paths, recursive: bool = False) -> DataFrame:
    """Return Spark's metadata, such as ``file_path`` and ``file_size``, for each non-empty file."""
    return _reader(spark, recursive).load(paths, "binaryFile").select("_metadata.*")


def file_headers(
    spark: SparkSession, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Return ``file_path``, ``file_size``, header ``line`` and ``parse_header`` output per file.

    Zero-byte files are omitted. The header is the first non-blank line. It is '' if it contains no
    record column name, and null if no line could be read. In that case, a strict read distinguishes
    a blank file from a corrupt one.
    """
    files_df = list_files(spark, paths, recursive).select("file_path", "file_size")
    first_files = files_df.coalesce(1).head(FEW_FILES + 1)
    if len(first_files) > FEW_FILES:
        headers_df = files_df.join(
            _read_first_lines(files_df, paths, recursive), "file_path", "left"
        )
    else:
        first_lines = (
            _collect_first_lines(
                spark, paths, recursive, _is_larger_than(0), first_files
            )
            if first_files
            else {}
        )
        rows = [
            (file_path, size, first_lines.get(file_path))
            for file_path, size in first_files
        ]
        headers_df = create_local_df(
            spark, rows, "file_path string, file_size bigint, line string"
        )
    return headers_df.select("*", parse_header(col("line")))


def has_missing_columns() -> Column:
    """Return a predicate for ``file_headers`` rows whose header exists but lacks record columns."""
    return isnotnull("line") & (F.size("missing") > 0)


def first_silently_corrupt_file() -> Column:
    """Return an aggregate over ``file_headers`` that finds a corrupt file a strict read would miss.

    Snappy and LZ4 silently treat a corrupt block as EOF. Their empty files are four bytes long.
    """
    has_blocks = col("file_path").rlike(r"\.(snappy|lz4)\z") & (col("file_size") > 4)
    return F.min(when(has_blocks & isnull("line"), col("file_path")))


def is_non_blank(text: str) -> Column:
    """Return a predicate for lines that contain anything besides spaces and byte order marks."""
    return ltrim(text, lit(" \ufeff")) != ""


def with_headers(rows: DataFrame, headers: Measured) -> DataFrame:
    """Join the header's ``line``, ``positions`` and ``missing`` to each row on ``file_path``.

    If a transient error prevented a header from being read, fail the job rather than drop its rows.
    """
    header_error = raise_error(
        concat(lit("Could not read the header of "), "file_path")
    )
    header_lookup = headers.select("file_path", "line", "positions", "missing")
    return attach(rows, header_lookup, "file_path").where(
        when(isnull("line"), header_error).otherwise(True)
    )


def _reader(spark: SparkSession, recursive: bool) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=recursive, **LENIENT_READ_OPTIONS)


def _is_larger_than(size: int) -> Column:
    return col("_metadata.file_size") > size


def _read_first_lines(files: DataFrame, paths: Paths, recursive: bool) -> DataFrame:
    """Return each file's ``file_path`` and first ``line``. Scales to any number of files."""
    spark = files.sparkSession
    is_large = _is_larger_than(LARGE_FILE_BYTES)
    small_file_headers_df = _scan_first_lines(spark, paths, recursive, ~is_large)
    large_files = files.where(col("file_size") > LARGE_FILE_BYTES).collect()
    if not large_files:
        return small_file_headers_df
    large_file_headers = list(
        _collect_first_lines(spark, paths, recursive, is_large, large_files).items()
    )
    return small_file_headers_df.union(
        create_local_df(spark, large_file_headers, "file_path string, line string")
    )


def _scan_first_lines(
    spark: SparkSession, paths: Paths, recursive: bool, is_wanted: Column
):
    """Scan the selected files for ``file_path`` and first ``line``, regardless of partitioning."""
    # Deduplicate first so that ``min_by`` sorts a few lines per file instead of all of them.
    return (
        _read_non_blank_lines(spark, paths, recursive, is_wanted)
        .groupBy("file_path", "file_block_start", "line")
        .agg(F.min("serial").alias("serial"))
        .groupBy("file_path")
        .agg(min_by("line", struct("file_block_start", "serial")).alias("line"))
    )


def _read_non_blank_lines(
    spark: SparkSession, paths: Paths, recursive: bool, is_wanted: Column
):
    """Return each non-blank ``line`` with its position in the file.

    Lines without a record column name are replaced with '', so most become duplicates.
    ``is_wanted`` is pushed down to the file listing, so other files are never opened.
    """
    lines_df = _reader(spark, recursive).text(paths).where(is_wanted)
    has_column_name = reduce(
        or_, [col("value").contains(name) for name in RECORD_COLUMNS]
    )
    return lines_df.where(is_non_blank("value")).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("serial"),
        when(has_column_name, col("value")).otherwise("").alias("line"),
    )


def _collect_first_lines(
    spark: SparkSession,
    paths: Paths,
    recursive: bool,
    is_wanted: Column,
    wanted: list[Row],
) -> dict:
    """Collect each selected file's first line. The entry count is bounded by Spark's file listing.

    A cloned session reads each file in its own task. The limit stops every task after its first
    line, which an observation upstream of the limit captures. Platforms that enforce a partition
    size may still split or combine files, so any file in ``wanted`` that yields no line falls back
    to a full scan.
    """
    session = clone_session(spark, _A_TASK_FOR_EACH_FILE)
    lines_df = _read_non_blank_lines(session, paths, recursive, is_wanted)
    observation = Observation()
    header_entry = when(col("file_block_start") == 0, struct("file_path", "line"))
    observed_df = lines_df.observe(
        observation, collect_set(header_entry).alias("lines")
    )
    observed_df.limit(1).write.format("noop").mode("append").save()
    first_lines = dict(observation.get["lines"])
    if remaining_paths := [
        file.file_path for file in wanted if file.file_path not in first_lines
    ]:
        needs_full_scan = col("_metadata.file_path").isin(remaining_paths)
        first_lines.update(
            _scan_first_lines(spark, paths, recursive, needs_full_scan).collect()
        )
    return first_lines
