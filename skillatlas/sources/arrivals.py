"""Batch and streaming readers for the landing directories of uploads and updates."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    convert_timezone,
    count_if,
    explode,
    get,
    lit,
    regexp_replace,
    when,
)

from skillatlas.functions.csv_cells import split_cells
from skillatlas.functions.fields import empty_as_null
from skillatlas.plans.lineage import measure
from skillatlas.schemas import INPUT_SCHEMAS, RECORD_COLUMNS, UPLOADS_SCHEMA
from skillatlas.sources.folders import is_file
from skillatlas.sources.headers import (
    STRICT_READ_OPTIONS,
    Paths,
    UnreadableFileError,
    file_headers,
    first_silently_corrupt_file,
    is_non_blank,
    has_missing_columns,
    with_headers,
)

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_COMPRESSION_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|snappy|lz4|zst|zstd)\z"


class UploadFiles:
    """Reader for CSV uploads at or under ``paths``. Headers are read once and joined to the lines.

    Reads are strict: a corrupt file fails the job with an error that identifies the file.
    """

    def __init__(self, spark: SparkSession, paths: Paths):
        self._text = spark.read.options(
            recursiveFileLookup=True, **STRICT_READ_OPTIONS
        ).text(paths)
        self._headers = measure(
            file_headers(spark, paths, recursive=True).drop("header"),
            mute=first_silently_corrupt_file(),
            rejected=count_if(has_missing_columns()),
            example=F.min(when(has_missing_columns(), col("file_path"))),
        )
        if corrupt_path := self._headers.totals["mute"]:
            raise UnreadableFileError(corrupt_path)
        if rejected_count := self._headers.totals["rejected"]:
            example_path = unquote(self._headers.totals["example"])
            log.warning(
                "%d uploads lack a column and give no records, such as %s",
                rejected_count,
                example_path,
            )

    def rejected(self) -> DataFrame:
        """Return ``(file_name, reason)`` for each file that is missing a required column."""
        reason = concat(lit("missing columns: "), array_join("missing", ", "))
        rejected_df = self._headers.frame.where(has_missing_columns())
        return rejected_df.select(
            col("file_path").alias("file_name"), reason.alias("reason")
        )

    def records(self) -> DataFrame:
        """Return the records of the accepted files, tagged with file name and upload time.

        Compression suffixes such as ``.gz`` are stripped from the name so that the snapshot date
        is parsed the same way for every file. Malformed lines and repeated headers are skipped.
        """
        modified_at = col("file_modification_time").cast("timestamp_ntz")
        cells = split_cells(regexp_replace("value", "\\A\ufeff", ""))
        # Wrap the split in a generator so Spark evaluates it once instead of once per filter.
        parsed_df = (
            self._headed_lines()
            .where(~has_missing_columns())
            .select(
                regexp_replace("file_name", _COMPRESSION_SUFFIX_PATTERN, "").alias(
                    "file_name"
                ),
                convert_timezone(None, lit("UTC"), modified_at).alias("uploaded_at"),
                "positions",
                explode(array(cells)).alias("cells"),
            )
        )
        fields = [
            empty_as_null(get("cells", col("positions")[index])).alias(name)
            for index, name in enumerate(RECORD_COLUMNS)
        ]
        records_df = parsed_df.dropna(subset="cells").select(
            "file_name", "uploaded_at", *fields
        )
        return records_df.where(array(*RECORD_COLUMNS) != lit(list(RECORD_COLUMNS)))

    def lines(self) -> DataFrame:
        """Return the raw lines of all files as ``(file_name, line_no, line_text)``.

        ``line_no`` is 1 for the header and 2 for all other lines, because numbering lines across
        splits would require an extra pass.
        """
        headers_df = self._headers.frame.dropna(subset="line").select(
            "file_path", lit(1), "line"
        )
        data_lines_df = self._headed_lines().where(col("value") != col("line"))
        numbered_df = data_lines_df.select(
            "file_path", lit(2).cast("bigint"), "value"
        ).union(headers_df)
        return numbered_df.toDF("file_name", "line_no", "line_text")

    def _headed_lines(self) -> DataFrame:
        non_blank_df = self._text.where(is_non_blank("value")).select(
            "_metadata.*", "value"
        )
        return with_headers(non_blank_df, self._headers)


@dataclass(frozen=True)
class FileFeed:
    """A stream of incoming file paths, consumed by ``Follower.follow``.

    The stream does not open the files. ``read`` loads each micro-batch with the given ``schema``.
    """

    names: DataFrame
    read: Callable[[UploadFiles], DataFrame]
    schema: str


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``UploadFiles.records`` from a directory, warning about files with missing columns."""
    return UploadFiles(spark, folder).records()


def stream_upload_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> FileFeed:
    """Return the streaming equivalent of ``read_upload_files``.

    Each path is processed only once, so a corrected upload must use a new path, such as the same
    file name in another subdirectory.
    """
    return FileFeed(
        _stream_file_paths(spark, folder, files_per_batch),
        UploadFiles.records,
        UPLOADS_SCHEMA,
    )


def stream_upload_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> FileFeed:
    """Stream ``UploadFiles.lines`` from a directory."""
    schema = INPUT_SCHEMAS["skill_csv_lines"]
    return FileFeed(
        _stream_file_paths(spark, folder, files_per_batch), UploadFiles.lines, schema
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
):
    """Stream Parquet data from a directory or a single file using ``schema``."""
    if is_file(spark, path):
        # The file source only accepts directories and globs, so build a glob for this one file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return _create_stream_reader(spark, schema, files_per_batch).parquet(path)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
):
    # By default Spark ignores a new file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream each file's URI, as reported in errors, and its unencoded ``path``."""
    reader = _create_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.load(folder, "binaryFile").select("_metadata.file_path", "path")
