"""Archive uploads as compressed CSV files, and restore their records from the archive alone.

An archive consists of ``files/<compression>/upload=<number>/part-*.csv*`` and a JSON Lines
``manifest`` with each file's upload, size, record count and record checksum. All I/O goes through
Spark, so an archive can be stored on any file system that the session is configured for.
"""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnull,
    length,
    lit,
    regexp_extract,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from skillatlas.functions.fields import empty_as_null
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import Measured, measure, scratch_folder
from skillatlas.plans.ranking import add_row_numbers
from skillatlas.schemas import RECORD_COLUMNS, RECORDS_SCHEMA, UPLOADS_SCHEMA
from skillatlas.session import clone_session
from skillatlas.sources.folders import exists, is_complete, is_within, overwrite_writer
from skillatlas.sources.headers import LENIENT_READ_OPTIONS
from skillatlas.sources.tables import create_local_df
from skillatlas.sources.text_files import (
    CSV_DIALECT,
    RECORDS_PER_FILE,
    RecordFiles,
    read_json,
    write_json,
)

log = logging.getLogger(__name__)

COMPRESSIONS = ("gzip", "bzip2", "deflate", "snappy", "lz4", "none")
STATUS_RESTORED = "restored"

_UPLOAD_KEY_COLUMNS = ["file_name", "uploaded_at"]
_FILE_ENTRY_SCHEMA = (
    "file string, file_name string, uploaded_at timestamp_ntz, compression string"
)
_MANIFEST_SCHEMA = (
    f"{_FILE_ENTRY_SCHEMA}, bytes bigint, n_records bigint, checksum decimal(38,0)"
)
_REPORT_SCHEMA = (
    f"{_FILE_ENTRY_SCHEMA}, status string, listed_records bigint, "
    "n_records bigint, n_cells bigint, n_characters bigint"
)
_COUNT_COLUMNS = ("n_records", "n_cells", "n_characters")
_MAX_FILES_IN_ERROR = 20

# Spark packs files into tasks by size, so one task could get a dozen of the most compressed and
# slowest files. These settings give each full-size file its own task; only small files share one.
_SMALL_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Concurrent writers let a task with only a few uploads write them without sorting its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# Without a shuffle, each task writes a separate file for its chunk of an upload. If chunks
# average fewer records than this, they are rebalanced first to avoid small files.
MAX_RECORDS_PER_CHUNK = 20_000

# Limit the size of staged files: each is compressed by a single task, which is slow with bzip2.
_RECORDS_PER_WRITE = 500_000


class CorruptArchiveError(OSError):
    """Raised when an archive's files do not contain the expected records."""


@dataclass(frozen=True)
class RestoreResult:
    """The output that ``restore_uploads`` wrote under ``path``."""

    spark: SparkSession
    path: str

    def records(self) -> DataFrame:
        """Return the restored rows, with the uploads schema."""
        return self.spark.read.schema(UPLOADS_SCHEMA).parquet(f"{self.path}/records")

    def files(self) -> DataFrame:
        """Return the counts and ``status`` of each file in the manifest or in storage.

        The status is 'restored', 'missing', 'unreadable', 'cut short', 'altered' or 'unlisted'.
        """
        return self.spark.read.schema(_REPORT_SCHEMA).parquet(f"{self.path}/report")

    def uploads(self) -> DataFrame:
        """Return each upload's codec and restored record, non-null cell and character counts."""
        restored = self.files().where(col("status") == STATUS_RESTORED)
        return restored.groupBy(*_UPLOAD_KEY_COLUMNS, "compression").agg(
            *[F.sum(c).alias(c) for c in _COUNT_COLUMNS]
        )


def round_robin_compression(compressions: Sequence[str]) -> Column:
    """Return a column that assigns the given compression codecs to uploads round-robin."""
    return get(
        lit(list(compressions)), ((col("upload") - 1) % len(compressions)).cast("int")
    )


def archive_uploads(
    uploads: DataFrame, location: str, compression: Column | str = "gzip"
) -> DataFrame:
    """Write each upload as CSV with a header, verify it by reading it back and return the manifest.

    ``compression`` is one of ``COMPRESSIONS``, or a column that selects one based on ``file_name``,
    ``uploaded_at``, ``n_records`` or ``upload`` (the 1-based row number by time and name). Empty
    cells become null. The manifest is written last as a commit marker: an archive without one can
    be rewritten, and an archive with one is never overwritten.
    """
    spark = uploads.sparkSession
    if is_complete(spark, f"{location}/manifest"):
        raise FileExistsError(f"{location} already holds an archive.")
    rows = uploads.select(
        *_UPLOAD_KEY_COLUMNS,
        *[empty_as_null(name).alias(name) for name in RECORD_COLUMNS],
    )
    numbered_uploads = add_row_numbers(
        _compute_upload_checksums(rows), [], _UPLOAD_KEY_COLUMNS[::-1], "upload"
    )
    plan = measure(
        numbered_uploads.withColumn(
            "compression", coalesce(lit(compression), lit("null"))
        ),
        compressions=collect_set("compression"),
        is_scattered=F.sum("n_records") < F.sum("pieces") * MAX_RECORDS_PER_CHUNK,
    )
    if unknown := sorted({*plan.totals["compressions"]} - {*COMPRESSIONS}):
        raise ValueError(
            f"The compression must be one of {COMPRESSIONS}, not {unknown}."
        )
    output_df = attach(
        rows,
        plan.select(*_UPLOAD_KEY_COLUMNS, "upload", "compression"),
        _UPLOAD_KEY_COLUMNS,
    ).drop(*_UPLOAD_KEY_COLUMNS)
    _write_files(
        output_df, plan.totals["compressions"], plan.totals["is_scattered"], location
    )
    write_json(_verify_files(spark, location, plan), f"{location}/manifest")
    log.info("Archived %d uploads in %s", plan.rows, location)
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    if not is_complete(spark, f"{location}/manifest"):
        raise FileNotFoundError(f"{location} holds no complete archive.")
    return read_json(spark, f"{location}/manifest", _MANIFEST_SCHEMA)


def restore_uploads(
    spark: SparkSession, location: str, output: str, salvage: bool = False
) -> RestoreResult:
    """Restore the archive's ``records`` to ``output``, along with a per-file status ``report``.

    Each file is parsed using its own header, and the written records are reconciled with the
    manifest. Only intact files are restored. Any others are reported in a ``CorruptArchiveError``
    after both tables are written, unless ``salvage`` is set. Safe to rerun after an interruption.
    """
    if is_within(spark, location, output) or is_within(spark, output, location):
        raise ValueError(
            "The archive and the restored records need folders of their own."
        )
    manifest = measure(read_manifest(spark, location))
    file_listing, rows = _read_files(spark, location)
    records_df = attach(rows, manifest.select("file", *_UPLOAD_KEY_COLUMNS), "file")
    records_path = f"{output}/records"
    result = RestoreResult(spark, output)
    overwrite_writer(records_df).parquet(records_path)

    written_df = spark.read.schema(records_df.schema).parquet(records_path)
    is_corrupt = col("status") != STATUS_RESTORED
    observation = Observation()
    report_df = _reconcile_with_manifest(manifest.frame, file_listing, written_df)
    observed_df = report_df.observe(observation, count_if(is_corrupt).alias("damaged"))
    overwrite_writer(observed_df).parquet(f"{output}/report")
    if observation.get["damaged"]:
        corrupt_files = measure(result.files().where(is_corrupt))
        overwrite_writer(attach(records_df, corrupt_files, "file", "anti")).parquet(
            records_path
        )
        reported_files = corrupt_files.frame.orderBy("file").take(_MAX_FILES_IN_ERROR)
        details = ", ".join(f"{row.file} is {row.status}" for row in reported_files)
        message = f"{corrupt_files.rows} files gave no records, see {output}/report: {details}"
        if not salvage:
            raise CorruptArchiveError(message)
        log.warning(message)
    return result


def _count_and_checksum() -> list[Column]:
    """Return aggregates for the record count and an order-independent checksum."""
    row_hash = xxhash64(*[coalesce(name, lit("")) for name in RECORD_COLUMNS])
    return [
        count("*").alias("n_records"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    ]


def _compute_upload_checksums(rows: DataFrame) -> DataFrame:
    """Return each upload's record count, checksum and number of partitions spanned (``pieces``)."""
    by_upload = rows.withColumn("task", spark_partition_id()).groupBy(
        *_UPLOAD_KEY_COLUMNS
    )
    return by_upload.agg(*_count_and_checksum(), count_distinct("task").alias("pieces"))


def _write_files(
    df: DataFrame, compressions: list[str], is_scattered: bool, location: str
) -> None:
    """Write the archive's CSV files, using one Spark write per compression codec.

    A write supports only one codec, so with several the rows are first staged in a single pass,
    partitioned by codec. Staged files have bounded size, so only fragmented uploads also need a
    shuffle. The writes run concurrently so that cores do not idle on a slow codec's stragglers.
    """
    spark = df.sparkSession
    is_staged = len(compressions) > 1

    def write_with_codec(compression: str) -> None:
        codec_df = df.where(col("compression") == compression).drop("compression")
        if is_scattered or not is_staged:
            codec_df = codec_df.hint("rebalance", "upload")
        writer = overwrite_writer(codec_df).partitionBy("upload")
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
            f"{location}/files/{compression}",
            compression=compression,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **CSV_DIALECT,
        )

    with scratch_folder(spark, "archive") as staging_path:
        if is_staged:
            sorted_df = df.sortWithinPartitions("compression", "upload")
            writer = sorted_df.write.option("maxRecordsPerFile", _RECORDS_PER_WRITE)
            writer.parquet(staging_path, partitionBy="compression")
            session = clone_session(spark, _SMALL_TASKS_CONF | _CONCURRENT_WRITERS_CONF)
            df = session.read.schema(df.schema).parquet(staging_path)
        # An empty overwrite clears files that an interrupted attempt left under another codec.
        existing_compressions = [
            name for name in COMPRESSIONS if exists(spark, f"{location}/files/{name}")
        ]
        with ThreadPoolExecutor(len(COMPRESSIONS)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(write_with_codec), compression
                )
                for compression in sorted({*compressions, *existing_compressions})
            ]
        for future in futures:
            future.result()


def _read_files(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Return the file listing (``file``, ``bytes``) and all readable records from those files."""
    files_path = f"{location}/files"
    if not exists(spark, files_path):
        empty_df = create_local_df(
            spark, [], f"file string, bytes bigint, {RECORDS_SCHEMA}"
        )
        return empty_df.select("file", "bytes"), empty_df.drop("bytes")
    relative_path = substring_index("file_path", "/", -3).alias("file")
    files = RecordFiles(
        clone_session(spark, _SMALL_TASKS_CONF), files_path, recursive=True
    )
    file_listing = files.listing.select(relative_path, col("file_size").alias("bytes"))
    rows = files.read_by_file(multiLine=True, **LENIENT_READ_OPTIONS)
    return file_listing, rows.select(relative_path, *RECORD_COLUMNS)


def _verify_files(spark: SparkSession, location: str, plan: Measured) -> DataFrame:
    """Check the files against each upload's record count and checksum; return the manifest rows."""
    file_listing, rows = _read_files(spark, location)
    path_columns = {
        "compression": substring_index("file", "/", 1),
        "upload": regexp_extract("file", r"/upload=(\d+)/", 1).try_cast("bigint"),
    }
    file_stats = (
        rows.groupBy("file")
        .agg(*_count_and_checksum())
        .join(file_listing, "file")
        .withColumns(path_columns)
    )
    files = measure(
        attach(
            file_stats,
            plan.select(*_UPLOAD_KEY_COLUMNS, *path_columns),
            list(path_columns),
        )
    ).frame
    actual_totals = files.groupBy(*_UPLOAD_KEY_COLUMNS).agg(
        F.sum("n_records"), F.sum("checksum")
    )
    if (
        mismatch := plan.frame.select(*_UPLOAD_KEY_COLUMNS, "n_records", "checksum")
        .subtract(actual_totals)
        .first()
    ):
        raise CorruptArchiveError(
            f"{mismatch.file_name} of {mismatch.uploaded_at} does not read back."
        )
    return files.select(
        "file", *_UPLOAD_KEY_COLUMNS, "compression", "bytes", "n_records", "checksum"
    )


def _reconcile_with_manifest(
    manifest: DataFrame, file_listing: DataFrame, written_df: DataFrame
) -> DataFrame:
    lengths = [coalesce(length(name), lit(0)).cast("bigint") for name in RECORD_COLUMNS]
    actual_df = written_df.groupBy("file").agg(
        *_count_and_checksum(),
        sum(map(count, RECORD_COLUMNS)).alias("n_cells"),
        F.sum(sum(lengths)).alias("n_characters"),
    )
    expected_df = manifest.withColumnsRenamed(
        {
            "bytes": "listed_bytes",
            "n_records": "listed_records",
            "checksum": "listed_checksum",
        }
    )
    is_intact = expr("n_records = listed_records and checksum = listed_checksum")
    status = (
        when(is_intact, STATUS_RESTORED)
        .when(isnull("listed_bytes"), "unlisted")
        .when(isnull("bytes"), "missing")
        .when(col("bytes") < col("listed_bytes"), "cut short")
        .when(isnull("n_records"), "unreadable")
        .otherwise("altered")
    )
    files = expected_df.join(file_listing, "file", "full").join(
        actual_df, "file", "left"
    )
    return files.select(
        "file",
        *_UPLOAD_KEY_COLUMNS,
        "compression",
        status.alias("status"),
        "listed_records",
        *_COUNT_COLUMNS,
    ).fillna(0, _COUNT_COLUMNS)
