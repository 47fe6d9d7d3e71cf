"""Write pages to sharded, byte-for-byte reproducible WARC archives and read them back.

Records are range-partitioned and sorted by payload digest and id, making duplicate payloads
adjacent. The first becomes a response record and the rest become revisit records without a join,
even when they span several shards; the payload is shuffled only to the first of those shards. Each
file is written under a temporary name and renamed on completion. Task retries are idempotent because
they produce identical bytes. An archive exists once its manifest is committed, and consists only of
the files listed there.

Tasks open files with ``pyarrow.fs``, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    make_valid_utf8,
    octet_length,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skillatlas.llm.columns import text_or_empty
from skillatlas.llm.ranges import KeyRanges, compute_key_ranges
from skillatlas.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    compress_record,
    read_pages,
    response,
    revisit,
)
from skillatlas.plans.joins import get_shuffle_partitions
from skillatlas.plans.lineage import measure
from skillatlas.sources.folders import list_complete_folders, qualified

MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string"

_MANIFEST_PREFIX = "manifest-"
_PAGE_SCHEMA = (
    "id string, url string, record_id string, record_type string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary, file string"
)
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class ArchiveFormat:
    """WARC output options.

    Every record is stamped with ``date``. Payloads below ``min_revisit_bytes`` are never deduplicated.
    """

    date: str = "1970-01-01T00:00:00Z"
    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    gzip_level: int = 4


def write_archive(
    pages: DataFrame,
    folder: str,
    archive_format: ArchiveFormat = ArchiveFormat(),
    shards: int | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row and return the manifest.

    Among rows with the same payload, the smallest id (nulls last) becomes the response record and
    the rest become revisit records; a duplicate row revisits its first occurrence. A null payload
    is written as empty, and a null or empty URL as ``about:blank``. URL characters that are invalid
    in a header are percent-encoded. Other columns are ignored, and empty input produces an empty
    manifest.

    The same rows, format and number of ``shards`` (by default the session's shuffle partitions)
    produce identical files. A file exceeds ``max_file_bytes`` only if it holds a single record.
    Raises ``FileExistsError`` if the folder has a committed archive; an interrupted write is redone.
    """
    spark = pages.sparkSession
    folder = qualified(spark, folder)
    if list_complete_folders(spark, folder, _MANIFEST_PREFIX):
        raise FileExistsError(f"{folder} already holds an archive.")
    payload = text_or_empty(payload_column).cast("binary")
    records_df = pages.select(
        struct(
            F.sha1(payload).alias("sha1"),
            isnull(id_column).alias("nameless"),
            col(id_column).alias("id"),
            make_valid_utf8(url_column).alias("url"),
        ).alias("key"),
        payload.alias("payload"),
    )
    keys = measure(records_df.select("key"), as_table=True)
    ranges = compute_key_ranges(
        keys.frame, keys.rows, shards or get_shuffle_partitions(pages)
    )
    originals = _find_boundary_originals(keys.frame, ranges)
    sorted_df = (
        ranges.deal(
            _assign_shards(records_df, ranges, archive_format.min_revisit_bytes),
            "shard",
        )
        .sortWithinPartitions("key.sha1", "key")
        .select("shard", *_capture_columns(), "size", "payload")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches), itemgetter(0)):
            members = _iter_gzip_members(rows, originals, archive_format)
            yield pa.RecordBatch.from_pylist(
                _write_files(folder, shard, members, archive_format)
            )

    writer = sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.json(f"{folder}/{_MANIFEST_PREFIX}{uuid.uuid4().hex}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's files with their page counts, sizes and SHA-256 checksums."""
    committed_manifests = list_complete_folders(
        spark, qualified(spark, folder), _MANIFEST_PREFIX
    )
    if not committed_manifests:
        raise FileNotFoundError(f"{folder} holds no committed archive.")
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/{_MANIFEST_PREFIX}{committed_manifests[0]}"
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archive as one row per page, with each task streaming one file at a time.

    The columns are ``id`` and ``refers_to`` as strings, ``url``, ``record_id``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``payload`` and ``file``. The payload is
    null for revisit records, or for all records if ``payloads`` is false. Every block digest and
    each file's page count and SHA-256 checksum are verified, and the read fails on any corruption.
    """
    folder = qualified(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_PAGE_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(folder)
        for name, expected_count, expected_sha256 in _rows(batches):
            rows, buffered_bytes, page_count = [], 0, 0
            with filesystem.open_input_stream(
                f"{path}/{name}", None, _BUFFER_BYTES
            ) as file:
                hashing_reader = _HashingReader(file)
                for page in read_pages(
                    io.BufferedReader(gzip.open(hashing_reader), _BUFFER_BYTES)
                ):
                    rows.append(
                        page._asdict()
                        | {"file": name}
                        | ({} if payloads else {"payload": None})
                    )
                    buffered_bytes, page_count = (
                        buffered_bytes + page.payload_bytes + 1024,
                        page_count + 1,
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            if page_count != expected_count:
                raise ValueError(
                    f"{name} holds {page_count} pages instead of {expected_count}."
                )
            if hashing_reader.digest.hexdigest() != expected_sha256:
                raise ValueError(f"{name} is not the file that the manifest lists.")
            yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = read_manifest(spark, folder).select("file", "records", "sha256")
    repartitioned_df = files_df.repartition(get_shuffle_partitions(files_df), "file")
    return repartitioned_df.mapInArrow(read_partition, _PAGE_SCHEMA).withColumns(
        {name: url_decode(name) for name in ("id", "refers_to")}
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class _HashingReader:
    """A file wrapper that computes a running SHA-256 of the bytes read."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.digest = file, hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._file.read(size)
        self.digest.update(data)
        return data


def _assign_shards(
    records_df: DataFrame, ranges: KeyRanges, min_revisit_bytes: int
) -> DataFrame:
    """Add ``shard`` and ``size`` columns, and null out payloads stored by an earlier shard."""
    size = octet_length("payload")
    matches_previous_boundary = get(ranges.fences, col("shard") - 1)["sha1"] == col(
        "key.sha1"
    )
    is_already_stored = matches_previous_boundary & (size >= min_revisit_bytes)
    return records_df.withColumn("shard", ranges.number(col("key"))).withColumns(
        {
            "size": size,
            "payload": when(is_already_stored, None).otherwise(col("payload")),
        }
    )


def _find_boundary_originals(
    keys_df: DataFrame, ranges: KeyRanges
) -> dict[str, Capture]:
    """Collect the original capture of each payload that may span shards (at most one per shard)."""
    sha1 = col("key.sha1")
    boundary_keys_df = keys_df.where(
        get(ranges.fences, ranges.number(col("key")))["sha1"] == sha1
    )
    originals_df = boundary_keys_df.groupBy(sha1).agg(F.min("key").alias("key"))
    return {
        row.sha1: Capture(*row)
        for row in originals_df.select(*_capture_columns()).collect()
    }


def _capture_columns() -> list[Column]:
    return [
        col("key")[name].cast("string").alias(name) for name in ("id", "url", "sha1")
    ]


def _iter_gzip_members(
    rows: Iterable[tuple], originals: dict[str, Capture], archive_format: ArchiveFormat
) -> Iterator[bytes]:
    """Yield a gzip-compressed WARC record for each of a shard's sorted rows."""
    previous = original = None
    for _, *key, size, payload in rows:
        capture = Capture(*key)
        if previous and previous[:3] == capture[:3]:
            capture = capture._replace(repeat=previous.repeat + 1)
        if not previous or previous.sha1 != capture.sha1:
            original = originals.get(capture.sha1, capture)
        if capture != original and size >= archive_format.min_revisit_bytes:
            record = revisit(capture, size, archive_format.date, original)
        else:
            record = response(capture, payload, archive_format.date)
        yield compress_record(record, archive_format.gzip_level)
        previous = capture


def _write_files(
    folder: str, shard: int, members: Iterator[bytes], archive_format: ArchiveFormat
) -> list[dict]:
    """Write a shard's files, rolling over at the compressed size limit, and return their manifest entries."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    entries, member = [], next(members, None)
    while member is not None:
        name = f"part-{shard:05d}-{len(entries):05d}.warc.gz"
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.open"
        warcinfo = compress_record(
            build_warcinfo_record(name, archive_format.date), archive_format.gzip_level
        )
        size = len(warcinfo)
        record_count = 0
        digest = hashlib.sha256(warcinfo)
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            file.write(warcinfo)
            while member is not None and (
                not record_count or size + len(member) <= archive_format.max_file_bytes
            ):
                file.write(member)
                digest.update(member)
                size, record_count, member = (
                    size + len(member),
                    record_count + 1,
                    next(members, None),
                )
        filesystem.move(temp_path, f"{path}/{name}")
        entries.append(
            {
                "file": name,
                "records": record_count,
                "bytes": size,
                "sha256": digest.hexdigest(),
            }
        )
    return entries


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )
