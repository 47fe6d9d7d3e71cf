"""Tests for upload archive round trips and per-file integrity checks."""

import gzip
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, substring_index, when

from skillatlas.jobs import archive
from skillatlas.jobs.archive import (
    COMPRESSIONS,
    CorruptArchiveError,
    RestoreResult,
    archive_uploads,
    round_robin_compression,
    restore_uploads,
)
from skillatlas.schemas import RECORD_COLUMNS
from tests.builders import make_record, csv_line, make_input_df
from tests.compare import assert_rows, collect_rows
from tests.effort import effort
from tests.test_sources import EDGE_CASE_STRINGS

FIXED_TIMESTAMP = datetime(2025, 5, 6, 7, 8, 9, 123_456)


def uploads(spark, num_uploads: int, records_per_upload: int):
    rows = [
        (
            f"{upload_id}.csv",
            FIXED_TIMESTAMP,
            *make_record(f"e{n}", f"Skill {upload_id} {n * n}"),
        )
        for upload_id in range(num_uploads)
        for n in range(records_per_upload)
    ]
    return make_input_df(spark, "skill_uploads", rows)


def test_edge_case_records_round_trip_with_every_codec_on_mounted_storage(
    spark, mounted
):
    # Add more synthetic strings designed to break a round trip.
    texts = [
        *EDGE_CASE_STRINGS,
        "\r",
        "a\rb",
        "\n",
        "\ufeffx",
        "\t",
        "\\N",
        "\x00\x00",
        "😀",
        'a",\n"b',
    ]
    records = (
        [(text,) * 6 for text in texts]
        + [RECORD_COLUMNS]
        + [make_record("e1", "x" * 50_000)] * 2
    )
    rows = [
        (f"dir/ä {n}%=.csv", FIXED_TIMESTAMP, *record)
        for n in range(7)
        for record in records
    ]
    manifest_df = archive_uploads(
        make_input_df(spark, "skill_uploads", rows),
        f"{mounted}/vault",
        round_robin_compression(COMPRESSIONS),
    )
    extensions_df = manifest_df.orderBy("file_name").select(
        substring_index("file", ".", -1)
    )
    assert [
        ext for (ext,) in collect_rows(extensions_df)
    ] == "gz bz2 deflate snappy lz4 csv gz".split()
    restored = restore_uploads(spark, f"{mounted}/vault", f"{mounted}/back")
    assert_rows(
        restored.records(), [tuple(value or None for value in row) for row in rows]
    )


def test_large_upload_is_split_across_files(spark, tmp_path, monkeypatch, no_broadcast):
    monkeypatch.setattr(archive, "RECORDS_PER_FILE", 40)
    manifest_df = archive_uploads(uploads(spark, 1, 100), f"{tmp_path}/vault")
    assert_rows(
        manifest_df.select("compression", "n_records"),
        [("gzip", n) for n in (40, 40, 20)],
    )
    restored = restore_uploads(spark, f"{tmp_path}/vault", f"{tmp_path}/back")
    assert_rows(restored.uploads().select("n_records", "n_cells"), [(100, 600)])


def test_restore_reports_corrupt_files_and_salvages_only_intact_files(spark, tmp_path):
    source_df = uploads(spark, 10, 300)
    codecs = [
        "gzip",
        "gzip",
        "none",
        "gzip",
        "none",
        "gzip",
        "bzip2",
        "snappy",
        "lz4",
        "deflate",
    ]
    manifest_df = archive_uploads(
        source_df, f"{tmp_path}/vault", round_robin_compression(codecs)
    )
    file_names = [
        name
        for (name,) in collect_rows(manifest_df.orderBy("file_name").select("file"))
    ]

    # Copy the archive, omitting the second file and the local file system's .crc checksums.
    copy_dir = tmp_path / "moved"
    missing_partition = Path(file_names[1]).parent.name
    shutil.copytree(
        tmp_path / "vault",
        copy_dir,
        ignore=shutil.ignore_patterns("*.crc", missing_partition),
    )
    files = [copy_dir / "files" / name for name in file_names]
    intact_rows = collect_rows(
        source_df.where("file_name = '0.csv'").select(*RECORD_COLUMNS)
    )
    reordered_csv = "\n".join(
        csv_line(row[::-1]) for row in [RECORD_COLUMNS, *intact_rows]
    )
    files[0].write_bytes(gzip.compress(reordered_csv.encode()))
    files[2].write_text(files[2].read_text().replace("e17,", "e71,"))
    files[3].write_bytes(bytes(files[3].stat().st_size))
    for file in files[4:]:
        file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])
    files[2].with_name("stray.csv").write_text(reordered_csv)

    with pytest.raises(
        CorruptArchiveError, match=f"10 files .*{file_names[1]} is missing"
    ):
        restore_uploads(spark, str(copy_dir), f"{tmp_path}/back")
    statuses = ["restored", "missing", "altered", "unreadable", *["cut short"] * 6]
    expected = [*zip(file_names, statuses), ("none/upload=3/stray.csv", "unlisted")]
    assert_rows(
        RestoreResult(spark, f"{tmp_path}/back").files().select("file", "status"),
        expected,
    )
    salvaged = restore_uploads(spark, str(copy_dir), f"{tmp_path}/back", salvage=True)
    assert_rows(salvaged.records().select(*RECORD_COLUMNS), intact_rows)


def test_only_incomplete_archive_can_be_overwritten(spark, tmp_path, monkeypatch):
    def interrupt_write(*_):
        raise InterruptedError("stopped by the test")

    source_df = uploads(spark, 2, 5)
    archive_path = f"{tmp_path}/vault"
    with pytest.raises(ValueError, match="rar"):
        archive_uploads(source_df, archive_path, "rar")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive, "write_json", interrupt_write)
        archive_uploads(source_df, archive_path, "lz4")
    with pytest.raises(FileNotFoundError):
        restore_uploads(spark, archive_path, f"{tmp_path}/back")
    archive_uploads(source_df, archive_path)
    with pytest.raises(FileExistsError):
        archive_uploads(source_df, archive_path)
    with pytest.raises(ValueError, match="folders of their own"):
        restore_uploads(spark, archive_path, str(tmp_path))
    assert_rows(
        restore_uploads(spark, archive_path, f"{tmp_path}/back").records(),
        collect_rows(source_df),
    )


def make_partitioned_uploads(spark, num_rows: int, upload_id_expr: str):
    """Build a four-partition DataFrame with many duplicate, partially null or empty records."""
    value_col = expr(
        "case id % 5 when 0 then null when 1 then '' else concat('v', id % 7) end"
    )
    return spark.range(0, num_rows, numPartitions=4).select(
        expr(f"concat({upload_id_expr}, '.csv')").alias("file_name"),
        lit(FIXED_TIMESTAMP.isoformat()).cast("timestamp_ntz").alias("uploaded_at"),
        *[
            when(col("id") % 11 != n, value_col).alias(name)
            for n, name in enumerate(RECORD_COLUMNS)
        ],
    )


def test_prepartitioned_uploads_are_archived_without_shuffle(spark, tmp_path):
    source_df = make_partitioned_uploads(spark, 100_000, "nullif(id div 25000, 0)")
    with effort(spark) as metrics:
        archive_uploads(
            source_df, f"{tmp_path}/vault", round_robin_compression(["gzip", "none"])
        )
    assert metrics.rows_shuffled < 500
    restored = restore_uploads(spark, f"{tmp_path}/vault", f"{tmp_path}/back")
    assert_rows(restored.files().select("n_records"), [(25_000,)] * 4)
    expected_df = source_df.replace("", None).groupBy(*source_df.columns).count()
    assert_rows(
        restored.records().groupBy(*source_df.columns).count(),
        collect_rows(expected_df),
    )


def test_uploads_spanning_partitions_are_compacted_into_one_file_each(spark, tmp_path):
    source_df = make_partitioned_uploads(spark, 6_000, "id % 12")
    manifest_df = archive_uploads(
        source_df, f"{tmp_path}/vault", round_robin_compression(["gzip", "none"])
    )
    assert_rows(manifest_df.select("n_records"), [(500,)] * 12)
