"""CSV reads work across file systems and codecs, and never silently skip a corrupt file."""

import gzip
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from skillatlas.jobs.etl import run_etl
from skillatlas.jobs.training import load_training_rows, run_training
from skillatlas.operators.snapshots import build_history
from skillatlas.schemas import RECORD_COLUMNS
from skillatlas.sources import arrivals, headers, text_files
from skillatlas.sources.arrivals import (
    read_upload_files,
    stream_upload_files,
    stream_upload_lines,
)
from skillatlas.sources.headers import (
    UnreadableFileError,
    file_headers,
    naming_unreadable_files,
)
from skillatlas.sources.versions import VersionStore
from skillatlas.streaming.history import HistoryTable
from skillatlas.streaming.intake import LandingTable
from tests.builders import make_record, csv_line, make_input_df, write_records_csv
from tests.compare import assert_rows, collect_rows
from tests.effort import effort

COMPRESSIONS = ("none", "gzip", "bzip2", "deflate", "snappy", "lz4")
HEADER = ",".join(RECORD_COLUMNS)


def make_csv_bytes(count: int) -> bytes:
    return "\n".join(
        [HEADER, *(csv_line(make_record(f"e{n}", "Go")) for n in range(count))]
    ).encode()


# Synthetic test data: non-gzip bytes, and a gzip stream truncated well after its header.
CORRUPT_CONTENTS = {
    "garbage": b"this is not compressed",
    "cut": gzip.compress(make_csv_bytes(50_000))[:-500],
}


@pytest.mark.parametrize(
    "few_files, large_file_bytes",
    [(0, headers.LARGE_FILE_BYTES), (0, 0), (headers.FEW_FILES, 0)],
)
def test_reads_every_codec_through_session_mount_table(
    spark, mounted, tmp_path, monkeypatch, few_files, large_file_bytes
):
    monkeypatch.setattr(headers, "FEW_FILES", few_files)
    monkeypatch.setattr(headers, "LARGE_FILE_BYTES", large_file_bytes)
    records = [make_record(f"e{n}", f'Say "{n}", twice') for n in range(60)]
    for i, compression in enumerate(COMPRESSIONS):
        rotated_columns = [*RECORD_COLUMNS[i:], *RECORD_COLUMNS[:i]]
        part_df = (
            make_input_df(spark, "skill_records", records[i::6])
            .select(rotated_columns)
            .coalesce(1)
        )
        part_df.write.csv(
            f"{tmp_path}/in", "append", compression, header=True, escape='"'
        )

    source = f"{mounted}/in"
    assert_rows(read_upload_files(spark, source).select(*RECORD_COLUMNS), records)
    expected_keys = [(record[0], record[3].upper()) for record in records]
    run_etl(spark, source, f"{mounted}/processed")
    assert_rows(
        spark.table("skills_data").select("employee_id", "skill"), expected_keys
    )
    assert_rows(
        load_training_rows(spark, source).select("employee_id", "skill"), expected_keys
    )
    landing_table = LandingTable(spark, f"{tmp_path}/landing")
    landing_table.follow(stream_upload_lines(spark, source))
    assert_rows(landing_table.read().select("employee_id", "skill"), expected_keys)


def test_parses_snapshot_date_from_compressed_file_name(spark, tmp_path):
    (tmp_path / "s_20240331.csv.gz").write_bytes(gzip.compress(make_csv_bytes(1)))
    history_df = build_history(read_upload_files(spark, str(tmp_path)))
    assert_rows(
        history_df.select("snapshot_date", "skill"), [(date(2024, 3, 31), "GO")]
    )


def test_few_and_many_file_strategies_return_same_headers(spark, tmp_path, monkeypatch):
    files = {
        "a 100%.csv": make_csv_bytes(9),
        "blank.csv": b"\n \n",
        "empty.csv": b"",
        "foreign.csv": b"x,y\nskill,name\n",
        "large.csv": b"\n" + make_csv_bytes(900),
        **{f"{damage}.csv.gz": content for damage, content in CORRUPT_CONTENTS.items()},
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with effort(spark) as metrics:
        few_file_headers = collect_rows(file_headers(spark, str(tmp_path)))
    assert len(few_file_headers) == len(files) - 1 and metrics.rows_shuffled <= len(
        files
    )
    monkeypatch.setattr(headers, "FEW_FILES", 3)
    monkeypatch.setattr(headers, "LARGE_FILE_BYTES", 1000)
    assert_rows(file_headers(spark, str(tmp_path)), few_file_headers)


@pytest.mark.parametrize("few_files", [0, headers.FEW_FILES])
def test_header_scan_reads_only_start_of_large_file(
    spark, setting, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(headers, "FEW_FILES", few_files)
    body = ("x" * 999 + "\n") * 60_000
    (tmp_path / "a.csv").write_text(f"\n \n{HEADER}\n{body}")
    (tmp_path / "b.csv").write_text(f"skill,name\n{body}")
    with setting("spark.sql.files.maxPartitionBytes", "1m"), effort(spark) as metrics:
        assert_rows(
            file_headers(spark, str(tmp_path)).select("line"),
            [(HEADER,), ("skill,name",)],
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert metrics.bytes_read < 0.01 * len(body)


@pytest.mark.parametrize("damage", CORRUPT_CONTENTS)
def test_corrupt_file_is_named_in_error_and_table_is_unchanged(
    spark, setting, tmp_path, damage
):
    source = tmp_path / "in"
    output = str(tmp_path / "processed")
    run_etl(
        spark, write_records_csv(source / "good.csv", [make_record("e1", "Go")]), output
    )
    (source / "bad one.csv.gz").write_bytes(CORRUPT_CONTENTS[damage])
    readers = [
        lambda: run_etl(spark, str(source), output),
        lambda: run_etl(spark, str(source / "bad one.csv.gz"), output),
        lambda: run_training(spark, str(source), str(tmp_path / "model")),
        naming_unreadable_files()(
            lambda: read_upload_files(spark, str(source)).count()
        ),
    ]
    with setting("spark.sql.files.ignoreCorruptFiles", "true"):
        for reader in readers:
            with pytest.raises(UnreadableFileError, match="bad one.csv.gz"):
                reader()
    assert spark.read.parquet(output).count() == 1


@pytest.mark.parametrize("compression", COMPRESSIONS[1:])
def test_truncated_compressed_file_is_not_treated_as_empty(
    spark, tmp_path, compression
):
    records_df = make_input_df(
        spark, "skill_records", [make_record(f"e{n * n}", "Go") for n in range(50)]
    )
    records_df.coalesce(1).write.csv(
        f"{tmp_path}/whole", compression=compression, header=True
    )
    (part_file,) = (tmp_path / "whole").glob("part-*")
    write_records_csv(tmp_path / "in" / "good.csv", [make_record("e1", "Go")])
    (tmp_path / "in" / part_file.name).write_bytes(
        part_file.read_bytes()[: part_file.stat().st_size // 2]
    )
    for reader in (text_files.read_records_csv, read_upload_files):
        with pytest.raises(
            UnreadableFileError, match=part_file.name
        ), naming_unreadable_files():
            reader(spark, f"{tmp_path}/in").count()


def test_empty_and_blank_files_are_ignored(spark, tmp_path):
    write_records_csv(tmp_path / "good.csv", [make_record("e1", "Go")])
    for name, content in {
        "a.csv": b"",
        "b.csv": b"\n  \n",
        "c.csv.gz": gzip.compress(b""),
    }.items():
        (tmp_path / name).write_bytes(content)
    for reader in (text_files.read_records_csv, read_upload_files):
        assert_rows(
            reader(spark, str(tmp_path)).select(*RECORD_COLUMNS),
            [make_record("e1", "Go")],
        )


def test_read_fails_when_transient_error_drops_header(spark, tmp_path, monkeypatch):
    def flaky_file_headers(*args, **kwargs):
        headers_df = file_headers(*args, **kwargs)
        line = when(~col("file_path").endswith("b.csv"), col("line")).alias("line")
        return headers_df.select(
            "file_path", "file_size", line, headers.parse_header(line)
        )

    for module, name in [(arrivals, "a.csv"), (text_files, "b.csv")]:
        monkeypatch.setattr(module, "file_headers", flaky_file_headers)
        write_records_csv(tmp_path / name, [make_record(name, "Go")])
    for reader in (text_files.read_records_csv, read_upload_files):
        with pytest.raises(Exception, match=r"Could not read the header of \S+b.csv"):
            reader(spark, str(tmp_path)).collect()


def test_stream_records_corrupt_files_and_continues(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    write_records_csv(input_dir / "a [1]" / "s_20240331.csv", [make_record("e1", "R")])
    write_records_csv(input_dir / "s_20240630.csv", [], RECORD_COLUMNS[1:])
    for damage, content in CORRUPT_CONTENTS.items():
        (input_dir / f"{damage} file.csv.gz").write_bytes(content)
    table = HistoryTable(spark, f"{tmp_path}/store")
    write_once = VersionStore.write_once

    def write_then_interrupt(*args):
        write_once(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionStore, "write_once", write_then_interrupt)
        table.follow(stream_upload_files(spark, str(input_dir)))
    (input_dir / "alone.csv.gz").write_bytes(CORRUPT_CONTENTS["garbage"])
    table.follow(stream_upload_files(spark, str(input_dir)))

    assert_rows(
        table.read().select("snapshot_date", "skill"), [(date(2024, 3, 31), "R")]
    )
    rejected = [
        (path.rpartition("/")[2], reason)
        for path, reason in collect_rows(table.rejected_files())
    ]
    assert sorted(rejected) == [
        ("alone.csv.gz", "unreadable"),
        ("cut%20file.csv.gz", "unreadable"),
        ("garbage%20file.csv.gz", "unreadable"),
        ("s_20240630.csv", "missing columns: employee_id"),
    ]


@pytest.mark.parametrize("few_files", [0, headers.FEW_FILES])
def test_finds_headers_when_files_are_split_or_share_a_partition(
    spark, tmp_path, monkeypatch, few_files
):
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "1",
    }
    monkeypatch.setattr(
        headers, "_A_TASK_FOR_EACH_FILE", headers._A_TASK_FOR_EACH_FILE | partition_conf
    )
    monkeypatch.setattr(headers, "FEW_FILES", few_files)
    monkeypatch.setattr(headers, "LARGE_FILE_BYTES", 0)
    for i, num_records in enumerate([1, 2, 3, 1_000]):
        (tmp_path / f"site {i}%.csv").write_text(
            HEADER + "\ne1,n,d,s,p,1" * num_records
        )
    (tmp_path / "blank.csv").write_text("\n")
    assert_rows(
        file_headers(spark, str(tmp_path)).select("line"), [(HEADER,)] * 4 + [(None,)]
    )
