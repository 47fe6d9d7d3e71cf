import gzip
import os
from datetime import date, datetime

import pytest

from skillatlas.operators.snapshots import build_history
from skillatlas.schemas import RECORD_COLUMNS
from skillatlas.sources.arrivals import read_upload_files
from skillatlas.sources.tables import (
    publish_table,
    register_table,
    create_local_df,
    write_parquet,
)
from skillatlas.sources.text_files import (
    MissingColumnsError,
    RecordFiles,
    read_csv,
    read_csv_infer_schema,
    read_lines,
    read_records_csv,
    write_csv,
)
from skillatlas.sources.versions import VersionStore
from tests.builders import make_record, write_records_csv
from tests.compare import assert_rows, collect_rows

# Synthetic values designed to expose data loss in a CSV round trip.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    'a"b',
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\\",
    'a\\"',
    "#x",
    "NA",
    "\x00",
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (text, index / 3 if index else None)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    write_csv(
        create_local_df(spark, rows, "text string, value double"), str(tmp_path / "out")
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "out"), "text string, value double"), rows
    )


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    rows = [(None,), ("",), ("a",), (None,)]
    write_csv(create_local_df(spark, rows, "text string"), str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), "text string"), rows)


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("n,m\nmany,1\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), "n int, m int").collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c\n1,1,1\n2,2.5,NA\n,,\n")
    df = read_csv_infer_schema(spark, str(tmp_path / "t.csv"))
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
    assert_rows(df, [(1, 1.0, "1"), (2, 2.5, "NA"), (None, None, None)])


def test_records_are_parsed_with_per_file_headers(spark, tmp_path):
    first = make_record("e1", 'Say "hi", twice')
    second = make_record("e2", "back\\slash")
    write_records_csv(
        tmp_path / "a b+c%20[1].csv",
        [first, ("e3", "Short")],
        ("﻿employee_id", *RECORD_COLUMNS[1:]),
    )
    write_records_csv(
        tmp_path / "b.csv",
        [("x", *second[::-1], "surplus")],
        ("note", *RECORD_COLUMNS[::-1]),
    )
    assert_rows(
        read_records_csv(spark, str(tmp_path)),
        [first, second, ("e3", "Short", None, None, None, None)],
    )


def test_missing_columns_error_names_file_and_column(spark, tmp_path):
    write_records_csv(tmp_path / "good.csv", [make_record("e1", "Go")])
    write_records_csv(tmp_path / "bad.csv", [], RECORD_COLUMNS[:3] + RECORD_COLUMNS[4:])
    with pytest.raises(MissingColumnsError, match="bad.csv lacks the columns skill"):
        read_records_csv(spark, str(tmp_path))


def test_header_after_data_row_is_rejected(spark, tmp_path):
    (tmp_path / "late.csv").write_text(
        f"e1,Ann,Ops,Go,Expert,1\n{','.join(RECORD_COLUMNS)}\n"
    )
    with pytest.raises(
        MissingColumnsError, match="late.csv lacks the columns employee_id, name"
    ):
        read_records_csv(spark, str(tmp_path))


def test_reads_files_with_different_column_orders(
    spark, setting, no_broadcast, tmp_path
):
    records = [make_record(f"e{n}", f"the name of skill {n}") for n in range(120)]
    for shift in range(6):
        rotated = [
            (*row[shift:], *row[:shift]) for row in (RECORD_COLUMNS, *records[shift::6])
        ]
        write_records_csv(tmp_path / f"{shift}.csv", rotated[1:], rotated[0])
    with setting("spark.sql.files.maxPartitionBytes", "300"):
        assert_rows(read_records_csv(spark, str(tmp_path)), records)


def test_lines_are_numbered_across_splits(spark, setting, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 9 else "" for n in range(1, 400)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\n")
    with setting("spark.sql.files.maxPartitionBytes", "500"):
        actual_rows = [
            (os.path.basename(name), *rest)
            for name, *rest in collect_rows(read_lines(spark, str(tmp_path)))
        ]
    assert sorted(actual_rows) == [
        (name, index + 1, text)
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def test_header_detection_does_not_scan_entire_file(spark, tmp_path):
    """The gzip file is truncated well after its header, so reading it to the end would fail."""
    body = "\n".join(f"{n},{n * n}" for n in range(400_000))
    text = f"\n  \n{','.join(RECORD_COLUMNS)},proficiency_score\n{body}"
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(text.encode())[:-1_000])
    assert RecordFiles(spark, str(tmp_path)).is_scored


def test_uploads_match_columns_by_name_and_skip_files_with_missing_columns(
    spark, tmp_path
):
    first = make_record("e1", 'Say "hi", twice')
    second = make_record("e2", "Go")
    bom_header = ("\ufeffemployee_id", *RECORD_COLUMNS[1:])
    write_records_csv(tmp_path / "a b.csv", [first, RECORD_COLUMNS], bom_header)
    write_records_csv(
        tmp_path / "c.csv", [("x", *second[::-1])], ("note", *RECORD_COLUMNS[::-1])
    )
    write_records_csv(tmp_path / "lacking.csv", [second[1:]], RECORD_COLUMNS[1:])
    uploads_df = read_upload_files(spark, str(tmp_path))
    assert_rows(uploads_df.select(*RECORD_COLUMNS), [first, second])


def test_uploads_include_file_name_and_utc_timestamp(spark, setting, tmp_path):
    for subdir, skill, mtime in [
        ("first", "Old", 86_400),
        ("again", "New", 2 * 86_400),
    ]:
        path = write_records_csv(
            tmp_path / subdir / "skills_20240331.csv", [make_record("e1", skill)]
        )
        os.utime(path, (mtime, mtime))
    with setting("spark.sql.session.timeZone", "Asia/Tokyo"):
        uploads_df = read_upload_files(spark, str(tmp_path))
        assert_rows(
            uploads_df.select("uploaded_at", "skill"),
            [(datetime(1970, 1, 2), "Old"), (datetime(1970, 1, 3), "New")],
        )
        assert_rows(
            build_history(uploads_df).select("snapshot_date", "skill"),
            [(date(2024, 3, 31), "NEW")],
        )


@pytest.mark.parametrize("name", ["numbers", "analytics.numbers"])
def test_republishing_table_refreshes_data_and_schema(spark, tmp_path, name):
    path = str(tmp_path / "table")
    publish_table(spark.range(3), name, path)
    assert spark.table(name).count() == 3
    publish_table(create_local_df(spark, [("a", 1)], "word string, n int"), name, path)
    assert_rows(spark.sql(f"SELECT word, n FROM {name}"), [("a", 1)])


def test_registers_partitioned_directory_in_catalog(spark, tmp_path):
    create_local_df(
        spark, [(1, "a"), (2, "b")], "n int, part string"
    ).write.partitionBy("part").parquet(str(tmp_path / "t"))
    assert_rows(
        register_table(spark, "analytics.parts", str(tmp_path / "t")),
        [(1, "a"), (2, "b")],
    )


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("default.owned")
    assert write_parquet(spark.range(5), str(tmp_path / "t")) == 5
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "default.owned", str(tmp_path / "t"))
    assert spark.table("default.owned").count() == 2


def test_version_store_ignores_incomplete_versions_and_duplicate_writes(
    spark, tmp_path
):
    store = VersionStore(spark, str(tmp_path), "id bigint")
    assert store.latest().count() == 0
    store.write_once(9, lambda: spark.range(1))
    store.write_once(10, lambda: spark.range(2))
    store.write_once(10, lambda: spark.range(7))
    (tmp_path / "v000000011").mkdir()
    assert store.numbers() == [9, 10]
    assert (store.latest().count(), store.latest(before=10).count()) == (2, 1)
