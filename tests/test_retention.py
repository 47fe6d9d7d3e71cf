"""Verify that a purge removes leavers from every history file and preserves skill metrics."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from skillatlas.jobs import retention
from skillatlas.jobs.retention import PurgeReport, purge_leavers, compute_skill_stats
from skillatlas.operators.cleaning import clean_records
from skillatlas.sources.versions import VersionStore
from skillatlas.streaming.history import HistoryTable
from tests.builders import make_record, make_input_df
from tests.compare import assert_rows, collect_rows
from tests.effort import effort

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))

EXPECTED_METRICS = [
    (JANUARY, "COBOL", 0, 1, 4.0, None),
    (FEBRUARY, "GO", 2, 2, 2.5, 3.0),
    (MARCH, "GO", 1, 0, 2.0, 1.0),
    (APRIL, "GO", 2, 0, 2.0, 1.0),
]
RETAINED_ROWS = [
    (FEBRUARY, "back"),
    (FEBRUARY, "on file"),
    (MARCH, "new"),
    (APRIL, "back"),
    (APRIL, "new"),
]


def upload(spark, records_by_date: dict[date, list[tuple]], hour: int = 0):
    uploaded_at = datetime(2025, 1, 1, hour)
    rows = [
        (f"s_{day:%Y%m%d}.csv", uploaded_at, *row)
        for day, records in records_by_date.items()
        for row in records
    ]
    return make_input_df(spark, "skill_uploads", rows)


@pytest.fixture
def current(spark):
    records = [make_record("on file", "Go"), make_record("gone", None)]
    return clean_records(make_input_df(spark, "skill_records", records))


@pytest.fixture
def table(spark, tmp_path) -> HistoryTable:
    """Build a history table, loading February in two batches so it also stores an extra copy of those rows."""
    table = HistoryTable(spark, str(tmp_path))
    first_batch = {
        JANUARY: [make_record("gone", "Cobol", 4, None, name="Gone Away")],
        FEBRUARY: [
            make_record("gone", "Go", 4, "9", name="Gone Away"),
            make_record("back", "Go"),
        ],
    }
    second_batch = {
        FEBRUARY: [make_record("on file", "Go"), make_record("BACK", "Go")],
        MARCH: [make_record("new", "Go")],
        APRIL: [make_record("back", "Go"), make_record("new", "Go")],
    }
    table.absorb(upload(spark, first_batch), 1)
    table.absorb(upload(spark, second_batch), 2)
    return table


def assert_purged(table: HistoryTable, table_dir) -> None:
    assert_rows(compute_skill_stats(table), EXPECTED_METRICS)
    assert_rows(table.read().select("snapshot_date", "employee_id"), RETAINED_ROWS)
    stored_text = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in table_dir.rglob("*.parquet")
        ]
    )
    assert "on file" in stored_text and not any(
        value in stored_text for value in ("gone", "Gone Away", "BACK")
    )


def test_purge_removes_leavers_and_skips_unaffected_partitions(
    table, current, tmp_path
):
    march_files = set(tmp_path.glob(f"history/snapshot_date={MARCH}/*"))
    assert purge_leavers(table, current) == PurgeReport(
        erased_rows=3, rewritten_dates=2
    )
    assert purge_leavers(table, current) == PurgeReport(0, 0)
    assert_purged(table, tmp_path)
    assert set(tmp_path.glob(f"history/snapshot_date={MARCH}/*")) == march_files


def test_purge_recovers_from_interruption_at_each_step(
    spark, table, current, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError("stopped by the test")

    for step in [
        (VersionStore, "write_once"),
        (table, "write_dates"),
        (table, "empty_dates"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*step, interrupt)
            purge_leavers(table, current)
    # Simulate a failure after a partition's old files are deleted but before the new ones are in place.
    table.empty_dates([FEBRUARY])
    for operation in (
        lambda: table.absorb(upload(spark, {}), 3),
        lambda: compute_skill_stats(table),
    ):
        with pytest.raises(RuntimeError, match="stopped halfway"):
            operation()
    assert purge_leavers(table, current) == PurgeReport(3, 2)
    assert_purged(table, tmp_path)


def test_purged_totals_accumulate_and_reset_when_snapshot_is_replaced(
    spark, table, current
):
    purge_leavers(table, current)
    may = date(2024, 5, 1)
    table.absorb(
        upload(
            spark,
            {JANUARY: [make_record("new", "R")], may: [make_record("new", "R")]},
            hour=1,
        ),
        3,
    )
    assert purge_leavers(table, current) == PurgeReport(2, 2)
    assert_rows(
        compute_skill_stats(table),
        [
            (JANUARY, "R", 1, 0, 2.0, 1.0),
            (FEBRUARY, "GO", 1, 3, 2.5, 3.0),
            (MARCH, "GO", 1, 0, 2.0, 1.0),
            (APRIL, "GO", 1, 1, 2.0, 1.0),
            (may, "R", 1, 0, 2.0, 1.0),
        ],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_purge_limits_rows_read_and_shuffled(
    spark, current, tmp_path, setting, broadcast_limit
):
    records = [
        make_record(f"e{employee}", f"S{skill}")
        for employee in range(100)
        for skill in range(40)
    ]
    table = HistoryTable(spark, str(tmp_path))
    table.absorb(upload(spark, {JANUARY: records, FEBRUARY: records[40::40]}), 1)
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit), effort(
        spark
    ) as metrics:
        assert purge_leavers(table, current) == PurgeReport(40, 1)
    # Expect three scans: find the leavers, stage the rows, and write them back.
    assert metrics.rows_read < 3.2 * len(records)
    assert metrics.rows_shuffled < 0.2 * len(records)


def test_interrupted_purge_handles_false_positives_and_edge_case_rows(
    spark, current, tmp_path, no_broadcast, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(
        retention,
        "with_suspects",
        lambda df, *_: df.withColumn("is_suspect", lit(True)),
    )
    sparse_rows = [
        (employee_id, None, "", "Go", None, None)
        for employee_id in ("gone", "stays", "stays ", "", None)
    ]
    table = HistoryTable(spark, str(tmp_path))
    table.absorb(
        upload(
            spark, {JANUARY: sparse_rows * 2, FEBRUARY: [make_record("stays", "Go")]}
        ),
        1,
    )
    expected_rows = collect_rows(table.read().where("employee_id = 'stays'"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "attach", interrupt)
        purge_leavers(table, current)
    assert purge_leavers(table, current) == PurgeReport(2, 1)
    assert_rows(table.read(), expected_rows)
    assert_rows(
        compute_skill_stats(table),
        [(JANUARY, "GO", 1, 2, 2.0, None), (FEBRUARY, "GO", 1, 0, 2.0, 1.0)],
    )
    stored_rows = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert "gone" not in str(stored_rows)
