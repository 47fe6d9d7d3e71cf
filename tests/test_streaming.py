"""Verify that streaming tables reach the same state regardless of batching, interruptions and replays."""

import os
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skillatlas.operators.cleaning import clean_records
from skillatlas.operators.deliveries import accept_or_quarantine
from skillatlas.plans.lineage import get_run_dir
from skillatlas.queries import inputs, streams_sql
from skillatlas.schemas import INPUT_SCHEMAS, RECORD_COLUMNS
from skillatlas.sources.arrivals import (
    stream_parquet,
    stream_upload_files,
    stream_upload_lines,
)
from skillatlas.sources.versions import VersionStore
from skillatlas.streaming.activity import ActivityTable
from skillatlas.streaming.audit import UploadLog
from skillatlas.streaming.edits import (
    EditedProfile,
    UpsertTable,
    GapMonitor,
    CompactionPolicy,
)
from skillatlas.streaming.history import HistoryTable
from skillatlas.streaming.intake import LandingTable
from tests.builders import (
    make_record,
    make_input_df,
    make_edge_case_tables,
    make_single_skill_df,
    write_records_csv,
    write_rows,
)
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.effort import effort


class FileSourceSimulator:
    """Simulate a streaming file source for an input table, with one file per micro-batch."""

    def __init__(self, spark, folder, table: str):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.files = 0

    def deliver(self, rows: list[tuple]) -> None:
        self.files += 1
        path = self.folder / f"{self.files}.parquet"
        write_rows(path, self.table, rows)
        os.utime(path, (self.files, self.files))

    def stream(self):
        return stream_parquet(
            self.spark, str(self.folder), INPUT_SCHEMAS[self.table], files_per_batch=1
        )


def run_stream_with_interruption(
    spark, tmp_path, monkeypatch, open_table, source_table: str, fail_path_suffix: str
):
    """Stream shuffled edge-case rows in three batches, failing the second's final write and restarting."""
    rows = make_edge_case_tables()[source_table]
    random.Random(8).shuffle(rows)
    source = FileSourceSimulator(spark, tmp_path / "feed", source_table)
    for batch_index in range(2):
        source.deliver(rows[batch_index::3])

    original_write_once = VersionStore.write_once

    def failing_write_once(store, number, build):
        if number == 2 and store.path.endswith(fail_path_suffix):
            raise InterruptedError("stopped by the test")
        original_write_once(store, number, build)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(VersionStore, "write_once", failing_write_once)
        open_table().follow(source.stream())
    source.deliver(rows[2::3])
    table = open_table()
    table.follow(source.stream())
    return table, source


def get_part_file_mtimes(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_history_handles_split_uploads_and_restart(
    spark, tmp_path, monkeypatch, odd_dir
):
    store_dir = tmp_path / "store"
    table, source = run_stream_with_interruption(
        spark,
        tmp_path,
        monkeypatch,
        lambda: HistoryTable(spark, str(store_dir)),
        "skill_uploads",
        "ledger",
    )
    assert_matches_sql(spark.table("skills_history"), odd_dir, streams_sql.HISTORY_ROWS)
    latest_snapshot_sql = f"""
        SELECT * EXCLUDE (snapshot_date) FROM ({streams_sql.HISTORY_ROWS})
        WHERE snapshot_date = '2024-05-31'"""
    assert_matches_sql(spark.table("skills_data"), odd_dir, latest_snapshot_sql)
    mtimes_before = get_part_file_mtimes(store_dir)
    table.follow(source.stream())
    assert get_part_file_mtimes(store_dir) == mtimes_before


def test_late_or_redelivered_file_affects_only_its_partition(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "store"))

    def ingest_file(path: str, records: list[tuple], mtime: int) -> None:
        os.utime(write_records_csv(tmp_path / "in" / path, records), (mtime, mtime))
        table.follow(stream_upload_files(spark, str(tmp_path / "in")))

    ingest_file("s_20240630.csv", [make_record("e1", "June")], 10)
    june_mtimes = get_part_file_mtimes(
        tmp_path / "store" / "history" / "snapshot_date=2024-06-30"
    )
    ingest_file(
        "s_20240331.csv",
        [make_record("e1", "Cut Short"), make_record("e2", "Cut Short")],
        20,
    )
    ingest_file("again/s_20240331.csv", [make_record("e1", "March")], 30)
    ingest_file("stale/s_20240331.csv", [make_record("e1", "Stale")], 5)
    assert_rows(
        table.read().select("snapshot_date", "skill"),
        [(date(2024, 3, 31), "MARCH"), (date(2024, 6, 30), "JUNE")],
    )
    assert (
        get_part_file_mtimes(
            tmp_path / "store" / "history" / "snapshot_date=2024-06-30"
        )
        == june_mtimes
    )

    ingest_file("again/s_20240630.csv", [make_record(None, "Unusable")], 40)
    assert_rows(table.current().select("skill"), [("MARCH",)])
    assert table.read().count() == 1


def test_refresh_reads_batch_once_and_cleans_up_staging(spark, tmp_path, sample_dir):
    uploads_df = inputs.uploads(spark, sample_dir)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    run_dir = Path(get_run_dir(spark))
    staged_before = set(run_dir.glob("uploads-*"))
    with effort(spark) as metrics:
        HistoryTable(spark, str(tmp_path)).absorb(
            uploads_df.mapInArrow(count_rows, uploads_df.schema), 1
        )
    assert (
        row_counter.value == uploads_df.count()
        and metrics.rows_read < 2 * row_counter.value
    )
    assert set(run_dir.glob("uploads-*")) == staged_before


def test_upload_log_handles_split_uploads_and_restart(
    spark, tmp_path, monkeypatch, odd_dir
):
    run_stream_with_interruption(
        spark,
        tmp_path,
        monkeypatch,
        lambda: UploadLog(spark, str(tmp_path / "store")),
        "skill_uploads",
        "log",
    )
    assert_matches_sql(spark.table("upload_log"), odd_dir, streams_sql.UPLOAD_LOG)


def test_gap_monitor_handles_out_of_order_updates_compaction_and_restart(
    spark, tmp_path, monkeypatch, odd_dir
):
    def open_monitor() -> GapMonitor:
        monitor = GapMonitor(
            spark,
            str(tmp_path / "store"),
            inputs.requirements(spark, odd_dir),
            CompactionPolicy(2, 0, 4_000),
        )
        return monitor.start_from(inputs.clean(spark, odd_dir))

    monitor, _ = run_stream_with_interruption(
        spark, tmp_path, monkeypatch, open_monitor, "skill_updates", "profile"
    )
    assert_matches_sql(monitor.read(), odd_dir, streams_sql.UPDATED_ROWS)
    assert_matches_sql(
        spark.table("skill_profiles"), odd_dir, streams_sql.UPDATED_PROFILE
    )
    assert_matches_sql(spark.table("skill_gaps"), odd_dir, streams_sql.UPDATED_GAPS)


def test_small_batch_prunes_buckets_and_does_not_shuffle_unaffected_rows(
    spark, tmp_path, no_broadcast
):
    records = [make_record(f"e{n}", "Go") for n in range(8_000)]
    table = UpsertTable(
        spark,
        str(tmp_path),
        CompactionPolicy(every=2, fold_share=0, bucket_bytes=75_000),
    )
    table.start_from(clean_records(make_input_df(spark, "skill_records", records)))
    update = (
        1,
        datetime(2025, 1, 1),
        datetime(2025, 1, 1),
        "upsert",
        *make_record("e7", "Go", 4),
    )
    with effort(spark) as metrics:
        table.absorb(make_input_df(spark, "skill_updates", [update]), 1)
    assert metrics.rows_read < 500 and metrics.rows_shuffled < 10

    table.absorb(make_input_df(spark, "skill_updates", []), 2)
    assert len(list(tmp_path.glob("base/v*2/bucket=*"))) == 1
    assert_rows(table.read().groupBy("proficiency_score").count(), [(2, 7_999), (4, 1)])


def upserts(spark, update_ids, score: int):
    timestamp = datetime(2025, 1, score)
    rows = [
        (n, timestamp, timestamp, "upsert", *make_record(f"e{n}", "Go", score))
        for n in update_ids
    ]
    return make_input_df(spark, "skill_updates", rows)


def test_scattered_updates_have_bounded_write_amplification(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), CompactionPolicy(every=1)).start_from(
        make_single_skill_df(spark, 100_000)
    )
    with effort(spark) as metrics:
        table.absorb(upserts(spark, range(0, 100_000, 50), 3), 1)
    assert metrics.rows_written == 2 * 2_000
    table.absorb(upserts(spark, range(0, 100_000, 100), 4), 2)
    score_counts_df = table.read().groupBy("proficiency_score").count()
    assert_rows(score_counts_df, [(2, 98_000), (3, 1_000), (4, 1_000)])


def test_bucket_count_scales_with_table_size(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), CompactionPolicy(every=1, bucket_bytes=100_000)
    )
    table.start_from(make_single_skill_df(spark, 1_000)).absorb(
        upserts(spark, range(500, 6_000), 3), 1
    )
    assert [len(list(tmp_path.glob(f"base/v*{n}/bucket=*"))) for n in (0, 1)] == [2, 11]
    table.absorb(upserts(spark, range(700), 4), 2)
    assert_rows(
        table.read().groupBy("proficiency_score").count(), [(3, 5_300), (4, 700)]
    )


def test_small_batch_recomputes_activity_only_for_affected_day(spark, tmp_path):
    def make_updates_df(update_ids):
        timestamps = {n: datetime(2025, 1, 1 + n % 20) for n in update_ids}
        rows = [
            (n, ts, ts, "upsert", *make_record(f"e{n}", "Go"))
            for n, ts in timestamps.items()
        ]
        return make_input_df(spark, "skill_updates", rows)

    table = ActivityTable(spark, str(tmp_path))
    table.absorb(make_updates_df(range(4_000)), 1)
    table.absorb(make_updates_df([]), 2)
    with effort(spark) as metrics:
        table.absorb(make_updates_df([0, 4_000]), 3)
    assert metrics.rows_read < 300
    assert_rows(table.read().groupBy("upserts").count(), [(200, 19), (201, 1)])


def test_landing_table_handles_split_files_and_restart(spark, tmp_path, monkeypatch):
    def open_table() -> LandingTable:
        return LandingTable(spark, str(tmp_path / "store"))

    run_stream_with_interruption(
        spark, tmp_path, monkeypatch, open_table, "skill_csv_lines", "files"
    )
    expected_df = accept_or_quarantine(
        make_input_df(
            spark, "skill_csv_lines", make_edge_case_tables()["skill_csv_lines"]
        )
    )
    assert_rows(spark.table("upload_landing"), collect_rows(expected_df))


def test_accepts_reordered_columns_and_quarantines_file_with_missing_columns(
    spark, tmp_path
):
    history = HistoryTable(spark, f"{tmp_path}/h")
    landing = LandingTable(spark, f"{tmp_path}/l")
    files = {
        "s_20240331.csv": (
            [make_record("e1", "Go", n)[::-1] for n in (1, 3)],
            RECORD_COLUMNS[::-1],
        ),
        "again/s_20240331.csv": ([make_record("e2", "R")[2:]], RECORD_COLUMNS[2:]),
    }
    for name, content in files.items():
        write_records_csv(tmp_path / "in" / name, *content)
        history.follow(stream_upload_files(spark, f"{tmp_path}/in"))
        landing.follow(stream_upload_lines(spark, f"{tmp_path}/in"))
    assert_rows(history.read().select("skill", "proficiency_score"), [("GO", 3)])
    assert_rows(
        landing.read().select(
            "status", "missing_columns", "skill", "proficiency_score"
        ),
        [
            ("accepted", [], "GO", 3),
            ("quarantined", ["employee_id", "name"], None, None),
        ],
    )


@pytest.mark.parametrize("fold_share", [0, 9])
def test_stale_upsert_does_not_restore_deleted_row(
    spark, tmp_path, no_broadcast, fold_share
):
    def make_update(update_id: int, day: int, action: str, *record_args) -> tuple:
        return (
            update_id,
            datetime(2025, 1, day),
            datetime(2025, 2, 1),
            action,
            *make_record(*record_args),
        )

    table = EditedProfile(
        spark, str(tmp_path / "store"), CompactionPolicy(1, fold_share)
    )
    table.start_from(
        clean_records(
            make_input_df(
                spark,
                "skill_records",
                [make_record("e1", "Go"), make_record("e2", "R")],
            )
        )
    )
    source = FileSourceSimulator(spark, tmp_path / "feed", "skill_updates")
    source.deliver(
        [
            make_update(1, 9, "delete", "e1", "go"),
            make_update(2, 9, "delete", "e3", "go"),
            make_update(4, 5, "upsert", "e2", "R", 4),
        ]
    )
    source.deliver(
        [
            make_update(5, 8, "upsert", "e1", "Go"),
            make_update(6, 8, "upsert", "e3", "Go"),
            make_update(3, 5, "upsert", "e2", "R", 1),
        ]
    )
    table.follow(source.stream())
    assert_rows(
        table.read().select("employee_id", "proficiency_score", "last_update_id"),
        [("e2", 4, 4)],
    )
    assert_rows(table.profile(), [("R", 1, 4.0, 1.0)])


def test_activity_counts_each_update_once_in_non_utc_time_zone(
    spark, setting, tmp_path, monkeypatch, odd_dir
):
    with setting("spark.sql.session.timeZone", "Europe/Berlin"):
        run_stream_with_interruption(
            spark,
            tmp_path,
            monkeypatch,
            lambda: ActivityTable(spark, str(tmp_path / "store")),
            "skill_updates",
            "daily",
        )
        assert_matches_sql(
            spark.table("update_activity"), odd_dir, streams_sql.DAILY_ACTIVITY
        )


def test_running_stream_refreshes_registered_table(spark, tmp_path):
    source = FileSourceSimulator(spark, tmp_path / "feed", "skill_uploads")
    source.deliver([("s_20240331.csv", datetime(2024, 4, 1), *make_record("e1", "Go"))])
    query = UploadLog(spark, str(tmp_path / "store")).follow(
        source.stream(), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(spark.table("upload_log").select("status"), [("on_time",)])
        source.deliver(
            [("s_20240331.csv", datetime(2024, 4, 2), *make_record("e1", "Go"))]
        )
        query.processAllAvailable()
        assert_rows(
            spark.table("upload_log").select("status"), [("replaced",), ("on_time",)]
        )
    finally:
        query.stop()
