"""Batch job tests on real files, covering outputs, failure recovery and reruns."""

import csv
import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import month, unix_micros

from skillatlas.clustering.model import SkillModel
from skillatlas.jobs import clustering, dashboard, deliveries, upload_report
from skillatlas.jobs.analyst_sql import run_sql
from skillatlas.jobs.clustering import Results, run_clustering, backfill_clustering
from skillatlas.jobs.dashboard import (
    find_latest_publication,
    export_gaps,
    publish_dashboard,
)
from skillatlas.jobs.etl import publish_processed, run_etl
from skillatlas.jobs.history_tables import (
    estimate_distinct_holders,
    write_holder_sketches,
)
from skillatlas.jobs.training import run_scoring, run_training
from skillatlas.operators.cleaning import clean_records
from skillatlas.operators.clusters import cluster_stats
from skillatlas.operators.gaps import build_gap_table
from skillatlas.operators.profiles import skill_profile
from skillatlas.operators.snapshots import build_history
from skillatlas.queries import gaps_sql, inputs, records_sql, topics_sql
from skillatlas.schemas import CLEAN_COLUMNS, RECORD_COLUMNS
from skillatlas.sources.text_files import MissingColumnsError, write_csv, write_json
from tests.builders import (
    make_record,
    csv_line,
    make_input_df,
    make_edge_case_tables,
    make_single_skill_df,
    write_records_csv,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.effort import effort

# Twelve skills that vary in employee count, proficiency score and years of experience.
SAMPLE_RECORDS = [
    make_record(f"{e:03}", f"Skill {s}", 1 + s % 4, str(s * s))
    for s in range(12)
    for e in range(1 + s % 5)
]


def parts(directory: Path) -> list[Path]:
    return sorted(directory.glob("part-*"))


def read_csv_rows(directory: Path) -> tuple[set, list[list[str]]]:
    """Return the distinct headers of the part files and their data rows in order."""
    files = [
        list(csv.reader(part.open(newline="", encoding="utf-8")))
        for part in parts(directory)
    ]
    return {tuple(rows[0]) for rows in files}, [
        row for rows in files for row in rows[1:]
    ]


def read_json_rows(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in parts(directory)
        for line in part.read_bytes().splitlines()
    ]


def make_uploads_df(spark, records_by_day: dict[str, list[tuple]]):
    rows = [
        (f"s_{day}.csv", datetime(2025, 5, 6, 7, 8, 9), *row)
        for day, records in records_by_day.items()
        for row in records
    ]
    return make_input_df(spark, "skill_uploads", rows)


def stop(*_, **__):
    raise InterruptedError("stopped by the test")


def test_etl_overwrites_and_registers_table(spark, tmp_path, odd_dir):
    output = str(tmp_path / "processed")
    run_etl(spark, write_records_csv(tmp_path / "old.csv", SAMPLE_RECORDS), output)
    source = write_records_csv(
        tmp_path / "raw.csv", make_edge_case_tables()["skill_records"]
    )
    for _ in range(2):
        report = run_etl(spark, source, output, multi_line=True)
        assert (report.rows, report.columns) == (
            spark.table("skills_data").count(),
            CLEAN_COLUMNS,
        )
        assert_matches_sql(spark.table("skills_data"), odd_dir, records_sql.CLEAN_ROWS)


def test_invalid_input_leaves_processed_table_unchanged(spark, tmp_path):
    output = tmp_path / "processed"
    run_etl(
        spark, write_records_csv(tmp_path / "good.csv", SAMPLE_RECORDS), str(output)
    )
    original_files = parts(output)
    with pytest.raises(MissingColumnsError):
        run_etl(
            spark,
            write_records_csv(tmp_path / "bad.csv", [], RECORD_COLUMNS[1:]),
            str(output),
        )
    with pytest.raises(ValueError, match="would delete the input"):
        run_etl(spark, str(tmp_path / "good.csv"), str(tmp_path))
    assert parts(output) == original_files


def test_clustering_run_writes_three_outputs_with_same_timestamp(spark, tmp_path):
    publish_processed(
        make_input_df(spark, "skill_records", SAMPLE_RECORDS),
        str(tmp_path / "processed"),
    )
    store = Results(spark, str(tmp_path / "results"))
    previous_run = run_clustering(spark, store.path, stamp="20200101_000000")
    run = run_clustering(spark, store.path)
    assert re.fullmatch(r"\d{8}_\d{6}", run.timestamp)
    assert store.stamps() == [previous_run.timestamp, run.timestamp]
    assert read_json_rows(
        tmp_path / "results" / f"clustering_summary_{run.timestamp}"
    ) == [vars(run)]

    headers, assignments = read_csv_rows(
        tmp_path / "results" / f"skill_clusters_{run.timestamp}"
    )
    assert headers == {
        ("skill", "employee_count", "avg_proficiency", "avg_experience", "cluster_id")
    }
    assert (len(assignments), len({row[-1] for row in assignments})) == (
        run.num_skills,
        run.num_clusters,
    )
    assert_rows(
        store.stats(run.timestamp),
        collect_rows(cluster_stats(store.assignments(run.timestamp))),
    )
    with pytest.raises(FileExistsError):
        run_clustering(spark, store.path, stamp=previous_run.timestamp)


@pytest.mark.parametrize(
    "records, counts", [([], (0, 0)), (SAMPLE_RECORDS[:3], (1, 2))]
)
def test_silhouette_score_is_null_with_too_few_skills(spark, tmp_path, records, counts):
    publish_processed(
        make_input_df(spark, "skill_records", records), str(tmp_path / "processed")
    )
    run = run_clustering(spark, str(tmp_path / "results"))
    (summary,) = read_json_rows(
        tmp_path / "results" / f"clustering_summary_{run.timestamp}"
    )
    assert (
        summary["num_clusters"],
        summary["num_skills"],
        summary["silhouette_score"],
    ) == (*counts, None)


def test_backfill_reruns_only_incomplete_dates(spark, tmp_path, monkeypatch):
    history_df = build_history(
        make_uploads_df(
            spark, {"20240131": SAMPLE_RECORDS, "20240229": SAMPLE_RECORDS[:-3]}
        )
    )
    backfill_clustering(history_df.where("snapshot_date < '2024-02-01'"), str(tmp_path))
    original_files = parts(tmp_path / "skill_clusters_20240131_000000")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clustering, "write_json", stop)
        backfill_clustering(history_df, str(tmp_path))
    for _ in range(2):
        summaries_df = backfill_clustering(history_df, str(tmp_path)).select(
            "run_stamp", "num_skills"
        )
        assert_rows(summaries_df, [("20240131_000000", 12), ("20240229_000000", 10)])
    assert parts(tmp_path / "skill_clusters_20240131_000000") == original_files


def test_training_saves_best_model_from_raw_or_scored_files(spark, tmp_path):
    clean_df = clean_records(make_input_df(spark, "skill_records", SAMPLE_RECORDS))
    write_csv(clean_df, str(tmp_path / "scored"))
    raw_run = run_training(
        spark,
        write_records_csv(tmp_path / "raw.csv", SAMPLE_RECORDS),
        str(tmp_path / "model"),
    )
    scored_run = run_training(spark, str(tmp_path / "scored"), str(tmp_path / "model"))
    assert list(raw_run.scores) == list(
        range(3, 10)
    ) and raw_run.scores == pytest.approx(scored_run.scores)
    assert raw_run.scores[raw_run.best_k] == max(raw_run.scores.values())

    assert "skill" in SkillModel.load(spark, str(tmp_path / "model")).vectorizer.terms
    predictions_df = run_scoring(
        skill_profile(clean_df), str(tmp_path / "model"), str(tmp_path / "scores")
    )
    expected_df = raw_run.assignments().where("is_best").select("skill", "cluster_id")
    assert_rows(predictions_df.select("skill", "cluster_id"), collect_rows(expected_df))


def test_training_saves_no_model_without_valid_k(spark, tmp_path):
    run = run_training(
        spark,
        write_records_csv(tmp_path / "raw.csv", SAMPLE_RECORDS[:3]),
        str(tmp_path / "model"),
    )
    assert (run.best_k, run.assignments().count(), (tmp_path / "model").exists()) == (
        None,
        0,
        False,
    )


def test_run_sql_writes_full_result_and_propagates_errors(spark, tmp_path):
    result_df = run_sql(
        spark,
        "SELECT id, array(id, 7) AS `a pair` FROM range(2500)",
        str(tmp_path / "out"),
    )
    assert_rows(result_df, [(n, f"[{n},7]") for n in range(2_500)])
    assert read_csv_rows(tmp_path / "out")[0] == {("id", "a pair")}
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(spark, "SELECT * FROM nowhere", str(tmp_path / "out"))


@pytest.mark.parametrize(
    "statement, columns, rows",
    [
        (
            "SELECT 1 AS a, 2 AS A, 3 AS a_2, 4 AS a",
            ["a", "A_3", "a_2", "a_4"],
            [(1, 2, 3, 4)],
        ),
        ("SELECT 1 AS `a.b`, NULL AS x", ["a.b", "x"], [(1, None)]),
        (
            "SELECT TIMESTAMP_NTZ'2024-02-29 01:02:03.456789' AS t, "
            "X'0AFF' AS b, make_interval(1) AS i",
            ["t", "b", "i"],
            [(datetime(2024, 2, 29, 1, 2, 3, 456789), "0AFF", "1 years")],
        ),
        (
            r"SELECT explode(array(r'\N', r'\\N', NULL, 'N', '')) AS v",
            ["v"],
            [("\\N",), ("\\\\N",), (None,), ("N",), ("",)],
        ),
    ],
)
def test_run_sql_writes_any_valid_result(spark, tmp_path, statement, columns, rows):
    result_df = run_sql(spark, statement, str(tmp_path))
    assert result_df.columns == columns
    assert_rows(result_df, rows)


def test_run_sql_preserves_microsecond_precision(spark, tmp_path):
    result_df = run_sql(spark, "SELECT timestamp_micros(1234567) AS t", str(tmp_path))
    assert_rows(result_df.select(unix_micros("t")), [(1_234_567,)])


def test_run_sql_preserves_sort_order_across_part_files(spark, setting, tmp_path):
    statement = "SELECT id, repeat('x', id) AS growing FROM range(400) ORDER BY id"
    with setting("spark.sql.files.maxRecordsPerFile", "30"):
        result_df = run_sql(spark, statement, str(tmp_path))
    assert len(parts(tmp_path)) > 8 and [row.id for row in result_df.collect()] == list(
        range(400)
    )


def test_gap_export_is_sorted_across_part_files(spark, setting, tmp_path, odd_dir):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        export_gaps(
            build_gap_table(
                inputs.clean(spark, odd_dir), inputs.requirements(spark, odd_dir)
            ),
            str(tmp_path),
        )
    headers, rows = read_csv_rows(tmp_path)
    assert len(parts(tmp_path)) > 1 and headers == {
        ("Skill", "Required", "Current", "Gap", "Priority")
    }
    assert rows == [
        list(map(str, row)) for row in fetch_sql_rows(odd_dir, gaps_sql.GAP_TABLE)
    ]


def test_dashboard_publish_is_atomic(spark, tmp_path, monkeypatch, sample_dir, odd_dir):
    def publish(data_dir: str) -> None:
        readers = (
            inputs.clean,
            inputs.curated_labels,
            inputs.curated_names,
            inputs.requirements,
        )
        publish_dashboard(
            *[reader(spark, data_dir) for reader in readers], str(tmp_path)
        )

    def interrupt_tiles_write(df, path: str) -> None:
        (stop if path.endswith("tiles") else write_json)(df, path)

    publish(sample_dir)
    publish(odd_dir)
    monkeypatch.setattr(dashboard, "write_json", interrupt_tiles_write)
    with pytest.raises(InterruptedError):
        publish(sample_dir)
    publication_dir = Path(find_latest_publication(spark, str(tmp_path)))
    reference_queries = {
        "tiles": topics_sql.KPI_TILES,
        "clusters": topics_sql.CLUSTER_MEMBERS,
        "gaps": gaps_sql.GAP_TABLE,
    }
    for name, statement in reference_queries.items():
        assert_same_rows(
            [tuple(row.values()) for row in read_json_rows(publication_dir / name)],
            fetch_sql_rows(odd_dir, statement),
        )


def test_delivery_merge_recovers_from_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "processed")
    delivery_dir = str(tmp_path / "delivery")
    publish_processed(
        make_input_df(
            spark,
            "skill_records",
            [make_record("e1", "Go", 4), make_record("e2", "Go")],
        ),
        table_path,
    )
    lines = [
        csv_line(RECORD_COLUMNS),
        csv_line(make_record("e1", "go", 1)),
        csv_line(make_record("e3", "R")),
        '"broken',
    ]
    lines_df = make_input_df(
        spark,
        "skill_csv_lines",
        [("site.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "write_json", stop)
        deliveries.merge_delivery(lines_df, table_path, delivery_dir)
    # Simulate a failure after the old table is deleted but before the new one is written.
    spark.read.parquet(f"{delivery_dir}/merged").limit(0).write.mode(
        "overwrite"
    ).parquet(table_path)

    merged_df = deliveries.merge_delivery(lines_df, table_path, delivery_dir).select(
        "employee_id", "outcome"
    )
    assert_rows(merged_df, [("e1", "replaced"), ("e2", "kept"), ("e3", "inserted")])
    assert_rows(
        spark.read.parquet(f"{delivery_dir}/quarantine"),
        [("site.csv", 4, '"broken', "malformed record")],
    )
    stored_rows = collect_rows(spark.table("skills_data"))
    assert sorted((row[0], row[6]) for row in stored_rows) == [
        ("e1", 1),
        ("e2", 2),
        ("e3", 2),
    ]
    deliveries.merge_delivery(lines_df, table_path, str(tmp_path / "same files again"))
    assert_rows(spark.table("skills_data"), stored_rows)


def test_small_delivery_is_written_incrementally_until_compaction(
    spark, tmp_path, monkeypatch
):
    table_path = tmp_path / "processed"
    make_single_skill_df(spark, 50_000).write.parquet(str(table_path))
    original_files = parts(table_path)

    def upsert(name: str, employee_numbers, score: int):
        lines = map(
            csv_line,
            [
                RECORD_COLUMNS,
                *(make_record(f"e{n}", "Go", score) for n in employee_numbers),
            ],
        )
        lines_df = make_input_df(
            spark, "skill_csv_lines", [(name, *line) for line in enumerate(lines)]
        )
        merged_df = deliveries.merge_delivery(
            lines_df, str(table_path), str(tmp_path / name)
        )
        return merged_df.groupBy("outcome").count()

    def count_by_score(df):
        return df.groupBy("proficiency_score").count()

    with effort(spark) as metrics:
        outcomes_df = upsert("scattered", range(25, 50_001, 25), 3)
    assert metrics.rows_written < 5 * 2_000
    assert_rows(outcomes_df, [("kept", 48_001), ("replaced", 1_999), ("inserted", 1)])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "write_json", stop)
        upsert("stopped", [50_000], 1)
    assert_rows(upsert("later", [50_000], 4), [("kept", 50_000), ("replaced", 1)])
    upsert("stopped", [50_000], 1)
    assert_rows(upsert("empty", [], 1), [("kept", 50_001)])
    assert parts(table_path) == original_files
    assert_rows(
        count_by_score(spark.table("skills_data")), [(2, 48_001), (3, 1_999), (4, 1)]
    )

    upsert("large", range(60_000, 64_000), 1)
    compacted_counts = [(1, 4_000), (2, 48_001), (3, 1_999), (4, 1)]
    assert_rows(count_by_score(spark.read.parquet(str(table_path))), compacted_counts)
    upsert("last", [70_000], 4)
    deliveries.compact_deliveries(spark, str(table_path), str(tmp_path / "fold"))
    assert_rows(
        count_by_score(spark.read.parquet(str(table_path))),
        [*compacted_counts[:3], (4, 2)],
    )


def test_upload_report_resumes_from_last_completed_stage(spark, tmp_path, monkeypatch):
    uploads_df = make_uploads_df(
        spark, {"20240131": SAMPLE_RECORDS[:3], "20240229": SAMPLE_RECORDS}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upload_report, "publish_table", stop)
        upload_report.run_upload_report(uploads_df, str(tmp_path))
    monkeypatch.setattr(upload_report, "publish_processed", stop)
    monkeypatch.setattr(upload_report, "cluster_and_store", stop)

    assert upload_report.run_upload_report(uploads_df, str(tmp_path)).count() == 12
    assert (
        spark.table("skill_clusters").count(),
        spark.table("skills_data").count(),
    ) == (12, len(SAMPLE_RECORDS))
    assert len(list(tmp_path.glob("20240229_*/results/*_20250506_070809"))) == 3
    with pytest.raises(InterruptedError):
        upload_report.run_upload_report(uploads_df, str(tmp_path), redo_from="cluster")


def test_sketches_accumulate_across_snapshot_dates(spark, tmp_path):
    employees_by_day = {"20240229": ["e1", "e2"], "20240131": ["e2", "e3"]}
    for day, employee_ids in employees_by_day.items():
        history_df = build_history(
            make_uploads_df(
                spark,
                {day: [make_record(employee_id, "Go") for employee_id in employee_ids]},
            )
        )
        write_holder_sketches(history_df, str(tmp_path / "sketches"))
    estimates_df = estimate_distinct_holders(spark, str(tmp_path / "sketches"))
    assert_rows(
        estimates_df.select("skill", month("first_date"), month("last_date"), "reach"),
        [("GO", 1, 2, 3)],
    )
