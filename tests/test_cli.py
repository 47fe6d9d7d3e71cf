import json
from datetime import datetime

import pytest

from skillatlas.cli import main
from skillatlas.schemas import CLEAN_COLUMNS
from tests.builders import (
    make_record,
    write_records_csv,
    write_rows,
    write_input_tables,
)

SAMPLE_RECORDS = [
    make_record(f"e{e}", f"Skill {s}", 1 + s % 4, str(s * s))
    for s in range(6)
    for e in range(1 + s)
]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> dict:
        exit_code = main([str(arg) for arg in args], spark)
        result = json.loads(capsys.readouterr().out.splitlines()[-1])
        assert exit_code == {"succeeded": 0, "failed": 1}[result["status"]]
        return result

    return run_command


def test_batch_commands_run_end_to_end_from_csv(run, tmp_path):
    source_path = write_records_csv(tmp_path / "raw.csv", SAMPLE_RECORDS)
    processed_dir = tmp_path / "processed"
    tables_dir = write_input_tables(
        tmp_path / "tables",
        skill_records=SAMPLE_RECORDS,
        skill_requirements=[("Skill 0", 9, None)],
    )

    assert run("etl", source_path, processed_dir) == {
        "status": "succeeded",
        "rows": 21,
        "columns": list(CLEAN_COLUMNS),
    }
    results_dir = tmp_path / "results"
    cluster_result = run("cluster", processed_dir, results_dir)
    assert cluster_result["num_skills"] == 6
    assert list(run("train", source_path, tmp_path / "model")["scores"]) == [
        "3",
        "4",
        "5",
    ]
    assert (
        run("score", processed_dir, tmp_path / "model", tmp_path / "scored")[
            "num_skills"
        ]
        == 6
    )
    assert (
        run(
            "sql",
            "SELECT DISTINCT skill FROM t",
            tmp_path / "sql",
            "--table",
            f"t={processed_dir}",
        )["rows"]
        == 6
    )
    assert (
        run(
            "gaps",
            processed_dir,
            f"{tables_dir}/skill_requirements.parquet",
            tmp_path / "gaps",
        )["High"]
        == 1
    )
    assert (
        run("dashboard", processed_dir, tables_dir, tmp_path / "site")[
            "total_employees"
        ]
        == 6
    )
    dashboard_result = run(
        "dashboard",
        processed_dir,
        tables_dir,
        tmp_path / "site",
        "--results",
        results_dir,
    )
    assert dashboard_result["total_clusters"] == cluster_result["num_clusters"]

    run(
        "tables",
        processed_dir,
        results_dir,
        tmp_path / "hr",
        "--database=hr",
        "--employee-clusters=2",
    )
    query = """
        SELECT DISTINCT skill_name, cluster_id FROM hr.skill_clusters
        JOIN hr.skills_data ON skill = skill_name JOIN hr.employee_skills USING (employee_id)"""
    assert run("sql", query, tmp_path / "sql")["rows"] == 6
    assert (
        run("report", "skill_distribution", tables_dir, tmp_path / "report")["rows"]
        == 6
    )

    write_records_csv(tmp_path / "sites" / "a.csv", [make_record("e9", "New")])
    write_records_csv(tmp_path / "sites" / "b.csv", [], ["employee_id"])
    assert run("check-files", tmp_path / "sites", tmp_path / "checked") == {
        "status": "succeeded",
        "files": 2,
        "valid": 1,
    }
    assert (
        run("merge-files", tmp_path / "sites", processed_dir, tmp_path / "delivery")[
            "inserted"
        ]
        == 1
    )
    assert (
        run("sql", "TABLE t", tmp_path / "sql", "--table", f"t={processed_dir}")["rows"]
        == 22
    )
    assert run("fold", processed_dir, tmp_path / "fold")["rows"] == 22


def test_incremental_commands_process_uploads_and_edits(run, tmp_path):
    source_path = write_records_csv(
        tmp_path / "uploads" / "skills_data_20240331.csv", SAMPLE_RECORDS[:3]
    )
    edit = (
        1,
        datetime(2025, 1, 1),
        datetime(2025, 1, 1),
        "upsert",
        *make_record("e9", "New"),
    )
    write_rows(tmp_path / "feed" / "1.parquet", "skill_updates", [edit])

    assert (
        run("intake", tmp_path / "uploads", tmp_path / "landing")["upload_landing"] == 3
    )
    assert (
        run("refresh", tmp_path / "uploads", tmp_path / "history")["skills_history"]
        == 3
    )
    assert run("cluster-history", tmp_path / "history", tmp_path / "runs")["runs"] == 1
    assert run("intervals", tmp_path / "history", tmp_path / "intervals")["rows"] == 3
    reach_args = [
        "reach",
        tmp_path / "history",
        tmp_path / "sketches",
        tmp_path / "reach",
    ]
    assert run(*reach_args, "--date=2024-03-31")["num_skills"] == 2
    assert run(*reach_args, "--date=2024-06-30")["num_skills"] == 2
    assert run("audit", tmp_path / "uploads", tmp_path / "log")["upload_log"] == 1
    assert (
        run("upload-report", tmp_path / "uploads", tmp_path / "chain")["num_skills"]
        == 2
    )
    assert (
        run("activity", tmp_path / "feed", tmp_path / "activity")["update_activity"]
        == 1
    )
    run("etl", source_path, tmp_path / "processed")
    assert (
        run("edits", tmp_path / "processed", tmp_path / "feed", tmp_path / "edited")[
            "skills_data"
        ]
        == 4
    )


def test_uploads_are_archived_and_former_employees_are_purged(run, tmp_path):
    rows = [("s.csv", datetime(2025, 1, 1), *record) for record in SAMPLE_RECORDS]
    write_rows(tmp_path / "rows.parquet", "skill_uploads", rows)
    archived = run(
        "archive", tmp_path / "rows.parquet", tmp_path / "vault", "--compression=lz4"
    )
    restored = run("restore", tmp_path / "vault", tmp_path / "back")
    assert archived["records"] == restored["records"] == 21 and restored["files"] == {
        "restored": 1
    }

    write_records_csv(tmp_path / "in" / "s_20240331.csv", SAMPLE_RECORDS[:3])
    write_records_csv(tmp_path / "in" / "s_20240930.csv", [], ["employee_id"])
    run(
        "etl",
        write_records_csv(tmp_path / "in" / "s_20240630.csv", SAMPLE_RECORDS[:1]),
        tmp_path / "now",
    )
    assert run("refresh", tmp_path / "in", tmp_path / "history")["rejected_files"] == 1
    assert run("purge", tmp_path / "history", tmp_path / "now")["erased_rows"] == 1
    assert run("figures", tmp_path / "history", tmp_path / "figures")["rows"] == 3


def test_failed_command_reports_error(run, tmp_path):
    result = run("cluster", tmp_path / "nowhere", tmp_path / "results")
    assert result["status"] == "failed" and "PATH_NOT_FOUND" in result["error"]
