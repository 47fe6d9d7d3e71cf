"""Expensive operations keep shuffle volume and task size bounded and return correct results."""

import random
from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from skillatlas.jobs import archive
from skillatlas.jobs.retention import PurgeReport, purge_leavers
from skillatlas.operators import recommendations
from skillatlas.operators.backups import find_employee_backups
from skillatlas.operators.learning import find_routes_to_gaps
from skillatlas.plans import sizing
from skillatlas.schemas import RECORD_COLUMNS
from skillatlas.sources.tables import create_local_df
from skillatlas.streaming import history
from skillatlas.streaming.audit import UploadLog
from tests.builders import make_record, make_clean_df, csv_line, make_input_df
from tests.compare import assert_rows, collect_rows
from tests.effort import effort


def make_similar_employees(count: int) -> dict[str, set]:
    rng = random.Random(4)
    common = [f"C{n}" for n in range(9)]
    rare = [f"R{n}" for n in range(150)]
    return {
        f"e{n}": {
            *rng.sample(common, rng.randint(2, 6)),
            *rng.sample(rare, rng.randint(0, 2)),
        }
        for n in range(count)
    }


def test_exact_backups_do_not_shuffle_common_skill_pairs(spark, no_broadcast):
    employees = make_similar_employees(1_000)
    best_matches = {
        employee_id: max(
            (
                len(skills & other_skills) / len(skills | other_skills),
                len(skills & other_skills),
            )
            for other_id, other_skills in employees.items()
            if other_id != employee_id
        )
        for employee_id, skills in employees.items()
    }
    with effort(spark) as metrics:
        backups_df = find_employee_backups(make_clean_df(spark, employees), exact=True)
        assert_rows(
            backups_df.select("employee_id", "similarity", "shared_skills"),
            [
                (employee_id, *match)
                for employee_id, match in best_matches.items()
                if match[0] >= 0.6
            ],
        )
    assert metrics.rows_shuffled < 150 * len(employees)


def test_recommendations_shuffle_neighbour_lists_and_are_complete(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(recommendations, "BROAD_DEPTH", 40)
    rng = random.Random(5)
    skills = [f"S{n}" for n in range(50)]
    employees = {f"e{n}": set(rng.sample(skills, 30 if n else 44)) for n in range(200)}
    clean_df = make_clean_df(spark, employees)
    neighbours = sorted(
        collect_rows(recommendations.compute_skill_neighbours(clean_df)),
        key=lambda row: (-row[2], row[1]),
    )
    expected = []
    for employee_id, held_skills in employees.items():
        candidates = dict.fromkeys(
            dst
            for src, dst, _ in neighbours
            if src in held_skills and dst not in held_skills
        )
        expected += [
            (employee_id, rank, skill)
            for rank, skill in enumerate([*candidates][:5], 1)
        ]
    with effort(spark) as metrics:
        assert_rows(recommendations.recommend_skills(clean_df), expected)
    assert metrics.rows_shuffled < sum(
        len(held_skills) ** 2 for held_skills in employees.values()
    )


def test_approximate_backups_shuffle_each_band_at_most_once(spark, no_broadcast):
    employees = make_similar_employees(1_000)
    with effort(spark) as metrics:
        backups = collect_rows(find_employee_backups(make_clean_df(spark, employees)))
    assert len(backups) > 800 and metrics.rows_shuffled < 200 * len(employees)
    assert all(
        shared == len(employees[employee_id] & employees[backup_id])
        for employee_id, backup_id, shared, _ in backups
    )


def snapshots(spark, headcounts: dict[str, int], num_skills: int):
    rows = [
        (
            f"s_{day}.csv",
            datetime(2025, 1, 1),
            *make_record(f"e{employee}", f"S{skill}"),
        )
        for day, headcount in headcounts.items()
        for employee in range(headcount)
        for skill in range(num_skills)
    ]
    return make_input_df(spark, "skill_uploads", rows)


def test_ingest_and_purge_each_shuffle_rows_once(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 800)
    monkeypatch.setattr(history, "SAMPLE_STEP", 7)
    table = history.HistoryTable(spark, str(tmp_path))
    with effort(spark) as metrics:
        table.absorb(snapshots(spark, {"20240101": 51, "20240201": 50}, 40), 1)
    assert metrics.rows_shuffled < 1.1 * 101 * 40
    assert len(list(tmp_path.glob("history/*2024-01-01/*.parquet"))) == 3
    with effort(spark) as metrics:
        assert purge_leavers(table, make_clean_df(spark, {"e0": "A"})) == PurgeReport(
            40, 1
        )
    assert metrics.rows_shuffled < 1.5 * 51 * 40
    assert table.read().count() == 100 * 40


def test_full_archive_files_are_read_in_separate_partitions(spark, tmp_path):
    upload_dir = tmp_path / "files" / "none" / "upload=1"
    upload_dir.mkdir(parents=True)
    lines = map(csv_line, [RECORD_COLUMNS, *[make_record("e1", "x" * 50_000)] * 90])
    text = "\n".join(lines)
    for part in range(3):
        (upload_dir / f"part-{part}.csv").write_text(text)
    # Simulate having many more files than cores.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        _, rows_df = archive._read_files(spark, str(tmp_path))
        assert_rows(
            rows_df.groupBy(spark_partition_id()).count().select("count"), [(90,)] * 3
        )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_upload_log_counts_records_with_bounded_task_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    upload_log = UploadLog(spark, str(tmp_path))
    with effort(spark) as metrics:
        upload_log.absorb(snapshots(spark, {"20240101": 100}, 40), 1)
    assert metrics.rows_per_task <= 500
    assert_rows(
        upload_log.read().select("raw_rows", "clean_rows", "employees"),
        [(4_000, 4_000, 100)],
    )


def test_routes_outside_top_n_are_pruned_before_shuffle(spark, no_broadcast):
    starts = [f"S{n}" for n in range(200)]
    goals = [f"G{n}" for n in range(300)]
    edges = [(start, "HUB", 3, 9) for start in starts] + [
        ("HUB", goal, 3, 9) for goal in goals
    ]
    edge_schema = "from_skill string, to_skill string, employees int, could_have int"
    gaps = [(goal, 1_000 - n) for n, goal in enumerate(goals)]
    depths = dict.fromkeys(starts, 2) | {"S0": 300}
    with effort(spark) as metrics:
        routes_df = find_routes_to_gaps(
            create_local_df(spark, edges, edge_schema),
            create_local_df(spark, gaps, "skill string, gap bigint"),
            create_local_df(spark, list(depths.items()), "skill string, depth int"),
            max_steps=2,
        )
        assert_rows(
            routes_df.select("skill", "place", "goal"),
            [
                (start, n + 1, goals[n])
                for start in starts
                for n in range(depths[start])
            ],
        )
    assert metrics.rows_shuffled < len(starts) * len(goals) / 4
