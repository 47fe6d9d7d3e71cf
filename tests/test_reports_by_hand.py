"""Small test cases whose expected results can be verified by hand."""

from datetime import date, datetime

import pytest

from skillatlas.operators import assessments, changes, deliveries, gaps, staffing
from skillatlas.operators.snapshots import (
    build_history,
    get_latest_non_empty_upload,
    get_boundary_uploads,
)
from skillatlas.schemas import CLEAN_SCHEMA, RECORD_COLUMNS
from skillatlas.sources.tables import create_local_df
from tests.builders import make_record, make_clean_df, make_input_df
from tests.compare import assert_rows


def test_gaps_are_prioritized_and_sorted(spark):
    cases = {
        "A": (5, 0),
        "B": (8, 3),
        "C": (6, 2),
        "D": (7, 4),
        "E": (5, 3),
        "F": (1, 4),
    }
    clean_df = make_clean_df(
        spark,
        {
            f"e{n}": [s for s, (_, holder_count) in cases.items() if n < holder_count]
            for n in range(4)
        },
    )
    requirements_df = make_input_df(
        spark,
        "skill_requirements",
        [(f" {s.lower()}", n, None) for s, (n, _) in cases.items()],
    )
    assert_rows(
        gaps.build_gap_table(clean_df, requirements_df).orderBy(*gaps.gap_sort_order()),
        [
            ("A", 5, 0, 5, "High"),
            ("B", 8, 3, 5, "High"),
            ("C", 6, 2, 4, "Medium"),
            ("D", 7, 4, 3, "Medium"),
            ("E", 5, 3, 2, "Low"),
            ("F", 1, 4, 0, "Low"),
        ],
        in_order=True,
    )
    strict_df = gaps.build_gap_table(
        clean_df, requirements_df, min_score=3, high=8, medium=6
    ).where("skill < 'D'")
    assert_rows(
        strict_df,
        [("A", 5, 0, 5, "Low"), ("B", 8, 0, 8, "High"), ("C", 6, 0, 6, "Medium")],
    )


def test_learners_are_assigned_round_robin_by_mentor_rank(spark):
    learners = {f"l{n}": {"GO": 2} for n in range(3)} | {"alone": {"R": 1}}
    clean_df = make_clean_df(spark, learners | {"good": {"GO": 3}, "top": {"GO": 4}})
    requirements_df = make_input_df(
        spark, "skill_requirements", [("Go", 9, None), ("R", 1, None)]
    )
    assert_rows(
        gaps.mentor_matches(clean_df, requirements_df).select(
            "employee_id", "mentor_id", "mentor_load"
        ),
        [("l0", "top", 2), ("l1", "good", 1), ("l2", "top", 2), ("alone", None, None)],
    )


def test_misspellings_reduce_gap_once_per_employee(spark):
    employees = {
        "e1": ["SCALA"],
        "both": ["SCALA", "SCALS"],
        "twice": ["SCALS", "SCALLA"],
    }
    clean_df = make_clean_df(spark, employees | {"other": ["SCALE"]})
    requirements_df = make_input_df(
        spark, "skill_requirements", [("Scala", 7, None), ("Scale", 1, None)]
    )
    variants_df = create_local_df(
        spark,
        [(name, "SCALA") for name in ("SCALS", "SCALLA", "SCALE")],
        "skill string, suggested_skill string",
    )
    assert_rows(
        gaps.misspelled_gaps(clean_df, requirements_df, variants_df),
        [("SCALA", 7, 2, 5, "High", 1, 4, "Medium")],
    )


def test_missing_skills_with_high_department_cardinality(spark):
    rows = [
        (f"e{n}", None, f"D{n:04}", "GO" if n % 1024 else "R", None, 1, 2)
        for n in range(2_500)
    ]
    requirements_df = make_input_df(spark, "skill_requirements", [("Go", 1, None)])
    missing_df = gaps.missing_skills_by_department(
        create_local_df(spark, rows, CLEAN_SCHEMA), requirements_df
    )
    assert_rows(
        missing_df, [(name, "GO", 1, 2_497) for name in ("D0000", "D1024", "D2048")]
    )


def test_means_are_rounded_from_their_exact_value(spark):
    scores = {"up": [2] + [1] * 39, "down": [-2] + [-1] * 39, "none": [None]}
    rows = [
        ("e", name, score, 1, 1, 1)
        for name, values in scores.items()
        for score in values
    ]
    heatmap_df = assessments.department_heatmap(
        make_input_df(spark, "employee_scores", rows), ["Python"]
    )
    assert_rows(
        heatmap_df,
        [("down", -1.03, 40), ("up", 1.03, 40), ("none", None, 1)],
        in_order=True,
    )


def test_employee_matrix_supports_arbitrary_skill_names(spark):
    clean_df = make_clean_df(spark, {"e1": {"CI/CD": 4}, "e2": {"NODE.JS": 1, "GO": 3}})
    wide_df = assessments.build_employee_matrix(clean_df, ["CI/CD", "Node.js"], fill=0)
    assert wide_df.columns == [
        "employee_id",
        "department",
        "ci_cd_score",
        "node_js_score",
    ]
    assert_rows(
        assessments.add_training_recommendation(wide_df, ["CI/CD", "Node.js"]),
        [
            ("e1", "Ops", "Needs Node.js Training"),
            ("e2", "Ops", "Needs CI/CD Training"),
        ],
    )
    with pytest.raises(ValueError, match="share one column"):
        assessments.build_employee_matrix(clean_df, ["C#", "C++"])


def test_team_members_are_selected_greedily(spark):
    employees = {
        "e1": {"A": 3, "B": 3},
        "e2": {"A": 4, "B": 3, "C": 1},
        "e3": {"B": 3, "C": 3},
        "e4": {"C": 3},
        "e5": {"D": 2},
    }
    requests_df = make_input_df(
        spark, "analysis_requests", [(1, ["a", "b", "c", "d"], None), (2, ["z"], 1)]
    )
    assert_rows(
        staffing.form_teams(make_clean_df(spark, employees), requests_df),
        [(1, 1, "e2", ["A", "B"], 2), (1, 2, "e3", ["C"], 1)],
    )


def test_reappearing_skill_starts_new_validity_interval(spark):
    scores_by_month = {1: 2, 2: 2, 3: None, 4: 2, 5: 3}
    rows = [
        (f"s_20240{month}01.csv", datetime(2025, 1, 9 - month), *record)
        for month, score in scores_by_month.items()
        for record in [
            make_record("other", "R"),
            *([make_record("e1", "Go", score)] if score else []),
        ]
    ]
    uploads_df = make_input_df(spark, "skill_uploads", rows)
    intervals_df = changes.build_validity_intervals(build_history(uploads_df)).where(
        "employee_id = 'e1'"
    )
    assert_rows(
        intervals_df.select("valid_from", "valid_to", "proficiency_score"),
        [
            (date(2024, 1, 1), date(2024, 3, 1), 2),
            (date(2024, 4, 1), date(2024, 5, 1), 2),
            (date(2024, 5, 1), None, 3),
        ],
    )
    assert [
        changes.as_of(intervals_df, date(2024, month, 15)).count()
        for month in (2, 3, 9)
    ] == [1, 0, 1]
    assert get_latest_non_empty_upload(uploads_df) == {
        date(2024, 5, 1): datetime(2025, 1, 4)
    }


def test_csv_fields_are_parsed_strictly_regardless_of_line_length(spark):
    # Synthetic CSV lines, some intentionally malformed.
    lines = [
        "skill,name",
        '"a,""b""",""',
        '"' + 'x""' * 100_000 + '",' + "y," * 100_000,
        '12" Lathing,Ann',
        '"open,Ann',
        " \\N ,NA",
    ]
    lines_df = make_input_df(
        spark,
        "skill_csv_lines",
        [("f", line_no, line) for line_no, line in enumerate(lines)],
    )
    assert_rows(
        deliveries.parse_records(lines_df).select(
            "line_no", "skill", "name", "is_malformed"
        ),
        [
            (1, 'a,"b"', None, False),
            (2, 'x"' * 100_000, "y", False),
            (3, None, None, True),
            (4, None, None, True),
            (5, " \\N ", "NA", False),
        ],
    )


def test_each_quarantined_line_has_a_reason(spark):
    header = ",".join(RECORD_COLUMNS)
    files = {
        "good": [header, "e1,,,Go", 'e1,"x', header],
        "bad": ["employee_id,name,department,skill", "e1"],
    }
    rows = [
        (name, i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    missing_columns_reason = "missing columns: proficiency, years_experience"
    assert_rows(
        deliveries.triage(make_input_df(spark, "skill_csv_lines", rows)).select(
            "file_name", "line_no", "reason"
        ),
        [
            ("good", 2, None),
            ("good", 3, "malformed record"),
            ("good", 4, "repeated header"),
            ("bad", 1, missing_columns_reason),
            ("bad", 2, missing_columns_reason),
        ],
    )


def test_boundary_uploads_skip_dates_without_clean_rows(spark):
    uploaded_at = datetime(2025, 1, 1)
    employee_by_day = {1: None, 2: "e1", 3: "e1", 4: "e1", 5: ""}
    rows = [
        (f"s_2024010{day}.csv", uploaded_at, *make_record(employee_id, "Go"))
        for day, employee_id in employee_by_day.items()
    ]
    uploads_df = make_input_df(spark, "skill_uploads", rows)
    assert [
        day.day for day in get_boundary_uploads(uploads_df, oldest=1, newest=1)
    ] == [2, 4]
    assert [day.day for day in get_boundary_uploads(uploads_df, newest=9)] == [2, 3, 4]
