"""Check reports against hand-computed results on small datasets with ties, nulls and empty strings."""

from datetime import date, datetime

import pytest

from skillatlas.queries import deliveries, gaps, history, profiles, records, topics
from skillatlas.schemas import RECORD_COLUMNS
from tests.builders import make_record, write_input_tables
from tests.compare import assert_rows

COMPANY_TABLES = {
    "skill_records": [
        make_record("e1", "Python", 4, "10"),
        make_record("e1", " python", 2, "3.9", " Ops ", "Anne"),
        make_record("e1", "SQL", 3, None),
        make_record("e2", "Python", 3, "4", "Lab"),
        make_record("e2", "Python", 3, None, "Lab"),
        ("e2", "Ann", "Lab", "Go", "guru", "5 yrs"),
        make_record("e3", "SQL", 1, "2", None),
        make_record("e3", " ", 4, "1", None),
        make_record(None, "Rust", 4),
        make_record("e3", "", 4, "1", ""),
    ],
    "skill_requirements": [
        ("python", 2, "Ops"),
        ("PYTHON", 1, "Lab"),
        ("sql", 2, "Ops"),
        ("rust", 3, "Ops"),
        ("rust", 3, "ops"),
        ("rust", None, "Lab"),
        ("ada", 1, None),
        ("cobol", 0, "Lab"),
        ("go", 1, ""),
        (None, 9, "Ops"),
    ],
    "skill_catalog": [
        ("python", 2),
        ("Python", 1),
        ("sql", 1),
        ("go", 7),
        ("ada", 1),
        (" ", None),
    ],
    "skill_groups": [(1, "Data"), (2, "Unused")],
    "analysis_requests": [
        (1, [" python", "PYTHON", None, ""], None),
        (2, ["sql", "Rust"], 0),
        (3, [], 2),
        (4, ["sql"], 1),
    ],
}

COMPANY_EXPECTED = {
    records.record_quality_report: [
        ("Ops", 4, 1, 0, 0, 1, 0, 1, 2),
        ("Lab", 3, 0, 0, 1, 1, 1, 1, 2),
        (None, 3, 1, 1, 0, 0, 0, 0, 2),
    ],
    records.conflicting_claims: [("e1", "PYTHON", 2, 2, 4, 3, 10)],
    records.employee_identity_conflicts: [("e1", ["Ann", "Anne"], ["Ops"], 3)],
    profiles.proficiency_distribution: [
        ("PYTHON", 0, 0, 1, 1, 0, 7.0),
        ("SQL", 1, 0, 1, 0, 0, 2.0),
        ("GO", 0, 1, 0, 0, 1, None),
        ("", 0, 0, 0, 1, 0, 1.0),
    ],
    profiles.team_composition: [
        ("Ops", "PYTHON", 1, 4.0, 1, 1.0),
        ("Ops", "SQL", 1, 3.0, 1, 1.0),
        ("Lab", "PYTHON", 1, 3.0, 1, 1.0),
        ("Lab", "GO", 1, 2.0, 1, 1.0),
        (None, "SQL", 1, 1.0, 1, 1.0),
        (None, "", 1, 4.0, 1, 1.0),
    ],
    profiles.employee_training_needs: [
        ("e1", "Ops", "Needs AWS Training", ["AWS"], ["AWS"]),
        ("e2", "Lab", "Needs AWS Training", ["AWS", "SQL"], ["AWS", "SQL"]),
        (
            "e3",
            None,
            "Needs Python Training",
            ["Python", "AWS", "SQL"],
            ["Python", "AWS"],
        ),
    ],
    gaps.missing_critical_skills: [("RUST", 6, 2), ("ADA", 1, 0)],
    gaps.department_gap_analysis: [
        ("Ops", "PYTHON", 2, 1, 1, 1, "Low"),
        ("Lab", "PYTHON", 1, 1, 1, 0, "Low"),
        ("Ops", "SQL", 2, 1, 1, 1, "Low"),
        ("Ops", "RUST", 3, 0, 0, 3, "Medium"),
        ("ops", "RUST", 3, 0, 0, 3, "Medium"),
        ("Lab", "COBOL", 0, 0, 0, 0, "Low"),
    ],
    gaps.redeployment_plan: [("e3", "SQL", None, "Ops", 1)],
    gaps.hire_or_train: [
        ("PYTHON", 3, 2, 0, 1, 0, 1),
        ("SQL", 2, 1, 1, 1, 1, 0),
        ("RUST", 6, 0, 0, 6, 0, 6),
        ("ADA", 1, 0, 0, 1, 0, 1),
        ("GO", 1, 0, 1, 1, 1, 0),
    ],
    gaps.key_person_risk: [("e1", ["SQL"], 1, 0)],
    gaps.cluster_gap_summary: [
        (1, "Data", 3, 0, 6, 2, "ADA"),
        (7, None, 1, 0, 1, 0, None),
        (None, None, 2, 1, 6, 6, "RUST"),
    ],
    gaps.threshold_coverage: [
        (1, "PYTHON", 3, 2, 0, 1),
        (2, "SQL", 0, 2, 0, 1),
        (2, "RUST", 0, 0, 0, 3),
        (4, "SQL", 1, 2, 0, 1),
    ],
    gaps.request_staffing_matches: [
        (1, 1, "e1", 4, 10, 2),
        (1, 2, "e2", 3, 4, 2),
        (4, 1, "e1", 3, 0, 2),
        (4, 2, "e3", 1, 2, 2),
    ],
    topics.cluster_members: [(1, "Data", 2, "PYTHON, SQL"), (7, None, 1, "GO")],
    topics.label_clusters: [(1, "PYTHON / SQL"), (7, "GO")],
    topics.dashboard_drilldown: [
        (False, "Ops", False, 1, 1, 2, 3.5),
        (False, "Lab", False, 1, 1, 1, 3.0),
        (False, "Lab", False, 7, 1, 1, 2.0),
        (False, None, False, 1, 1, 1, 1.0),
        (False, None, False, None, 1, 1, 4.0),
        (False, "Ops", True, None, 1, 2, 3.5),
        (False, "Lab", True, None, 1, 2, 2.5),
        (False, None, True, None, 1, 2, 2.5),
        (True, None, False, 1, 3, 2, 2.75),
        (True, None, False, 7, 1, 1, 2.0),
        (True, None, False, None, 1, 1, 4.0),
        (True, None, True, None, 3, 4, 17 / 6),
    ],
}

JANUARY = date(2024, 1, 31)
JUNE = date(2024, 6, 30)


def upload(snapshot_date: str, upload_day: int, *rows: tuple) -> list[tuple]:
    return [
        (f"s_{snapshot_date}.csv", datetime(2024, 7, upload_day), *row) for row in rows
    ]


# June is uploaded first and later replaced. March has no valid rows, so it produces no snapshot.
TWO_SNAPSHOT_TABLES = {
    "skill_uploads": [
        *upload("20240630", 1, make_record("gone", "Replaced")),
        *upload("20240331", 2, make_record(None, "Go")),
        *upload(
            "20240131",
            3,
            make_record("e1", "Go", 2),
            make_record("e1", "R", 4),
            make_record("e2", "Go", 3),
            make_record("e2", "R"),
        ),
        *upload(
            "20240630",
            4,
            make_record("e1", "go", 3, "5", None),
            make_record("e1", "C", 1, None, None),
            make_record("e3", "Go", 3),
        ),
    ],
    "skill_requirements": [("r", 5, None)],
}

TWO_SNAPSHOT_EXPECTED = {
    history.skill_trend: [
        (JANUARY, "GO", 2, 2.5, 1.0, None, None),
        (JUNE, "GO", 2, 3.0, 3.0, 0, 0.5),
        (JANUARY, "R", 2, 3.0, 1.0, None, None),
        (JUNE, "R", 0, None, None, -2, None),
        (JANUARY, "C", 0, None, None, None, None),
        (JUNE, "C", 1, 1.0, None, 1, None),
    ],
    history.gap_trend: [
        (JANUARY, "R", 5, 2, 3, "Medium", None),
        (JUNE, "R", 5, 0, 5, "High", 2),
    ],
    history.snapshot_changes: [
        (JUNE, JANUARY, "e1", "GO", "raised", 2, 3),
        (JUNE, JANUARY, "e1", "R", "removed", 4, None),
        (JUNE, JANUARY, "e1", "C", "added", None, 1),
        (JUNE, JANUARY, "e2", "GO", "removed", 3, None),
        (JUNE, JANUARY, "e2", "R", "removed", 2, None),
        (JUNE, JANUARY, "e3", "GO", "added", None, 3),
    ],
    history.proficiency_transitions: [
        (JUNE, 2, 3, 1, 1.0),
        (JUNE, 4, 0, 1, 1.0),
        (JUNE, 0, 1, 1, 1.0),
    ],
    history.department_turnover: [
        (JUNE, "Ops", 2, 1, 1, 1, 0, 1, 2),
        (JUNE, None, 0, 1, 0, 0, 1, 0, 0),
    ],
}

CSV_FILE_TABLES = {
    "skill_csv_lines": [
        ("a", 1, '﻿skill,"",n'),
        ("a", 2, "Go, 7 ,1"),
        ("a", 3, "  "),
        ("a", 4, 'x"y,1,1'),
        ("a", 5, ",-2"),
        ("a", 6, "NA,3,.5,surplus"),
        ("b", 4, ",".join(reversed(RECORD_COLUMNS))),
    ]
}
MISSING_COLUMNS = [name for name in RECORD_COLUMNS if name != "skill"]

CSV_FILE_EXPECTED = {
    deliveries.csv_format_check: [
        ("a", 4, ["skill", "", "n"], MISSING_COLUMNS, "Go, 7 ,1", 1, 1, 1, False),
        ("b", 0, list(reversed(RECORD_COLUMNS)), [], None, 0, 0, 0, True),
    ],
    deliveries.csv_type_inference: [
        ("a", 1, "skill", "string", 2, 1),
        ("a", 2, "", "bigint", 3, 0),
        ("a", 3, "n", "double", 2, 1),
        *[
            ("b", position, name, "string", 0, 0)
            for position, name in enumerate(reversed(RECORD_COLUMNS), 1)
        ],
    ],
}


def holding(
    headcount_by_skill: dict[str, int], department: str | None = "Ops"
) -> list[tuple]:
    return [
        make_record(f"{department}{n}", skill, department=department)
        for skill, count in headcount_by_skill.items()
        for n in range(count)
    ]


# A, B and C tie on lift, and D is below the minimum headcount. UP and ALSO UP tie on growth rate.
HEADCOUNT_TABLES = {
    "skill_records": holding({"A": 3, "B": 4, "C": 3, "D": 2, "E": 4})
    + holding({"E": 4}, None),
    "skill_uploads": [
        *upload(
            "20240131",
            1,
            *holding({"UP": 5, "ALSO UP": 10, "FLAT": 10, "GONE": 10, "SMALL": 1}),
        ),
        *upload(
            "20240630", 2, *holding({"UP": 10, "ALSO UP": 20, "FLAT": 10, "SMALL": 9})
        ),
    ],
}

HEADCOUNT_EXPECTED = {
    profiles.department_signature_skills: [
        ("Ops", 1, "B", 4, 2.0),
        ("Ops", 2, "A", 3, 2.0),
        ("Ops", 3, "C", 3, 2.0),
        ("Ops", 4, "E", 4, 1.0),
        (None, 1, "E", 4, 1.0),
    ],
    history.rising_and_fading_skills: [
        ("rising", 1, "ALSO UP", 10, 20, 1 / 3),
        ("rising", 2, "UP", 5, 10, 1 / 3),
        ("fading", 1, "GONE", 10, 0, -1.0),
    ],
}

EXAMPLES = [
    pytest.param(tables, report, rows, id=report.__name__)
    for tables, expected_by_report in [
        (COMPANY_TABLES, COMPANY_EXPECTED),
        (TWO_SNAPSHOT_TABLES, TWO_SNAPSHOT_EXPECTED),
        (CSV_FILE_TABLES, CSV_FILE_EXPECTED),
        (HEADCOUNT_TABLES, HEADCOUNT_EXPECTED),
    ]
    for report, rows in expected_by_report.items()
]


@pytest.mark.parametrize("tables, report, rows", EXAMPLES)
def test_report_returns_expected_rows(spark, tmp_path, tables, report, rows):
    assert_rows(report(spark, write_input_tables(tmp_path, **tables)), rows)
