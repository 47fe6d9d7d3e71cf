"""Builders for small test input tables. All employees, skills and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, explode, lit, sequence

from skillatlas.operators.cleaning import clean_records
from skillatlas.schemas import CLEAN_SCHEMA, INPUT_SCHEMAS, RECORD_COLUMNS
from skillatlas.sources.tables import create_local_df

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
LEVEL_NAMES = ("Beginner", "Intermediate", "Advanced", "Expert")

_SKILLS = [
    *[
        "Python",
        " python ",
        "PYTHON",
        "Pythn",
        "Pythons",
        "Pithon",
        "SQL",
        "sql",
        "AWS",
        "ML",
        "R",
    ],
    *[
        "Maßband",
        "MASSBAND",
        'Say "hi", twice',
        '12" Lathing',
        "CI/CD",
        "Café Sales",
        "Cafe Sales",
    ],
    *[
        "帳簿 Audit",
        "帳簿 Audits",
        "😀 Design",
        "😁 Design",
        "ﬀ Type",
        "\tSQL",
        "SQL ",
        "NA",
    ],
    *[
        "Line\nBreak",
        "back\\slash",
        "Sales Sales B2B",
        "Résumé " * 300,
        "Résumé " * 300 + "x",
    ],
    *[None, "", "   "],
]
_DEPARTMENTS = [
    "Insight Lab",
    " Insight Lab ",
    "Core Platforms",
    "ops",
    "Ops",
    "研究",
    None,
    "",
    "  ",
]
_PROFICIENCIES = [*LEVEL_NAMES * 3, " expert ", "Expert\t", "guru", "3", None, "", " "]
_YEARS = [
    *map(str, range(12)),
    *[
        "3.7",
        "-3.7",
        ".5",
        ".",
        "+.",
        "5.",
        " 4 ",
        "\t6",
        "+",
        "1e1",
        "5 yrs",
        "５",
        "007",
        "1.2.3",
    ],
    *["-1", "99", "3000000000", None, "", " "],
]


def write_input_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def make_input_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, INPUT_SCHEMAS[name])


def make_record(
    employee_id, skill, score=2, years="1", department="Ops", name="Ann"
) -> tuple:
    """Build a raw skill record."""
    return (employee_id, name, department, skill, LEVEL_NAMES[score - 1], years)


def make_clean_df(spark: SparkSession, skills_by_employee: dict) -> DataFrame:
    """Build cleaned records from each employee's skill collection or skill-to-score mapping."""
    rows = [
        (
            employee_id,
            "Ann",
            "Ops",
            skill,
            None,
            1,
            skills[skill] if isinstance(skills, dict) else 2,
        )
        for employee_id, skills in skills_by_employee.items()
        for skill in skills
    ]
    return create_local_df(spark, rows, CLEAN_SCHEMA)


def csv_line(cells, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
    return buffer.getvalue()


def make_single_skill_df(spark: SparkSession, num_employees: int) -> DataFrame:
    """Build cleaned records for employees e0, e1, ..., all with the same skill and a score of 2."""
    ids = explode(sequence(lit(0), lit(num_employees - 1)))
    template_df = clean_records(
        make_input_df(spark, "skill_records", [make_record("e", "Go")])
    )
    numbered_df = template_df.withColumn("n", ids)
    return numbered_df.withColumn("employee_id", concat("employee_id", "n")).drop("n")


def write_records_csv(path: Path, records: list[tuple], header=RECORD_COLUMNS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{csv_line(row)}\n" for row in [header, *records]), encoding="utf-8"
    )
    return str(path)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, covering nulls, duplicates, ties and unusual strings."""
    rng = random.Random(seed)
    employee_ids = [f"e{i}" for i in range(40)] + ["E1", " e1", None, ""]
    rare_skills = [
        f"Tool{i % 9} {word}" for i, word in enumerate(["Basics", "Tuning"] * 15)
    ]

    def generate_record() -> tuple:
        return (
            rng.choice(employee_ids),
            rng.choice(
                ["Ann", "Ann", " Ann ", "Réa", "ANDRÉ", 'Bo "B", Jr', None, "", " "]
            ),
            rng.choice(_DEPARTMENTS),
            rng.choice(rng.choice([_SKILLS, _SKILLS[:10], rare_skills])),
            rng.choice(_PROFICIENCIES),
            rng.choice(_YEARS),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    outlier_records = [
        make_record("e1", "Only Mine", 4, None),
        make_record("e2", "Oldest", 3, "2147483647"),
        make_record("e2", "Oldest", 3, "-2147483648"),
        make_record("e3", "Oldest", 1, "-2147483648"),
    ]
    records = add_duplicates([generate_record() for _ in range(500)] + outlier_records)
    return {
        "skill_records": records,
        "skill_uploads": add_duplicates(
            _make_upload_rows(rng, generate_record, records)
        ),
        "skill_updates": add_duplicates(_make_update_rows(rng, generate_record)),
        "skill_csv_lines": _make_csv_lines(rng, generate_record),
        "employee_scores": add_duplicates(
            [
                (rng.choice(employee_ids), rng.choice(_DEPARTMENTS))
                + tuple(
                    rng.choice([1, 2, 3, 4, 5, 5, 0, 9, -2, None]) for _ in range(4)
                )
                for _ in range(150)
            ]
            + [("e1", "Unassessed", None, None, None, None)]
        ),
        "skill_requirements": add_duplicates(
            [
                (
                    rng.choice([*_SKILLS, *rare_skills, "Unheard Of"]),
                    rng.choice([None, -3, 0, 1, 4, 9, 30]),
                    rng.choice(_DEPARTMENTS),
                )
                for _ in range(90)
            ]
            + [
                ("Only Mine", 2, None),
                ("Nobody", 2147483647, "Ops"),
                ("nobody", 2147483647, ""),
            ]
        ),
        "skill_catalog": add_duplicates(
            [
                (skill, rng.choice([0, 1, 2, 3, 2**40, None]))
                for skill in _SKILLS + rare_skills[:20]
            ]
            + [("Only Mine", 77), ("Unheard Of", 5)]
        ),
        "skill_groups": [
            (0, "Code"),
            (1, None),
            (2, "Sales, Print"),
            (3, ""),
            (5, "Unused"),
        ],
        "analysis_requests": [
            (
                i,
                rng.choices(_SKILLS + rare_skills, k=i % 7),
                rng.choice([None, 0, 2, 3, 4, 5]),
            )
            for i in range(20)
        ]
        + [(20, None, 3), (21, ["Python", " python", "SQL"], 2), (22, [None, ""], 1)],
    }


def _make_upload_rows(
    rng: random.Random, generate_record, records: list[tuple]
) -> list[tuple]:
    uploads = [
        ("skills_20240131.csv", datetime(2024, 2, 1)),
        ("skills_20240229.csv", datetime(2024, 3, 1)),
        ("skills_20240229.csv", datetime(2024, 3, 2)),
        ("annex_20240229.csv", datetime(2024, 3, 2)),
        ("skills_20240430.csv", datetime(2024, 5, 1)),
        ("skills_20240331.csv", datetime(2024, 6, 1)),
        ("skills_20240531.csv", datetime(2024, 6, 1)),
        ("skills_00010101.csv", datetime(2024, 1, 1)),
        ("skills_20240630.csv", datetime(2024, 7, 1)),
        ("skills_20230229.csv", datetime(2024, 7, 2)),
        ("skills_00000101.csv", datetime(2024, 7, 3)),
        ("skills_20240731.CSV", datetime(2024, 8, 1)),
        ("skills20240731.csv", datetime(2024, 8, 1)),
        ("skills_20240731.csv\n", datetime(2024, 8, 1)),
    ]
    rows = [
        (*upload, *row)
        for upload in uploads
        for row in rng.sample(records, 200) + [generate_record() for _ in range(20)]
    ]
    # Supersede the latest snapshot with an upload that is empty after cleaning.
    return rows + [
        ("skills_20240630.csv", datetime(2024, 7, 9), *make_record(None, "SQL"))
    ]


def _make_update_rows(rng: random.Random, generate_record) -> list[tuple]:
    delays = [timedelta(seconds=s) for s in (-5, 1, 86_400, 86_400.000001, 900_000)]
    rows = []
    for update_id in rng.sample(range(-5, 1000), 400):
        changed_at = datetime(2025, 3, 28) + timedelta(hours=rng.randrange(0, 120, 6))
        action = rng.choice(
            ["upsert"] * 6 + ["delete"] * 4 + ["viewed", "Upsert", None]
        )
        rows.append(
            (
                update_id,
                changed_at,
                changed_at + rng.choice(delays),
                action,
                *generate_record(),
            )
        )
    return rows


def _make_csv_lines(rng: random.Random, generate_record) -> list[tuple]:
    def make_data_lines(columns, quote_all=False) -> list[str]:
        records = [dict(zip(RECORD_COLUMNS, generate_record())) for _ in range(25)]
        lines = [
            csv_line([row.get(column, "7") for column in columns], quote_all)
            for row in records
        ]
        return [line for line in lines if "\n" not in line]

    header = csv_line(RECORD_COLUMNS)
    reversed_columns = RECORD_COLUMNS[::-1]
    malformed_lines = [
        'e1,"Ann,Ops,SQL,Expert,1',
        'e1,A"n,Ops,SQL,Expert,1',
        '"e1"x,Ann',
        ' "e1",Ann',
        '"""',
    ]
    irregular_lines = [
        "",
        "   ",
        "\t",
        ",",
        '""',
        "e1,Ann",
        "e1,Ann,Ops,Go,Expert,1,x,y",
        header,
    ]
    files = {
        "plain.csv": [
            header,
            *make_data_lines(RECORD_COLUMNS),
            *malformed_lines,
            *irregular_lines,
        ],
        "quoted.csv": [
            "﻿" + csv_line(reversed_columns, True),
            *make_data_lines(reversed_columns, True),
            csv_line(reversed_columns),
        ],
        "extra.csv": [
            f"{header},skill,,n",
            *make_data_lines([*RECORD_COLUMNS, "x", "y", "z"]),
        ],
        "lacking.csv": [
            "employee_id,Name, skill,skill",
            *make_data_lines(RECORD_COLUMNS[:4]),
        ],
        "only_header.csv": [header],
        "only_bad_header.csv": ["employee_id"],
        "broken_header.csv": ['employee_id,"name', *make_data_lines(RECORD_COLUMNS)],
        "blank_header.csv": ["", header],
        "types.csv": [
            "a,b,c,d,e,f",
            f"1, +2 ,{'9' * 18},.5,.,1",
            f"-1,2E-3,{'9' * 19},5.,1,NaN",
            "1",
        ],
    }
    lines = [
        (name, 3 + 2 * i, text)
        for name, texts in files.items()
        for i, text in enumerate(texts)
    ]
    return rng.sample(lines, len(lines))
