from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skillatlas.functions.fields import date_in_file_name, whole_years
from skillatlas.operators.browsing import RecordFilter, filter_records, preview
from skillatlas.operators.cleaning import (
    clean_records,
    normalize_text,
    score_proficiency,
    normalize_and_score,
)
from skillatlas.operators.profiles import (
    parse_metrics,
    skill_profile,
    skill_profile_by_rows,
)
from skillatlas.sources.tables import create_local_df
from tests.builders import make_record, make_input_df
from tests.compare import assert_rows, assert_same_rows, collect_rows

# Synthetic records with common data quality issues.
DIRTY_RECORDS = [
    ("e1", "A", " Ops ", " python ", "expert", "5"),
    ("e1", "A", "Ops", "PYTHON", "Beginner", "9"),
    ("e2", "B", "Ops", "Python", "guru", "3.7"),
    ("e2", "B", "Ops", "sql", "", "abc"),
    ("e3", "C", "ops", "SQL", " advanced ", "-1"),
    ("", "D", "Ops", "Go", "Expert", "2"),
    ("e4", "E", "Lab", None, "Expert", "2"),
    ("e5", "F", None, "  ", "Beginner", "1"),
    ("e6", "G", "Lab", "R", "Expert", None),
]

YEARS_PARSING_CASES = {
    **{"5": 5, " 5 ": 5, "5.": 5, "+4": 4, "\t6\n": 6, "\x0b7": 7, "0" * 30 + "8": 8},
    **{
        "3.7": 3,
        "-3.7": -3,
        "2.99999999999999999999": 2,
        ".5": 0,
        ".": 0,
        "-.": 0,
        "-0.5": 0,
    },
    **{"2147483647.9": 2147483647, "-2147483648": -2147483648, "2147483648": None},
    **dict.fromkeys(
        [
            "1e2",
            "abc",
            "",
            " ",
            "+",
            "5 yrs",
            "- 5",
            "1.2.3",
            "５",
            "\x1c5",
            "\xa05",
            None,
        ]
    ),
}

FILE_DATE_CASES = {
    "skills_data_20240229.csv": date(2024, 2, 29),
    "_00010101.csv": date(1, 1, 1),
    **dict.fromkeys(
        ["a_20230229.csv", "a_00000101.csv", "a_20240101.CSV", "a20240101.csv"]
    ),
    **dict.fromkeys(
        ["a_120240101.csv", "a_20240101.csv\n", "a_20240101xcsv", "final.csv"]
    ),
}


def test_dirty_records_are_cleaned_and_profiled(spark):
    clean_df = clean_records(make_input_df(spark, "skill_records", DIRTY_RECORDS))
    assert_rows(
        clean_df,
        [
            ("e1", "A", "Ops", "PYTHON", "EXPERT", 5, 4),
            ("e2", "B", "Ops", "PYTHON", "GURU", 3, 2),
            ("e2", "B", "Ops", "SQL", None, None, 2),
            ("e3", "C", "ops", "SQL", "ADVANCED", -1, 3),
            ("e5", "F", None, "", "BEGINNER", 1, 1),
            ("e6", "G", "Lab", "R", "EXPERT", None, 4),
        ],
    )
    assert_rows(
        skill_profile(clean_df),
        [
            ("", 1, 1.0, 1.0),
            ("PYTHON", 2, 3.0, 4.0),
            ("R", 1, 4.0, None),
            ("SQL", 2, 2.5, -1.0),
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parse, cases",
    [(whole_years, YEARS_PARSING_CASES), (date_in_file_name, FILE_DATE_CASES)],
)
def test_field_parsing_is_independent_of_ansi_mode(spark, setting, ansi, parse, cases):
    texts_df = create_local_df(spark, [(text,) for text in cases], "text string")
    with setting("spark.sql.ansi.enabled", ansi):
        assert dict(collect_rows(texts_df.select("text", parse("text")))) == cases


def test_deduplication_breaks_ties_deterministically(spark):
    duplicate_groups = {
        "score": [make_record("e", "score", 3, "1"), make_record("e", "score", 2, "9")],
        "years": [
            make_record("e", "years", 2, "-2147483648", "Z"),
            make_record("e", "years", 2, None, "A"),
        ],
        "department": [
            make_record("e", "department", department="Z", name="Z"),
            make_record("e", "department", department=None),
        ],
        "name": [
            make_record("e", "name", name="Z"),
            make_record("e", "name", name="a"),
            make_record("e", "name", name=None),
        ],
    }
    input_df = make_input_df(
        spark,
        "skill_records",
        [row for rows in duplicate_groups.values() for row in rows],
    )
    expected_df = make_input_df(
        spark, "skill_records", [rows[0] for rows in duplicate_groups.values()]
    )
    assert_rows(clean_records(input_df), collect_rows(normalize_and_score(expected_df)))


def test_score_proficiency_accepts_custom_scale(spark):
    records_df = normalize_text(
        make_input_df(spark, "skill_records", DIRTY_RECORDS[:3])
    )
    scored_df = score_proficiency(records_df, {"GURU": 10, "EXPERT": 5}, default=0)
    assert_rows(scored_df.select("proficiency_score"), [(5,), (0,), (10,)])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["e1", "e2", "", None]),
            st.sampled_from(["Ann", "Bo", None]),
            st.sampled_from(["Ops", " Lab", None]),
            st.sampled_from(["go", " Go ", "ß", "ss", None]),
            st.sampled_from(["Expert", "beginner", "x", None]),
            st.sampled_from(list(YEARS_PARSING_CASES)),
        ),
        max_size=30,
    )
)
def test_cleaning_is_idempotent_and_ignores_row_order_and_duplicates(spark, rows):
    clean_df = clean_records(make_input_df(spark, "skill_records", rows))
    clean_rows = collect_rows(clean_df)
    assert len({(row[0], row[3]) for row in clean_rows}) == len(clean_rows)
    assert all(1 <= row[6] <= 4 for row in clean_rows)
    assert_rows(
        clean_records(make_input_df(spark, "skill_records", rows[::-1] * 2)), clean_rows
    )
    string_years_df = clean_df.withColumn(
        "years_experience", col("years_experience").cast("string")
    )
    assert_rows(clean_records(string_years_df.drop("proficiency_score")), clean_rows)
    assert_same_rows(
        collect_rows(skill_profile_by_rows(clean_df)),
        collect_rows(skill_profile(clean_df)),
    )


def test_parse_metrics_allows_empty_values_and_rejects_non_numeric_values(spark):
    schema = "skill string, employee_count string, avg_proficiency string, avg_experience string"
    assert_rows(
        parse_metrics(create_local_df(spark, [("A", "3", "2.5", "")], schema)),
        [("A", 3, 2.5, None)],
    )
    for invalid_value in ("many", "NaN"):
        with pytest.raises(Exception, match="avg_proficiency is not a number"):
            parse_metrics(
                create_local_df(spark, [("A", "3", invalid_value, "1")], schema)
            ).collect()


def test_filters_combine_and_search_matches_literal_text(spark):
    rows = [
        make_record("e1", "C++", name="René"),
        make_record("e2", "C", name=None, department=None),
        make_record("e3", "R%"),
    ]
    clean_df = clean_records(make_input_df(spark, "skill_records", rows))

    def get_matching_ids(**conditions) -> list[str]:
        return sorted(
            row.employee_id
            for row in filter_records(clean_df, RecordFilter(**conditions)).collect()
        )

    assert get_matching_ids() == ["e1", "e2", "e3"]
    assert get_matching_ids(department="Ops") == ["e1", "e3"]
    assert get_matching_ids(skill=" c ") == ["e2"]
    assert get_matching_ids(search="%") == ["e3"]
    assert get_matching_ids(department="Ops", search="né") == ["e1"]
    assert preview(clean_df, 2).count() == 2
