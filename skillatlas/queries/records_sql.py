"""DuckDB SQL equivalents of the queries in ``records``."""

from skillatlas.queries.inputs_sql import (
    CLEAN_CTE,
    SCORE_EXPR,
    YEARS_EXPR,
    normalize_sql,
    scored,
    trim_sql,
)

_NORMALIZED_COLUMNS = f"""
    nullif(employee_id, '') AS employee_id, nullif(name, '') AS name,
    {trim_sql("department")} AS department, {normalize_sql("skill")} AS skill,
    {normalize_sql("proficiency")} AS proficiency, nullif(years_experience, '') AS years_experience"""

NORMALIZED_RECORDS = f"SELECT {_NORMALIZED_COLUMNS} FROM skill_records"

RECORDS_WITH_KEYS = (
    "SELECT * FROM skill_records WHERE employee_id <> '' AND skill <> ''"
)

SCORED_RECORDS = f"SELECT {_NORMALIZED_COLUMNS}, {SCORE_EXPR} AS proficiency_score FROM skill_records"

RECORDS_WITH_INTEGER_YEARS = (
    f"SELECT * REPLACE ({YEARS_EXPR} AS years_experience) FROM skill_records"
)

CLEAN_ROWS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

DATASET_SUMMARY = f"""
WITH {CLEAN_CTE}
SELECT count(*) AS n_records, 7 AS n_columns,
    ['employee_id', 'name', 'department', 'skill', 'proficiency', 'years_experience',
     'proficiency_score'] AS "columns"
FROM clean"""

QUALITY_REPORT = f"""
WITH {CLEAN_CTE},
raw AS (
    SELECT *, employee_id IS NOT NULL AND skill IS NOT NULL AS has_keys
    FROM ({scored("skill_records", "nullif(years_experience, '') AS years_text")})
), counts AS (
    SELECT department, count(*) AS raw_rows,
        count(*) FILTER (NOT has_keys) AS null_key_rows,
        count(*) FILTER (has_keys AND skill = '') AS blank_skill_rows,
        count(*) FILTER (has_keys AND coalesce(proficiency, '')
            NOT IN ('BEGINNER', 'INTERMEDIATE', 'ADVANCED', 'EXPERT')) AS defaulted_rows,
        count(*) FILTER (has_keys AND years_text IS NULL) AS missing_years_rows,
        count(*) FILTER (has_keys AND years_text IS NOT NULL AND years_experience IS NULL)
            AS unreadable_years_rows
    FROM raw GROUP BY department
), kept AS (
    SELECT *, (SELECT count(*) FROM clean
               WHERE clean.department IS NOT DISTINCT FROM counts.department) AS clean_rows
    FROM counts
)
SELECT * EXCLUDE (clean_rows), raw_rows - null_key_rows - clean_rows AS duplicate_rows, clean_rows
FROM kept"""

CONFLICTING_RECORDS = f"""
SELECT employee_id, skill, count(*) AS n_rows,
    min(proficiency_score) AS min_score, max(proficiency_score) AS max_score,
    min(years_experience) AS min_years, max(years_experience) AS max_years
FROM ({scored("skill_records")})
WHERE employee_id IS NOT NULL AND skill IS NOT NULL
GROUP BY employee_id, skill
HAVING count(DISTINCT proficiency_score) > 1 OR count(DISTINCT years_experience) > 1"""

IDENTITY_CONFLICTS = """
SELECT employee_id,
    list_sort(list_distinct(list(nullif(trim(name, ' '), '')))) AS names,
    list_sort(list_distinct(list(nullif(trim(department, ' '), '')))) AS departments,
    count(*) AS n_rows
FROM skill_records WHERE employee_id <> ''
GROUP BY employee_id HAVING len(names) > 1 OR len(departments) > 1"""

CLEAN_ROWS_PREVIEW = (
    f"WITH {CLEAN_CTE} SELECT * FROM clean ORDER BY employee_id, skill LIMIT 10"
)

FILTERED_RECORDS = f"""
WITH {CLEAN_CTE}
SELECT 1 AS filter_id, * FROM clean WHERE department = 'Insight Lab'
UNION ALL SELECT 2, * FROM clean WHERE skill = 'PYTHON'
UNION ALL SELECT 3, * FROM clean
    WHERE department = 'Core Platforms'
        AND (contains(skill, 'RÉ') OR contains(upper(name), 'RÉ'))"""
