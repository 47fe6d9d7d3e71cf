"""DuckDB SQL equivalents of the queries in ``profiles``."""

from skillatlas.queries.inputs_sql import (
    CLEAN_CTE,
    PROFILE_CTE,
    rounded_mean_sql,
    scored,
)

_TOTAL_EMPLOYEES = "(SELECT count(DISTINCT employee_id) FROM clean)"

_TEAMS_CTE = """
staff AS (SELECT department, count(DISTINCT employee_id) AS headcount FROM clean GROUP BY 1),
teams AS (
    SELECT clean.department, skill, count(*) AS holders, avg(proficiency_score) AS avg_proficiency,
        headcount, count(*) / headcount AS share
    FROM clean JOIN staff ON clean.department IS NOT DISTINCT FROM staff.department
    GROUP BY clean.department, skill, headcount
)"""

WIDE_CTE = """
wide AS (
    SELECT employee_id, min(department) AS department,
        max(proficiency_score) FILTER (skill = 'PYTHON') AS python_score,
        max(proficiency_score) FILTER (skill = 'AWS') AS aws_score,
        max(proficiency_score) FILTER (skill = 'SQL') AS sql_score,
        max(proficiency_score) FILTER (skill = 'ML') AS ml_score
    FROM clean GROUP BY employee_id
)"""

SKILL_PROFILE = f"WITH {PROFILE_CTE} SELECT * FROM profile"

PROFILE_BY_ROW_COUNT = f"""
SELECT skill, count(employee_id) AS employee_count, avg(proficiency_score) AS avg_proficiency,
    avg(years_experience) AS avg_experience
FROM ({scored("skill_records")}) WHERE skill IS NOT NULL GROUP BY skill"""

TOP_SKILLS = f"""
WITH {PROFILE_CTE}
SELECT row_number() OVER (ORDER BY employee_count DESC, skill)::INTEGER AS skill_rank, skill,
    employee_count, employee_count / {_TOTAL_EMPLOYEES} AS employee_share
FROM profile ORDER BY skill_rank LIMIT 10"""

PROFICIENCY_DISTRIBUTION = f"""
WITH {CLEAN_CTE}
SELECT skill, count(*) FILTER (proficiency_score = 1) AS beginners,
    count(*) FILTER (proficiency_score = 2) AS intermediates,
    count(*) FILTER (proficiency_score = 3) AS advanced,
    count(*) FILTER (proficiency_score = 4) AS experts,
    count(*) FILTER (proficiency_score = 2 AND proficiency IS DISTINCT FROM 'INTERMEDIATE')
        AS defaulted,
    median(years_experience::DOUBLE) AS median_years
FROM clean GROUP BY skill"""

TEAM_COMPOSITION = f"WITH {CLEAN_CTE}, {_TEAMS_CTE} SELECT * FROM teams"

SIGNATURE_SKILLS = f"""
WITH {PROFILE_CTE}, {_TEAMS_CTE}
SELECT department,
    row_number() OVER (
        PARTITION BY department ORDER BY holders / employee_count DESC, holders DESC, skill
    )::INTEGER AS skill_rank,
    skill, holders, share / (employee_count / {_TOTAL_EMPLOYEES}) AS lift
FROM teams JOIN profile USING (skill) WHERE holders >= 3 QUALIFY skill_rank <= 5"""

EMPLOYEE_MATRIX = f"WITH {CLEAN_CTE}, {WIDE_CTE} SELECT * FROM wide"

TRAINING_NEEDS = f"""
WITH {CLEAN_CTE}, {WIDE_CTE},
core AS (
    SELECT employee_id, department,
        list_zip(['Python', 'AWS', 'SQL'], [python_score, aws_score, sql_score]) AS scores
    FROM wide
), listed AS (
    SELECT employee_id, department,
        [entry[1] FOR entry IN scores IF coalesce(entry[2], 0) < 3] AS needs,
        [entry[1] FOR entry IN scores IF entry[2] IS NULL] AS missing
    FROM core
)
SELECT employee_id, department, 'Needs ' || needs[1] || ' Training' AS recommendation,
    needs, missing
FROM listed WHERE len(needs) > 0"""

TRAINING_RECOMMENDATION = """
SELECT employee_id, department, 'Needs ' || weak_in || ' Training' AS recommendation
FROM (
    SELECT *, ['Python', 'AWS', 'SQL'][
        list_position([python_score < 3, aws_score < 3, sql_score < 3], true)] AS weak_in
    FROM employee_scores
)
WHERE weak_in IS NOT NULL"""

DEPARTMENT_SUMMARY = """
SELECT department, count(DISTINCT employee_id) AS employee_count,
    avg(COLUMNS('(python|aws|sql)_score')) AS 'avg_\\1'
FROM employee_scores GROUP BY department ORDER BY employee_count DESC, department NULLS LAST"""

DEPARTMENT_HEATMAP = f"""
SELECT department, {rounded_mean_sql("python_score", 100)} AS python,
    {rounded_mean_sql("aws_score", 100)} AS aws, {rounded_mean_sql("sql_score", 100)} AS "sql",
    {rounded_mean_sql("ml_score", 100)} AS ml, count(*) AS employees
FROM employee_scores GROUP BY department ORDER BY employees DESC, department NULLS LAST"""
