"""DuckDB SQL equivalents of the queries in ``history``."""

from skillatlas.queries.inputs_sql import (
    CLEAN_CTE,
    HISTORY_CTE,
    PROFILE_AGGREGATES,
    REQUIREMENTS_CTE,
    SNAPSHOTS_CTE,
    priority,
)
from skillatlas.schemas import RECORD_COLUMNS

_SKILL_WINDOW = "(PARTITION BY skill ORDER BY snapshot_date)"

_SNAPSHOT_DIFF_CTE = f"""{HISTORY_CTE},
earlier AS (
    SELECT next_date AS snapshot_date, employee_id, skill, department,
        proficiency_score AS old_score
    FROM history JOIN dates USING (snapshot_date) WHERE next_date IS NOT NULL
), later AS (
    SELECT snapshot_date, employee_id, skill, department, proficiency_score AS new_score
    FROM history JOIN dates USING (snapshot_date) WHERE previous_date IS NOT NULL
), compared AS (
    SELECT snapshot_date, employee_id, skill, old_score, new_score
    FROM earlier FULL JOIN later USING (snapshot_date, employee_id, skill)
)"""

SNAPSHOT_ROWS = f"""
WITH {SNAPSHOTS_CTE}
SELECT snapshot_date, {", ".join(f"nullif({column}, '') AS {column}" for column in RECORD_COLUMNS)}
FROM snapshots"""

SKILL_TREND = f"""
WITH {HISTORY_CTE},
grid AS (
    SELECT unnest((SELECT list(snapshot_date) FROM dates)) AS snapshot_date, skill
    FROM (SELECT DISTINCT skill FROM history)
), profiles AS (
    SELECT snapshot_date, skill, {PROFILE_AGGREGATES}
    FROM grid LEFT JOIN history USING (snapshot_date, skill) GROUP BY snapshot_date, skill
)
SELECT *, employee_count - lag(employee_count) OVER {_SKILL_WINDOW} AS count_change,
    avg_proficiency - lag(avg_proficiency) OVER {_SKILL_WINDOW} AS proficiency_change
FROM profiles"""

GAP_TREND = f"""
WITH {HISTORY_CTE}, {REQUIREMENTS_CTE},
grid AS (SELECT unnest((SELECT list(snapshot_date) FROM dates)) AS snapshot_date, * FROM totals),
gaps AS (
    SELECT snapshot_date, skill, required, count(employee_id) AS "current",
        greatest(required - "current", 0) AS gap
    FROM grid LEFT JOIN history USING (snapshot_date, skill) GROUP BY snapshot_date, skill, required
)
SELECT *, {priority("gap")} AS priority, gap - lag(gap) OVER {_SKILL_WINDOW} AS gap_change FROM gaps"""

RISING_AND_FADING = f"""
WITH {HISTORY_CTE},
counts AS (
    SELECT skill, count(*) FILTER (previous_date IS NULL) AS first_count,
        count(*) FILTER (next_date IS NULL) AS last_count
    FROM history JOIN dates USING (snapshot_date) GROUP BY skill
), movers AS (
    SELECT *, (last_count - first_count) / (last_count + first_count) AS growth,
        CASE WHEN last_count > first_count THEN 'rising' ELSE 'fading' END AS direction
    FROM counts WHERE greatest(first_count, last_count) >= 10 AND first_count <> last_count
)
SELECT direction,
    row_number() OVER (
        PARTITION BY direction ORDER BY abs(growth) DESC, abs(last_count - first_count) DESC, skill
    )::INTEGER AS skill_rank,
    skill, first_count, last_count, growth
FROM movers QUALIFY skill_rank <= 20"""

CHANGE_LOG = f"""
WITH {_SNAPSHOT_DIFF_CTE}
SELECT snapshot_date, previous_date, employee_id, skill,
    CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed'
        WHEN new_score > old_score THEN 'raised' ELSE 'lowered' END AS change_type,
    old_score, new_score
FROM compared JOIN dates USING (snapshot_date) WHERE old_score IS DISTINCT FROM new_score"""

VALIDITY_INTERVALS = f"""
WITH {HISTORY_CTE},
islands AS (
    SELECT *, date_no - row_number() OVER (
        PARTITION BY employee_id, skill, proficiency_score, department ORDER BY date_no) AS island
    FROM history JOIN dates USING (snapshot_date)
)
SELECT employee_id, skill, min(snapshot_date) AS valid_from,
    last(next_date ORDER BY date_no) AS valid_to, proficiency_score, department,
    valid_to IS NULL AS is_current
FROM islands GROUP BY employee_id, skill, proficiency_score, department, island"""

PROFICIENCY_TRANSITIONS = f"""
WITH {_SNAPSHOT_DIFF_CTE}
SELECT snapshot_date, coalesce(old_score, 0) AS from_score, coalesce(new_score, 0) AS to_score,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_score) AS share
FROM compared
SEMI JOIN earlier USING (snapshot_date, employee_id)
SEMI JOIN later USING (snapshot_date, employee_id)
GROUP BY snapshot_date, from_score, to_score"""

DEPARTMENT_TURNOVER = f"""
WITH {_SNAPSHOT_DIFF_CTE},
people AS (
    SELECT * FROM (
        SELECT snapshot_date, employee_id, min(department) AS was_in, count(*) AS had
        FROM earlier GROUP BY ALL
    ) FULL JOIN (
        SELECT snapshot_date, employee_id, min(department) AS is_in, count(*) AS has
        FROM later GROUP BY ALL
    ) USING (snapshot_date, employee_id)
), sides AS (
    SELECT *, was_in AS department, false AS is_later FROM people WHERE had IS NOT NULL
    UNION ALL SELECT *, is_in, true FROM people WHERE has IS NOT NULL
)
SELECT snapshot_date, department, count(*) FILTER (NOT is_later) AS previous_headcount,
    count(*) FILTER (is_later) AS headcount,
    count(*) FILTER (had IS NULL) AS joiners, count(*) FILTER (has IS NULL) AS leavers,
    count(had + has) FILTER (is_later AND was_in IS DISTINCT FROM is_in) AS moved_in,
    count(had + has) FILTER (NOT is_later AND was_in IS DISTINCT FROM is_in) AS moved_out,
    coalesce(sum(had) FILTER (has IS NULL), 0)::BIGINT AS skills_lost
FROM sides GROUP BY snapshot_date, department"""

NEXT_SKILLS = f"""
WITH {_SNAPSHOT_DIFF_CTE},
steps AS (
    SELECT earlier.skill AS from_skill, compared.skill AS to_skill,
        count(DISTINCT employee_id) AS employees
    FROM earlier JOIN compared USING (snapshot_date, employee_id)
    WHERE compared.old_score IS NULL GROUP BY ALL HAVING employees >= 3
)
SELECT from_skill,
    row_number() OVER (PARTITION BY from_skill ORDER BY employees DESC, to_skill)::INTEGER
        AS step_rank,
    to_skill, employees
FROM steps QUALIFY step_rank <= 3"""

_RETAINED_EMPLOYEES_CTE = f"""{HISTORY_CTE}, {CLEAN_CTE},
staying AS (
    SELECT employee_id FROM history JOIN dates USING (snapshot_date) WHERE next_date IS NULL
    UNION SELECT employee_id FROM clean
)"""

LEAVERS = f"""
WITH {_RETAINED_EMPLOYEES_CTE}
SELECT employee_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM history ANTI JOIN staying USING (employee_id) GROUP BY employee_id"""

FIGURES_WITHOUT_LEAVERS = f"""
WITH {_RETAINED_EMPLOYEES_CTE}
SELECT snapshot_date, skill, count(staying.employee_id) AS kept_rows,
    count(*) - kept_rows AS erased_rows,
    avg(proficiency_score) AS avg_proficiency, avg(years_experience) AS avg_experience
FROM history LEFT JOIN staying ON history.employee_id = staying.employee_id
GROUP BY snapshot_date, skill"""

RESTORED_UPLOADS = f"""
SELECT file_name, uploaded_at,
    ['gzip', 'bzip2', 'deflate', 'snappy', 'lz4', 'none'][
        (row_number() OVER (ORDER BY uploaded_at, file_name) - 1) % 6 + 1] AS compression,
    count(*) AS n_records,
    {" + ".join(f"count(nullif({column}, ''))" for column in RECORD_COLUMNS)} AS n_cells,
    sum(length(concat({", ".join(RECORD_COLUMNS)})))::BIGINT AS n_characters
FROM skill_uploads GROUP BY file_name, uploaded_at"""
