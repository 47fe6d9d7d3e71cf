"""DuckDB SQL equivalents of the queries in ``gaps``."""

from skillatlas.queries.inputs_sql import (
    CLEAN_CTE,
    GAPS_CTE,
    LABELS_CTE,
    REQUIREMENTS_CTE,
    normalize_sql,
    priority,
)
from skillatlas.queries.similarity_sql import SPELLING_VARIANTS

_SHORTAGES_CTE = f"""{CLEAN_CTE}, {REQUIREMENTS_CTE},
shortages AS (
    SELECT skill, required, count(*) FILTER (proficiency_score >= 3) AS qualified,
        count(*) FILTER (proficiency_score < 3) AS trainable, required - qualified AS shortfall,
        least(shortfall, trainable) AS to_train, shortfall - to_train AS to_hire
    FROM totals LEFT JOIN clean USING (skill)
    GROUP BY skill, required HAVING shortfall > 0
)"""

_REQUESTED_SKILLS_CTE = f"""{CLEAN_CTE},
asked AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_skills FROM (
        SELECT DISTINCT request_id, coalesce(threshold, 3) AS threshold,
            {normalize_sql("entry")} AS skill
        FROM (SELECT *, unnest(skill_categories) AS entry FROM analysis_requests) WHERE entry <> ''
    )
)"""

GAP_TABLE = f'WITH {GAPS_CTE} SELECT * FROM gaps ORDER BY gap DESC, "current", skill'

MISSING_CRITICAL_SKILLS = f"""
WITH {CLEAN_CTE}, {REQUIREMENTS_CTE}
SELECT skill, sum(required)::BIGINT AS required, count(DISTINCT department) AS departments
FROM needs ANTI JOIN clean USING (skill) GROUP BY skill HAVING sum(required) > 0"""

MISSING_SKILLS_BY_DEPARTMENT = f"""
WITH {GAPS_CTE}
SELECT department, skill, required, "current" AS holders_elsewhere
FROM (
    SELECT *, unnest((SELECT list_distinct(list(department)) FROM clean)) AS department
    FROM gaps WHERE required > 0
) ANTI JOIN clean USING (department, skill)"""

DEPARTMENT_GAPS = f"""
WITH {CLEAN_CTE}, {REQUIREMENTS_CTE},
own AS (
    SELECT department, skill, sum(required)::BIGINT AS required
    FROM needs WHERE department IS NOT NULL GROUP BY ALL
), staffed AS (
    SELECT own.department, skill, required,
        count(*) FILTER (clean.department = own.department) AS "current",
        count(employee_id) - "current" AS holders_elsewhere
    FROM own LEFT JOIN clean USING (skill) GROUP BY own.department, skill, required
)
SELECT *, greatest(required - "current", 0) AS gap, {priority("gap")} AS priority FROM staffed"""

HIRE_OR_TRAIN = f"WITH {_SHORTAGES_CTE} SELECT * FROM shortages"

TRAINING_CANDIDATES = f"""
WITH {_SHORTAGES_CTE}
SELECT skill,
    row_number() OVER (
        PARTITION BY skill
        ORDER BY proficiency_score DESC, years_experience DESC NULLS LAST, employee_id
    )::INTEGER AS candidate_rank,
    employee_id, department, proficiency_score, years_experience
FROM clean JOIN shortages USING (skill) WHERE proficiency_score < 3
QUALIFY candidate_rank <= to_train"""

MENTOR_MATCHES = f"""
WITH learners AS ({TRAINING_CANDIDATES}), {CLEAN_CTE},
mentors AS (
    SELECT skill AS taught, employee_id AS mentor_id, department AS mentor_department,
        proficiency_score AS mentor_score, count(*) OVER (PARTITION BY skill) AS qualified,
        row_number() OVER (
            PARTITION BY skill
            ORDER BY proficiency_score DESC, years_experience DESC NULLS LAST, employee_id
        ) AS turn
    FROM clean WHERE proficiency_score >= 3
)
SELECT skill, candidate_rank, employee_id, department, mentor_id, mentor_department, mentor_score,
    nullif(count(mentor_id) OVER (PARTITION BY skill, mentor_id), 0) AS mentor_load
FROM learners LEFT JOIN mentors ON taught = skill AND turn = (candidate_rank - 1) % qualified + 1"""

MISSPELLED_GAPS = f"""
WITH variants AS ({SPELLING_VARIANTS}), {GAPS_CTE},
hidden AS (
    SELECT employee_id, suggested_skill AS skill
    FROM clean JOIN variants USING (skill) ANTI JOIN gaps USING (skill)
    EXCEPT SELECT employee_id, skill FROM clean
)
SELECT *, greatest(gap - hidden_holders, 0) AS corrected_gap,
    {priority("corrected_gap")} AS corrected_priority
FROM gaps JOIN (SELECT skill, count(*) AS hidden_holders FROM hidden GROUP BY skill) USING (skill)
WHERE gap > 0"""

KEY_PEOPLE = f"""
WITH {GAPS_CTE},
sole AS (
    SELECT employee_id, skill, "current" FROM clean JOIN gaps USING (skill)
    WHERE required > 0 AND proficiency_score >= 3 QUALIFY count(*) OVER (PARTITION BY skill) = 1
)
SELECT employee_id, list(skill ORDER BY skill) AS skills, count(*) AS n_skills,
    count(*) FILTER ("current" = 1) AS n_without_understudy
FROM sole GROUP BY employee_id"""

GAPS_BY_CLUSTER = f"""
WITH {GAPS_CTE}, {LABELS_CTE}
SELECT cluster_id, group_name AS name, count(*) AS required_skills,
    count(*) FILTER (priority = 'High') AS high_priority_skills,
    sum(required)::BIGINT AS total_required, sum(gap)::BIGINT AS total_gap,
    first(skill ORDER BY gap DESC, skill) FILTER (gap > 0) AS widest_gap_skill
FROM gaps LEFT JOIN labels USING (skill) LEFT JOIN skill_groups ON group_id = cluster_id
GROUP BY cluster_id, group_name"""

THRESHOLD_COVERAGE = f"""
WITH {_REQUESTED_SKILLS_CTE}
SELECT request_id, skill, threshold,
    count(*) FILTER (proficiency_score >= threshold) AS at_or_above,
    count(*) FILTER (proficiency_score < threshold) AS below_threshold,
    (SELECT count(DISTINCT employee_id) FROM clean) - count(employee_id) AS without_skill
FROM asked LEFT JOIN clean USING (skill) GROUP BY request_id, skill, threshold"""

STAFFING_MATCHES = f"""
WITH {_REQUESTED_SKILLS_CTE},
matches AS (
    SELECT request_id, employee_id, sum(proficiency_score)::BIGINT AS total_score,
        sum(coalesce(years_experience, 0))::BIGINT AS total_years
    FROM asked JOIN clean USING (skill) WHERE proficiency_score >= threshold
    GROUP BY request_id, employee_id, n_skills HAVING count(*) = n_skills
)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY total_score DESC, total_years DESC, employee_id
    )::INTEGER AS match_rank,
    employee_id, total_score, total_years, count(*) OVER (PARTITION BY request_id) AS n_matches
FROM matches QUALIFY match_rank <= 10"""

GREEDY_TEAMS = f"""
WITH RECURSIVE {_REQUESTED_SKILLS_CTE},
covers AS (
    SELECT request_id, employee_id, skill, proficiency_score
    FROM asked JOIN clean USING (skill) WHERE proficiency_score >= threshold
), picks AS (
    SELECT request_id, 0 AS pick_no, NULL::VARCHAR AS employee_id,
        []::VARCHAR[] AS covered_skills, list(skill) AS still_open
    FROM asked GROUP BY request_id
    UNION ALL
    SELECT request_id, pick_no + 1, employee_id, offer,
        [skill FOR skill IN still_open IF NOT list_contains(offer, skill)]
    FROM (
        SELECT request_id, pick_no, still_open, covers.employee_id,
            list_sort(list(skill)) AS offer, sum(proficiency_score) AS total
        FROM picks JOIN covers USING (request_id) WHERE list_contains(still_open, skill)
        GROUP BY request_id, pick_no, still_open, covers.employee_id
    )
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY len(offer) DESC, total DESC, employee_id) = 1
)
SELECT request_id, pick_no, employee_id, covered_skills, len(still_open)::INTEGER AS remaining
FROM picks WHERE pick_no > 0"""
