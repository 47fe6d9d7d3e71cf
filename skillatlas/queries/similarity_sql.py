"""DuckDB SQL equivalents of the queries in ``similarity``, using all-pairs comparison."""

from skillatlas.queries.inputs_sql import CLEAN_CTE, PROFILE_CTE

_SKILL_PAIRS_CTE = f"""{PROFILE_CTE},
shared AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS both_count
    FROM clean a JOIN clean b ON a.employee_id = b.employee_id AND a.skill < b.skill
    GROUP BY ALL HAVING both_count >= 3
), pairs AS (
    SELECT shared.*, a.employee_count AS count_a, b.employee_count AS count_b
    FROM shared JOIN profile a ON a.skill = skill_a JOIN profile b ON b.skill = skill_b
)"""

COOCCURRENCE = f"""
WITH {_SKILL_PAIRS_CTE}
SELECT *, both_count / (count_a + count_b - both_count) AS jaccard,
    both_count * (SELECT count(DISTINCT employee_id) FROM clean) / (count_a * count_b) AS lift
FROM pairs"""

COMMUNITIES = f"""
WITH RECURSIVE {_SKILL_PAIRS_CTE},
links AS (
    SELECT unnest([skill_a, skill_b]) AS one, unnest([skill_b, skill_a]) AS other
    FROM pairs WHERE 4 * both_count >= count_a + count_b - both_count
), reach AS (
    SELECT skill, skill AS reached FROM profile
    UNION SELECT skill, other FROM reach JOIN links ON one = reached
)
SELECT skill, min(reached) AS community, count(*) AS community_size FROM reach GROUP BY skill"""

# DuckDB's edit distance is byte-based, so test for an edit at each position in the longer name.
SPELLING_VARIANTS = f"""
WITH {PROFILE_CTE},
names AS (SELECT skill, employee_count, length(skill) AS size FROM profile),
candidates AS (
    SELECT a.skill, a.employee_count,
        b.skill AS suggested_skill, b.employee_count AS suggested_count,
        a.size AS size_a, b.size AS size_b, unnest(range(greatest(a.size, b.size))) AS kept
    FROM names a JOIN names b
        ON b.size BETWEEN a.size - 1 AND a.size + 1 AND b.employee_count > a.employee_count
    WHERE a.size >= 5
        AND (left(a.skill, 2) = left(b.skill, 2) OR right(a.skill, 2) = right(b.skill, 2))
)
SELECT skill, employee_count, suggested_skill, suggested_count FROM candidates
WHERE left(skill, kept) = left(suggested_skill, kept)
    AND substr(skill, kept + 1 + (size_a >= size_b)::INTEGER)
        = substr(suggested_skill, kept + 1 + (size_b >= size_a)::INTEGER)
QUALIFY row_number() OVER (PARTITION BY skill ORDER BY suggested_count DESC, suggested_skill) = 1"""

BEST_BACKUPS = f"""
WITH {CLEAN_CTE},
held AS (SELECT employee_id, list(skill ORDER BY skill) AS skills FROM clean GROUP BY employee_id),
people AS (
    SELECT employee_id, len(skills) AS size, min(employee_id) OVER alike AS first,
        max(employee_id) OVER alike AS last
    FROM held WINDOW alike AS (PARTITION BY skills)
), shared AS (
    SELECT a.employee_id, b.employee_id AS backup_id, count(*) AS shared_skills
    FROM clean a JOIN clean b ON a.skill = b.skill AND a.employee_id <> b.employee_id GROUP BY ALL
)
SELECT a.employee_id, backup_id, shared_skills,
    shared_skills / (a.size + b.size - shared_skills) AS similarity
FROM shared JOIN people a USING (employee_id) JOIN people b ON b.employee_id = backup_id
WHERE similarity >= 0.6 AND backup_id = if(a.employee_id = b.first, b.last, b.first)
QUALIFY row_number() OVER (
    PARTITION BY a.employee_id ORDER BY similarity DESC, shared_skills DESC, backup_id DESC) = 1"""
