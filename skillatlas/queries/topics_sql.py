"""DuckDB SQL equivalents of the ``topics`` queries."""

from skillatlas.queries.inputs_sql import (
    CLEAN_CTE,
    DISTANCE_EXPR,
    LABELS_CTE,
    POINTS_CTE,
    PROFILE_CTE,
    rounded_mean_sql,
)
from skillatlas.queries.profiles_sql import WIDE_CTE

_ASSIGNMENTS_CTE = f"""{PROFILE_CTE}, {LABELS_CTE},
assigned AS (SELECT * FROM profile JOIN labels USING (skill)),
leaders AS (
    SELECT cluster_id, count(*) AS size, list(skill ORDER BY employee_count DESC, skill) AS skills,
        array_to_string(skills[:3], ' / ') AS cluster_label
    FROM assigned GROUP BY cluster_id
)"""

CURATED_ASSIGNMENTS = f"WITH {_ASSIGNMENTS_CTE} SELECT * FROM assigned"

CLUSTER_STATS = f"""
WITH {_ASSIGNMENTS_CTE}
SELECT cluster_id, count(*) AS num_skills, sum(employee_count)::BIGINT AS total_employees,
    avg(avg_proficiency) AS avg_cluster_proficiency, avg(avg_experience) AS avg_cluster_experience
FROM assigned GROUP BY cluster_id"""

CLUSTER_LABELS = (
    f"WITH {_ASSIGNMENTS_CTE} SELECT cluster_id, cluster_label FROM leaders"
)

CLUSTER_REPORT = f"""
WITH {_ASSIGNMENTS_CTE}
SELECT cluster_id AS skill_cluster_id, skill AS skill_name, cluster_label, employee_count,
    avg_proficiency
FROM assigned JOIN leaders USING (cluster_id)"""

CLUSTER_MEMBERS = f"""
WITH {_ASSIGNMENTS_CTE}
SELECT cluster_id, group_name AS name, size AS "value",
    array_to_string(list_sort(skills[:4]), ', ') AS skills
FROM leaders LEFT JOIN skill_groups ON group_id = cluster_id"""

KPI_TILES = f"""
WITH {CLEAN_CTE}, {LABELS_CTE}
SELECT count(DISTINCT skill) AS total_skills, count(DISTINCT cluster_id) AS total_clusters,
    count(DISTINCT employee_id) AS total_employees,
    {rounded_mean_sql("proficiency_score", 10)} AS avg_proficiency
FROM clean LEFT JOIN labels USING (skill)"""

DRILLDOWN = f"""
WITH {CLEAN_CTE}, {LABELS_CTE}
SELECT grouping(department) = 1 AS all_departments, department,
    grouping(cluster_id) = 1 AS all_clusters, cluster_id,
    count(DISTINCT employee_id) AS total_employees, count(DISTINCT skill) AS total_skills,
    avg(proficiency_score) AS avg_proficiency
FROM clean LEFT JOIN labels USING (skill)
GROUP BY CUBE (department, cluster_id) HAVING count(*) > 0"""

PYTHON_AMONG_EXPERTS = f"""
WITH {_ASSIGNMENTS_CTE}, {WIDE_CTE}
SELECT cluster_id AS skill_cluster_id, cluster_label, count(*) AS experts,
    avg(python_score) AS avg_python
FROM (
    SELECT DISTINCT cluster_id, employee_id
    FROM clean JOIN labels USING (skill) WHERE proficiency_score = 4
) JOIN wide USING (employee_id) JOIN leaders USING (cluster_id)
GROUP BY cluster_id, cluster_label"""

SILHOUETTES = f"""
WITH {POINTS_CTE}, {LABELS_CTE},
placed AS (SELECT * FROM points JOIN labels USING (skill)),
to_clusters AS (
    SELECT a.skill, a.cluster_id = b.cluster_id AS is_own, avg({DISTANCE_EXPR}) AS distance
    FROM placed a JOIN placed b ON a.skill <> b.skill GROUP BY a.skill, a.cluster_id, b.cluster_id
), sides AS (
    SELECT skill, cluster_id, min(distance) FILTER (is_own) AS own,
        min(distance) FILTER (NOT is_own) AS nearest
    FROM placed LEFT JOIN to_clusters USING (skill) GROUP BY skill, cluster_id
)
SELECT skill, cluster_id,
    CASE WHEN nearest IS NOT NULL
        THEN coalesce((nearest - own) / nullif(greatest(own, nearest), 0), 0) END AS silhouette,
    avg(silhouette) OVER () AS mean_silhouette
FROM sides"""
