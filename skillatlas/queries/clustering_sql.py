"""DuckDB reference queries for the ``clustering`` reports that have a unique correct result."""

from skillatlas.queries.inputs_sql import (
    DISTANCE_EXPR,
    POINTS_CTE,
    PROFILE_CTE,
    rounded_mean_sql,
)

_TERM_WEIGHTS_CTE = r"""
words AS (
    SELECT skill, term, count(*) AS tf
    FROM (
        SELECT skill, unnest(regexp_extract_all(lower(skill), '[\pL\pN_]{2,}')) AS term FROM profile
    )
    GROUP BY ALL
), frequent AS (
    SELECT term, count(*) AS df FROM words GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 50
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index,
        ln((1 + (SELECT count(*) FROM profile)) / (1 + df)) + 1 AS idf
    FROM frequent
), weights AS (
    SELECT skill, term, term_index,
        tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY skill)) AS weight
    FROM words JOIN vocabulary USING (term)
)"""

UNSCALED_FEATURES = f"""
WITH {PROFILE_CTE}
SELECT skill, [employee_count::DOUBLE, avg_proficiency, avg_experience] AS features FROM profile"""

Z_SCORES = f"WITH {POINTS_CTE} SELECT * FROM points"

NAME_WEIGHTS = f"""
WITH {PROFILE_CTE}, {_TERM_WEIGHTS_CTE}
SELECT skill, term, term_index, coalesce(weight, 0) AS weight
FROM profile LEFT JOIN weights USING (skill)"""

COMBINED_FEATURES = f"""
WITH {POINTS_CTE}, {_TERM_WEIGHTS_CTE},
slots AS (
    SELECT skill, unnest((SELECT list(term_index) FROM vocabulary)) AS term_index FROM profile
), vectors AS (
    SELECT skill, list(coalesce(weight, 0) ORDER BY term_index) AS name_weights
    FROM slots LEFT JOIN weights USING (skill, term_index) GROUP BY skill
)
SELECT skill, [z_count, z_proficiency, z_experience] || coalesce(name_weights, []) AS features
FROM points LEFT JOIN vectors USING (skill)"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE {POINTS_CTE},
near AS (SELECT a.skill, b.skill AS other FROM points a JOIN points b ON {DISTANCE_EXPR} <= 0.5),
cores AS (SELECT skill FROM near GROUP BY skill HAVING count(*) >= 5),
near_core AS (SELECT * FROM near WHERE other IN (SELECT skill FROM cores)),
seeds AS (
    SELECT skill FROM near_core SEMI JOIN cores USING (skill)
    GROUP BY skill HAVING min(other) = skill
), reach AS (
    SELECT skill AS seed, skill FROM seeds
    UNION SELECT seed, other FROM reach JOIN near_core USING (skill)
), numbered AS (
    SELECT skill AS other, (dense_rank() OVER (ORDER BY min(seed)) - 1)::INTEGER AS cluster_id
    FROM reach GROUP BY skill
)
SELECT skill, coalesce(min(cluster_id), -1) AS cluster_id,
    CASE WHEN bool_or(other = skill) THEN 'core' WHEN count(other) > 0 THEN 'border' ELSE 'noise'
    END AS point_type
FROM points LEFT JOIN (near_core JOIN numbered USING (other)) USING (skill) GROUP BY skill"""

_NEAREST_CENTROID_EXPR = (
    "(list_distance(point, centre_1) < list_distance(point, centre_0) - 1e-12)::INTEGER"
)


def _centroid_sql(cluster_id: int) -> str:
    mean_exprs = ", ".join(
        f"avg(point[{dim}]) FILTER (cluster_id = {cluster_id})" for dim in range(1, 5)
    )
    return (
        f"if(bool_or(cluster_id = {cluster_id}), [{mean_exprs}], centre_{cluster_id})"
    )


EMPLOYEE_CLUSTER_PROFILE = f"""
WITH RECURSIVE
people AS (
    SELECT *, [coalesce(score, 0)::DOUBLE
               FOR score IN [python_score, aws_score, sql_score, ml_score]] AS point
    FROM employee_scores
), passes AS (
    SELECT 1 AS pass, [5, 4.5, 2.5, 4.5]::DOUBLE[] AS centre_0,
        [1.5, 1.5, 4.5, 1]::DOUBLE[] AS centre_1
    UNION ALL
    SELECT pass + 1, {_centroid_sql(0)} AS next_0, {_centroid_sql(1)} AS next_1
    FROM (SELECT *, {_NEAREST_CENTROID_EXPR} AS cluster_id FROM passes JOIN people ON pass < 300)
    GROUP BY pass, centre_0, centre_1 HAVING next_0 <> centre_0 OR next_1 <> centre_1
)
SELECT {_NEAREST_CENTROID_EXPR} AS cluster_id, count(*) AS employee_count,
    {rounded_mean_sql("python_score", 100)} AS avg_python, {rounded_mean_sql("aws_score", 100)} AS avg_aws,
    {rounded_mean_sql("sql_score", 100)} AS avg_sql
FROM people JOIN passes ON pass = (SELECT max(pass) FROM passes)
GROUP BY cluster_id ORDER BY cluster_id"""
