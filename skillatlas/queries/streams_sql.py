"""DuckDB SQL equivalents of the final ``streams`` tables, computed in batch over the full input."""

from skillatlas.queries.inputs_sql import (
    DATED_UPLOADS_CTE,
    GAPS_CTE,
    HISTORY_CTE,
    PROFILE_AGGREGATES,
    clean_records_sql,
    priority,
    scored,
    trim_sql,
)

_UPDATED_CTE = f"""{GAPS_CTE},
deciding AS (
    SELECT * FROM ({scored("skill_updates", "update_id", "changed_at", "action_type")})
    WHERE employee_id IS NOT NULL AND skill IS NOT NULL AND action_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, skill ORDER BY changed_at DESC, update_id DESC) = 1
), edited AS (
    SELECT *, NULL::BIGINT AS last_update_id
    FROM clean ANTI JOIN deciding USING (employee_id, skill)
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at, action_type), update_id
    FROM deciding WHERE action_type = 'upsert'
)"""

HISTORY_ROWS = f"WITH {HISTORY_CTE} SELECT * FROM history"

UPLOAD_LOG = f"""
WITH {DATED_UPLOADS_CTE},
arrivals AS (
    SELECT file_name, uploaded_at, snapshot_date, count(*) AS raw_rows FROM dated GROUP BY ALL
), kept AS (
    SELECT file_name, uploaded_at, count(*) AS clean_rows, count(DISTINCT employee_id) AS employees
    FROM ({clean_records_sql("skill_uploads", "file_name", "uploaded_at")}) GROUP BY ALL
)
SELECT this.*, coalesce(clean_rows, 0) AS clean_rows, coalesce(employees, 0) AS employees,
    CASE WHEN snapshot_date IS NULL THEN 'undated'
        WHEN EXISTS (FROM arrivals other WHERE other.snapshot_date = this.snapshot_date
            AND other.uploaded_at > this.uploaded_at) THEN 'replaced'
        WHEN EXISTS (FROM arrivals other WHERE other.snapshot_date > this.snapshot_date
            AND other.uploaded_at < this.uploaded_at) THEN 'late'
        ELSE 'on_time' END AS status
FROM arrivals this LEFT JOIN kept USING (file_name, uploaded_at)"""

UPDATED_ROWS = f"WITH {_UPDATED_CTE} SELECT * FROM edited"

UPDATED_PROFILE = (
    f"WITH {_UPDATED_CTE} SELECT skill, {PROFILE_AGGREGATES} FROM edited GROUP BY skill"
)

UPDATED_GAPS = f"""
WITH {_UPDATED_CTE},
staffed AS (
    SELECT skill, required, gap AS start_gap, priority AS start_priority,
        count(employee_id) AS "current"
    FROM gaps LEFT JOIN edited USING (skill) GROUP BY ALL
)
SELECT *, greatest(required - "current", 0) AS gap, {priority("gap")} AS priority,
    (gap >= 5 AND start_gap < 5) OR (gap >= 3 AND start_gap < 3) AS is_alert
FROM staffed"""

DAILY_ACTIVITY = f"""
SELECT changed_at::DATE AS activity_date, {trim_sql("department")} AS department,
    count(*) FILTER (action_type = 'upsert') AS upserts,
    count(*) FILTER (action_type = 'delete') AS deletes,
    count(*) FILTER (coalesce(action_type, '') NOT IN ('upsert', 'delete')) AS other_actions,
    count(DISTINCT nullif(employee_id, '')) AS employees,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM (SELECT DISTINCT ON (update_id) * FROM skill_updates) GROUP BY 1, 2"""
