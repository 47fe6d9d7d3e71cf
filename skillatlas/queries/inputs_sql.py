"""The shared datasets in DuckDB SQL, as common table expressions over the input tables."""


def trim_sql(expr: str) -> str:
    return f"trim(nullif({expr}, ''), ' ')"


def normalize_sql(expr: str) -> str:
    """Build SQL that trims and uppercases ``expr``.

    DuckDB maps case one-to-one, so characters that uppercase to two letters are replaced first.
    """
    expr = trim_sql(expr)
    for char in "ßﬀﬁﬂ":
        expr = f"replace({expr}, '{char}', '{char.upper()}')"
    return f"upper({expr})"


def priority(gap: str) -> str:
    return (
        f"CASE WHEN {gap} >= 5 THEN 'High' WHEN {gap} >= 3 THEN 'Medium' ELSE 'Low' END"
    )


def rounded_mean_sql(column: str, scale_factor: int) -> str:
    """Build SQL for the mean rounded to the nearest 1 / ``scale_factor``.

    Uses integer arithmetic and rounds half away from zero.
    """
    total = f"sum({column})"
    count = f"count({column})"
    scaled_abs_mean = f"(2 * {scale_factor} * abs({total}) + {count}) // (2 * {count})"
    return f"(sign({total}) * ({scaled_abs_mean}) / {scale_factor})::DOUBLE"


SCORE_EXPR = f"""
    CASE {normalize_sql("proficiency")}
        WHEN 'BEGINNER' THEN 1 WHEN 'ADVANCED' THEN 3 WHEN 'EXPERT' THEN 4 ELSE 2
    END"""

YEARS_EXPR = r"""
    CASE WHEN regexp_full_match(years_experience, '[\s\v]*[+-]?([0-9]+|[0-9]*\.[0-9]*)[\s\v]*')
        THEN try_cast(
            regexp_extract(years_experience, '-') || '0'
                || regexp_extract(years_experience, '^[^0-9.]*([0-9]*)', 1)
            AS INTEGER)
    END"""


def scored(source: str, *extra_columns: str) -> str:
    return f"""
    SELECT {"".join(f"{column}, " for column in extra_columns)}
        nullif(employee_id, '') AS employee_id, nullif(name, '') AS name,
        {trim_sql("department")} AS department, {normalize_sql("skill")} AS skill,
        {normalize_sql("proficiency")} AS proficiency, {YEARS_EXPR} AS years_experience,
        {SCORE_EXPR} AS proficiency_score
    FROM {source}"""


def clean_records_sql(source: str, *extra_keys: str) -> str:
    return f"""
    SELECT * FROM ({scored(source, *extra_keys)})
    WHERE employee_id IS NOT NULL AND skill IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {", ".join([*extra_keys, "employee_id", "skill"])}
        ORDER BY proficiency_score DESC, years_experience DESC NULLS LAST,
            department NULLS LAST, name NULLS LAST, proficiency NULLS LAST) = 1"""


PROFILE_AGGREGATES = """
    count(DISTINCT employee_id) AS employee_count,
    avg(proficiency_score) AS avg_proficiency, avg(years_experience) AS avg_experience"""

CLEAN_CTE = f"clean AS ({clean_records_sql('skill_records')})"

PROFILE_CTE = f"{CLEAN_CTE}, profile AS (SELECT skill, {PROFILE_AGGREGATES} FROM clean GROUP BY skill)"

LABELS_CTE = f"""
labels AS (
    SELECT {normalize_sql("skill")} AS skill, min(group_id) AS cluster_id
    FROM skill_catalog WHERE skill <> '' AND group_id IS NOT NULL GROUP BY 1
)"""

REQUIREMENTS_CTE = f"""
needs AS (
    SELECT {normalize_sql("skill")} AS skill, required, {trim_sql("department")} AS department
    FROM skill_requirements WHERE skill <> '' AND required IS NOT NULL
), totals AS (SELECT skill, sum(required)::BIGINT AS required FROM needs GROUP BY skill)"""

GAPS_CTE = f"""{PROFILE_CTE}, {REQUIREMENTS_CTE},
gaps AS (
    SELECT skill, required, coalesce(employee_count, 0) AS "current",
        greatest(required - "current", 0) AS gap, {priority("gap")} AS priority
    FROM totals LEFT JOIN profile USING (skill)
)"""

DATED_UPLOADS_CTE = r"""
dated AS (
    SELECT *, CASE WHEN NOT regexp_matches(file_name, '_0000[0-9]{4}\.csv$') THEN
        try_strptime(regexp_extract(file_name, '_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE
    END AS snapshot_date
    FROM skill_uploads
)"""

SNAPSHOTS_CTE = f"""{DATED_UPLOADS_CTE},
snapshots AS (
    SELECT * FROM dated WHERE snapshot_date IS NOT NULL
    QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY snapshot_date)
)"""

HISTORY_CTE = f"""{SNAPSHOTS_CTE},
history AS ({clean_records_sql("snapshots", "snapshot_date")}),
dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER by_date AS previous_date,
        lead(snapshot_date) OVER by_date AS next_date, row_number() OVER by_date AS date_no
    FROM (SELECT DISTINCT snapshot_date FROM history)
    WINDOW by_date AS (ORDER BY snapshot_date)
)"""


def z_score(column: str) -> str:
    score = f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    is_constant = f"min({column}) OVER () = max({column}) OVER ()"
    return f"CASE WHEN {is_constant} OR abs({score}) <= 1e-9 THEN 0.0 ELSE {score} END"


POINTS_CTE = f"""{PROFILE_CTE},
filled AS (
    SELECT *, coalesce(avg_experience, avg(avg_experience) OVER (), 0) AS experience FROM profile
), points AS (
    SELECT skill, {z_score("employee_count")} AS z_count,
        {z_score("avg_proficiency")} AS z_proficiency, {z_score("experience")} AS z_experience,
        avg_experience IS NULL AS is_imputed
    FROM filled
)"""

DISTANCE_EXPR = """
    list_distance([a.z_count, a.z_proficiency, a.z_experience],
                  [b.z_count, b.z_proficiency, b.z_experience])"""
