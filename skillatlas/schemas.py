"""Schemas of the input and output tables, as DDL strings."""

RECORD_COLUMNS = (
    "employee_id",
    "name",
    "department",
    "skill",
    "proficiency",
    "years_experience",
)
CLEAN_COLUMNS = (*RECORD_COLUMNS, "proficiency_score")
RECORD_KEY = ("employee_id", "skill")

RECORDS_SCHEMA = ", ".join(f"{column} string" for column in RECORD_COLUMNS)
UPLOADS_SCHEMA = f"file_name string, uploaded_at timestamp_ntz, {RECORDS_SCHEMA}"
UPDATES_SCHEMA = (
    "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, action_type string, "
    + RECORDS_SCHEMA
)

INPUT_SCHEMAS = {
    "skill_records": RECORDS_SCHEMA,
    "skill_uploads": UPLOADS_SCHEMA,
    "skill_updates": UPDATES_SCHEMA,
    "skill_csv_lines": "file_name string, line_no bigint, line_text string",
    "employee_scores": (
        "employee_id string, department string, "
        "python_score int, aws_score int, sql_score int, ml_score int"
    ),
    "skill_requirements": "skill string, required int, department string",
    "skill_catalog": "skill string, group_id bigint",
    "skill_groups": "group_id bigint, group_name string",
    "analysis_requests": "request_id bigint, skill_categories array<string>, threshold int",
}

CLEAN_SCHEMA = (
    "employee_id string, name string, department string, skill string, proficiency string, "
    "years_experience int, proficiency_score int"
)
HISTORY_SCHEMA = f"snapshot_date date, {CLEAN_SCHEMA}"
ERASED_TOTALS_SCHEMA = (
    "snapshot_date date, skill string, rows bigint, score_sum bigint, years_sum bigint, "
    "years_count bigint, uploaded_at timestamp_ntz"
)
PURGE_REPORT_SCHEMA = "erased_rows bigint, rewritten_dates int"
PROFILE_SCHEMA = (
    "skill string, employee_count bigint, avg_proficiency double, avg_experience double"
)
ASSIGNMENTS_SCHEMA = f"{PROFILE_SCHEMA}, cluster_id int"
CLUSTER_STATS_SCHEMA = (
    "cluster_id int, num_skills bigint, total_employees bigint, "
    "avg_cluster_proficiency double, avg_cluster_experience double"
)
CLUSTER_REPORT_SCHEMA = (
    "skill_cluster_id int, skill_name string, cluster_label string, "
    "employee_count bigint, avg_proficiency double"
)
RUN_SUMMARY_SCHEMA = (
    "timestamp string, num_clusters int, num_skills bigint, silhouette_score double"
)
GAPS_SCHEMA = (
    "skill string, required bigint, current bigint, gap bigint, priority string"
)

# Names that analysts use to query the published tables.
PROCESSED_TABLE = "skills_data"
WIDE_TABLE = "employee_skills"
CLUSTER_TABLE = "skill_clusters"
HISTORY_TABLE = "skills_history"
PROFILE_TABLE = "skill_profiles"
GAP_TABLE = "skill_gaps"
ACTIVITY_TABLE = "update_activity"
UPLOAD_LOG_TABLE = "upload_log"
LANDING_TABLE = "upload_landing"
