"""Verify that every deterministic report matches its reference SQL query run in DuckDB."""

import pytest

from skillatlas.queries import (
    clustering,
    clustering_sql,
    deliveries,
    deliveries_sql,
    gaps,
    gaps_sql,
    history,
    history_sql,
    profiles,
    profiles_sql,
    records,
    records_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_REPORT = {
    records.normalize_text: records_sql.NORMALIZED_RECORDS,
    records.drop_null_keys: records_sql.RECORDS_WITH_KEYS,
    records.proficiency_score: records_sql.SCORED_RECORDS,
    records.years_to_int: records_sql.RECORDS_WITH_INTEGER_YEARS,
    records.dedup_employee_skill: records_sql.CLEAN_ROWS,
    records.dataset_summary: records_sql.DATASET_SUMMARY,
    records.record_quality_report: records_sql.QUALITY_REPORT,
    records.conflicting_claims: records_sql.CONFLICTING_RECORDS,
    records.employee_identity_conflicts: records_sql.IDENTITY_CONFLICTS,
    records.preview_rows: records_sql.CLEAN_ROWS_PREVIEW,
    records.filter_records: records_sql.FILTERED_RECORDS,
    deliveries.csv_scan_raw: deliveries_sql.DELIVERED_RECORDS,
    deliveries.csv_format_check: deliveries_sql.FORMAT_CHECK,
    deliveries.csv_type_inference: deliveries_sql.INFERRED_TYPES,
    deliveries.csv_drop_upsert: deliveries_sql.TABLE_AFTER_DELIVERY,
    profiles.skill_profile: profiles_sql.SKILL_PROFILE,
    profiles.skill_profile_rows: profiles_sql.PROFILE_BY_ROW_COUNT,
    profiles.skill_distribution: profiles_sql.TOP_SKILLS,
    profiles.proficiency_distribution: profiles_sql.PROFICIENCY_DISTRIBUTION,
    profiles.team_composition: profiles_sql.TEAM_COMPOSITION,
    profiles.department_signature_skills: profiles_sql.SIGNATURE_SKILLS,
    profiles.employee_matrix: profiles_sql.EMPLOYEE_MATRIX,
    profiles.employee_training_needs: profiles_sql.TRAINING_NEEDS,
    profiles.training_recommendation: profiles_sql.TRAINING_RECOMMENDATION,
    profiles.department_summary: profiles_sql.DEPARTMENT_SUMMARY,
    profiles.department_heatmap: profiles_sql.DEPARTMENT_HEATMAP,
    gaps.gap_analysis: gaps_sql.GAP_TABLE,
    gaps.missing_critical_skills: gaps_sql.MISSING_CRITICAL_SKILLS,
    gaps.missing_skills_by_department: gaps_sql.MISSING_SKILLS_BY_DEPARTMENT,
    gaps.department_gap_analysis: gaps_sql.DEPARTMENT_GAPS,
    gaps.hire_or_train: gaps_sql.HIRE_OR_TRAIN,
    gaps.training_candidates: gaps_sql.TRAINING_CANDIDATES,
    gaps.mentor_matches: gaps_sql.MENTOR_MATCHES,
    gaps.misspelled_gaps: gaps_sql.MISSPELLED_GAPS,
    gaps.key_person_risk: gaps_sql.KEY_PEOPLE,
    gaps.cluster_gap_summary: gaps_sql.GAPS_BY_CLUSTER,
    gaps.threshold_coverage: gaps_sql.THRESHOLD_COVERAGE,
    gaps.request_staffing_matches: gaps_sql.STAFFING_MATCHES,
    gaps.team_formation: gaps_sql.GREEDY_TEAMS,
    history.snapshot_scan: history_sql.SNAPSHOT_ROWS,
    history.skill_trend: history_sql.SKILL_TREND,
    history.gap_trend: history_sql.GAP_TREND,
    history.rising_and_fading_skills: history_sql.RISING_AND_FADING,
    history.snapshot_changes: history_sql.CHANGE_LOG,
    history.skill_history_intervals: history_sql.VALIDITY_INTERVALS,
    history.proficiency_transitions: history_sql.PROFICIENCY_TRANSITIONS,
    history.department_turnover: history_sql.DEPARTMENT_TURNOVER,
    history.next_skill_paths: history_sql.NEXT_SKILLS,
    history.leaver_preview: history_sql.LEAVERS,
    history.leaver_purge: history_sql.FIGURES_WITHOUT_LEAVERS,
    history.upload_archive_restore: history_sql.RESTORED_UPLOADS,
    topics.attach_clusters: topics_sql.CURATED_ASSIGNMENTS,
    topics.cluster_stats: topics_sql.CLUSTER_STATS,
    topics.label_clusters: topics_sql.CLUSTER_LABELS,
    topics.cluster_report: topics_sql.CLUSTER_REPORT,
    topics.cluster_members: topics_sql.CLUSTER_MEMBERS,
    topics.dashboard_publish: topics_sql.KPI_TILES,
    topics.dashboard_drilldown: topics_sql.DRILLDOWN,
    topics.adhoc_sql_query: topics_sql.PYTHON_AMONG_EXPERTS,
    topics.silhouette_scores: topics_sql.SILHOUETTES,
    similarity.skill_cooccurrence: similarity_sql.COOCCURRENCE,
    similarity.skill_communities: similarity_sql.COMMUNITIES,
    similarity.skill_spelling_variants: similarity_sql.SPELLING_VARIANTS,
    similarity.employee_backups: similarity_sql.BEST_BACKUPS,
    clustering.assemble_features: clustering_sql.UNSCALED_FEATURES,
    clustering.standardized_features: clustering_sql.Z_SCORES,
    clustering.skill_name_tfidf: clustering_sql.NAME_WEIGHTS,
    clustering.combined_features: clustering_sql.COMBINED_FEATURES,
    clustering.dbscan_skills: clustering_sql.DENSITY_CLUSTERS,
    clustering.employee_cluster_profile: clustering_sql.EMPLOYEE_CLUSTER_PROFILE,
    streams.incremental_refresh: streams_sql.HISTORY_ROWS,
    streams.stream_upload_audit: streams_sql.UPLOAD_LOG,
    streams.stream_skill_upserts: streams_sql.UPDATED_ROWS,
    streams.stream_skill_profile: streams_sql.UPDATED_PROFILE,
    streams.stream_gap_monitor: streams_sql.UPDATED_GAPS,
    streams.stream_update_activity: streams_sql.DAILY_ACTIVITY,
}

# Reports that also guarantee row order.
ORDERED_REPORTS = {
    records.preview_rows,
    profiles.skill_distribution,
    profiles.department_summary,
    profiles.department_heatmap,
    gaps.gap_analysis,
    clustering.employee_cluster_profile,
}

parametrize_reports = pytest.mark.parametrize(
    "report", SQL_BY_REPORT, ids=lambda report: report.__name__
)


def assert_report_matches_sql(spark, report, data_dir: str) -> None:
    assert_matches_sql(
        report(spark, data_dir),
        data_dir,
        SQL_BY_REPORT[report],
        report in ORDERED_REPORTS,
    )


@parametrize_reports
def test_matches_sql_on_sample_data(spark, sample_dir, report):
    assert_report_matches_sql(spark, report, sample_dir)


@parametrize_reports
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_dir, as_if_large, report
):
    assert_report_matches_sql(spark, report, odd_dir)


@parametrize_reports
def test_matches_sql_on_empty_input(spark, empty_dir, report):
    assert_report_matches_sql(spark, report, empty_dir)
