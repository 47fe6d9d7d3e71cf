"""Check the physical plan properties that the library's performance at scale depends on."""

import re
from datetime import date

import pytest

from skillatlas.operators import changes, clusters, profiles, snapshots
from skillatlas.queries import deliveries, gaps, history, inputs, records, topics
from skillatlas.queries import profiles as profile_reports
from tests.effort import effort


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_formatted_plan(df) -> str:
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_formatted_plan(df))
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


def count_shuffles(df) -> int:
    return get_executed_plan(df).count("Exchange hashpartitioning")


def test_cleaning_uses_one_shuffle_with_partial_aggregation(spark, sample_dir):
    clean_df = inputs.clean(spark, sample_dir)
    assert count_shuffles(clean_df) == 1 and "partial_max" in get_executed_plan(
        clean_df
    )
    assert "IsNotNull(employee_id), IsNotNull(skill)" in get_formatted_plan(clean_df)


def test_reports_prune_unused_columns(spark, sample_dir):
    clean_df = inputs.clean(spark, sample_dir)
    profile_df = profiles.skill_profile(clean_df)
    assert get_scanned_columns(profile_df) == {
        "employee_id",
        "skill",
        "proficiency",
        "years_experience",
    }
    assert "Sort" not in get_executed_plan(profile_df)
    assert get_scanned_columns(profiles.count_holders(clean_df)) == {
        "employee_id",
        "skill",
    }


def test_change_log_uses_one_shuffle_and_no_sort(spark, sample_dir):
    change_log_df = changes.build_change_log(
        inputs.history_with_duplicates(spark, sample_dir)
    )
    assert count_shuffles(change_log_df) == 1 and "Sort" not in get_executed_plan(
        change_log_df
    )


def test_single_upload_filter_is_pushed_down_to_scan(spark, sample_dir):
    uploads_df = inputs.uploads(spark, sample_dir)
    latest_upload = snapshots.get_latest_non_empty_upload(uploads_df)
    assert list(latest_upload) == [date(2025, 6, 30)]
    plan = get_formatted_plan(snapshots.scan_snapshots(uploads_df, latest_upload))
    assert "StringEndsWith(file_name,_20250630.csv)" in plan


def test_cluster_labels_apply_top_n_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        clusters.label_clusters(inputs.curated_assignments(spark, sample_dir))
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


@pytest.mark.parametrize(
    "report",
    [
        records.record_quality_report,
        deliveries.csv_type_inference,
        profile_reports.skill_distribution,
        gaps.missing_skills_by_department,
        gaps.threshold_coverage,
        history.gap_trend,
        topics.dashboard_drilldown,
    ],
    ids=lambda report: report.__name__,
)
def test_plan_has_no_cross_join_or_python_udf(spark, odd_dir, report):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_executed_plan(report(spark, odd_dir))
    )


def test_snapshot_changes_scan_uploads_at_most_twice(spark, sample_dir):
    row_count = inputs.uploads(spark, sample_dir).count()
    with effort(spark) as metrics:
        history.snapshot_changes(spark, sample_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    assert metrics.rows_read <= 2 * row_count


def test_staffing_matches_scan_records_once_without_broadcast(
    spark, sample_dir, no_broadcast
):
    row_count = inputs.records(spark, sample_dir).count()
    with effort(spark) as metrics:
        gaps.request_staffing_matches(spark, sample_dir).collect()
    assert metrics.rows_read < 1.2 * row_count
