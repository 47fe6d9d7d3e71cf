"""Reports return the same rows when shuffle files are lost during execution."""

import time

import pytest

from skillatlas.queries import clustering, gaps, history, similarity, streams
from tests.bare_workers import assert_runs_without_package_on_workers
from tests.compare import assert_rows, collect_rows
from tests.outages import losing_shuffles


def test_shuffle_file_loss_triggers_stage_recomputation(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    def delay_batches(batches):
        time.sleep(0.5)
        yield from batches

    shuffled_df = (
        spark.range(100).mapInArrow(count_rows, "id long").repartition(32, "id")
    )
    with losing_shuffles(spark, every=1):
        rows = shuffled_df.mapInArrow(delay_batches, "id long").collect()
    assert sorted(row.id for row in rows) == list(range(100))
    assert rows_computed.value > 100


@pytest.mark.parametrize(
    "report",
    [
        gaps.training_candidates,
        similarity.skill_communities,
        streams.incremental_refresh,
        history.leaver_purge,
        clustering.employee_skill_segments,
    ],
)
def test_shuffle_file_loss_does_not_change_results(
    spark, odd_dir, no_broadcast, report
):
    baseline_rows = collect_rows(report(spark, odd_dir))
    with losing_shuffles(spark) as injected_failures:
        assert_rows(report(spark, odd_dir), baseline_rows)
    assert injected_failures and baseline_rows


def test_reports_run_without_package_on_executors(tmp_path, odd_dir):
    reports = ("silhouette_margins", "employee_skill_segments")
    assert_runs_without_package_on_workers(
        tmp_path, odd_dir, clustering.__name__, *reports
    )
