"""Collect read, shuffle and write metrics for the Spark jobs in a block, including checkpoints."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    rows_read: int = 0
    bytes_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_per_task: float = 0


@contextmanager
def effort(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield workload metrics that are populated when the ``with`` block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    metrics.jobs = len(jobs)
    # Spark evicts skipped stages early in long sessions. They did no work, so can be ignored.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(status_store.lastStageAttempt, retained_stage_ids):
        metrics.rows_read += stage.inputRecords()
        metrics.bytes_read += stage.inputBytes()
        metrics.rows_written += stage.outputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        rows_per_task = stage.shuffleReadRecords() / max(1, stage.numTasks())
        metrics.rows_per_task = max(metrics.rows_per_task, rows_per_task)
