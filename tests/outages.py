"""Fault injection that simulates the effects of executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_INTERVAL_SECONDS = 0.01


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 3) -> Iterator[set[int]]:
    """Mark all existing shuffle output as lost during jobs whose ID is a multiple of ``every``.

    Running tasks then fail on their next fetch, and the scheduler recomputes the upstream stages.
    Yields a set that is updated with the IDs of the affected jobs.
    """
    sc = spark.sparkContext
    scala_sc = sc._jsc.sc()
    host = scala_sc.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(_POLL_INTERVAL_SECONDS):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if (
                target_job_ids := {
                    job_id for job_id in active_job_ids if job_id % every == 0
                }
                - affected_job_ids
            ):
                affected_job_ids.update(target_job_ids)
                scala_sc.dagScheduler().workerRemoved("worker", host, "lost for a test")

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()
