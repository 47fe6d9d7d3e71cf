"""Clustering job: cluster the skills, select k by silhouette score and store each run's results."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skillatlas import schemas
from skillatlas.clustering.points import Points
from skillatlas.clustering.scaling import standardize
from skillatlas.clustering.selection import choose_by_silhouette
from skillatlas.functions.fields import format_compact_date
from skillatlas.operators.clusters import cluster_stats, run_summary
from skillatlas.operators.profiles import METRIC_TYPES, skill_profile
from skillatlas.operators.snapshots import snapshot_date_in, get_snapshot_dates
from skillatlas.plans.lineage import materialize, materialize_as_table
from skillatlas.sources.folders import list_complete_folders
from skillatlas.sources.tables import create_local_df
from skillatlas.sources.text_files import read_csv, read_json, write_csv, write_json

log = logging.getLogger(__name__)

STAMP_FORMAT = "%Y%m%d_%H%M%S"

# Folder name prefixes for a run's three outputs. Each is followed by the run timestamp.
_ASSIGNMENTS_PREFIX = "skill_clusters_"
_STATS_PREFIX = "cluster_stats_"
_SUMMARY_PREFIX = "clustering_summary_"


@dataclass(frozen=True)
class ClusteringRun:
    timestamp: str
    num_clusters: int
    num_skills: int
    silhouette_score: float | None


@dataclass(frozen=True)
class Results:
    """A folder of clustering run results. Each run's summary is written last as a commit marker."""

    spark: SparkSession
    path: str

    def stamps(self) -> list[str]:
        """Return the timestamps of completed runs, oldest first."""
        return list_complete_folders(self.spark, self.path, _SUMMARY_PREFIX)

    def free_stamp(self) -> str:
        """Return the current UTC timestamp, incremented until no completed run uses it."""
        run_time = datetime.now(UTC)
        existing_stamps = set(self.stamps())
        while run_time.strftime(STAMP_FORMAT) in existing_stamps:
            run_time += timedelta(seconds=1)
        return run_time.strftime(STAMP_FORMAT)

    def write(
        self, assignments: DataFrame, score: float | None, stamp: str
    ) -> ClusteringRun:
        write_csv(
            assignments.select("skill", *METRIC_TYPES, "cluster_id"),
            self._folder(_ASSIGNMENTS_PREFIX, stamp),
        )
        write_csv(
            cluster_stats(self.assignments(stamp)), self._folder(_STATS_PREFIX, stamp)
        )
        summary = run_summary(self.stats(stamp), score, stamp).first()
        summary_df = create_local_df(self.spark, [summary], schemas.RUN_SUMMARY_SCHEMA)
        write_json(summary_df.coalesce(1), self._folder(_SUMMARY_PREFIX, stamp))
        return ClusteringRun(**summary.asDict())

    def assignments(self, stamp: str) -> DataFrame:
        return read_csv(
            self.spark,
            self._folder(_ASSIGNMENTS_PREFIX, stamp),
            schemas.ASSIGNMENTS_SCHEMA,
        )

    def latest_assignments(self) -> DataFrame:
        stamps = self.stamps()
        if not stamps:
            raise FileNotFoundError(f"{self.path} holds no complete clustering run.")
        return self.assignments(stamps[-1])

    def stats(self, stamp: str) -> DataFrame:
        return read_csv(
            self.spark, self._folder(_STATS_PREFIX, stamp), schemas.CLUSTER_STATS_SCHEMA
        )

    def summaries(self) -> DataFrame:
        """Return one summary row per completed run."""
        folders = [self._folder(_SUMMARY_PREFIX, stamp) for stamp in self.stamps()]
        if not folders:
            return create_local_df(self.spark, [], schemas.RUN_SUMMARY_SCHEMA)
        return read_json(self.spark, folders, schemas.RUN_SUMMARY_SCHEMA)

    def _folder(self, name: str, stamp: str) -> str:
        return f"{self.path}/{name}{stamp}"


def run_clustering(
    spark: SparkSession,
    results_path: str,
    table: str = schemas.PROCESSED_TABLE,
    stamp: str | None = None,
) -> ClusteringRun:
    """Cluster the skills in the registered table and store the results alongside earlier runs."""
    results = Results(spark, results_path)
    if stamp in results.stamps():
        raise FileExistsError(f"{results_path} already holds the run {stamp}.")
    profile = materialize(skill_profile(spark.table(table)))
    return cluster_and_store(profile, results, stamp or results.free_stamp())


def cluster_and_store(
    profile: DataFrame, results: Results, stamp: str
) -> ClusteringRun:
    """Cluster a materialized profile and write assignments, stats and summary under ``stamp``."""
    scaled_df = standardize(profile)
    best_model = choose_by_silhouette(Points.of(scaled_df))
    run = results.write(best_model.label(scaled_df), best_model.silhouette, stamp)
    log.info(
        "Run %s put %d skills into %d clusters", stamp, run.num_skills, run.num_clusters
    )
    return run


def backfill_clustering(
    history: DataFrame, results_path: str, max_workers: int = 8
) -> DataFrame:
    """Cluster each snapshot date that has no completed run yet, and return all stored summaries.

    Each run is timestamped at midnight of its date. Dates are profiled in one pass and then fitted
    concurrently, each from its own partition, since one fit rarely saturates the Spark cluster.
    """
    spark = history.sparkSession
    results = Results(spark, results_path)
    stamps_by_date = {
        day: f"{format_compact_date(day)}_000000" for day in get_snapshot_dates(history)
    }
    completed_stamps = set(results.stamps())
    pending_dates = [
        day for day, stamp in stamps_by_date.items() if stamp not in completed_stamps
    ]
    if pending_dates:
        profiles_by_date = skill_profile(
            history.where(snapshot_date_in(*pending_dates)), by=["snapshot_date"]
        )
        profiles = materialize_as_table(profiles_by_date, partition_by="snapshot_date")

        @inheritable_thread_target(spark)
        def cluster_snapshot(day) -> ClusteringRun:
            return cluster_and_store(
                profiles.where(snapshot_date_in(day)), results, stamps_by_date[day]
            )

        with ThreadPoolExecutor(max_workers) as pool:
            list(pool.map(cluster_snapshot, pending_dates))
    return results.summaries().withColumnRenamed("timestamp", "run_stamp")
