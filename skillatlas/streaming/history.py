"""Snapshot history table, updated incrementally as dated uploads arrive."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from skillatlas.functions.fields import date_in_file_name
from skillatlas.operators.cleaning import drop_null_keys, deduplicate_claims
from skillatlas.operators.snapshots import snapshot_date_in, scored_snapshots
from skillatlas.plans import sizing
from skillatlas.plans.lineage import scratch_folder
from skillatlas.schemas import (
    CLEAN_SCHEMA,
    CLEAN_COLUMNS,
    ERASED_TOTALS_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_TABLE,
    PROCESSED_TABLE,
    PURGE_REPORT_SCHEMA,
    UPLOADS_SCHEMA,
)
from skillatlas.sources.folders import exists, glob_paths, overwrite_writer
from skillatlas.sources.tables import overwrite_date_partitions, create_local_df
from skillatlas.streaming.follower import Follower

_LEDGER_SCHEMA = "snapshot_date date, uploaded_at timestamp_ntz, has_rows boolean"

# Sampling interval, in rows, used to estimate each upload's row count.
SAMPLE_STEP = 10_007


class HistoryTable(Follower):
    """Clean rows in ``<path>/history``, partitioned by date. Batches overwrite only affected dates.

    A ledger tracks the current upload for each date. A newer upload replaces the partition, an
    older one is ignored, and additional rows from the same upload are merged in.

    Each purge of former employees writes a version to ``erased`` before modifying any rows, and one
    to ``purges`` on completion. Uploads are blocked while a purge is incomplete.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.rows_path = f"{path}/history"
        self.erased = self._versions("erased", ERASED_TOTALS_SCHEMA)
        self.purges = self._versions("purges", PURGE_REPORT_SCHEMA)
        self._ledger = self._versions("ledger", _LEDGER_SCHEMA)
        self._carried = self._versions("carried", HISTORY_SCHEMA)

    def read(self) -> DataFrame:
        if not exists(self.spark, self.rows_path):
            return create_local_df(self.spark, [], HISTORY_SCHEMA)
        history_df = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.rows_path)
        return history_df.select("snapshot_date", *CLEAN_COLUMNS)

    def uploads(self) -> dict[date, datetime]:
        """Map each date that had clean rows to its current upload's timestamp, oldest date first."""
        entries = sorted(self._ledger.latest().collect())
        return {day: uploaded_at for day, uploaded_at, has_rows in entries if has_rows}

    def current(self) -> DataFrame:
        """Return the clean rows for the latest snapshot date."""
        return (
            self.read()
            .where(snapshot_date_in(*list(self.uploads())[-1:]))
            .drop("snapshot_date")
        )

    def views(self) -> dict[str, DataFrame]:
        return {HISTORY_TABLE: self.read(), PROCESSED_TABLE: self.current()}

    def absorb(self, batch: DataFrame, version: int) -> None:
        if self._ledger.has(version):
            return
        if self.erased.numbers() != self.purges.numbers():
            raise RuntimeError(
                f"A purge of {self.path} has stopped halfway; run it again first."
            )
        ledger = {
            row.snapshot_date: row
            for row in self._ledger.latest(before=version).collect()
        }
        current_uploads = {day: row.uploaded_at for day, row in ledger.items()}
        with scratch_folder(self.spark, "uploads") as staging_path:
            sizes = _stage_batch(batch, staging_path)
            accepted_uploads = {
                day: uploaded_at
                for day, uploaded_at in dict(sorted(sizes)).items()
                if uploaded_at >= current_uploads.get(day, uploaded_at)
            }
            if accepted_uploads:
                merge_dates = [
                    day
                    for day in accepted_uploads
                    if accepted_uploads[day] == current_uploads.get(day)
                ]
                staged_df = self.spark.read.schema(UPLOADS_SCHEMA).parquet(staging_path)
                written_dates = self._rewrite(
                    staged_df, accepted_uploads, sizes, merge_dates, version
                )
                self.empty_dates(
                    (accepted_uploads.keys() & current_uploads.keys()) - written_dates
                )
                ledger |= {
                    day: (day, ts, day in written_dates)
                    for day, ts in accepted_uploads.items()
                }
        ledger_df = create_local_df(self.spark, list(ledger.values()), _LEDGER_SCHEMA)
        self._ledger.write_once(version, lambda: ledger_df.coalesce(1))

    def write_dates(self, rows: DataFrame, shuffle: bool = True) -> set[date]:
        """Overwrite the date partitions present in the clean ``rows`` and return their dates."""
        observation = Observation()
        observed_df = rows.observe(
            observation, collect_set("snapshot_date").alias("dates")
        )
        overwrite_date_partitions(observed_df, self.rows_path, shuffle)
        return set(observation.get["dates"])

    def empty_dates(self, dates: Iterable[date]) -> None:
        for day in dates:
            empty_df = create_local_df(self.spark, [], CLEAN_SCHEMA)
            overwrite_writer(empty_df).parquet(
                f"{self.rows_path}/snapshot_date={day.isoformat()}"
            )

    def empty_spare_copies(self) -> None:
        """Truncate the partition backups, which are only needed to replay an incomplete batch."""
        if not {*self._carried.numbers()} <= {*self._ledger.numbers()}:
            raise RuntimeError(
                f"A refresh of {self.path} has stopped halfway; run it again first."
            )
        for (folder,) in glob_paths(self.spark, self._carried.path, "v*"):
            empty_df = create_local_df(self.spark, [], HISTORY_SCHEMA)
            overwrite_writer(empty_df).parquet(f"{self._carried.path}/{folder}")

    def _rewrite(
        self,
        batch: DataFrame,
        uploads: dict,
        sizes: dict,
        merge_dates: list[date],
        version: int,
    ) -> set[date]:
        """Write the date partitions for ``uploads`` and return the dates that have clean rows."""
        scored_df = scored_snapshots(batch, uploads)
        rows_per_date = Counter(
            {day: sizes[day, uploaded_at] for day, uploaded_at in uploads.items()}
        )
        if merge_dates:
            # Back up the existing rows first so a failure during the overwrite cannot lose them.
            self._carried.write_once(
                version, lambda: self.read().where(snapshot_date_in(*merge_dates))
            )
            backup_df = self._carried.read([version])
            rows_per_date.update(
                dict(backup_df.groupBy("snapshot_date").count().collect())
            )
            scored_df = scored_df.unionByName(backup_df)
        clean_df = deduplicate_claims(
            _repartition_by_date_size(scored_df, rows_per_date),
            by=["snapshot_date", "lot"],
        )
        return self.write_dates(clean_df.drop("lot"), shuffle=False)


def _repartition_by_date_size(rows: DataFrame, sizes: Mapping[date, int]) -> DataFrame:
    """Hash-partition by employee, giving each date its own partitions based on its row count.

    The partition ID is added as ``lot``. Each task can then deduplicate its rows and write them as
    one file without another shuffle.
    """
    partition_counts = [size // sizing.ROWS_PER_TASK + 1 for size in sizes.values()]
    partition_ranges = list(
        zip(sizes, accumulate(partition_counts, initial=0), partition_counts)
    )
    ranges_df = create_local_df(
        rows.sparkSession, partition_ranges, "snapshot_date date, first int, count int"
    )
    partition_id = (col("first") + pmod(xxhash64("employee_id"), col("count"))).cast(
        "int"
    )
    assigned_df = rows.join(broadcast(ranges_df), "snapshot_date").select(
        *rows.columns, partition_id.alias("lot")
    )
    return assigned_df.repartitionById(sum(partition_counts), "lot")


def _stage_batch(batch: DataFrame, folder: str) -> dict[tuple[date, datetime], int]:
    """Stage the valid rows of dated uploads and estimate each upload's row count in one pass.

    Spark cannot apply column pruning or predicate pushdown to a micro-batch, so it is scanned only
    here.
    """
    observation = Observation()
    dated_df = batch.withColumn("snapshot_date", date_in_file_name("file_name"))
    is_dated = isnotnull("snapshot_date")
    upload_key = when(is_dated, struct("snapshot_date", "uploaded_at"))
    observed_df = dated_df.withColumn("serial", monotonically_increasing_id()).observe(
        observation,
        collect_set(upload_key).alias("uploads"),
        collect_list(when(col("serial") % SAMPLE_STEP == 0, upload_key)).alias(
            "sample"
        ),
    )
    drop_null_keys(observed_df.where(is_dated)).drop(
        "snapshot_date", "serial"
    ).write.parquet(folder)
    sample_counts = Counter(map(tuple, observation.get["sample"]))
    return {
        key: sample_counts[key] * SAMPLE_STEP
        for key in map(tuple, observation.get["uploads"])
    }
