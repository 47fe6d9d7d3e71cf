"""Base class for streaming jobs that maintain a persisted table.

State is kept in the table instead of Spark's state store. The jobs accept arbitrarily late updates,
so there is no watermark to evict state and the state store would grow without bound.
"""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skillatlas.sources.arrivals import FileFeed, UploadFiles
from skillatlas.sources.folders import escape_glob, overwrite_writer
from skillatlas.sources.headers import UnreadableFileError, naming_unreadable_files
from skillatlas.sources.tables import create_local_df
from skillatlas.sources.versions import VersionStore, version_path

log = logging.getLogger(__name__)

UNREADABLE_REASON = "unreadable"

_REJECTED_FILES_SCHEMA = "file_name string, reason string"


class Follower(ABC):
    """A table stored at ``path`` that applies each micro-batch of a stream exactly once.

    The checkpoint is stored in the same directory to keep it in sync with the table. Spark replays
    an incomplete batch with the same batch ID, so ``absorb`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._rejected = self._versions("rejected", _REJECTED_FILES_SCHEMA)

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch, advancing the table from ``version - 1`` to ``version``."""

    @abstractmethod
    def views(self) -> dict[str, DataFrame]:
        """Return the current tables, keyed by temp view name."""

    def follow(
        self, stream: DataFrame | FileFeed, every: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or run at trigger interval ``every``, e.g. '5 minutes'."""
        is_file_stream = isinstance(stream, FileFeed)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if is_file_stream:
                self._absorb_files(stream, dict(batch.collect()), batch_id + 1)
            else:
                self.absorb(batch, batch_id + 1)
            if every:
                self.register()

        writer = (stream.names if is_file_stream else stream).writeStream.foreachBatch(
            process_batch
        )
        writer = writer.option("checkpointLocation", f"{self.path}/progress")
        if every:
            self.register()
            return writer.trigger(processingTime=every).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        self.register()
        return query

    def register(self) -> None:
        for name, df in self.views().items():
            df.createOrReplaceTempView(name)

    def rejected_files(self) -> DataFrame:
        """Return ``(file_name, reason)`` for input files that were unreadable or missing columns."""
        return self._rejected.read(self._rejected.numbers())

    def _absorb_files(
        self, stream: FileFeed, paths: dict[str, str], version: int
    ) -> None:
        """Process one batch of files, whose names Spark's file source already holds in memory.

        If a file is corrupt, it is recorded as rejected and the batch is retried without it.
        """
        rejections = self._rejected.read(
            [version] if self._rejected.has(version) else []
        )
        corrupt_files = {
            name
            for name, _ in rejections.where(
                col("reason") == UNREADABLE_REASON
            ).collect()
        }
        while True:
            rejected_df = create_local_df(
                self.spark,
                [(name, UNREADABLE_REASON) for name in corrupt_files],
                _REJECTED_FILES_SCHEMA,
            )
            batch = create_local_df(self.spark, [], stream.schema)
            remaining_paths = [
                escape_glob(path)
                for name, path in paths.items()
                if name not in corrupt_files
            ]
            try:
                if remaining_paths:
                    files = UploadFiles(self.spark, remaining_paths)
                    rejected_df, batch = rejected_df.union(
                        files.rejected()
                    ), stream.read(files)
                overwrite_writer(rejected_df).parquet(
                    version_path(self._rejected.path, version)
                )
                with naming_unreadable_files():
                    return self.absorb(batch, version)
            except UnreadableFileError as error:
                if error.file_path not in paths.keys() - corrupt_files:
                    raise
                log.warning("%s The other files go on without it.", error)
                corrupt_files.add(error.file_path)

    def _versions(self, name: str, schema: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.path}/{name}", schema)
