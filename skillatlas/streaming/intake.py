"""Streaming landing table that cleans each incoming file independently or quarantines it with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skillatlas.operators.deliveries import accept_or_quarantine
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import measure
from skillatlas.schemas import CLEAN_SCHEMA, INPUT_SCHEMAS, LANDING_TABLE
from skillatlas.streaming.follower import Follower

_LANDING_SCHEMA = f"file_name string, status string, missing_columns array<string>, {CLEAN_SCHEMA}, version int"
_FILE_VERSIONS_SCHEMA = "file_name string, first_version int, version int"


class LandingTable(Follower):
    """Incrementally ingest a stream of ``(file_name, line_no, line_text)`` rows.

    Each micro-batch processes only the files it contains lines for, and rereads earlier batches
    only when a file spans several. A manifest tracks which version holds each file's rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._lines = self._versions("lines", INPUT_SCHEMAS["skill_csv_lines"])
        self._landed = self._versions("landed", _LANDING_SCHEMA)
        self._files = self._versions("files", _FILE_VERSIONS_SCHEMA)

    def read(self) -> DataFrame:
        current_versions_df = self._files.latest().select("file_name", "version")
        landed_df = self._landed.read(self._landed.numbers())
        return attach(
            landed_df, current_versions_df, ["file_name", "version"], "semi"
        ).drop("version")

    def views(self) -> dict[str, DataFrame]:
        return {LANDING_TABLE: self.read()}

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        self._lines.write_once(version, lambda: batch_df)
        manifest_df = self._files.latest(before=version)
        file_names_df = self._lines.read([version]).select("file_name").distinct()
        batch_files = measure(
            file_names_df.join(manifest_df, "file_name", "left")
            .fillna({"first_version": version})
            .withColumn("version", lit(version)),
            since=F.min("first_version"),
        )
        start_version = batch_files.totals["since"] or version
        lines_df = self._lines.read(range(start_version, version + 1))
        file_lines_df = (
            lines_df
            if start_version == version
            else attach(lines_df, batch_files, "file_name", "semi")
        )
        self._landed.write_once(
            version,
            lambda: accept_or_quarantine(file_lines_df).withColumn(
                "version", lit(version)
            ),
        )
        unchanged_files_df = manifest_df.join(batch_files.frame, "file_name", "anti")
        self._files.write_once(
            version, lambda: unchanged_files_df.unionByName(batch_files.frame)
        )
