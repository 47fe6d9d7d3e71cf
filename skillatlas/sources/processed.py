"""The processed table: a base Parquet directory plus small deliveries awaiting compaction.

Rewriting a large table for a few thousand rows would make every delivery as costly as a full load.
Instead, those rows are stored in ``<path>/_changes`` and merged on read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skillatlas.plans.sieve import with_suspects
from skillatlas.schemas import RECORD_KEY, CLEAN_SCHEMA, CLEAN_COLUMNS, PROCESSED_TABLE
from skillatlas.sources.tables import register_table
from skillatlas.sources.versions import VersionStore


@dataclass(frozen=True)
class ProcessedTable:
    """A merge-on-read table of clean records.

    Overwriting ``path``, as the cleaning job does, also discards the pending changes.
    """

    spark: SparkSession
    path: str

    def folded(self) -> DataFrame:
        """Return the base rows without pending changes, as a plain Parquet reader sees them."""
        return (
            self.spark.read.schema(CLEAN_SCHEMA)
            .parquet(self.path)
            .select(*CLEAN_COLUMNS)
        )

    def changes(self) -> DataFrame:
        """Return all pending changes with their ``version`` and ``delivery``."""
        return self._changes.read(self._changes.numbers())

    def read(self) -> DataFrame:
        """Return the table with changes merged in, shuffling only rows that may match a change."""
        if not self._changes.numbers():
            return self.folded()
        changes_df = self.changes()
        key_cols = list(RECORD_KEY)
        flagged_df = with_suspects(self.folded(), changes_df, key_cols)
        candidates_df = changes_df.unionByName(
            flagged_df.where("is_suspect"), allowMissingColumns=True
        )
        latest_row = F.max(struct("version", *CLEAN_COLUMNS))
        latest_df = candidates_df.groupBy(*key_cols).agg(latest_row.alias("row"))
        unchanged_df = flagged_df.where(~col("is_suspect")).select(*CLEAN_COLUMNS)
        return unchanged_df.union(latest_df.select("row.*").drop("version"))

    def add(self, clean_df: DataFrame, delivery_id: str) -> None:
        """Append clean rows as pending changes. Does nothing if the delivery was already added."""
        if self.changes().where(col("delivery") == delivery_id).isEmpty():
            version = max(self._changes.numbers(), default=0) + 1
            metadata_cols = lit(version).alias("version"), lit(delivery_id).alias(
                "delivery"
            )
            self._changes.write_once(
                version, lambda: clean_df.select(*CLEAN_COLUMNS, *metadata_cols)
            )

    def register(self, name: str = PROCESSED_TABLE) -> DataFrame:
        """Register the table under ``name``, as ``register_table`` does.

        A catalog table only reads the base directory, so pending changes must be compacted first.
        """
        if not self._changes.numbers():
            return register_table(self.spark, name, self.path)
        if "." in name:
            raise ValueError(
                f"Fold the deliveries into {self.path} before it joins the catalog."
            )
        self.read().createOrReplaceTempView(name)
        return self.spark.table(name)

    @property
    def _changes(self) -> VersionStore:
        schema = f"{CLEAN_SCHEMA}, version int, delivery string"
        return VersionStore(self.spark, f"{self.path}/_changes", schema)
