"""Hash-bucketed storage for large tables, so an update reads only the buckets it affects."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from skillatlas.plans.lineage import measure, scratch_folder
from skillatlas.sources.folders import glob_paths, overwrite_writer
from skillatlas.sources.tables import create_local_df
from skillatlas.sources.versions import VersionStore, version_path

# Target in-memory size of a bucket. Its file on disk is about a tenth of that.
BUCKET_BYTES = 1 << 28


@dataclass(frozen=True)
class BucketedVersionStore:
    """A versioned table stored in write-once ``<path>/v<number>/bucket=<n>`` directories.

    An incremental version contains only the buckets it replaces, none of which may become empty.
    A full rewrite contains all buckets and records a bucket count based on the table size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    bucket_bytes: int = BUCKET_BYTES

    def numbers(self, before: int | None = None) -> list[int]:
        return VersionStore(self.spark, self.path, self.schema).numbers(before)

    def layout(self, before: int | None = None) -> tuple[int, int]:
        """Return the number of buckets and their total row capacity."""
        return self._layouts.read([self._laid_out(before)]).first()

    def bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(num_buckets)).cast("int")

    def lay_out(self, version: int, df: DataFrame) -> None:
        """Replace the whole table with ``df``, deriving the bucket count from its size in bytes."""
        with scratch_folder(self.spark, "layout") as scratch_dir:
            measured = measure(df, within=scratch_dir)
            num_buckets = max(1, math.ceil(measured.size_bytes / self.bucket_bytes))
            capacity = (
                num_buckets
                * self.bucket_bytes
                * measured.rows
                // max(1, measured.size_bytes)
            )
            layout_df = create_local_df(
                self.spark, [(num_buckets, capacity)], self._layouts.schema
            )
            overwrite_writer(layout_df).parquet(
                version_path(self._layouts.path, version)
            )
            self.write(version, measured.frame, num_buckets)

    def write(self, version: int, df: DataFrame, num_buckets: int) -> None:
        """Write ``df`` as a version that replaces every bucket its rows hash to."""
        bucketed_df = df.withColumn("bucket", self.bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        overwrite_writer(bucketed_df).parquet(
            version_path(self.path, version), partitionBy="bucket"
        )

    def read(
        self, before: int | None = None, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest version of the given buckets (default: all) without opening others."""
        base_version = self._laid_out(before)
        committed_versions = {
            version for version in self.numbers(before) if version >= base_version
        }
        bucket_glob = (
            "*" if bucket_ids is None else f"{{{','.join(map(str, bucket_ids))}}}"
        )
        matches = glob_paths(self.spark, self.path, f"v*/bucket={bucket_glob}")
        latest_paths = {
            bucket_dir: f"{self.path}/{version_dir}/{bucket_dir}"
            for version_dir, bucket_dir in sorted(matches)
            if int(version_dir[1:]) in committed_versions
        }
        if not latest_paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*latest_paths.values())

    def _laid_out(self, before: int | None) -> int:
        return max(
            {*self._layouts.numbers(before)} & {*self.numbers(before)}, default=0
        )

    @property
    def _layouts(self) -> VersionStore:
        return VersionStore(
            self.spark, f"{self.path}/layout", "buckets int, capacity bigint"
        )
