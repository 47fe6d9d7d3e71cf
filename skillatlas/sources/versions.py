"""Versioned table storage using numbered, write-once Parquet directories."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skillatlas.sources.folders import (
    list_complete_folders,
    is_complete,
    overwrite_writer,
)
from skillatlas.sources.tables import create_local_df


def version_path(path: str, version: int) -> str:
    return f"{path}/v{version:09d}"


def get_current_and_next_paths(
    spark: SparkSession, path: str, last_output: str = ""
) -> tuple[str | None, str]:
    """Return the paths of the latest committed version (or ``None``) and the next version.

    Reading from the current path and writing to the next makes replacement atomic, even on failure.
    """
    latest = max(
        map(int, list_complete_folders(spark, path, "v", last_output)), default=0
    )
    return version_path(path, latest) if latest else None, version_path(
        path, latest + 1
    )


@dataclass(frozen=True)
class VersionStore:
    """Table versions stored in ``<path>/v<version>``. Only committed versions are visible.

    Each micro-batch writes its own version and reads only earlier ones, so replaying it after a
    failure is idempotent and readers never see a partially written table.
    """

    spark: SparkSession
    path: str
    schema: str

    def numbers(self, before: int | None = None) -> list[int]:
        versions = sorted(map(int, list_complete_folders(self.spark, self.path, "v")))
        return [version for version in versions if before is None or version < before]

    def has(self, version: int) -> bool:
        return is_complete(self.spark, self._folder(version))

    def write_once(self, version: int, build_df: Callable[[], DataFrame]) -> None:
        """Write the result of ``build_df`` unless the version is already committed."""
        if not self.has(version):
            overwrite_writer(build_df()).parquet(self._folder(version))

    def read(self, versions: Iterable[int]) -> DataFrame:
        paths = [self._folder(version) for version in versions]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: int | None = None) -> DataFrame:
        """Return the latest version, or an empty DataFrame if there is none."""
        return self.read(self.numbers(before)[-1:])

    def _folder(self, version: int) -> str:
        return version_path(self.path, version)
