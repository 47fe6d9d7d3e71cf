"""Run a pipeline of checkpointed stages, reusing outputs that are still up to date."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from skillatlas import __version__
from skillatlas.sources.folders import is_complete, is_within, overwrite_writer
from skillatlas.sources.headers import list_files
from skillatlas.sources.tables import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A transformation of the previous stage's output, with the settings and inputs it depends on."""

    name: str
    apply: Callable[[DataFrame], DataFrame]
    settings: Mapping = field(default_factory=dict)
    further_inputs: Sequence[str] = ()


def run_stages(
    spark: SparkSession, source: str, stages: Sequence[Stage], output: str
) -> DataFrame:
    """Run the stages on the Parquet table ``source``, writing each result under ``output``.

    Each completed stage gets a ``_manifest`` recording the library version, the settings, the input
    file metadata and the write id of the upstream stage. A stage's output is reused only if all of
    these are unchanged. Otherwise it is recomputed, along with every downstream stage.
    """
    upstream_version = describe_files(spark, source)
    df = spark.read.parquet(source)
    for stage in stages:
        folder = f"{output}/{stage.name}"
        if any(
            is_within(spark, path, folder) for path in (source, *stage.further_inputs)
        ):
            raise ValueError(
                f"Storing a stage in {folder} would replace its own input."
            )
        inputs = [
            upstream_version,
            *(describe_files(spark, path) for path in stage.further_inputs),
        ]
        lineage = {"library": __version__, "settings": stage.settings, "inputs": inputs}
        manifest = _read_manifest(spark, folder)
        if manifest.get("made_from") == json.loads(json.dumps(lineage)):
            log.info("The stage %s is up to date", stage.name)
        else:
            overwrite_writer(stage.apply(df)).parquet(folder)
            manifest = {"made_from": lineage, "write": uuid.uuid4().hex}
            manifest_df = create_local_df(
                spark, [(json.dumps(manifest),)], "value string"
            )
            overwrite_writer(manifest_df).text(f"{folder}/_manifest")
        upstream_version = manifest["write"]
        df = spark.read.parquet(folder)
    return df


def describe_files(spark: SparkSession, path: str) -> dict:
    """Return the file count, total bytes and a digest of file paths, sizes and modification times."""
    metadata_hash = xxhash64("file_path", "file_size", "file_modification_time")
    aggregates = {
        "files": count("*"),
        "bytes": F.sum("file_size"),
        "digest": bit_xor(metadata_hash),
    }
    files_df = list_files(spark, path, recursive=True)
    return (
        files_df.agg(*[value.alias(name) for name, value in aggregates.items()])
        .first()
        .asDict()
    )


def digest(text: str) -> str:
    """Return a SHA-256 digest for a setting that is too large to store, such as a vocabulary."""
    return hashlib.sha256(text.encode()).hexdigest()


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    if not (is_complete(spark, folder) and is_complete(spark, f"{folder}/_manifest")):
        return {}
    return json.loads(spark.read.text(f"{folder}/_manifest").first().value)
