"""Publish the dashboard datasets and the skill gap export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from skillatlas.operators.clusters import cluster_members
from skillatlas.operators.dashboard import compute_kpis_from_skills
from skillatlas.operators.gaps import (
    gap_sort_order,
    add_gap_and_priority,
    required_totals,
)
from skillatlas.operators.profiles import skill_profile
from skillatlas.plans.lineage import materialize
from skillatlas.schemas import GAPS_SCHEMA
from skillatlas.sources.text_files import read_csv, read_json, write_csv, write_json
from skillatlas.sources.versions import get_current_and_next_paths

_COMMIT_MARKER_FOLDER = "tiles"

# Maps column names to CSV headers for the gap export.
GAP_EXPORT_HEADERS = {
    "skill": "Skill",
    "required": "Required",
    "current": "Current",
    "gap": "Gap",
    "priority": "Priority",
}


def export_gaps(gaps: DataFrame, path: str) -> None:
    """Write a gap table as CSV, largest gap first. The sort order holds across part files."""
    sorted_df = materialize(gaps.select(*GAP_EXPORT_HEADERS)).orderBy(*gap_sort_order())
    write_csv(sorted_df.withColumnsRenamed(GAP_EXPORT_HEADERS), path)


def read_gap_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the gap export, preserving row order."""
    return read_csv(spark, path, GAPS_SCHEMA, in_order=True)


def publish_dashboard(
    clean_df: DataFrame,
    labels_df: DataFrame,
    names_df: DataFrame,
    requirements: DataFrame,
    folder: str,
) -> DataFrame:
    """Publish the ``clusters``, ``gaps`` and ``tiles`` JSON datasets and return the stored tiles.

    Output goes to a new version folder. ``tiles`` is written last and commits the version, so after
    an interruption or bad input ``find_latest_publication`` returns the previous version intact.
    """
    spark = clean_df.sparkSession
    _, version_path = get_current_and_next_paths(spark, folder, _COMMIT_MARKER_FOLDER)
    skills_df = materialize(skill_profile(clean_df).join(labels_df, "skill", "left"))
    clusters_df = cluster_members(skills_df.where(isnotnull("cluster_id")), names_df)
    supply_df = skills_df.select("skill", col("employee_count").alias("current"))
    gaps = add_gap_and_priority(
        required_totals(requirements).join(supply_df, "skill", "left")
    )
    kpis_df = compute_kpis_from_skills(clean_df, skills_df)
    write_json(
        materialize(clusters_df).orderBy("cluster_id"), f"{version_path}/clusters"
    )
    write_json(
        gaps.select(*GAP_EXPORT_HEADERS).orderBy(*gap_sort_order()),
        f"{version_path}/gaps",
    )
    write_json(kpis_df, f"{version_path}/{_COMMIT_MARKER_FOLDER}")
    return read_json(spark, f"{version_path}/{_COMMIT_MARKER_FOLDER}", kpis_df.schema)


def find_latest_publication(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed publication, or None if there is none."""
    return get_current_and_next_paths(spark, folder, _COMMIT_MARKER_FOLDER)[0]
