"""Reports on skill clusters, whether fitted by a model or curated manually.

``labels`` holds ``(skill, cluster_id)`` rows; ``assignments`` is a profile with a ``cluster_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, isnotnull, lit

from skillatlas.functions.fields import normalized
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize
from skillatlas.plans.ranking import concat_in_order, top_k_per_group


def curated_labels(catalog: DataFrame) -> DataFrame:
    """Build labels from the curated catalog, using the smallest group ID for duplicate skills."""
    valid_entries = catalog.where((col("skill") != "") & isnotnull("group_id"))
    return valid_entries.groupBy(normalized("skill").alias("skill")).agg(
        F.min("group_id").alias("cluster_id")
    )


def curated_names(groups: DataFrame) -> DataFrame:
    """Return ``(cluster_id, name)`` for each curated group."""
    return groups.select(
        col("group_id").alias("cluster_id"), col("group_name").alias("name")
    )


def attach_clusters(profile: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``cluster_id`` onto the profile, dropping unlabelled skills."""
    return profile.join(labels.select("skill", "cluster_id"), "skill")


def cluster_stats(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's skill count, total holders and unweighted means of skill averages."""
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("num_skills"),
        F.sum("employee_count").alias("total_employees"),
        avg("avg_proficiency").alias("avg_cluster_proficiency"),
        avg("avg_experience").alias("avg_cluster_experience"),
    )


def run_summary(stats: DataFrame, score: float | None, timestamp: str) -> DataFrame:
    """Build a one-row summary of a clustering run from its ``cluster_stats``."""
    return stats.agg(
        lit(timestamp).alias("timestamp"),
        count("*").cast("int").alias("num_clusters"),
        coalesce(F.sum("num_skills"), lit(0)).alias("num_skills"),
        lit(score).cast("double").alias("silhouette_score"),
    )


def _top_skills_per_cluster(assignments: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        assignments, "cluster_id", [desc("employee_count"), "skill"], k
    )


def label_clusters(assignments: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(cluster_id, cluster_label)``, listing the ``k`` most held skills as 'A / B / C'."""
    label = concat_in_order("skill", "rank", " / ").alias("cluster_label")
    return _top_skills_per_cluster(assignments, k).groupBy("cluster_id").agg(label)


def cluster_report(assignments: DataFrame) -> DataFrame:
    """Build the analyst-facing table with one row per skill, including its cluster and label."""
    assignments = materialize(assignments)
    return attach(assignments, label_clusters(assignments), "cluster_id").select(
        col("cluster_id").alias("skill_cluster_id"),
        col("skill").alias("skill_name"),
        "cluster_label",
        "employee_count",
        "avg_proficiency",
    )


def cluster_members(assignments: DataFrame, names: DataFrame, k: int = 4) -> DataFrame:
    """Return each cluster's name, size and top ``k`` skills (alphabetized) for the bubble chart."""
    assignments = materialize(
        assignments.select("cluster_id", "skill", "employee_count")
    )
    sizes = assignments.groupBy("cluster_id").agg(count("*").alias("value"))
    skill_list = concat_in_order("skill", "skill", ", ").alias("skills")
    top_skills = (
        _top_skills_per_cluster(assignments, k).groupBy("cluster_id").agg(skill_list)
    )
    return (
        sizes.join(top_skills, "cluster_id")
        .join(names, "cluster_id", "left")
        .select("cluster_id", "name", "value", "skills")
    )
