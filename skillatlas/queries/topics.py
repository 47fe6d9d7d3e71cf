"""Dashboard datasets and other reports based on the curated skill clusters."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.clustering import silhouette
from skillatlas.clustering.scaling import standardize
from skillatlas.jobs.analyst_sql import publish_analyst_tables, run_sql
from skillatlas.jobs.dashboard import publish_dashboard
from skillatlas.jobs.etl import publish_processed
from skillatlas.operators import classification, clusters, dashboard
from skillatlas.plans.lineage import new_temp_dir
from skillatlas.queries import inputs
from skillatlas.schemas import CLUSTER_TABLE
from skillatlas.sources.tables import publish_table

# An ad hoc analyst query that joins all three registered tables.
PYTHON_AMONG_EXPERTS = """
WITH experts AS (
    SELECT DISTINCT skill_cluster_id, employee_id
    FROM skills_data JOIN skill_clusters ON skill = skill_name
    WHERE proficiency_score = 4
), per_cluster AS (
    SELECT skill_cluster_id, count(*) AS experts, avg(python_score) AS avg_python
    FROM experts JOIN employee_skills USING (employee_id)
    GROUP BY skill_cluster_id
)
SELECT skill_cluster_id, cluster_label, experts, avg_python
FROM per_cluster
JOIN (SELECT DISTINCT skill_cluster_id, cluster_label FROM skill_clusters) USING (skill_cluster_id)
"""


def _load_curated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled_df = standardize(inputs.materialize_profile(spark, data_dir))
    return clusters.attach_clusters(scaled_df, inputs.curated_labels(spark, data_dir))


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and cluster assignment of each cataloged skill."""
    return inputs.curated_assignments(spark, data_dir)


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, average proficiency and average experience of each cluster."""
    return clusters.cluster_stats(inputs.curated_assignments(spark, data_dir))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cluster with its top three skills by employee count."""
    return clusters.label_clusters(inputs.curated_assignments(spark, data_dir))


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, register and return the five-column cluster report table."""
    report_df = clusters.cluster_report(inputs.curated_assignments(spark, data_dir))
    return publish_table(report_df, CLUSTER_TABLE, new_temp_dir(spark, CLUSTER_TABLE))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster data for the dashboard's bubble chart."""
    return clusters.cluster_members(
        inputs.curated_assignments(spark, data_dir),
        inputs.curated_names(spark, data_dir),
    )


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPI tiles, bubble chart data and skill gaps as JSON, and return the tiles."""
    return publish_dashboard(
        inputs.materialize_clean(
            spark, data_dir, "proficiency_score", "years_experience"
        ),
        inputs.curated_labels(spark, data_dir),
        inputs.curated_names(spark, data_dir),
        inputs.requirements(spark, data_dir),
        new_temp_dir(spark, "dashboard"),
    )


def dashboard_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI tiles for every combination of department and cluster filters."""
    clean_df = inputs.materialize_clean(
        spark, data_dir, "department", "proficiency_score"
    )
    return dashboard.compute_kpi_drilldown(
        clean_df, inputs.curated_labels(spark, data_dir)
    )


def adhoc_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three analyst tables and query the experts' average Python score per cluster."""
    output_dir = new_temp_dir(spark, "analyst")
    publish_processed(inputs.records(spark, data_dir), f"{output_dir}/processed")
    publish_analyst_tables(
        f"{output_dir}/processed", inputs.curated_labels(spark, data_dir), output_dir
    )
    return run_sql(spark, PYTHON_AMONG_EXPERTS, f"{output_dir}/result")


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of each skill."""
    return silhouette.compute_exact_silhouettes(_load_curated_points(spark, data_dir))


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette score of each cluster in linear time."""
    return silhouette.estimate_cluster_silhouettes(
        _load_curated_points(spark, data_dir)
    )


def skill_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employee skill's group from its name and compare it with the curated group."""
    labels_df = inputs.curated_labels(spark, data_dir)
    return classification.classify_skills(inputs.clean(spark, data_dir), labels_df)
