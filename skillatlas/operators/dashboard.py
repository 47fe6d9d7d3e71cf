"""KPI aggregations for the dashboard's tiles and drill-down filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping, struct

from skillatlas.functions.exact import rounded_mean
from skillatlas.plans.joins import attach


def compute_kpis(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row of distinct skill, cluster and employee counts and mean score (1 decimal)."""
    return compute_kpis_from_skills(
        clean, clean.select("skill").distinct().join(labels, "skill", "left")
    )


def compute_kpis_from_skills(clean: DataFrame, skills: DataFrame) -> DataFrame:
    """Like ``compute_kpis``, but takes one row per held skill with a nullable ``cluster_id``."""
    skill_counts = skills.agg(
        struct(
            count("*").alias("total_skills"),
            count_distinct("cluster_id").alias("total_clusters"),
        )
    )
    employee_metrics = clean.agg(
        count_distinct("employee_id").alias("total_employees"),
        rounded_mean("proficiency_score", 1).alias("avg_proficiency"),
    )
    return employee_metrics.withColumn("counts", skill_counts.scalar()).select(
        "counts.*", *employee_metrics.columns
    )


def compute_kpi_drilldown(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute KPIs by department and cluster, including subtotals and the grand total.

    Employees and skills are pre-aggregated per department and cluster and then cubed separately,
    which shuffles far less data than a single cube with two distinct counts.
    """
    dimensions = ["department", "cluster_id"]

    def aggregate_cube(df: DataFrame, *aggregations: Column) -> DataFrame:
        return df.cube(*dimensions).agg(
            (grouping("department") == 1).alias("all_departments"),
            (grouping("cluster_id") == 1).alias("all_clusters"),
            *aggregations,
        )

    labelled_records = attach(
        clean.select("employee_id", "department", "skill", "proficiency_score"),
        labels,
        "skill",
        "left",
    )
    employee_metrics = aggregate_cube(
        labelled_records.select(*dimensions, "employee_id").distinct(),
        count_distinct("employee_id").alias("total_employees"),
    )
    skill_metrics = aggregate_cube(
        labelled_records.groupBy(*dimensions, "skill").agg(
            F.sum("proficiency_score").alias("scores"), count("*").alias("holders")
        ),
        count_distinct("skill").alias("total_skills"),
        (F.sum("scores") / F.sum("holders")).alias("avg_proficiency"),
    )
    metric_columns = ("total_employees", "total_skills", "avg_proficiency")
    return (
        employee_metrics.unionByName(skill_metrics, allowMissingColumns=True)
        .groupBy("all_departments", "department", "all_clusters", "cluster_id")
        .agg(*[F.max(metric).alias(metric) for metric in metric_columns])
    )
