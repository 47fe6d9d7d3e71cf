"""Publish the analyst-facing tables, run SQL against them and store the results."""

from pyspark.sql import DataFrame, SparkSession

from skillatlas.clustering.employees import cluster_employees
from skillatlas.operators.assessments import build_employee_matrix
from skillatlas.operators.clusters import attach_clusters, cluster_report
from skillatlas.operators.profiles import METRIC_TYPES, parse_metrics, skill_profile
from skillatlas.plans.lineage import materialize
from skillatlas.schemas import CLUSTER_TABLE, PROCESSED_TABLE, WIDE_TABLE
from skillatlas.sources.processed import ProcessedTable
from skillatlas.sources.tables import publish_table
from skillatlas.sources.text_files import read_csv, get_csv_schema, write_csv


def publish_analyst_tables(
    processed_path: str,
    labels: DataFrame,
    output_path: str,
    database: str | None = None,
    num_employee_clusters: int | None = None,
) -> dict[str, DataFrame]:
    """Derive the wide and cluster tables from the processed table, and register all three.

    If ``database`` is set, the tables are registered in the catalog. If ``num_employee_clusters``
    is set, the wide table also gets a ``cluster_id`` from running K-Means on its scores.
    """
    prefix = f"{database}." if database else ""
    processed_df = ProcessedTable(labels.sparkSession, processed_path).register(
        prefix + PROCESSED_TABLE
    )
    wide_df = build_employee_matrix(processed_df)
    if num_employee_clusters:
        wide_df = cluster_employees(materialize(wide_df), k=num_employee_clusters).drop(
            "centre"
        )
    report_df = cluster_report(attach_clusters(skill_profile(processed_df), labels))
    return {prefix + PROCESSED_TABLE: processed_df} | {
        prefix + name: publish_table(df, prefix + name, f"{output_path}/{name}")
        for name, df in {WIDE_TABLE: wide_df, CLUSTER_TABLE: report_df}.items()
    }


def run_sql(spark: SparkSession, statement: str, result_path: str) -> DataFrame:
    """Run a SQL statement, write its full result as CSV with a header and return the stored rows.

    Spark errors propagate unchanged and row order is preserved. See ``write_csv`` for how duplicate
    column names and types unsupported by CSV are handled.
    """
    result = spark.sql(statement)
    write_csv(result, result_path)
    return read_csv(spark, result_path, get_csv_schema(result), in_order=True)


def write_profile(
    spark: SparkSession, result_path: str, table: str = PROCESSED_TABLE
) -> DataFrame:
    """Profile the registered table, write the result as CSV and return the stored rows."""
    write_csv(skill_profile(spark.table(table)), result_path)
    string_schema = ", ".join(f"{column} string" for column in ("skill", *METRIC_TYPES))
    return parse_metrics(read_csv(spark, result_path, string_schema))
