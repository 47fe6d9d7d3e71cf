"""End-to-end pipeline that cleans and clusters the latest upload and publishes the cluster table."""

from pyspark.sql import DataFrame

from skillatlas.functions.fields import format_compact_date
from skillatlas.jobs.clustering import STAMP_FORMAT, Results, cluster_and_store
from skillatlas.jobs.etl import publish_processed
from skillatlas.operators.clusters import cluster_report
from skillatlas.operators.profiles import skill_profile
from skillatlas.operators.snapshots import get_latest_non_empty_upload, scan_snapshots
from skillatlas.plans.lineage import materialize
from skillatlas.schemas import CLUSTER_REPORT_SCHEMA, CLUSTER_TABLE, PROCESSED_TABLE
from skillatlas.sources.folders import is_complete
from skillatlas.sources.tables import publish_table, register_table, create_local_df

STAGES = ("clean", "cluster", "report")


def run_upload_report(
    uploads: DataFrame, output: str, redo_from: str | None = None
) -> DataFrame:
    """Run the pipeline on the latest dated upload and return the registered cluster table.

    Each upload has its own folder under ``output``, where each stage reads the previous stage's
    output. A rerun skips completed stages, unless ``redo_from`` names one of ``STAGES`` to restart
    from. Nothing is written if there is no dated upload.
    """
    if redo_from not in (None, *STAGES):
        raise ValueError(f"redo_from must be one of {STAGES}, not {redo_from!r}.")
    spark = uploads.sparkSession
    latest_upload = get_latest_non_empty_upload(uploads)
    if not latest_upload:
        return create_local_df(spark, [], CLUSTER_REPORT_SCHEMA)

    ((snapshot_date, uploaded_at),) = latest_upload.items()
    timestamp = uploaded_at.strftime(STAMP_FORMAT)
    folder = f"{output}/{format_compact_date(snapshot_date)}_uploaded_{timestamp}"
    processed_path = f"{folder}/{PROCESSED_TABLE}"
    report_path = f"{folder}/{CLUSTER_TABLE}"
    result_store = Results(spark, f"{folder}/results")

    should_run = redo_from == "clean" or not is_complete(spark, processed_path)
    if should_run:
        publish_processed(scan_snapshots(uploads, latest_upload), processed_path)
    clean_df = register_table(spark, PROCESSED_TABLE, processed_path)

    should_run = (
        should_run or redo_from == "cluster" or timestamp not in result_store.stamps()
    )
    if should_run:
        cluster_and_store(materialize(skill_profile(clean_df)), result_store, timestamp)

    if should_run or redo_from == "report" or not is_complete(spark, report_path):
        return publish_table(
            cluster_report(result_store.assignments(timestamp)),
            CLUSTER_TABLE,
            report_path,
        )
    return register_table(spark, CLUSTER_TABLE, report_path)
