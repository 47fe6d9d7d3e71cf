"""Command-line interface. Each command runs one job and prints the result as one line of JSON."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from skillatlas import schemas
from skillatlas.jobs.analyst_sql import publish_analyst_tables, run_sql
from skillatlas.jobs.archive import COMPRESSIONS, archive_uploads, restore_uploads
from skillatlas.jobs.clustering import Results, run_clustering, backfill_clustering
from skillatlas.jobs.dashboard import (
    find_latest_publication,
    export_gaps,
    publish_dashboard,
    read_gap_export,
)
from skillatlas.jobs.deliveries import (
    COMPACTION_THRESHOLD,
    compact_deliveries,
    merge_delivery,
)
from skillatlas.jobs.etl import run_etl
from skillatlas.jobs.history_tables import (
    publish_intervals,
    estimate_distinct_holders,
    write_holder_sketches,
)
from skillatlas.jobs.retention import purge_leavers, compute_skill_stats
from skillatlas.jobs.training import run_scoring, run_training
from skillatlas.jobs.upload_report import STAGES, run_upload_report
from skillatlas.operators.deliveries import validate_format
from skillatlas.operators.gaps import build_gap_table
from skillatlas.operators.profiles import skill_profile
from skillatlas.operators.snapshots import snapshot_date_in
from skillatlas.operators.themes import generate_theme_names
from skillatlas.plans.lineage import measure, cleanup_temp_dirs
from skillatlas.queries import inputs
from skillatlas.queries.catalogue import REPORTS
from skillatlas.session import build_session
from skillatlas.sources.arrivals import (
    FileFeed,
    read_upload_files,
    stream_parquet,
    stream_upload_files,
    stream_upload_lines,
)
from skillatlas.sources.processed import ProcessedTable
from skillatlas.sources.tables import write_parquet
from skillatlas.sources.text_files import read_lines, write_json
from skillatlas.streaming.activity import ActivityTable
from skillatlas.streaming.audit import UploadLog
from skillatlas.streaming.edits import EditedProfile, GapMonitor
from skillatlas.streaming.follower import Follower
from skillatlas.streaming.history import HistoryTable
from skillatlas.streaming.intake import LandingTable

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "source": {"help": "CSV file or folder of skill records"},
    "processed": {"help": "Parquet folder of the processed table"},
    "output": {"help": "folder to write"},
    "results": {"help": "folder that keeps the results of all runs"},
    "model": {"help": "folder of the saved model"},
    "statement": {"help": "SQL text"},
    "requirements": {"help": "Parquet table of staffing needs"},
    "data_dir": {"help": "folder that holds the input tables as <table>.parquet"},
    "files": {"help": "folder of the CSV files that sites sent"},
    "delivery": {"help": "folder for this delivery's quarantine and report"},
    "uploads": {"help": "folder in which CSV files named *_yyyyMMdd.csv arrive"},
    "feed": {"help": "folder in which Parquet files of edits arrive"},
    "store": {"help": "folder of the stored table and of the stream's progress"},
    "history": {"help": "the folder that the refresh command keeps"},
    "rows": {
        "help": "Parquet table of the uploads' rows, with file_name and uploaded_at"
    },
    "location": {"help": "folder of the archive, in any store that Spark can reach"},
    "sketches": {
        "help": "folder that keeps a summary of the holders per date and skill"
    },
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks inside quoted cells",
    },
    "--register": {
        "default": schemas.PROCESSED_TABLE,
        "help": "name or database.name to give it",
    },
    "--stamp": {"help": "yyyyMMdd_HHmmss to store the run under, instead of the time"},
    "--table": {
        "action": "append",
        "default": [],
        "metavar": "NAME=FOLDER",
        "help": "a table",
    },
    "--database": {"help": "catalog database to register the tables in"},
    "--employee-clusters": {
        "type": int,
        "metavar": "K",
        "help": "also cluster the employees",
    },
    "--results": {
        "help": "show the latest fitted clusters from here instead of the curated ones"
    },
    "--min-score": {"type": int, "help": "count only holders who reach this score"},
    "--redo-from": {
        "choices": STAGES,
        "help": "run this stage and the later ones again",
    },
    "--requirements": {
        "help": "Parquet table of staffing needs, to watch the gaps too"
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "summarize only this date, as yyyy-MM-dd",
    },
    "--fold-share": {
        "type": float,
        "default": COMPACTION_THRESHOLD,
        "help": "rewrite the table once the delivered rows pass this share of it",
    },
    "--compression": {"choices": COMPRESSIONS, "default": "gzip"},
    "--salvage": {
        "action": "store_true",
        "help": "succeed with the intact files if some are not",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
}


def _register_processed_table(spark: SparkSession, path: str) -> DataFrame:
    return ProcessedTable(spark, path).register()


def _run_stream(
    table: Follower, stream: DataFrame | FileFeed, trigger_interval: str | None
) -> dict:
    table.follow(stream, trigger_interval).awaitTermination()
    views = table.views() | {"rejected_files": table.rejected_files()}
    return {name: view.count() for name, view in views.items()}


def etl(spark, args) -> dict:
    """Clean the skill records and overwrite the processed table."""
    return asdict(
        run_etl(spark, args.source, args.processed, args.register, args.multi_line)
    )


def cluster(spark, args) -> dict:
    """Cluster the skills in the processed table and save the results."""
    _register_processed_table(spark, args.processed)
    return asdict(run_clustering(spark, args.results, stamp=args.stamp))


def train(spark, args) -> dict:
    """Train models for k from 3 to 9 on raw or scored records and save the best one."""
    result = run_training(spark, args.source, args.model, multi_line=args.multi_line)
    return {"best_k": result.best_k, "scores": result.scores}


def score(spark, args) -> dict:
    """Assign the processed table's skills to the clusters of a saved model."""
    profile_df = skill_profile(_register_processed_table(spark, args.processed))
    return {"num_skills": run_scoring(profile_df, args.model, args.output).count()}


def sql(spark, args) -> dict:
    """Run SQL on named Parquet tables and write the result as CSV."""
    for table_spec in args.table:
        name, path = table_spec.split("=", 1)
        ProcessedTable(spark, path).register(name)
    result_df = run_sql(spark, args.statement, args.output)
    return {"rows": result_df.count(), "columns": result_df.columns}


def gaps(spark, args) -> dict:
    """Export the gap table as CSV."""
    requirements_df = spark.read.parquet(args.requirements)
    export_gaps(
        build_gap_table(
            _register_processed_table(spark, args.processed),
            requirements_df,
            args.min_score,
        ),
        args.output,
    )
    return dict(
        read_gap_export(spark, args.output).groupBy("priority").count().collect()
    )


def tables(spark, args) -> dict:
    """Publish the wide table and the latest run's cluster table for analysts."""
    labels_df = Results(spark, args.results).latest_assignments()
    published_tables = publish_analyst_tables(
        args.processed, labels_df, args.output, args.database, args.employee_clusters
    )
    return {name: df.count() for name, df in published_tables.items()}


def dashboard(spark, args) -> dict:
    """Publish the dashboard's KPI tiles, bubble chart data and skill gaps as JSON."""
    labels_df = inputs.curated_labels(spark, args.data_dir)
    names_df = inputs.curated_names(spark, args.data_dir)
    if args.results:
        assignments_df = Results(spark, args.results).latest_assignments()
        names_df = generate_theme_names(
            assignments_df, labels_df, names_df
        ).withColumnRenamed("theme_name", "name")
        labels_df = assignments_df.select("skill", "cluster_id")
    processed_df = _register_processed_table(spark, args.processed)
    requirements_df = inputs.requirements(spark, args.data_dir)
    tiles = (
        publish_dashboard(
            processed_df, labels_df, names_df, requirements_df, args.output
        )
        .first()
        .asDict()
    )
    return tiles | {"folder": find_latest_publication(spark, args.output)}


def check_files(spark, args) -> dict:
    """Validate delivered CSV files and write one JSON record per file."""
    validation = measure(
        validate_format(read_lines(spark, args.files)), valid=count_if("is_valid")
    )
    write_json(validation.frame, args.output)
    return {"files": validation.rows, **validation.totals}


def merge_files(spark, args) -> dict:
    """Merge delivered CSV files into the processed table."""
    lines_df = read_lines(spark, args.files)
    merged_df = merge_delivery(
        lines_df, args.processed, args.delivery, fold_share=args.fold_share
    )
    return dict(merged_df.groupBy("outcome").count().collect())


def fold(spark, args) -> dict:
    """Compact pending deliveries into the processed table's base files."""
    return {"rows": compact_deliveries(spark, args.processed, args.output).count()}


def upload_report(spark, args) -> dict:
    """Clean and cluster the latest upload to build the cluster table."""
    cluster_df = run_upload_report(
        read_upload_files(spark, args.uploads), args.output, args.redo_from
    )
    return {"num_skills": cluster_df.count()}


def intake(spark, args) -> dict:
    """Clean and load new files into the landing table, quarantining any with missing columns."""
    lines_stream = stream_upload_lines(spark, args.uploads)
    return _run_stream(LandingTable(spark, args.store), lines_stream, args.every)


def refresh(spark, args) -> dict:
    """Add new uploads to the history table."""
    uploads_stream = stream_upload_files(spark, args.uploads)
    return _run_stream(HistoryTable(spark, args.store), uploads_stream, args.every)


def cluster_history(spark, args) -> dict:
    """Backfill clustering for every snapshot date that has no saved run."""
    summaries_df = backfill_clustering(
        HistoryTable(spark, args.history).read(), args.results
    )
    return {"runs": summaries_df.count()}


def intervals(spark, args) -> dict:
    """Compact the history into a table of validity intervals for each skill claim."""
    intervals_df = publish_intervals(
        HistoryTable(spark, args.history).read(), args.output
    )
    return {"rows": intervals_df.count()}


def reach(spark, args) -> dict:
    """Write holder sketches per snapshot date and estimate all-time distinct holders per skill."""
    history_df = HistoryTable(spark, args.history).read()
    write_holder_sketches(
        history_df.where(snapshot_date_in(args.date)) if args.date else history_df,
        args.sketches,
    )
    return {
        "num_skills": write_parquet(
            estimate_distinct_holders(spark, args.sketches), args.output
        )
    }


def purge(spark, args) -> dict:
    """Purge the history of employees in neither its latest snapshot nor the processed table."""
    history_table = HistoryTable(spark, args.history)
    return asdict(
        purge_leavers(history_table, _register_processed_table(spark, args.processed))
    )


def figures(spark, args) -> dict:
    """Write per-skill statistics for every snapshot date, including purged employees."""
    return {
        "rows": write_parquet(
            compute_skill_stats(HistoryTable(spark, args.history)), args.output
        )
    }


def archive(spark, args) -> dict:
    """Archive a table of uploads as compressed CSV files with a manifest."""
    manifest_df = archive_uploads(
        spark.read.parquet(args.rows), args.location, args.compression
    )
    agg_exprs = count("*").alias("files"), F.sum("n_records").alias("records")
    return manifest_df.agg(*agg_exprs).first().asDict()


def restore(spark, args) -> dict:
    """Restore records from an archive and report the status of its files."""
    restored = restore_uploads(spark, args.location, args.output, args.salvage)
    status_counts = dict(restored.files().groupBy("status").count().collect())
    return {"records": restored.records().count(), "files": status_counts}


def audit(spark, args) -> dict:
    """Add new uploads to the upload log."""
    uploads_stream = stream_upload_files(spark, args.uploads)
    return _run_stream(UploadLog(spark, args.store), uploads_stream, args.every)


def edits(spark, args) -> dict:
    """Apply new edits to a copy of the processed table and update its profile."""
    if args.requirements:
        table = GapMonitor(spark, args.store, spark.read.parquet(args.requirements))
    else:
        table = EditedProfile(spark, args.store)
    table.start_from(_register_processed_table(spark, args.processed))
    return _run_stream(
        table, stream_parquet(spark, args.feed, schemas.UPDATES_SCHEMA), args.every
    )


def activity(spark, args) -> dict:
    """Count new edits per day and department."""
    edits_stream = stream_parquet(spark, args.feed, schemas.UPDATES_SCHEMA)
    return _run_stream(ActivityTable(spark, args.store), edits_stream, args.every)


def report(spark, args) -> dict:
    """Run a predefined report and write it as Parquet."""
    result_df = REPORTS[args.name](spark, args.data_dir)
    return {"rows": write_parquet(result_df, args.output), "columns": result_df.columns}


_COMMANDS = {
    etl: ("source", "processed", "--register", "--multi-line"),
    cluster: ("processed", "results", "--stamp"),
    train: ("source", "model", "--multi-line"),
    score: ("processed", "model", "output"),
    sql: ("statement", "output", "--table"),
    gaps: ("processed", "requirements", "output", "--min-score"),
    tables: ("processed", "results", "output", "--database", "--employee-clusters"),
    dashboard: ("processed", "data_dir", "output", "--results"),
    check_files: ("files", "output"),
    merge_files: ("files", "processed", "delivery", "--fold-share"),
    fold: ("processed", "output"),
    upload_report: ("uploads", "output", "--redo-from"),
    intake: ("uploads", "store", "--every"),
    refresh: ("uploads", "store", "--every"),
    cluster_history: ("history", "results"),
    intervals: ("history", "output"),
    reach: ("history", "sketches", "output", "--date"),
    purge: ("history", "processed"),
    figures: ("history", "output"),
    archive: ("rows", "location", "--compression"),
    restore: ("location", "output", "--salvage"),
    audit: ("uploads", "store", "--every"),
    edits: ("processed", "feed", "store", "--requirements", "--every"),
    activity: ("feed", "store", "--every"),
    report: ("name", "data_dir", "output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skillatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its ``status`` with its metrics or error, and return the exit code.

    If no ``spark`` session is passed in, temporary directories are removed after a successful run.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skillatlas").setLevel(logging.INFO)
    try:
        session = spark or build_session()
        result = {"status": "succeeded", **args.job(session, args)}
        if spark is None:
            cleanup_temp_dirs(session)
    except Exception as error:
        log.exception("The job failed")
        result = {"status": "failed", "error": str(error)}
    print(json.dumps(result))
    return 0 if result["status"] == "succeeded" else 1
