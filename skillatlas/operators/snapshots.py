"""Build the history, the cleaned records for each snapshot date, from dated uploads.

The number of distinct dates stays small regardless of data volume, so tables with one row per date
are safe to broadcast or collect.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from itertools import islice
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, right, struct, when

from skillatlas.functions.fields import (
    format_compact_date,
    date_in_file_name,
    empty_as_null,
)
from skillatlas.functions.literals import array_literal
from skillatlas.operators.cleaning import (
    drop_null_keys,
    deduplicate_claims,
    normalize_and_score,
)
from skillatlas.plans.sizing import repartition_for_rows
from skillatlas.schemas import RECORD_KEY, RECORD_COLUMNS
from skillatlas.sources.tables import create_local_df

# Maximum number of uploads to select with a filter predicate. Larger selections use a join.
UPLOADS_PER_CONDITION = 12

# A history's snapshot dates, if the caller already knows them.
Dates = Collection[date] | None


def _file_name_suffix(day: date) -> str:
    return f"_{format_compact_date(day)}.csv"


def get_latest_uploads(uploads: DataFrame) -> dict[date, datetime]:
    """Return the latest ``uploaded_at`` for each snapshot date. Each file name is parsed once."""
    per_file = uploads.groupBy("file_name").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    per_date = per_file.groupBy(date_in_file_name("file_name")).agg(
        F.max("uploaded_at")
    )
    return {
        day: uploaded_at for day, uploaded_at in per_date.collect() if day is not None
    }


def get_non_empty_uploads(uploads: DataFrame) -> dict[date, datetime]:
    """Return the entries of ``get_latest_uploads`` that still have rows after cleaning.

    The keys are the history's snapshot dates, so reports need no second scan to find them.
    """
    has_keys = ((col("employee_id") != "") & (col("skill") != "")).eqNullSafe(True)
    per_upload = uploads.groupBy("file_name", "uploaded_at").agg(
        F.max(has_keys).alias("has_rows")
    )
    latest_upload = F.max(struct("uploaded_at", "has_rows"))
    per_date = per_upload.groupBy(date_in_file_name("file_name")).agg(latest_upload)
    return {
        day: uploaded_at
        for day, (uploaded_at, has_rows) in per_date.collect()
        if day and has_rows
    }


def scan_snapshots(
    uploads: DataFrame, wanted: Mapping[date, datetime] | None = None
) -> DataFrame:
    """Return the raw rows of each date's latest upload, tagged with the date in the file name.

    Pass ``wanted`` to select specific uploads instead.
    """
    wanted = get_latest_uploads(uploads) if wanted is None else wanted
    tag_uploads = (
        _tag_uploads_by_filter
        if 0 < len(wanted) <= UPLOADS_PER_CONDITION
        else _tag_uploads_by_join
    )
    columns = [empty_as_null(name).alias(name) for name in RECORD_COLUMNS]
    return tag_uploads(uploads, wanted).select("snapshot_date", *columns)


def _tag_uploads_by_filter(
    uploads: DataFrame, wanted: Mapping[date, datetime]
) -> DataFrame:
    """Filter and tag uploads. The file name predicate is pushed down to skip other uploads."""
    name_filters = {
        day: col("file_name").endswith(_file_name_suffix(day)) for day in wanted
    }
    upload_filters = {
        day: (col("uploaded_at") == lit(uploaded_at.isoformat()).cast("timestamp_ntz"))
        & name_filters[day]
        for day, uploaded_at in wanted.items()
    }
    snapshot_date = coalesce(
        *[
            when(condition, _date_literal(day))
            for day, condition in upload_filters.items()
        ]
    )
    return uploads.where(
        reduce(or_, upload_filters.values()) & reduce(or_, name_filters.values())
    ).withColumn("snapshot_date", snapshot_date)


def _tag_uploads_by_join(
    uploads: DataFrame, wanted: Mapping[date, datetime]
) -> DataFrame:
    upload_lookup = create_local_df(
        uploads.sparkSession,
        [
            (_file_name_suffix(day), uploaded_at, day)
            for day, uploaded_at in wanted.items()
        ],
        "name_ending string, uploaded_at timestamp_ntz, snapshot_date date",
    )
    suffix = right("file_name", lit(len(_file_name_suffix(date.min))))
    return uploads.withColumn("name_ending", suffix).join(
        broadcast(upload_lookup), ["name_ending", "uploaded_at"]
    )


def scored_snapshots(
    uploads: DataFrame, wanted: Mapping[date, datetime] | None = None
) -> DataFrame:
    """Return normalized and scored history rows, skipping deduplication to avoid a shuffle."""
    return normalize_and_score(drop_null_keys(scan_snapshots(uploads, wanted)))


def build_history(
    uploads: DataFrame, wanted: Mapping[date, datetime] | None = None
) -> DataFrame:
    """Clean and deduplicate each date's latest upload independently."""
    return deduplicate_claims(scored_snapshots(uploads, wanted), by=["snapshot_date"])


def get_boundary_uploads(
    uploads: DataFrame, oldest: int = 0, newest: int = 0
) -> dict[date, datetime]:
    """Return the latest uploads for the first ``oldest`` and last ``newest`` dates with clean rows.

    Reports that need only these dates can then skip reading the others.
    """

    def has_rows(entry: tuple[date, datetime]) -> bool:
        return not scored_snapshots(uploads, dict([entry])).isEmpty()

    entries = sorted(get_latest_uploads(uploads).items())
    oldest_entries = islice(filter(has_rows, entries), oldest)
    newest_entries = islice(filter(has_rows, reversed(entries)), newest)
    return dict(sorted([*oldest_entries, *newest_entries]))


def get_latest_non_empty_upload(uploads: DataFrame) -> dict[date, datetime]:
    """Return the ``get_latest_uploads`` entry for the most recent date with clean rows, if any."""
    return get_boundary_uploads(uploads, newest=1)


def get_snapshot_dates(history: DataFrame, known_dates: Dates = None) -> list[date]:
    """Return the snapshot dates, oldest first. Skip the scan if ``known_dates`` is given."""
    if known_dates is not None:
        return sorted(known_dates)
    return sorted(
        day for (day,) in history.select("snapshot_date").distinct().collect()
    )


def repartition_by_claim(history: DataFrame) -> DataFrame:
    """Select date, employee and skill, and repartition by claim into partitions of bounded size.

    Duplicate claims within an upload are rare, so aggregating before the shuffle would not help.
    """
    return repartition_for_rows(
        history.select("snapshot_date", *RECORD_KEY), history.count(), *RECORD_KEY
    )


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def dates_literal(dates: Sequence[date]) -> Column:
    return array_literal([day.isoformat() for day in dates], "string").cast(
        "array<date>"
    )


def snapshot_date_in(*dates: date) -> Column:
    """Return a predicate testing whether ``snapshot_date`` is in ``dates``; false if empty."""
    return col("snapshot_date").isin([_date_literal(day) for day in dates])
