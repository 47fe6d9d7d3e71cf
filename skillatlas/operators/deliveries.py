"""Parse, validate and upsert site CSV files, given as ``(file_name, line_no, line_text)`` rows.

Each file has its own header, and an error in one file must not block the others. Lines are parsed
within their partitions and only headers are moved, so a very large file needs no skew handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    trim,
    when,
)

from skillatlas.functions.csv_cells import (
    CELL_TYPES,
    parse_header,
    split_cells,
    infer_type_index,
)
from skillatlas.functions.fields import empty_as_null
from skillatlas.operators.cleaning import clean_records
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import measure
from skillatlas.plans.sieve import with_suspects
from skillatlas.schemas import RECORD_KEY, CLEAN_COLUMNS, RECORD_COLUMNS


def _headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("line"),
    )
    return first_lines.select("file_name", "header_line_no", parse_header(col("line")))


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``cells``, flag headers and records, and join the header metadata."""
    return attach(lines, measure(_headers(lines)), "file_name").withColumns(
        {
            "is_header": col("line_no") == col("header_line_no"),
            "is_record": (col("line_no") > col("header_line_no"))
            & (trim("line_text") != ""),
            "cells": split_cells(col("line_text")),
        }
    )


def _get_field(name: str) -> Column:
    """Return the value of the first column called ``name``, or null if it is missing or empty."""
    position = col("positions")[RECORD_COLUMNS.index(name)]
    return empty_as_null(get("cells", position)).alias(name)


def parse_records(lines: DataFrame) -> DataFrame:
    """Return one row per record with the six raw fields, which are null for malformed lines."""
    return (
        _parse_lines(lines)
        .where("is_record")
        .select(
            "file_name",
            "line_no",
            *map(_get_field, RECORD_COLUMNS),
            isnull("cells").alias("is_malformed"),
        )
    )


def validate_format(lines: DataFrame) -> DataFrame:
    """Report each file's record count, columns, first record, error counts and validity."""
    is_record = col("is_record")
    field_count_diff = array_size("cells") - array_size("header")
    file_stats = (
        _parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count_if(is_record).alias("n_records"),
            any_value("header").alias("header_columns"),
            any_value("missing").alias("missing_columns"),
            min_by("line_text", when(is_record, col("line_no"))).alias("sample_record"),
            count_if(is_record & isnull("cells")).alias("malformed_records"),
            count_if(is_record & (field_count_diff < 0)).alias("short_records"),
            count_if(is_record & (field_count_diff > 0)).alias("long_records"),
        )
    )
    is_valid = (size("missing_columns") == 0) & (col("malformed_records") == 0)
    return file_stats.withColumn("is_valid", is_valid)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file."""
    is_readable = col("is_record") & isnotnull("cells")
    columns = _parse_lines(lines).select(
        "file_name",
        "cells",
        is_readable.alias("is_readable"),
        posexplode("header").alias("position", "column_name"),
    )
    values = columns.withColumn(
        "value", when(col("is_readable"), empty_as_null(get("cells", "position")))
    )
    widest_type_index = F.max(when(isnotnull("value"), infer_type_index(col("value"))))
    inferred_type = element_at(
        lit(list(CELL_TYPES)), coalesce(widest_type_index, lit(len(CELL_TYPES)))
    )
    column_no = (col("position") + 1).alias("column_no")
    return values.groupBy("file_name", column_no, "column_name").agg(
        inferred_type.alias("inferred_type"),
        count("value").alias("n_values"),
        (count_if("is_readable") - count("value")).alias("n_missing"),
    )


def triage(lines: DataFrame) -> DataFrame:
    """Return each record with its six fields and a rejection ``reason``, which is null if valid.

    If a file is missing a required column, all its records are rejected and its header line is
    included in the output.
    """
    parsed = _parse_lines(lines)
    is_rejected = size("missing") > 0
    records = parsed.where(col("is_record") | (col("is_header") & is_rejected)).select(
        "file_name",
        "line_no",
        "line_text",
        "missing",
        "cells",
        *map(_get_field, RECORD_COLUMNS),
    )
    reason = (
        when(is_rejected, concat(lit("missing columns: "), array_join("missing", ", ")))
        .when(isnull("cells"), "malformed record")
        .when(array(*RECORD_COLUMNS) == lit(list(RECORD_COLUMNS)), "repeated header")
    )
    return records.withColumn("reason", reason).drop("missing", "cells")


def accept_or_quarantine(lines: DataFrame) -> DataFrame:
    """Return each file's clean rows as 'accepted', or one 'quarantined' row of missing columns."""
    accepted = clean_records(
        triage(lines).where(isnull("reason")), by=["file_name"]
    ).select(
        "file_name",
        lit("accepted").alias("status"),
        array().cast("array<string>").alias("missing_columns"),
        *CLEAN_COLUMNS,
    )
    quarantined = (
        _headers(lines)
        .where(size("missing") > 0)
        .select(
            "file_name",
            lit("quarantined").alias("status"),
            col("missing").alias("missing_columns"),
        )
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True)


def add_upsert_outcome(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add the upsert ``outcome``, 'inserted' or 'replaced', to each incoming row.

    Only the key columns of ``existing`` are read, and only candidate matches are shuffled.
    """
    candidate_keys = with_suspects(
        existing.select(*RECORD_KEY), incoming, RECORD_KEY
    ).where("is_suspect")
    outcome = when(isnull("is_suspect"), "inserted").otherwise("replaced")
    joined = incoming.join(candidate_keys, list(RECORD_KEY), "left")
    return joined.select(*CLEAN_COLUMNS, outcome.alias("outcome"))


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the incoming rows with the existing rows they do not replace, marked as 'kept'.

    ``incoming`` must already have the ``outcome`` column from ``add_upsert_outcome``. Both tables
    are read twice, but existing rows that cannot match an incoming key are never shuffled.
    """
    flagged = with_suspects(existing, incoming, RECORD_KEY)
    false_positives = flagged.where("is_suspect").join(
        incoming, list(RECORD_KEY), "anti"
    )
    unchanged = flagged.where(~col("is_suspect")).unionByName(false_positives)
    return incoming.union(unchanged.select(*CLEAN_COLUMNS, lit("kept")))
