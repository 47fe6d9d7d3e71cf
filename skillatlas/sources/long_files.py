"""Parallel reader for very large multiline CSV files.

Spark reads a multiline CSV file in a single task, because a split may start inside a quoted field.
In standard CSV, however, a line with an odd number of quotes starts a record that ends at the next
such line. This module reads all splits as lines and reassembles only those multiline records.

Every record is then validated against RFC 4180. Files with stray or unclosed quotes fall back to
Spark's CSV reader, so the result is the same whichever reader is used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    when,
)

from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize_as_table, measure
from skillatlas.plans.ranking import concat_in_order, add_row_numbers

# Up to this size, a single task is faster than the multi-pass read below.
LARGE_FILE_BYTES = 1 << 30

# A record spanning more lines than this is assumed to be caused by a stray quote.
MAX_RECORD_LINES = 10_000

_UNSPLITTABLE_SUFFIX_PATTERN = r"\.(gz|gzip|deflate|snappy|lz4|zst|zstd)\z"

# RFC 4180 record syntax. Unquoted U+FFFF is excluded because ``from_csv`` ends the record there.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n\uFFFF]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z"
_SINGLE_LINE_PATTERN = r"\A[^\r]++\r?\z"

_LINE_KEY = ["file_path", "line_no"]


@dataclass(frozen=True)
class SplitRecords:
    """The ``file_path`` and ``text`` of each non-header record, plus the excluded malformed files.

    ``irregular`` is a subset of the large files, so its size is bounded by Spark's file listing.
    """

    records: DataFrame
    irregular: list[str]


def is_large_splittable_file(
    path_col: str = "file_path", size_col: str = "file_size"
) -> Column:
    """Return a predicate for files that are large enough to split and use a splittable format."""
    return (col(size_col) > LARGE_FILE_BYTES) & ~col(path_col).rlike(
        _UNSPLITTABLE_SUFFIX_PATTERN
    )


def split_records(reader: DataFrameReader, path: str) -> SplitRecords:
    """Read the records of the large, splittable files under ``path`` without opening other files.

    Empty lines are skipped. As in Spark's reader, if the first line ends in CRLF, then CRLF is
    normalized to LF, including inside fields.
    """
    lines_df = _read_numbered_lines(reader, path)
    odd_quote_lines_df = add_row_numbers(
        lines_df.where("is_odd").select(*_LINE_KEY), "file_path", ["line_no"]
    )
    spans_df = materialize_as_table(
        odd_quote_lines_df.groupBy("file_path", ceil(col("rank") / 2))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .select("file_path", "first", "last")
    )
    is_closed = (col("last") - col("first")).between(1, MAX_RECORD_LINES - 1)
    span_lines = measure(
        spans_df.where(is_closed).select(
            "file_path", "first", explode(sequence("first", "last")).alias("line_no")
        ),
        as_table=True,
    )
    multiline_df = materialize_as_table(
        attach(lines_df, span_lines, _LINE_KEY)
        .groupBy("file_path", "is_crlf", "first")
        .agg(concat_in_order("text", "line_no", "\n").alias("text"))
    )
    violation_dfs = [
        spans_df.where(~is_closed),
        multiline_df.where(~col("text").rlike(_RECORD_PATTERN)),
        attach(lines_df.where(~col("is_record")), span_lines, _LINE_KEY, "anti"),
        lines_df.where("line_no = 1 and not can_be_header"),
    ]
    malformed_df = reduce(
        DataFrame.union, [df.select("file_path") for df in violation_dfs]
    )
    malformed_paths = sorted(row.file_path for row in malformed_df.distinct().collect())

    normalized_text = when(col("is_crlf"), regexp_replace("text", r"\r(?=\n|\z)", ""))
    columns = ["file_path", coalesce(normalized_text, "text").alias("text")]
    single_line_df = attach(
        lines_df.where("line_no > 1"), span_lines, _LINE_KEY, "anti"
    )
    records_df = single_line_df.select(*columns).union(multiline_df.select(*columns))
    return SplitRecords(
        records_df.where((col("text") != "") & ~col("file_path").isin(malformed_paths)),
        malformed_paths,
    )


def _read_numbered_lines(reader: DataFrameReader, path: str) -> DataFrame:
    """Return each line with its ``line_no``, its quoting flags and its file's ``is_crlf`` flag.

    The files are read once and materialized, so steps that only need flags prune the text column.
    """
    text = col("value")
    split_key = ["file_path", "split_start"]
    lines_df = materialize_as_table(
        reader.text(path, lineSep="\n")
        .where(is_large_splittable_file("_metadata.file_path", "_metadata.file_size"))
        .select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            text.alias("text"),
            (regexp_count(text, lit('"')) % 2 == 1).alias("is_odd"),
            text.rlike(_RECORD_PATTERN).alias("is_record"),
            text.rlike(_SINGLE_LINE_PATTERN).alias("is_one_line"),
            text.endswith("\r").alias("ends_in_cr"),
        )
    )
    split_stats_df = lines_df.groupBy(*split_key).agg(
        count("*").alias("lines"),
        F.min("serial").alias("start"),
        min_by("ends_in_cr", "serial").alias("opens_with_crlf"),
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = split_stats_df.select(
        *split_key,
        (
            F.sum("lines").over(cumulative_window) - col("lines") - col("start") + 1
        ).alias("shift"),
        first("opens_with_crlf").over(cumulative_window).alias("is_crlf"),
    )
    return attach(lines_df, measure(offsets_df), split_key).withColumns(
        {
            "line_no": col("serial") + col("shift"),
            "can_be_header": col("is_record") & col("is_one_line"),
        }
    )
