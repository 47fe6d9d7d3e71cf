"""CSV and JSON I/O: raw record ingestion and lossless export of results."""

from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    from_csv,
    get,
    isnotnull,
    length,
    monotonically_increasing_id,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize, measure
from skillatlas.schemas import RECORD_COLUMNS
from skillatlas.sources.folders import overwrite_writer
from skillatlas.sources.headers import (
    STRICT_READ_OPTIONS,
    UnreadableFileError,
    file_headers,
    first_silently_corrupt_file,
    has_missing_columns,
    naming_unreadable_files,
    with_headers,
)
from skillatlas.sources.long_files import is_large_splittable_file, split_records

# CSV with a header row. Quotes inside quoted fields are escaped by doubling them.
CSV_DIALECT = {"header": True, "escape": '"'}

# Compressed and multiline files are not splittable and are read by a single task, so cap the
# number of records per output file.
RECORDS_PER_FILE = 1_000_000

# Reading with a null marker that never occurs distinguishes empty strings from nulls.
_NO_NULL_MARKER = "\x00\x00"

# In a single-column table, a null would be written as a blank line, which readers skip. Write this
# marker instead, and escape values that look like it with an extra backslash.
_SINGLE_COLUMN_NULL_MARKER = "\\N"

_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_CSV_SCALAR_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


class MissingColumnsError(ValueError):
    """Raised when a CSV header is missing required columns."""


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files with headers, preserving any sort order across files.

    Duplicate column names get a numeric suffix, e.g. ``name_2``. Nested values are serialized as
    JSON, binary values are hex-encoded, and other unsupported types are cast to string.
    """
    csv_df = _to_csv_columns(frame)
    if _is_single_string_column(csv_df.schema):
        csv_df = _regexp_replace_single_column(csv_df, r"\A(\\+N)\z", r"\\$1")
    max_records = int(frame.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    overwrite_writer(csv_df).options(
        maxRecordsPerFile=max_records or RECORDS_PER_FILE, **_TIME_FORMATS
    ).csv(
        path,
        nullValue=_SINGLE_COLUMN_NULL_MARKER if len(frame.columns) == 1 else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_DIALECT,
    )


def get_csv_schema(frame: DataFrame) -> StructType:
    """Return the schema ``read_csv`` needs to read the ``write_csv`` output for ``frame``."""
    return _to_csv_columns(frame).schema


def _to_csv_columns(frame: DataFrame) -> DataFrame:
    def serialize_column(column: Column, data_type: DataType) -> Column:
        if isinstance(data_type, _NESTED_TYPES):
            return to_json(column, _TIME_FORMATS)
        if isinstance(data_type, BinaryType):
            return F.hex(column)
        return (
            column
            if isinstance(data_type, _CSV_SCALAR_TYPES)
            else column.cast("string")
        )

    positional_df = frame.toDF(*[f"cell_{i}" for i in range(len(frame.columns))])
    csv_df = positional_df.select(
        [serialize_column(col(f.name), f.dataType) for f in positional_df.schema]
    )
    return csv_df.toDF(*_deduplicate_column_names(frame.columns))


def _deduplicate_column_names(names: list[str]) -> list[str]:
    reserved = {name.lower() for name in names}
    seen = set()
    unique_names = []
    for name in names:
        if name.lower() in seen:
            name = next(
                f"{name}_{n}" for n in count(2) if f"{name.lower()}_{n}" not in reserved
            )
            reserved.add(name.lower())
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def _is_single_string_column(schema: StructType) -> bool:
    return len(schema) == 1 and isinstance(schema[0].dataType, StringType)


def _regexp_replace_single_column(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    replaced_df = df.toDF("text").select(regexp_replace("text", pattern, replacement))
    return replaced_df.toDF(*df.columns)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType,
    in_order: bool = False,
) -> DataFrame:
    """Read files written by ``write_csv``, failing on values that do not match the schema.

    Spark reads the largest file first; set ``in_order`` to restore the original row order.
    """
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_marker = (
        _SINGLE_COLUMN_NULL_MARKER if len(read_schema) == 1 else _NO_NULL_MARKER
    )
    reader = spark.read.options(**CSV_DIALECT, **_TIME_FORMATS)
    df = reader.csv(
        path, read_schema, multiLine=True, mode="FAILFAST", nullValue=null_marker
    )
    if in_order and len(df.inputFiles()) > 1:
        file_name = df.metadataColumn("_metadata")["file_name"]
        sort_key = struct(
            length(file_name), file_name, monotonically_increasing_id()
        ).alias("place")
        df = (
            df.select(struct("*").alias("row"), sort_key)
            .orderBy("place")
            .select("row.*")
        )
    return (
        _regexp_replace_single_column(df, r"\A\\(\\+N)\z", "$1")
        if _is_single_string_column(read_schema)
        else df
    )


def read_csv_infer_schema(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with headers, inferring the schema from all rows."""
    return spark.read.options(**STRICT_READ_OPTIONS).csv(
        path,
        inferSchema=True,
        multiLine=multi_line,
        nullValue=_NO_NULL_MARKER,
        **CSV_DIALECT,
    )


def write_json(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, including null fields."""
    overwrite_writer(frame).options(**_TIME_FORMATS).json(path, ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str | list[str], schema: str | StructType
) -> DataFrame:
    return spark.read.json(path, schema, mode="FAILFAST")


class RecordFiles:
    """Reader for the skill record CSV files under ``path``, each with its own header.

    Headers are scanned once and kept in a DataFrame, so this scales to any number of files.
    """

    def __init__(self, spark: SparkSession, path: str, recursive: bool = False):
        self.spark = spark
        self.path = path
        self.recursive = recursive
        self._layouts = measure(
            file_headers(spark, path, recursive),
            headed=F.count("line"),
            mute=first_silently_corrupt_file(),
            has_long_files=bool_or(is_large_splittable_file()),
            fault=F.min(when(has_missing_columns(), struct("file_path", "missing"))),
            is_scored=bool_or(array_contains("header", "proficiency_score")),
            is_uniform=F.min(when(isnotnull("line"), col("header"))) == F.max("header"),
            some_positions=F.min("positions"),
            width=F.max(size("header")),
        )

    @property
    def is_scored(self) -> bool:
        """Whether any of the files has a ``proficiency_score`` column."""
        return bool(self._layouts.totals["is_scored"])

    @property
    def is_uniform(self) -> bool:
        """Whether all files have the same header."""
        return bool(self._layouts.totals["is_uniform"])

    @property
    def listing(self) -> DataFrame:
        """The ``file_path`` and ``file_size`` of each non-empty file found by the header scan."""
        return self._layouts.frame.select("file_path", "file_size")

    def refuse_mute_files(self) -> None:
        """Raise ``UnreadableFileError`` for a corrupt file that a read would silently skip."""
        if corrupt_file := self._layouts.totals["mute"]:
            raise UnreadableFileError(corrupt_file)

    def read(self, multi_line: bool = False) -> DataFrame:
        """Read the records as six string columns, resolved by header name.

        Raises ``MissingColumnsError`` eagerly if a file is missing a column. A corrupt file fails
        the job that reads the records. ``multi_line`` allows newlines inside quoted fields; each
        file is then read by a single task, unless it is large enough for ``split_records``.
        """
        self.refuse_mute_files()
        stats = self._layouts.totals
        if not stats["headed"]:
            with naming_unreadable_files():
                self._cells(**STRICT_READ_OPTIONS).isEmpty()
            raise MissingColumnsError(f"{self.path} holds no CSV header.")
        if invalid_file := stats["fault"]:
            missing = ", ".join(invalid_file.missing)
            raise MissingColumnsError(
                f"{unquote(invalid_file.file_path)} lacks the columns {missing}."
            )
        if multi_line and stats["has_long_files"]:
            return self._by_name(self._cells_of_split_files()).drop("file_path")
        if not self.is_uniform or stats["headed"] < self._layouts.rows:
            return self.read_by_file(multiLine=multi_line, **STRICT_READ_OPTIONS).drop(
                "file_path"
            )
        raw_df = self._cells(multiLine=multi_line, **STRICT_READ_OPTIONS)
        return raw_df.select([raw_df[i] for i in stats["some_positions"]]).toDF(
            *RECORD_COLUMNS
        )

    def read_by_file(self, **options) -> DataFrame:
        """Read records and ``file_path`` with CSV ``options``, skipping files missing a column."""
        return self._by_name(
            self._in_arrays(self._cells(**options), "_metadata.file_path")
        )

    def _cells_of_split_files(self) -> DataFrame:
        split = split_records(self._reader(**STRICT_READ_OPTIONS), self.path)
        parsed = from_csv("text", self._by_position, {"escape": CSV_DIALECT["escape"]})
        split_df = split.records.select("file_path", parsed.alias("row")).select(
            "file_path", "row.*"
        )
        is_irregular = col("_metadata.file_path").isin(split.irregular)
        is_unsplit = is_irregular | ~is_large_splittable_file(
            "_metadata.file_path", "_metadata.file_size"
        )
        unsplit_df = self._cells(multiLine=True, **STRICT_READ_OPTIONS).where(
            is_unsplit
        )
        return self._in_arrays(split_df, "file_path").union(
            self._in_arrays(unsplit_df, "_metadata.file_path")
        )

    def _in_arrays(self, cells: DataFrame, path_column: str) -> DataFrame:
        return cells.select(path_column, array(*self._names).alias("cells"))

    def _by_name(self, rows: DataFrame) -> DataFrame:
        return (
            with_headers(rows, self._layouts)
            .where(~has_missing_columns())
            .select(
                "file_path",
                *[
                    get("cells", col("positions")[i]).alias(c)
                    for i, c in enumerate(RECORD_COLUMNS)
                ],
            )
        )

    @property
    def _names(self) -> list[str]:
        return [
            f"cell_{position}" for position in range(self._layouts.totals["width"] or 1)
        ]

    @property
    def _by_position(self) -> str:
        return ", ".join(f"{name} string" for name in self._names)

    def _reader(self, **options) -> DataFrameReader:
        return self.spark.read.options(recursiveFileLookup=self.recursive, **options)

    def _cells(self, **options) -> DataFrame:
        return self._reader(**options).csv(self.path, self._by_position, **CSV_DIALECT)


def read_records_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read the skill records under ``path`` after validating every file's header."""
    return RecordFiles(spark, path).read(multi_line)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, numbered from 1 within each file.

    Lines are numbered within each input split and offset by the line count of the preceding splits,
    which avoids reading a large file in a single task.
    """
    split_key = ["file_name", "split_start"]
    lines = materialize(
        spark.read.options(**STRICT_READ_OPTIONS)
        .text(path)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.min("serial").alias("first")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_key, (running_total - col("lines") - col("first") + 1).alias("shift")
    )
    return attach(lines, offsets, split_key).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )
