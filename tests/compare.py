"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skillatlas.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_rows(df.toArrow())


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], in_order: bool = False
) -> None:
    """Assert that the rows match, including duplicates, with a tolerance of 1e-9 for floats."""
    if not in_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_rows(df: DataFrame, expected: list[tuple], in_order: bool = False) -> None:
    assert_same_rows(collect_rows(df), expected, in_order)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, in_order: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB result."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_arrow_to_rows(actual), _arrow_to_rows(expected), in_order)


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats rounded and last, so floating-point noise does not reorder rows."""

    def format_value(value) -> str:
        if isinstance(value, list):
            return repr([format_value(element) for element in value])
        return f"{value + 0.0:.5f}" if isinstance(value, float) else repr(value)

    return tuple(
        sorted(
            (
                (isinstance(value, float), i, format_value(value))
                for i, value in enumerate(row)
            )
        )
    )
