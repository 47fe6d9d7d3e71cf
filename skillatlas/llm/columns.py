"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Prepare text for encoding: convert null to an empty string and replace invalid UTF-8."""
    return make_valid_utf8(text_or_empty(text))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Null text has a count of 0."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A-Z only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a numeric array.

    ``combine`` must be associative with identity 0. The stride doubles at each step (Hillis-Steele
    scan), because building the result by appending to an array would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(steps, initial, scan_step)

    return bind_once(values, scan)


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name clashes with ``extra_columns``."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing same-named fields."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in field_names], *result_columns
    )
