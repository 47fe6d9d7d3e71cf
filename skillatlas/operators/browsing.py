"""Helpers for filtering, previewing and sorting tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    upper,
    when,
)

from skillatlas.functions.fields import normalized

ALL_DEPARTMENTS = "all"


@dataclass(frozen=True)
class RecordFilter:
    """Dashboard filter for cleaned records. The specified conditions are combined with AND.

    ``department`` matches exactly, ``skill`` matches after normalization, and ``search`` is a
    case-insensitive substring match on the skill or the employee's name.
    """

    department: str | None = ALL_DEPARTMENTS
    skill: str | None = None
    search: str | None = None

    def condition(self) -> Column:
        predicate = lit(True)
        if self.department not in (None, ALL_DEPARTMENTS):
            predicate &= col("department") == self.department
        if self.skill:
            predicate &= col("skill") == normalized(lit(self.skill))
        if self.search:
            search_term = upper(lit(self.search))
            predicate &= upper("skill").contains(search_term) | upper("name").contains(
                search_term
            )
        return predicate


def filter_records(clean_df: DataFrame, record_filter: RecordFilter) -> DataFrame:
    return clean_df.where(record_filter.condition())


def apply_filters(
    clean_df: DataFrame, filters: Mapping[int, RecordFilter]
) -> DataFrame:
    """Apply several filters in one scan, emitting each row once per matching ``filter_id``."""
    matched_ids = array(
        *[when(spec.condition(), filter_id) for filter_id, spec in filters.items()]
    )
    tagged = clean_df.select(explode(matched_ids).alias("filter_id"), *clean_df.columns)
    return tagged.where(isnotnull("filter_id"))


def preview(df: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` ordered by ``by``, without a full sort."""
    return (df.orderBy(*by) if by else df).limit(n)


def sort_by_size_desc(
    report: DataFrame, size_column: str, key_column: str
) -> DataFrame:
    """Sort a report by ``size_column`` descending, breaking ties by ``key_column``."""
    return report.orderBy(desc(size_column), asc_nulls_last(key_column))
