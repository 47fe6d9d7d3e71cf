"""Normalize, score and deduplicate raw records into one row per employee and skill."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from skillatlas.functions.fields import (
    DEFAULT_SCORE,
    PROFICIENCY_SCORES,
    empty_as_null,
    level_to_score,
    normalized,
    trim_spaces,
    whole_years,
)
from skillatlas.schemas import RECORD_KEY

# The deduplication sort key packs the score into the high bits and the years into the low bits.
# Years are offset so that 0 is reserved for null.
_YEARS_BIT_WIDTH = 33
_YEARS_OFFSET = (1 << 31) + 1


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null or empty employee ID or skill. Spark pushes the filter down."""
    return records.where((col("employee_id") != "") & (col("skill") != ""))


def normalize_text(records: DataFrame) -> DataFrame:
    """Upper-case and trim skill and proficiency, trim department, and set empty values to null."""
    return records.withColumns(
        {
            "employee_id": empty_as_null("employee_id"),
            "name": empty_as_null("name"),
            "department": trim_spaces("department"),
            "skill": normalized("skill"),
            "proficiency": normalized("proficiency"),
            "years_experience": empty_as_null("years_experience"),
        }
    )


def score_proficiency(
    records: DataFrame,
    scale: Mapping[str, int] = PROFICIENCY_SCORES,
    default: int = DEFAULT_SCORE,
) -> DataFrame:
    """Add ``proficiency_score`` to normalized records."""
    return records.withColumn(
        "proficiency_score", level_to_score("proficiency", scale, default)
    )


def parse_years(records: DataFrame) -> DataFrame:
    """Parse ``years_experience`` as an integer, truncating fractions and nulling invalid values."""
    return records.withColumn("years_experience", whole_years("years_experience"))


def normalize_and_score(records: DataFrame) -> DataFrame:
    """Normalize and score raw records, keeping every row."""
    return (
        records.transform(normalize_text)
        .transform(score_proficiency)
        .transform(parse_years)
    )


def deduplicate_claims(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per employee and skill within each ``by`` group.

    Rows are ranked by score and years descending, then by department, name and proficiency
    ascending, nulls last. Partial aggregation removes duplicates before the shuffle. The three
    aggregates select the same row but are separate so that Spark can prune them: a query on scores
    and years alone reads no name or department and runs as a hash aggregation.
    """
    offset_years = coalesce(
        col("years_experience").cast("bigint") + _YEARS_OFFSET, lit(0)
    )
    sort_key = (
        shiftleft(col("proficiency_score").cast("bigint"), _YEARS_BIT_WIDTH)
        + offset_years
    )

    def select_best_by(*columns: str) -> Column:
        tie_breakers = [
            expr for c in columns for expr in (isnull(c).alias(f"no_{c}"), col(c))
        ]
        return F.min(struct(-sort_key, *tie_breakers))

    deduplicated = scored.groupBy(*by, *RECORD_KEY).agg(
        F.max(sort_key).alias("grade"),
        select_best_by("department").alias("placement"),
        select_best_by("department", "name", "proficiency").alias("wording"),
    )
    packed_years = col("grade").bitwiseAND((1 << _YEARS_BIT_WIDTH) - 1)
    return deduplicated.select(
        *by,
        "employee_id",
        "wording.name",
        "placement.department",
        "skill",
        "wording.proficiency",
        when(packed_years > 0, packed_years - _YEARS_OFFSET)
        .cast("int")
        .alias("years_experience"),
        shiftright("grade", _YEARS_BIT_WIDTH).cast("int").alias("proficiency_score"),
    )


def clean_records(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Filter, normalize, score and deduplicate raw records within each ``by`` group (e.g. date)."""
    return deduplicate_claims(normalize_and_score(drop_null_keys(records)), by)
