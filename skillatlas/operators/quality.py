"""Data quality reports on dropped, defaulted and conflicting records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from skillatlas.functions.fields import PROFICIENCY_SCORES, trim_spaces, whole_years
from skillatlas.operators.cleaning import (
    clean_records,
    drop_null_keys,
    normalize_text,
    normalize_and_score,
)
from skillatlas.schemas import RECORD_KEY


def dataset_summary(df: DataFrame) -> DataFrame:
    """Return one row with the record count, column count and column names of any DataFrame."""
    return df.agg(count("*").alias("n_records")).withColumns(
        {"n_columns": lit(len(df.columns)), "columns": lit(df.columns)}
    )


def quality_report(records: DataFrame) -> DataFrame:
    """Count the raw records per department that cleaning drops, defaults or cannot parse.

    ``raw_rows`` always equals ``null_key_rows + duplicate_rows + clean_rows``.
    """
    has_keys = col("employee_id").isNotNull() & col("skill").isNotNull()
    has_valid_level = coalesce(col("proficiency").isin(*PROFICIENCY_SCORES), lit(False))
    has_years = col("years_experience").isNotNull()
    checks = {
        "raw_rows": lit(True),
        "null_key_rows": ~has_keys,
        "blank_skill_rows": has_keys & (col("skill") == ""),
        "defaulted_rows": has_keys & ~has_valid_level,
        "missing_years_rows": has_keys & ~has_years,
        "unreadable_years_rows": has_keys
        & has_years
        & whole_years("years_experience").isNull(),
    }
    check_counts = (
        normalize_text(records)
        .groupBy("department")
        .agg(*[count_if(condition).alias(name) for name, condition in checks.items()])
    )
    clean_counts = (
        clean_records(records).groupBy("department").agg(count("*").alias("clean_rows"))
    )
    totals = (
        check_counts.unionByName(clean_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("department")
        .agg(*[F.sum(name).alias(name) for name in (*checks, "clean_rows")])
    )
    duplicates = col("raw_rows") - col("null_key_rows") - col("clean_rows")
    return totals.select(
        "department", *checks, duplicates.alias("duplicate_rows"), "clean_rows"
    )


def find_conflicting_claims(records: DataFrame) -> DataFrame:
    """Find employee-skill pairs whose raw records disagree on score or years of experience."""
    return (
        normalize_and_score(drop_null_keys(records))
        .groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("proficiency_score").alias("min_score"),
            F.max("proficiency_score").alias("max_score"),
            F.min("years_experience").alias("min_years"),
            F.max("years_experience").alias("max_years"),
        )
        .where(
            (col("min_score") < col("max_score"))
            | (col("min_years") < col("max_years"))
        )
    )


def find_identity_conflicts(records: DataFrame) -> DataFrame:
    """Find employee IDs with multiple names or departments, and list the distinct values."""

    def collect_distinct_values(column: str):
        text = trim_spaces(column)
        return sort_array(collect_set(when(text != "", text)))

    return (
        records.where(col("employee_id") != "")
        .groupBy("employee_id")
        .agg(
            collect_distinct_values("name").alias("names"),
            collect_distinct_values("department").alias("departments"),
            count("*").alias("n_rows"),
        )
        .where((size("names") > 1) | (size("departments") > 1))
    )
