"""Detect likely typos: skill names at edit distance 1 from a more common skill."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from skillatlas.functions.edit_patterns import patterns
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import measure
from skillatlas.plans.ranking import add_row_numbers

_NAME_BATCH_SIZE = 1_024


def find_spelling_variants(profile: DataFrame, min_length: int = 5) -> DataFrame:
    """Match each likely typo to the most widely held skill at edit distance 1.

    An edit inserts, deletes or replaces a character, and the correction must have more holders.
    Names are joined on hashed edit patterns instead of compared pairwise. Each pattern keeps only
    its most popular name, so many similar names cost no more than dissimilar ones.
    """
    popularity_order = [desc("employee_count"), "skill"]
    ranked = measure(
        add_row_numbers(profile.select("skill", "employee_count"), [], popularity_order)
    )
    names = ranked.spread(_NAME_BATCH_SIZE)
    corrections = (
        _generate_edit_patterns(names.where(col("employee_count") > 1), as_typo=False)
        .groupBy("high", "low")
        .agg(F.min("rank").alias("best"))
    )
    # A pattern matches at most one name per character of the alphabet, so this join cannot skew.
    best_matches = (
        _generate_edit_patterns(
            names.where(length("skill") >= min_length), as_typo=True
        )
        .join(corrections, ["high", "low"])
        .where(col("best") < col("rank"))
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
    suggestions = ranked.select(
        col("rank").alias("best"),
        col("skill").alias("suggested_skill"),
        col("employee_count").alias("suggested_count"),
    )
    return (
        attach(ranked.frame.join(best_matches, "rank"), suggestions, "best")
        .where(col("suggested_count") > col("employee_count"))
        .select("skill", "employee_count", "suggested_skill", "suggested_count")
    )


def _generate_edit_patterns(ranked: DataFrame, as_typo: bool) -> DataFrame:
    def generate_pattern_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), _NAME_BATCH_SIZE):
                chunk = batch.slice(start, _NAME_BATCH_SIZE)
                (high, low), row_indices = patterns(chunk["skill"].to_pylist(), as_typo)
                yield pa.record_batch(
                    {"high": high, "low": low, "rank": chunk["rank"].take(row_indices)}
                )

    return ranked.select("skill", "rank").mapInArrow(
        generate_pattern_batches, "high bigint, low bigint, rank bigint"
    )
