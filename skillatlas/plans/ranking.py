"""Ranking helpers that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from skillatlas.plans.joins import as_list, attach
from skillatlas.plans.lineage import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    group. This pushdown only applies for ``k`` up to 1,000; beyond that use ``add_row_numbers``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(group_by)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def top_k_overall(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the global top ``k`` rows, numbered from 1. The window only processes those rows."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def add_row_numbers(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: SortOrder,
    rank_col: str = "rank",
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. ``order_by`` must have no ties.

    Range partitioning splits large groups across partitions. Each partition numbers its rows
    locally, then offsets them by the group's row count in the preceding partitions.
    """
    group_cols = as_list(group_by)
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*group_cols, "_part").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    ) - col("_rows")
    offsets = partition_stats.select(
        *group_cols, "_part", (rows_before - col("_first") + 1).alias("_shift")
    )
    return attach(sorted_df, offsets, [*group_cols, "_part"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(rank_col)
    )


def concat_in_order(text_col: str, order_by: Column | str, separator: str) -> Column:
    """Concatenate a group's ``text_col`` values, sorted by ``order_by``. For small groups only."""
    entries = sort_array(collect_list(struct(order_by, col(text_col).alias("_text"))))
    return array_join(entries["_text"], separator)
