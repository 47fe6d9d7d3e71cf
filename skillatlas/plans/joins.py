"""Join helpers that handle key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skillatlas.plans.lineage import Measured, measure


def as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def attach(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup``, which has few rows per key, to ``facts``, whose keys may be skewed.

    Each side is computed once. A ``Measured`` lookup is broadcast if it is within the session's
    threshold and sort-merge joined otherwise; for a plain DataFrame, Spark picks the strategy.
    The join is null-safe, so any shuffle uses derived keys instead of the existing partitioning.
    This lets AQE split a skewed key even if one side was just grouped by it.

    ``how`` is "inner", "left", "semi" or "anti".
    """
    if isinstance(lookup, Measured):
        lookup = lookup.frame.hint("broadcast" if lookup.fits_broadcast else "merge")
    aliases = {key: f"_lookup_{key}" for key in as_list(on)}
    join_condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    return facts.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], tile_rows: int = 512
) -> DataFrame:
    """Run a many-to-many inner join with at most about ``tile_rows ** 2`` pairs per key and task.

    Skewed keys are salted on both sides to form a grid of tiles, and each pair of rows is joined
    in exactly one tile. Both sides are read twice, so they should be materialized.
    """
    join_keys = as_list(on)
    tagged_keys = left.select(*join_keys, lit(True).alias("_is_left")).unionByName(
        right.select(*join_keys, lit(False).alias("_is_left"))
    )
    grid_sizes = measure(
        tagged_keys.groupBy(*join_keys)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_rows"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_columns"),
        )
        .where(col("_rows") * col("_columns") > 1)
    )
    if grid_sizes.rows == 0:
        return left.join(right, join_keys)

    def add_salts(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        with_grid = attach(df, grid_sizes, join_keys, "left").fillna(
            {"_rows": 1, "_columns": 1}
        )
        return with_grid.select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(hash_axis)).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
        )

    # Tiles are small in bytes but expensive to join, so their partitions must not be coalesced.
    salted_keys = [*join_keys, "_rows", "_columns"]
    num_partitions = get_shuffle_partitions(left)
    return (
        add_salts(left, "_rows", "_columns")
        .repartition(num_partitions, *salted_keys)
        .join(
            add_salts(right, "_columns", "_rows")
            .repartition(num_partitions, *salted_keys)
            .hint("merge"),
            salted_keys,
        )
        .drop("_rows", "_columns")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
