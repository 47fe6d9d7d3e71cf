"""Count item co-occurrences across holders without generating every pair for skewed holders.

Most holders have few items, so their pairs come from a join on the holder. Skewed holders use
prefix filtering (Chaudhuri et al., 2006): if a pair meets the threshold, both items have at least
``min_support - 1`` holders larger than the smallest one they share. That many of each item's
largest holders can therefore be deferred without missing a pair, and are checked afterwards
against the candidate pairs only.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from skillatlas.plans.joins import attach, tiled_join
from skillatlas.plans.lineage import Measured, materialize, measure
from skillatlas.plans.ranking import top_k_per_group
from skillatlas.plans.sizing import repartition_for_rows

# Holders with more rows than this are treated as skewed and use prefix filtering.
LARGE_HOLDER_ROWS = 512

_PAIR_COLUMNS = ("item_a", "holders_a", "item_b", "holders_b")


def count_cooccurrences(
    holder_items: DataFrame, min_support: int, keep: Column | None = None
) -> DataFrame:
    """Return exact co-occurrence counts for item pairs shared by at least ``min_support`` holders.

    ``holder_items`` must have distinct ``(holder, item)`` rows and is read several times. The
    result has columns ``item_a < item_b``, their holder counts ``holders_a`` and ``holders_b``,
    and the co-occurrence count ``shared``. ``keep`` is an optional predicate on the first four
    columns that filters pairs before the shuffle.
    """
    skewed_holders = _find_skewed_holders(holder_items)
    frequent = _filter_frequent_items(holder_items, skewed_holders, min_support)
    is_ordered = col("item_a") < col("item_b")
    keep = is_ordered if keep is None else is_ordered & keep
    return _count_pairs(frequent, frequent, skewed_holders, min_support, keep)


def count_cross_cooccurrences(
    left: DataFrame, right: DataFrame, min_support: int, keep: Column
) -> DataFrame:
    """Like ``count_cooccurrences``, with ``item_a`` from ``left`` and ``item_b`` from ``right``.

    Each side must have one row per holder and item. Extra columns are suffixed with ``_a`` or
    ``_b``, and a holder counts towards a pair only if its two rows satisfy the ``keep`` predicate.
    """
    skewed_holders = _find_skewed_holders(
        left.select("holder").union(right.select("holder"))
    )
    left, right = (
        _filter_frequent_items(df, skewed_holders, min_support) for df in (left, right)
    )
    return _count_pairs(left, right, skewed_holders, min_support, keep)


def _find_skewed_holders(rows: DataFrame) -> Measured:
    """Return the skewed holders; ``totals["pairs"]`` bounds the pair count of all other holders."""
    is_skewed = col("bulk") > LARGE_HOLDER_ROWS
    holder_sizes = measure(
        rows.groupBy("holder").agg(count("*").alias("bulk")),
        as_table=True,
        pairs=F.sum(when(~is_skewed, expr("bulk * (bulk + 1) div 2"))),
    )
    return replace(
        measure(holder_sizes.frame.where(is_skewed)), totals=holder_sizes.totals
    )


def _filter_frequent_items(
    rows: DataFrame, skewed_holders: Measured, min_support: int
) -> DataFrame:
    """Keep rows whose item has at least ``min_support`` holders.

    Adds ``holders`` (the item's holder count), ``large`` (how many of those are skewed) and
    ``bulk`` (the holder's row count if it is skewed, otherwise null).
    """
    if skewed_holders.rows:
        rows = attach(rows, skewed_holders, "holder", "left")
    else:
        rows = rows.withColumn("bulk", lit(None).cast("bigint"))
    item_counts = rows.groupBy("item").agg(
        count("*").alias("holders"), count("bulk").alias("large")
    )
    frequent = attach(rows, item_counts.where(col("holders") >= min_support), "item")
    return materialize(frequent) if skewed_holders.rows else frequent


def _add_column_suffix(rows: DataFrame | Measured, suffix: str, *exclude: str):
    columns = (rows.frame if isinstance(rows, Measured) else rows).columns
    to_rename = [column for column in columns if column not in ("holder", *exclude)]
    return rows.select(
        "holder", *[col(column).alias(f"{column}_{suffix}") for column in to_rename]
    )


def _count_pairs(
    left: DataFrame,
    right: DataFrame,
    skewed_holders: Measured,
    min_support: int,
    keep: Column,
) -> DataFrame:
    shared_count = count("*").alias("shared")
    is_unskewed = isnull("bulk")
    # Each task aggregates its pairs in memory, so size partitions by pair count.
    unskewed_a, unskewed_b = (
        repartition_for_rows(
            df.where(is_unskewed), skewed_holders.totals["pairs"] or 0, "holder"
        )
        for df in (left, right)
    )
    pairs = _add_column_suffix(unskewed_a, "a").join(
        _add_column_suffix(unskewed_b, "b"), "holder"
    )
    if skewed_holders.rows == 0:
        return (
            pairs.where(keep)
            .groupBy(*_PAIR_COLUMNS)
            .agg(shared_count)
            .where(col("shared") >= min_support)
        )

    skewed_a = _defer_largest_holders(left.where(~is_unskewed), min_support - 1)
    skewed_b = (
        skewed_a
        if left is right
        else _defer_largest_holders(right.where(~is_unskewed), min_support - 1)
    )
    is_deferred = isnotnull("rank")
    prefix_a = skewed_a.where(~is_deferred)
    if skewed_a.totals["open"] and skewed_b.totals["open"]:
        prefix_b = skewed_b.where(~is_deferred)
        join_sides = _add_column_suffix(
            prefix_a.frame, "a", "rank"
        ), _add_column_suffix(prefix_b.frame, "b", "rank")
        pairs = pairs.unionByName(tiled_join(*join_sides, "holder", LARGE_HOLDER_ROWS))

    # Skip the lookup for pairs that cannot reach min_support even if all their skewed holders match.
    candidates = materialize(
        pairs.where(keep)
        .groupBy(*_PAIR_COLUMNS)
        .agg(shared_count, F.max(least("large_a", "large_b")).alias("at_most_late"))
        .where(col("shared") + col("at_most_late") >= min_support)
        .drop("at_most_late")
    )

    def match_deferred(
        deferred: Measured, side: str, other_rows: Measured, other_side: str
    ) -> DataFrame:
        candidate_holders = attach(
            candidates, _add_column_suffix(deferred, side, "holders"), f"item_{side}"
        )
        matches = attach(
            candidate_holders,
            _add_column_suffix(other_rows, other_side, "holders"),
            ["holder", f"item_{other_side}"],
        )
        return matches.where(keep).select(*_PAIR_COLUMNS, lit(1).alias("shared"))

    counts = candidates.unionByName(
        match_deferred(skewed_a.where(is_deferred), "a", skewed_b, "b")
    )
    if skewed_a.totals["open"]:
        counts = counts.unionByName(
            match_deferred(skewed_b.where(is_deferred), "b", prefix_a, "a")
        )
    totals = counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))
    return totals.where(col("shared") >= min_support)


def _defer_largest_holders(skewed_rows: DataFrame, k: int) -> Measured:
    """Mark each item's ``k`` largest holders as deferred by giving them a non-null ``rank``.

    ``totals["open"]`` counts the rows that are not deferred.
    """
    largest = top_k_per_group(skewed_rows, "item", [desc("bulk"), "holder"], k)
    ranked = skewed_rows.join(
        largest.select("holder", "item", "rank"), ["holder", "item"], "left"
    )
    return measure(ranked, open=count_if(isnull("rank")))
