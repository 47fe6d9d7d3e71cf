"""Deterministic range partitioning, with boundaries that depend only on the keys.

``repartitionByRange`` resamples on every run and does not expose its boundaries. These boundaries
are reproducible and accessible, so a sorted pass can be given the state that precedes its range.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    floor,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from skillatlas.llm.columns import bind_once

SAMPLE_SIZE_PER_RANGE = 64


@dataclass(frozen=True)
class KeyRanges:
    """``count`` consecutive key ranges.

    The array ``fences`` holds the inclusive upper bound of every range but the last.
    """

    fences: Column
    count: int

    def number(self, key: Column) -> Column:
        """Return a key's zero-based range id using binary search. Null keys map to range 0."""
        steps = [lit(1 << bit) for bit in reversed(range(self.count.bit_length()))]

        def binary_search(search_key: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                exceeds_boundary = get(self.fences, index + step - 1) < search_key
                return when(exceeds_boundary, index + step).otherwise(index)

            return aggregate(array(*steps), lit(0), advance)

        return bind_once(key, binary_search)

    def deal(self, df: DataFrame, range_id_column: str) -> DataFrame:
        """Repartition ``df`` by ``range_id_column`` into one partition per range."""
        return df.repartitionById(self.count, range_id_column)


def compute_key_ranges(
    keys_df: DataFrame, approx_rows: int, max_ranges: int
) -> KeyRanges:
    """Split the keys of a single-column DataFrame into at most ``max_ranges`` similar-sized ranges.

    Boundaries come from a hash-based sample with a fixed target number of keys per range.
    """
    key = col(keys_df.columns[0])
    stride = max(1, approx_rows // (max_ranges * SAMPLE_SIZE_PER_RANGE))
    sample = keys_df.where(pmod(xxhash64(key), lit(stride)) == 0).agg(
        sort_array(collect_set(key)).alias("keys")
    )

    def is_boundary(_: Column, i: Column) -> Column:
        num_ranges = lit(max_ranges).cast("bigint")
        current_range, next_range = (
            floor(num_ranges * index / size("keys")) for index in (i, i + 1)
        )
        return (next_range > current_range) & (next_range < max_ranges)

    boundaries_df = sample.select(F.filter("keys", is_boundary).alias("fences"))
    boundaries_json, num_boundaries = boundaries_df.select(
        to_json("fences"), size("fences")
    ).first()
    return KeyRanges(
        from_json(lit(boundaries_json), boundaries_df.schema["fences"].dataType),
        num_boundaries + 1,
    )
