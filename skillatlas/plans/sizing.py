"""Size shuffle partitions by row count, so task size stays bounded as the input grows.

Spark sizes partitions by compressed bytes. That is a poor estimate of memory use for steps that
explode rows, or that aggregate high-cardinality keys and so hold their whole input in a hash table.
"""

import math

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000

# Minimum number of rows that justifies using an additional core.
_ROWS_PER_CORE = 20_000


def repartition_for_rows(frame: DataFrame, rows: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, sized for later steps that process ``rows`` rows on those keys."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, math.ceil(rows / ROWS_PER_TASK), min(parallelism, rows // _ROWS_PER_CORE)
    )
    return frame.repartition(num_partitions, *keys)
