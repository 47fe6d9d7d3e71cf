"""Z-score standardization of a skill profile's employee count, proficiency and experience."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from skillatlas.operators.profiles import METRIC_TYPES

Z_COLUMNS = ("z_count", "z_proficiency", "z_experience")

# Z-scores this close to 0 are floating-point noise.
_NOISE_TOLERANCE = 1e-9


def assemble_features(
    df: DataFrame, columns=tuple(METRIC_TYPES), fill: float | None = None
):
    """Assemble ``columns`` into a ``features`` array of doubles, replacing nulls with ``fill``."""
    values = [coalesce(col(column).cast("double"), lit(fill)) for column in columns]
    return df.withColumn("features", array(*values))


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each metric. Nulls are imputed with the mean."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, profile_df: DataFrame) -> "Scaler":
        """Fit in one pass. A constant column gets a standard deviation of 1, so it is only centred."""
        moments = profile_df.agg(
            *[_aggregate_moments(metric) for metric in METRIC_TYPES]
        ).first()
        mean_std_pairs = [
            (m.mean, math.sqrt(m.variance)) if m.low != m.high else (m.low or 0.0, 1.0)
            for m in moments
        ]
        return cls(*zip(*mean_std_pairs))

    def transform(self, profile_df: DataFrame) -> DataFrame:
        """Add the three z-score columns and a ``features`` array of them in ``Z_COLUMNS`` order."""
        z_scores = {}
        for z_col, metric, mean, stddev in zip(
            Z_COLUMNS, METRIC_TYPES, self.means, self.deviations
        ):
            z_score = (col(metric) - mean) / stddev
            z_scores[z_col] = when(
                F.abs(z_score) > _NOISE_TOLERANCE, z_score
            ).otherwise(0.0)
        return profile_df.withColumns(z_scores).withColumn(
            "features", array(*Z_COLUMNS)
        )

    def unscale(self, z_scores: Sequence[float]) -> tuple[float, ...]:
        """Convert z-scores back to the original metric units."""
        return tuple(
            mean + z * stddev
            for z, mean, stddev in zip(z_scores, self.means, self.deviations)
        )


def _aggregate_moments(metric: str) -> Column:
    value = col(metric).cast("double")
    # Nulls are imputed with the mean, so they add to the count but not to the squared error.
    variance = var_pop(value) * try_divide(count(value), count("*"))
    return struct(
        avg(value).alias("mean"),
        variance.alias("variance"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )


def standardize(profile_df: DataFrame) -> DataFrame:
    """Fit a scaler on a profile and apply it. The input is read twice, so materialize it first."""
    return Scaler.fit(profile_df).transform(profile_df)
