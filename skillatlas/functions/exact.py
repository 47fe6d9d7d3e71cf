"""Rounding and comparison of ratios without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, when


def rounded_mean(column: str, decimals: int) -> Column:
    """Return an aggregate for the exact mean, rounded half away from zero (41/40 gives 1.03)."""
    total = F.sum(col(column).cast("decimal(18,6)"))
    count = greatest(F.count(column), lit(1))
    scale_factor = 10**decimals
    scaled_abs_mean = call_function(
        "div", F.abs(total) * (2 * scale_factor) + count, 2 * count
    )
    return when(total < 0, -scaled_abs_mean).otherwise(scaled_abs_mean) / lit(
        float(scale_factor)
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that exactly orders fractions of counts below 10^12.

    Any two such fractions that are unequal differ within the 25 decimal places kept here.
    """
    return numerator.cast("decimal(38,25)") / denominator.cast("decimal(13,0)")
