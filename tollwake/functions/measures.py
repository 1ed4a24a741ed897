"""Ratios and aggregates shared by all reports. Division by zero returns null instead of an error or infinity."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, try_divide, when, zeroifnull

from tollwake.columns import FEE, IS_POST_POLICY


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0 or null."""
    return try_divide(100 * numerator, denominator)


def percent_change(before_col: str, after_col: str) -> Column:
    """Return the percent change from ``before_col`` to ``after_col``, or null if the baseline is 0."""
    return percent(col(after_col) - col(before_col), col(before_col))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return zeroifnull(F.sum(value))


def mean_or_zero(value: Column | str) -> Column:
    """Return the mean of the non-null values, or 0 if there are none."""
    return zeroifnull(avg(value))


def aggregate_before_after(
    prefix: str, agg_fn: Callable[[Column], Column], value_col: str
) -> list[Column]:
    """Aggregate a column over the pre- and post-policy periods as ``<prefix>_before`` and ``<prefix>_after``.

    Conditional aggregation computes both in one pass and keeps groups that appear in only one period.
    """
    is_post_policy = col(IS_POST_POLICY)
    value = col(value_col)
    return [
        agg_fn(when(~is_post_policy, value)).alias(f"{prefix}_before"),
        agg_fn(when(is_post_policy, value)).alias(f"{prefix}_after"),
    ]


def fare_per_mile() -> Column:
    """Return a trip's metered fare per mile."""
    return try_divide("fare_amount", "trip_distance")


def trips_charged() -> Column:
    """Count the trips that paid the fee, excluding null, zero and refunded fees."""
    return count_if(col(FEE) > 0)


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")
