"""Exact medians and quantiles for groups of any size.

Spark's built-in ``median`` and ``percentile`` collect a group's values in the memory of one task. This module only
counts rows, with partial aggregation before the shuffle. Each pass builds a histogram per group and uses the
cumulative count to find the bucket containing a target rank. If that bucket has a single distinct value, the rank
is resolved; otherwise the next pass splits only that bucket. A task therefore sorts a bounded number of buckets,
regardless of group size or value distribution.

Two passes are typical. Only a bucket with more than ``most_bands`` rows can require a third.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
    when,
)

from tollwake.functions.frames import broadcast_if_small
from tollwake.sources.files import checkpoint_dataframe

# Maps a group's row count to a 1-based rank.
RankFunction = Callable[[Column], Column]

# Wide enough that the first pass still pre-aggregates most rows when there are as many groups as routes.
_DEFAULT_BUCKET_WIDTH = 0.05


def compute_exact_medians(
    trips: DataFrame,
    keys: Sequence[str],
    value: Column,
    band_width: float = _DEFAULT_BUCKET_WIDTH,
    first_pass: DataFrame | None = None,
) -> DataFrame:
    """Return ``trip_count`` and the exact ``median`` per group, averaging the two middle values for even counts."""
    middle_ranks = {
        "lower": lambda count: ceil(count / 2),
        "upper": lambda count: floor(count / 2) + 1,
    }
    middle_values = compute_values_at_ranks(
        trips, keys, value, middle_ranks, band_width, first_pass=first_pass
    )
    return middle_values.select(
        *keys, "trip_count", (col("lower") / 2 + col("upper") / 2).alias("median")
    )


def compute_values_at_ranks(
    trips: DataFrame,
    keys: Sequence[str],
    value: Column,
    ranks: Mapping[str, RankFunction],
    band_width: float = _DEFAULT_BUCKET_WIDTH,
    most_bands: int = 100_000,
    first_pass: DataFrame | None = None,
) -> DataFrame:
    """Return ``trip_count`` and the value at each named rank per group. Nulls are skipped and NaN sorts last.

    ``band_width`` is the relative width of the initial buckets, and later passes split a bucket into at most
    ``most_bands`` buckets. Both affect only performance. The keys must not be null. ``first_pass`` may be ``trips``
    with an ``Observation`` attached, whose metrics are available once this function returns.
    """
    values, first_pass_values = (
        df.select(*keys, value.cast("double").alias("value")).filter(
            "value IS NOT NULL"
        )
        for df in (trips, trips if first_pass is None else first_pass)
    )
    # Infinities and NaN pass through unchanged, so each gets its own bucket and only finite buckets are split.
    initial_bucket = expr(f"rint(signum(value) * log1p(abs(value)) / {band_width})")
    target_ranks = map_from_arrays(
        lit(list(ranks)),
        array(*(rank_fn(col("trip_count")) for rank_fn in ranks.values())),
    )
    histogram = _build_histogram(
        first_pass_values, keys, initial_bucket
    ).withColumnRenamed("all_rows", "trip_count")
    rank_buckets = _locate(
        histogram.select("*", explode(target_ranks).alias("name", "rank")), keys
    )
    rank_values = (
        F.max(when(col("name") == name, col("low"))).alias(name) for name in ranks
    )
    return (
        _refine_buckets(rank_buckets, values, keys, most_bands)
        .groupBy(*keys, "trip_count")
        .agg(*rank_values)
    )


def _refine_buckets(
    rank_buckets: DataFrame, values: DataFrame, keys: Sequence[str], most_bands: int
) -> DataFrame:
    """Recursively split each rank's bucket until it has one distinct value, scanning ``values`` once per level."""
    rank_buckets = checkpoint_dataframe(rank_buckets)
    unresolved = rank_buckets.filter("low != high")
    unresolved_count, max_bucket_rows = unresolved.agg(
        F.count("*"), F.max("rows")
    ).first()
    if not unresolved_count:
        return rank_buckets
    candidates = values.join(
        broadcast_if_small(unresolved, unresolved_count), list(keys)
    ).filter("value BETWEEN low AND high")
    bucket = expr(
        f"if(rows <= {most_bands}, value, rint({most_bands - 1} * ((value - low) / (high - low))))"
    )
    refined = _locate(
        _build_histogram(candidates, [*keys, "trip_count", "name", "rank"], bucket),
        keys,
    )
    if max_bucket_rows > most_bands:
        refined = _refine_buckets(refined, values, keys, most_bands)
    return rank_buckets.filter("low = high").unionByName(refined)


def _locate(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the bucket containing each named rank per group, and make ``rank`` relative to that bucket."""
    rank_buckets = histogram.filter("rank - rows_below BETWEEN 1 AND rows")
    return rank_buckets.selectExpr(
        *keys, "trip_count", "name", "rank - rows_below AS rank", "rows", "low", "high"
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute the count (``rows``), minimum (``low``) and maximum (``high``) per group and bucket.

    ``rows_below`` counts the group's rows in lower buckets, and ``all_rows`` is the group total.
    """
    bucket_window = Window.partitionBy(*keys).orderBy("band")
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = col("rows")
    return (
        values.groupBy(*keys, bucket.alias("band"))
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "rows_below": F.sum(row_count).over(cumulative_window) - row_count,
                "all_rows": F.sum(row_count).over(total_window),
            }
        )
    )
