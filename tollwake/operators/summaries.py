"""Compact summaries of silver: quantile and distinct-count sketches, frequent routes and a stratified sample."""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    nanvl,
    percentile_approx,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from tollwake.columns import DAY, DROPOFF_ZONE, ROUTE_KEY, IS_POST_POLICY, ZONE
from tollwake.functions.frames import broadcast_if_small
from tollwake.functions.measures import fare_per_mile
from tollwake.functions.wallclock import trip_seconds, year_month
from tollwake.settings import MAX_ZONE_ID, ZONE_COUNT

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers: at most 8 KiB per day, and a standard error of 0.8%.
_ROUTE_SKETCH_BITS = 14

# 2^12 hash buckets per stratum; a sample of 50 draws from about one in eighty.
_SAMPLE_BUCKET_BITS = 12

_INFINITY = float("inf")


def estimate_trip_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate ``QUANTILES`` of duration, distance and fare per mile by zone and period, one row per ``metric``.

    Each task keeps one mergeable sketch per group and metric. The relative rank error is at most 1/``accuracy``.
    """
    metrics = {
        "duration_seconds": trip_seconds().cast("double"),
        "trip_distance": _encode_nan(col("trip_distance")),
        "fare_per_mile": _encode_nan(fare_per_mile()),
    }
    sketches = [
        percentile_approx(value, list(QUANTILES.values()), accuracy)
        for value in metrics.values()
    ]
    by_metric = map_from_arrays(lit(list(metrics)), array(*sketches))
    estimates = [
        _decode_nan(col("estimates")[index]).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        trips.groupBy(ZONE, IS_POST_POLICY)
        .agg(count("*").alias("trip_count"), by_metric.alias("by_metric"))
        .select("*", explode("by_metric").alias("metric", "estimates"))
        .select(ZONE, IS_POST_POLICY, "metric", "trip_count", *estimates)
    )


def _encode_nan(value: Column) -> Column:
    """Encode NaN as infinity and infinity as the largest finite float, because the sketch can't order NaN."""
    return when(value == _INFINITY, sys.float_info.max).otherwise(
        nanvl(value, lit(_INFINITY))
    )


def _decode_nan(value: Column) -> Column:
    return (
        when(value == _INFINITY, float("nan"))
        .when(value == sys.float_info.max, _INFINITY)
        .otherwise(value)
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Return each day's trip count and a HyperLogLog sketch of its routes."""
    route_id = col(ZONE) * (MAX_ZONE_ID + 1) + col(DROPOFF_ZONE)
    return trips.groupBy(DAY).agg(
        count("*").alias("trip_count"),
        hll_sketch_agg(route_id, _ROUTE_SKETCH_BITS).alias("routes"),
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and distinct route estimates per day, per month and overall."""
    grain = (
        when(col("day").isNotNull(), "day")
        .when(col("month").isNotNull(), "month")
        .otherwise("all")
    )
    return (
        sketches.withColumns({"month": year_month(DAY), "day": col(DAY).cast("string")})
        .rollup("month", "day")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            hll_union_agg("routes").alias("routes"),
        )
        .select(
            grain.alias("grain"),
            coalesce("day", "month", lit("all")).alias("time_span"),
            "trip_count",
            hll_sketch_estimate("routes").alias("route_estimate"),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes with at least ``min_share`` of their period's trips.

    Route cardinality is low enough for a task to count them all, so exact counts cost no more than a sketch.
    """
    return (
        trips.groupBy(IS_POST_POLICY, *ROUTE_KEY)
        .agg(count("*").alias("trip_estimate"))
        .withColumn(
            "period_trips",
            F.sum("trip_estimate").over(Window.partitionBy(IS_POST_POLICY)),
        )
        .filter(col("trip_estimate") / col("period_trips") >= min_share)
    )


def draw_stratified_sample(
    trips: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` trips per zone and period with equal probability, adding ``draw_no`` and ``weight``.

    Each stratum is ordered by row hash, with duplicates adjacent, and sampled systematically from a random start.
    The sample therefore depends only on row values, not on file layout, row order or partitioning. The first pass
    counts the trips per hash bucket, and the second sorts only the buckets that contain a sampled row.
    """
    stratum_keys = [ZONE, IS_POST_POLICY]
    bucket_keys = [ZONE, IS_POST_POLICY, "cell"]
    hashed_trips = trips.withColumn("lot", xxhash64(lit(seed), *trips.columns))
    hashed_trips = hashed_trips.withColumn(
        "cell", shiftright("lot", 64 - _SAMPLE_BUCKET_BITS)
    )

    def count_draws_up_to(position: str) -> Column:
        return expr(
            f"(({position}) * least(total, {size}) + pmod(xxhash64({seed}, {ZONE}, {IS_POST_POLICY}), total)) div total"
        )

    def count_preceding_rows(keys: list[str], order_by: str) -> Column:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("count").over(preceding_window))

    first_draw = count_draws_up_to("offset") + 1
    last_draw = count_draws_up_to("offset + count")
    sampled_buckets = (
        hashed_trips.groupBy(*bucket_keys)
        .count()
        .withColumn("offset", count_preceding_rows(stratum_keys, "cell"))
        .withColumn("total", F.sum("count").over(Window.partitionBy(*stratum_keys)))
        .filter(first_draw <= last_draw)
        .drop("count")
    )
    return (
        hashed_trips.join(
            broadcast_if_small(sampled_buckets, 2 * ZONE_COUNT * size), bucket_keys
        )
        .groupBy(*hashed_trips.columns, "offset", "total")
        .count()
        .withColumn("offset", col("offset") + count_preceding_rows(bucket_keys, "lot"))
        .filter(first_draw <= last_draw)
        .select(
            *trips.columns,
            explode(sequence(first_draw.cast("int"), last_draw.cast("int"))).alias(
                "draw_no"
            ),
            greatest(col("total") / size, lit(1.0)).alias("weight"),
        )
    )
