"""Demand shift by day, borough, route and hour, and its statistical significance."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_if,
    desc,
    grouping_id,
    lit,
    nullifzero,
    row_number,
    size,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tollwake.columns import DAY, HOUR, MONTH, ROUTE_KEY, IS_POST_POLICY, ZONE
from tollwake.functions.measures import (
    aggregate_before_after,
    mean_or_zero,
    percent,
    percent_change,
    sum_or_zero,
)
from tollwake.functions.wallclock import trip_seconds
from tollwake.operators.metrics import rollup_hourly_to_daily, fill_missing_days
from tollwake.operators.quantiles import compute_exact_medians
from tollwake.operators.zones import with_zone_names


def compute_zone_daily_metrics(hourly: DataFrame) -> DataFrame:
    """Return pickups and active hours per zone and day, with the zone's daily mean for that period."""
    period_mean = avg("daily_trip_count").over(Window.partitionBy(ZONE, IS_POST_POLICY))
    daily = rollup_hourly_to_daily(hourly).withColumnRenamed(
        "trip_count", "daily_trip_count"
    )
    return daily.withColumn("avg_daily_trips", period_mean)


def borough_month_rollup(hourly: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cube the hourly table by borough and month, with ``grain`` identifying the aggregation level.

    Hourly means are weighted by trip count, so the result equals the trip-level mean.
    """
    trip_count = col("trip_count")
    grain = lit(["borough_month", "borough", "month", "all"])[grouping_id().cast("int")]
    measures = {
        "trip_count": F.sum(trip_count),
        "total_revenue": F.sum("total_revenue"),
    } | {
        name: F.sum(trip_count * col(name)) / F.sum(trip_count)
        for name in ("avg_fare_per_mile", "avg_trip_distance")
    }
    return (
        with_zone_names(hourly, lookup)
        .cube("borough", MONTH)
        .agg(
            grain.alias("grain"), *(expr.alias(name) for name, expr in measures.items())
        )
        .select("grain", "borough", MONTH, *measures)
    )


def compute_calendar_day_shift(daily: DataFrame) -> DataFrame:
    """Compute the demand shift per zone, zero-filling missing days so zone means sum to the citywide mean."""
    filled_daily = fill_missing_days(daily).withColumn("active", col("trip_count") > 0)
    return (
        filled_daily.groupBy(ZONE)
        .agg(
            *aggregate_before_after("trips", sum_or_zero, "trip_count"),
            *aggregate_before_after("active_days", count_if, "active"),
            *aggregate_before_after("daily", mean_or_zero, "trip_count"),
        )
        .withColumn("pct_change", percent_change("daily_before", "daily_after"))
    )


def compute_route_shift(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, trips per calendar day and median duration before and after the toll."""
    durations = trips.select(
        *ROUTE_KEY, IS_POST_POLICY, DAY, trip_seconds().alias("seconds")
    )
    observation = Observation()
    # Count each period's distinct dates during the first median pass to avoid an extra scan.
    observed = durations.observe(
        observation,
        *aggregate_before_after("days", lambda day: size(collect_set(day)), DAY),
    )
    medians = compute_exact_medians(
        durations, [*ROUTE_KEY, IS_POST_POLICY], col("seconds"), first_pass=observed
    )
    # Spark drops the observation of a stage that has no rows.
    days_before, days_after = (
        (0, 0) if durations.isEmpty() else observation.get.values()
    )
    period_days = when(col(IS_POST_POLICY), days_after).otherwise(days_before)
    count_columns = ["trips_before", "trips_after", "daily_before", "daily_after"]
    return (
        medians.withColumn("daily", col("trip_count") / period_days)
        .groupBy(*ROUTE_KEY)
        .agg(
            *aggregate_before_after("trips", sum_or_zero, "trip_count"),
            *aggregate_before_after("daily", sum_or_zero, "daily"),
            *aggregate_before_after("median_seconds", F.max, "median"),
        )
        .withColumn("pct_change", percent_change("daily_before", "daily_after"))
        .select(
            *ROUTE_KEY,
            *count_columns,
            "pct_change",
            "median_seconds_before",
            "median_seconds_after",
        )
    )


def compute_shift_significance(daily: DataFrame) -> DataFrame:
    """Run Welch's t-test on each zone's daily trip counts before and after the toll.

    The statistics are null if either period has fewer than two days or both have zero variance.
    """
    sample_stats = daily.groupBy(ZONE).agg(
        *aggregate_before_after("days", F.count, "trip_count"),
        *aggregate_before_after("mean", avg, "trip_count"),
        *aggregate_before_after(
            "noise",
            lambda count: try_divide(var_samp(count), F.count(count)),
            "trip_count",
        ),
    )
    diff_variance = nullifzero(col("noise_before") + col("noise_after"))

    def satterthwaite_term(period: str) -> Column:
        return try_divide(col(f"noise_{period}") ** 2, col(f"days_{period}") - 1)

    return sample_stats.withColumns(
        {
            "std_error": sqrt(diff_variance),
            "t_value": (col("mean_after") - col("mean_before")) / sqrt(diff_variance),
            "degrees_of_freedom": try_divide(
                diff_variance**2,
                satterthwaite_term("before") + satterthwaite_term("after"),
            ),
        }
    ).drop("noise_before", "noise_after")


def get_peak_hours(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` busiest hours of the day per zone and period, with their share of pickups."""
    rank_window = Window.partitionBy(ZONE, IS_POST_POLICY).orderBy(
        desc("trip_count"), HOUR
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        trips.groupBy(ZONE, IS_POST_POLICY, HOUR)
        .agg(F.count("*").alias("trip_count"))
        .select(
            ZONE,
            IS_POST_POLICY,
            row_number().over(rank_window).alias("peak_no"),
            HOUR,
            "trip_count",
            percent(col("trip_count"), F.sum("trip_count").over(total_window)).alias(
                "pct_of_trips"
            ),
        )
        .filter(col("peak_no") <= top_n)
    )
