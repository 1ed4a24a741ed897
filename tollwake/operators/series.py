"""Demand time series: daily trend, change points, anomalies and concurrent trips."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    median,
    posexplode,
    row_number,
    sequence,
    sqrt,
    weekday,
    when,
    zeroifnull,
)

from tollwake.columns import DAY, IS_POST_POLICY, ZONE
from tollwake.functions.frames import global_window
from tollwake.functions.measures import percent
from tollwake.functions.wallclock import ceil_tick, floor_tick, tick_time
from tollwake.operators.metrics import fill_missing_days
from tollwake.operators.zones import with_toll_endpoint_flags
from tollwake.settings import POLICY_START
from tollwake.sources.files import checkpoint_dataframe


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute citywide daily trips and revenue, zero-filling gaps, with a 7-day mean and week-over-week change."""
    by_day = global_window().orderBy(DAY)
    date_range = sequence(DAY, coalesce(date_sub(lead(DAY).over(by_day), 1), DAY))
    is_observed = col("days_later") == 0
    prior_week_trips = lag("trip_count", 7).over(by_day)
    return (
        trips.groupBy(DAY)
        .agg(
            count("*").alias("trip_count"), F.sum("total_amount").alias("total_revenue")
        )
        .withColumn("dates", date_range)
        .select(
            posexplode("dates").alias("days_later", DAY), "trip_count", "total_revenue"
        )
        .withColumns(
            {
                name: zeroifnull(when(is_observed, col(name)))
                for name in ("trip_count", "total_revenue")
            }
        )
        .select(
            DAY,
            "trip_count",
            "total_revenue",
            avg("trip_count").over(by_day.rowsBetween(-6, 0)).alias("avg_trips_7d"),
            percent(col("trip_count") - prior_week_trips, prior_week_trips).alias(
                "pct_vs_week_before"
            ),
        )
    )


def detect_change_points(
    daily_counts: DataFrame, min_days: int = 14, policy_start: date = POLICY_START
) -> DataFrame:
    """Find the date that best splits each zone's daily counts into two segments of at least ``min_days`` each.

    With n days and S trips, of which the first k days have s, the squared error is minimised where
    (n*s - k*S)^2 / (k*(n - k)) is maximised. That fraction is compared exactly, as a quotient and a
    remainder, so that true ties resolve to the earliest date.
    """
    preceding_window = (
        Window.partitionBy(ZONE).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    )
    zone_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days, trips, early_days, early_trips = (
        col(name) for name in ("days", "trips", "early_days", "early_trips")
    )
    late_days = days - early_days
    late_trips = trips - early_trips

    contrast = (days * early_trips - early_days * trips).cast("decimal(18, 0)")
    numerator = contrast * contrast
    denominator = early_days * late_days
    remainder = numerator % denominator
    rank_window = Window.partitionBy(ZONE).orderBy(
        ((numerator - remainder) / denominator).desc(),
        (remainder.cast("double") / denominator).desc(),
        DAY,
    )
    return (
        fill_missing_days(daily_counts)
        .withColumns(
            {
                "days": count("*").over(zone_window),
                "trips": F.sum("trip_count").over(zone_window),
                "early_days": count("*").over(preceding_window),
                "early_trips": F.sum("trip_count").over(preceding_window),
            }
        )
        .filter(least(early_days, late_days) >= max(min_days, 1))
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select(
            ZONE,
            col(DAY).alias("change_date"),
            (early_trips / early_days).alias("mean_before"),
            (late_trips / late_days).alias("mean_after"),
            datediff(DAY, lit(policy_start)).alias("days_from_policy"),
        )
    )


def detect_anomalies(daily_counts: DataFrame, threshold: float = 4) -> DataFrame:
    """Find daily counts that deviate from the zone's median for that weekday and period, scaled by Poisson noise."""
    baseline_window = Window.partitionBy(ZONE, IS_POST_POLICY, weekday(DAY))
    expected = col("expected_trips")
    score = col("score")
    return (
        fill_missing_days(daily_counts)
        .select(
            ZONE,
            DAY,
            "trip_count",
            median("trip_count").over(baseline_window).alias("expected_trips"),
        )
        .withColumn("score", (col("trip_count") - expected) / sqrt(expected + 1))
        .filter(F.abs(score) >= threshold)
        .withColumn("anomaly", when(score > 0, "spike").otherwise("drop"))
    )


def trips_in_progress(
    trips: DataFrame, toll_zones: DataFrame, step_minutes: int = 15
) -> DataFrame:
    """Count active trips at each tick from the first to the last pickup, overall and with a toll area endpoint.

    Each trip contributes +1 at its first active tick and -1 at the first tick at or after its dropoff, so its
    processing cost is independent of its duration. The running sum then processes one row per tick.
    """
    step_seconds = 60 * step_minutes
    intervals = (
        with_toll_endpoint_flags(trips, toll_zones)
        .groupBy(
            ceil_tick("pickup_datetime", step_seconds).alias("opens"),
            ceil_tick("dropoff_datetime", step_seconds).alias("closes"),
        )
        .agg(
            count("*").alias("trips"),
            count_if(col("starts_inside") | col("ends_inside")).alias("toll_trips"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    deltas = checkpoint_dataframe(
        intervals.selectExpr(
            "stack(2, opens, trips, toll_trips, closes, -trips, -toll_trips) AS (tick, trips, toll_trips)",
            "last_pickup",
        )
        .groupBy("tick")
        .agg(
            *(F.sum(name).alias(name) for name in ("trips", "toll_trips")),
            F.max("last_pickup").alias("last_pickup")
        )
    )
    by_tick = global_window().orderBy("tick")
    last_tick = lit(
        deltas.agg(F.max(floor_tick("last_pickup", step_seconds))).first()[0]
    )
    # Cleaning doesn't bound dropoff times, so filter out ticks after the last pickup before applying the window.
    running_totals = deltas.filter(col("tick") <= last_tick).select(
        "tick",
        least(lead("tick").over(by_tick) - 1, last_tick).alias("holds_until"),
        F.sum("trips").over(by_tick).alias("open_trips"),
        F.sum("toll_trips").over(by_tick).alias("open_toll_trips"),
    )
    return (
        running_totals.filter("tick <= holds_until")
        .withColumn("tick", explode(sequence("tick", "holds_until")))
        .select(
            tick_time("tick", step_seconds).alias("tick_time"),
            "open_trips",
            "open_toll_trips",
        )
    )
