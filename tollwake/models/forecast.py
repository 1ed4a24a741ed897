"""Month-ahead forecast of pickups per zone and hour.

A forecast is the zone's daily level scaled by its share for that hour of the week. Most zones have too few trips
to estimate all 168 shares, so shrinkage is applied in two steps: the zone's working-day or weekend profile is
shrunk towards the citywide weekly profile, and the zone's own weekly profile is shrunk towards the result.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
    zeroifnull,
)

from tollwake.columns import DAY, HOUR, IS_POST_POLICY, ZONE
from tollwake.functions.frames import broadcast_if_small
from tollwake.operators.metrics import rollup_hourly_to_daily, fill_missing_days
from tollwake.sources.files import checkpoint_dataframe

# Half-life of a day's weight in the level, so that the level adapts to a structural break such as the toll.
_HALF_LIFE_DAYS = 28

# Event spikes don't recur weekly, so unusually busy days are also downweighted in the level:
# the weight is halved at this multiple of the zone's mean and falls steeply beyond it.
_EVENT_FACTOR = 6

# Prior strength: the trip count at which a zone's own data has the same weight as the coarser profile.
_DAY_TYPE_PRIOR_TRIPS = 8
_WEEKDAY_PRIOR_TRIPS = 100


def hourly_forecast(trips: DataFrame, start_date: date, horizon_days: int) -> DataFrame:
    """Forecast pickups per zone and hour for ``horizon_days`` days from ``start_date``, training only on earlier trips.

    The result also includes the actual pickups and a constant baseline, the zone's mean pickups per hour.
    """
    hourly = checkpoint_dataframe(
        trips.groupBy(ZONE, DAY, HOUR, IS_POST_POLICY).agg(
            count("*").alias("trip_count")
        )
    )
    history = hourly.filter(col(DAY) < start_date)
    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(days=horizon_days - 1))
    )
    matching_dates = F.filter(
        forecast_dates, lambda day: weekday(day) == col("weekday")
    )
    return (
        _weekly_shares(history)
        .join(daily_levels(rollup_hourly_to_daily(history)), ZONE)
        .withColumn(DAY, explode(matching_dates))
        .join(hourly.filter(col(DAY) >= start_date), [ZONE, DAY, HOUR], "left")
        .select(
            ZONE,
            DAY,
            HOUR,
            zeroifnull("trip_count").alias("actual_trips"),
            "baseline_trips",
            (7 * col("level") * col("share")).alias("forecast_trips"),
        )
    )


def daily_levels(daily: DataFrame) -> DataFrame:
    """Compute each zone's typical recent daily ``level`` and constant hourly baseline. Both scale with the counts."""
    zone_window = Window.partitionBy(ZONE)
    spike_ratio = col("trip_count") / (
        _EVENT_FACTOR * avg("trip_count").over(zone_window)
    )
    recency_weight = F.pow(
        0.5, datediff(F.max(DAY).over(zone_window), DAY) / _HALF_LIFE_DAYS
    )
    return (
        fill_missing_days(daily)
        .withColumn("weight", recency_weight / (1 + spike_ratio**4))
        .groupBy(ZONE)
        .agg(
            (F.sum(col("trip_count") * col("weight")) / F.sum("weight")).alias("level"),
            (F.sum("trip_count") / (24 * count("*"))).alias("baseline_trips"),
        )
    )


def _weekly_shares(history: DataFrame) -> DataFrame:
    """Estimate each zone's ``share`` of weekly pickups for each of the 168 hours of the week."""
    day_type_window = Window.partitionBy(ZONE, col("weekday") >= 5, HOUR)
    expected = col("total") * col("city_share")
    day_type_factor = _shrunk_ratio(
        F.sum("seen").over(day_type_window),
        F.sum(expected).over(day_type_window),
        _DAY_TYPE_PRIOR_TRIPS,
    )
    weekday_factor = _shrunk_ratio(
        col("seen"), expected * col("pattern"), _WEEKDAY_PRIOR_TRIPS
    )
    return (
        _with_city_profile(_zone_hour_of_week_counts(history), history)
        .withColumn("pattern", day_type_factor)
        .withColumn("rate", col("city_rate") * col("pattern") * weekday_factor)
        .select(
            ZONE,
            "weekday",
            HOUR,
            (col("rate") / F.sum("rate").over(Window.partitionBy(ZONE))).alias("share"),
        )
    )


def _zone_hour_of_week_counts(history: DataFrame) -> DataFrame:
    """For every zone and all 168 hours of the week: the pickups ``seen`` then, and the zone's ``total``."""
    return (
        history.groupBy(ZONE, (24 * weekday(DAY) + col(HOUR)).alias("slot"))
        .agg(F.sum("trip_count").alias("trips"))
        .groupBy(ZONE)
        .agg(
            map_from_entries(collect_list(struct("slot", "trips"))).alias("week"),
            F.sum("trips").alias("total"),
        )
        .withColumn("slot", explode(sequence(lit(0), lit(167))))
        .withColumn("seen", zeroifnull(try_element_at("week", "slot")))
        .selectExpr(
            ZONE, "int(slot div 24) AS weekday", f"slot % 24 AS {HOUR}", "seen", "total"
        )
    )


def _with_city_profile(zone_hour_counts: DataFrame, history: DataFrame) -> DataFrame:
    """Add each hour's ``city_share`` of all observed pickups and its ``city_rate`` of pickups per date.

    The two profiles differ when some weekdays occur more often in the history than others. The rate for a
    weekday missing from the history is imputed with the mean of the others.
    """
    weekday_counts = history.groupBy(weekday(DAY).alias("weekday")).agg(
        count_distinct(DAY).alias("dates")
    )
    hour_of_week_window = Window.partitionBy("weekday", HOUR)
    hour_window = Window.partitionBy(HOUR)
    city_trips = F.sum("seen").over(hour_of_week_window)
    city_total = F.sum("total").over(hour_of_week_window)
    return (
        zone_hour_counts.join(
            broadcast_if_small(weekday_counts, most_rows=7), "weekday", "left"
        )
        .withColumns(
            {
                "city_share": city_trips / city_total,
                "city_rate": city_trips / col("dates"),
            }
        )
        .withColumn(
            "city_rate", coalesce("city_rate", avg("city_rate").over(hour_window))
        )
    )


def _shrunk_ratio(observed: Column, expected: Column, prior_trips: float) -> Column:
    """Return the ratio of observed to expected trips, shrunk towards 1 (the posterior mean under a gamma prior)."""
    return (observed + prior_trips) / (expected + prior_trips)
