"""The three gold tables, and the daily counts that most analyses start from.

Each is a plain aggregation. Spark partially aggregates within each task before the shuffle, so a
skewed zone or hour shuffles no more data than any other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from tollwake.columns import DAY, FEE, HOUR, MONTH, IS_POST_POLICY, ZONE
from tollwake.functions.measures import (
    aggregate_before_after,
    fare_per_mile,
    mean_or_zero,
    percent,
    percent_change,
    trips_charged,
)
from tollwake.functions.wallclock import year_month
from tollwake.operators.zones import with_zone_names
from tollwake.settings import MIN_ZONE_ID, MAX_ZONE_ID

AVG_TRIPS_BEFORE = "avg_daily_trips_before"
AVG_TRIPS_AFTER = "avg_daily_trips_after"


def zone_hourly_metrics(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean fare per mile, distance and duration per pickup zone and hour.

    Fare per mile is the mean of per-trip ratios, not the ratio of sums. The month is derived from the
    date after aggregation to keep the grouping key fixed-width.
    """
    measures = {
        "trip_count": count("*"),
        "total_revenue": F.sum("total_amount"),
        "avg_fare_per_mile": avg(fare_per_mile()),
        "avg_trip_distance": avg("trip_distance"),
        "avg_duration_minutes": avg("trip_duration_minutes"),
    }
    hourly = trips.groupBy(ZONE, DAY, HOUR, IS_POST_POLICY).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return hourly.select(
        ZONE, DAY, HOUR, year_month(DAY).alias(MONTH), IS_POST_POLICY, *measures
    )


def monthly_fee_summary(trips: DataFrame) -> DataFrame:
    """Summarize total trips, charged trips and fee revenue net of refunds for each post-policy month."""
    trip_count = count("*")
    return (
        trips.filter(IS_POST_POLICY)
        .groupBy(MONTH)
        .agg(
            trip_count.alias("total_trips"),
            trips_charged().alias("trips_charged_cbd_fee"),
            F.sum(FEE).alias("total_cbd_fee_revenue"),
            F.round(percent(trips_charged(), trip_count), 1).alias(
                "pct_trips_charged_cbd_fee"
            ),
        )
    )


def count_daily_trips(trips: DataFrame, zone_column: str = ZONE) -> DataFrame:
    """Count trips per zone and pickup date. Days without trips have no row."""
    return trips.groupBy(zone_column, DAY, IS_POST_POLICY).agg(
        count("*").alias("trip_count")
    )


def rollup_hourly_to_daily(hourly: DataFrame) -> DataFrame:
    """Roll up the hourly gold table to daily trip counts and ``active_hours`` per zone, without rescanning trips."""
    return hourly.groupBy(ZONE, DAY, IS_POST_POLICY).agg(
        F.sum("trip_count").alias("trip_count"),
        count("*").cast("int").alias("active_hours"),
    )


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Zero-fill daily counts so every zone with trips has a row for every date with a pickup in any zone.

    Each date's counts are collected into a map with at most one entry per zone, then exploded over the zone
    ID range, so the input is read once and no cross join is needed.
    """
    counts_by_zone = map_from_entries(collect_list(struct(ZONE, "trip_count")))
    all_zone_ids = sequence(
        lit(MIN_ZONE_ID).cast("bigint"), lit(MAX_ZONE_ID).cast("bigint")
    )
    return (
        daily.groupBy(DAY, IS_POST_POLICY)
        .agg(counts_by_zone.alias("counts"))
        .withColumn(ZONE, explode(all_zone_ids))
        .select(
            ZONE,
            DAY,
            IS_POST_POLICY,
            zeroifnull(try_element_at("counts", ZONE)).alias("trip_count"),
        )
        .withColumn("in_use", F.max("trip_count").over(Window.partitionBy(ZONE)) > 0)
        .filter("in_use")
        .drop("in_use")
    )


def compute_period_means(daily: DataFrame, zone_column: str = ZONE) -> DataFrame:
    """Compute each zone's mean trips per active day before and after the toll, or 0 for a period without trips."""
    return daily.groupBy(zone_column).agg(
        *aggregate_before_after("avg_daily_trips", mean_or_zero, "trip_count")
    )


def compute_zone_shift(daily: DataFrame, zone_column: str = ZONE) -> DataFrame:
    """Compute each zone's period means and their percent change, rounded to one decimal.

    The change is -100 for a zone with no trips after the toll and null for one with no trips before it.
    """
    return compute_period_means(daily, zone_column).withColumn(
        "pct_change", F.round(percent_change(AVG_TRIPS_BEFORE, AVG_TRIPS_AFTER), 1)
    )


def compute_demand_shift(
    daily: DataFrame, lookup: DataFrame, zone_column: str = ZONE
) -> DataFrame:
    """Enrich the output of ``compute_zone_shift`` with each zone's borough and name."""
    enriched = with_zone_names(
        compute_zone_shift(daily, zone_column), lookup, zone_column
    )
    return enriched.select(
        zone_column,
        "borough",
        "zone_name",
        AVG_TRIPS_BEFORE,
        AVG_TRIPS_AFTER,
        "pct_change",
    )
