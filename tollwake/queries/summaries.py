"""Approximate summaries of the silver table using sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.columns import DROPOFF_ZONE, IS_POST_POLICY, ZONE
from tollwake.operators import summaries
from tollwake.queries.shared import (
    TRIPS_CTE,
    clean_trips,
    create_lakehouse,
    overwrite_and_read,
)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier-robust median and tail quantiles of duration, distance and fare per mile by zone and period."""
    return summaries.estimate_trip_quantiles(clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct route counts per day, per month and overall."""
    sketches = summaries.daily_route_sketches(clean_trips(spark, data_dir))
    return summaries.estimate_distinct_routes(
        overwrite_and_read(
            create_lakehouse(spark).gold("daily_route_sketches"), sketches
        )
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of trips, separately for the pre- and post-toll periods."""
    return summaries.find_frequent_routes(clean_trips(spark, data_dir))


APPROX_HEAVY_ROUTES_SQL = f"""{TRIPS_CTE}
SELECT tolled AS is_post_congestion_pricing, pickup_zone_id, dropoff_zone_id, count(*) AS trip_estimate,
    sum(count(*)) OVER (PARTITION BY tolled)::BIGINT AS period_trips
FROM trips GROUP BY tolled, pickup_zone_id, dropoff_zone_id QUALIFY 500 * trip_estimate >= period_trips"""


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of up to 50 trips per zone and period for interactive exploration."""
    trip_columns = ["pickup_datetime", "dropoff_datetime", DROPOFF_ZONE, "total_amount"]
    sample = summaries.draw_stratified_sample(
        clean_trips(spark, data_dir).select(ZONE, IS_POST_POLICY, *trip_columns)
    )
    return sample.select(ZONE, IS_POST_POLICY, "draw_no", "weight", *trip_columns)
