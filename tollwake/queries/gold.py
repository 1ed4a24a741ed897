"""Queries that publish the gold tables and roll up the hourly metrics."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.functions.frames import literal_frame
from tollwake.operators import demand
from tollwake.plans.gold import FEES, HOURLY, SHIFT, merge_reissued_months
from tollwake.plans.lakehouse import Lakehouse
from tollwake.plans.silver import replace_all
from tollwake.queries.shared import (
    LATEST_VERSIONS,
    TRIPS_CTE,
    ZONE_NAMES_CTE,
    read_input_table,
    create_lakehouse,
    read_gold_table,
    build_trips_cte,
)
from tollwake.sources.dataset import Dataset
from tollwake.sources.zone_lookup import write_lookup

# CTEs for the three gold tables, to be appended to ``TRIPS_CTE``.
HOURLY_CTE = """
hourly AS (
    SELECT pickup_zone_id, pickup_date, pickup_hour, pickup_year_month, is_post_congestion_pricing,
        count(*) AS trip_count, sum(total_amount) AS total_revenue,
        avg(fare_amount / trip_distance) AS avg_fare_per_mile, avg(trip_distance) AS avg_trip_distance,
        avg(trip_duration_minutes) AS avg_duration_minutes
    FROM silver GROUP BY ALL)"""

SHIFT_CTE = f"""{ZONE_NAMES_CTE},
shift AS (
    SELECT pickup_zone_id, borough, zone_name, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
        round((100 * (a - b) / nullif(b, 0))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS pct_change
    FROM means LEFT JOIN names ON pickup_zone_id = zone_id)"""

FEES_CTE = """
fees AS (
    SELECT pickup_year_month, count(*) AS total_trips,
        count(*) FILTER (cbd_congestion_fee > 0) AS trips_charged_cbd_fee,
        sum(cbd_congestion_fee) AS total_cbd_fee_revenue,
        ((2000 * trips_charged_cbd_fee + total_trips) // (2 * total_trips)) / 10 AS pct_trips_charged_cbd_fee
    FROM trips WHERE tolled GROUP BY pickup_year_month)"""


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three gold tables from a stored silver table and return their row counts."""
    row_counts = _build_silver_and_lookup_lakehouse(spark, data_dir).aggregate()
    return literal_frame(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


GOLD_AGGREGATE_SQL = f"""{TRIPS_CTE}, {HOURLY_CTE}, {SHIFT_CTE}, {FEES_CTE}
SELECT 'zone_hourly_metrics' AS table_name, count(*) AS row_count FROM hourly
UNION ALL SELECT 'demand_shift_by_zone', count(*) FROM shift
UNION ALL SELECT 'monthly_cbd_fee_summary', count(*) FROM fees"""


def gold_zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish demand, revenue, fare per mile, distance and duration per pickup zone and hour."""
    return _read_published_gold(_build_silver_only_lakehouse(spark, data_dir), HOURLY)


GOLD_ZONE_HOURLY_METRICS_SQL = f"{TRIPS_CTE}, {HOURLY_CTE} FROM hourly"


def gold_demand_shift_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each zone's name, pre- and post-toll mean daily pickups, and percent change."""
    return _read_published_gold(
        _build_silver_and_lookup_lakehouse(spark, data_dir), SHIFT
    )


GOLD_DEMAND_SHIFT_BY_ZONE_SQL = f"{TRIPS_CTE}, {SHIFT_CTE} FROM shift"


def gold_monthly_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of charged trips and the fee revenue for each month since the toll began."""
    return _read_published_gold(_build_silver_only_lakehouse(spark, data_dir), FEES)


GOLD_MONTHLY_FEE_SUMMARY_SQL = f"{TRIPS_CTE}, {FEES_CTE} FROM fees"


def gold_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly table, upsert the reissued months into it, and return the result."""
    lake = _build_silver_only_lakehouse(spark, data_dir)
    lake.aggregate([HOURLY])
    merge_reissued_months(
        Dataset(spark, data_dir).raw_trips("trips_reissued"), lake.gold(HOURLY)
    )
    return lake.gold(HOURLY).read()


GOLD_HOURLY_UPSERT_SQL = f"{build_trips_cte(LATEST_VERSIONS)}, {HOURLY_CTE} FROM hourly"


def zone_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored hourly table to daily pickups per zone, with each zone's mean for the period."""
    return demand.compute_zone_daily_metrics(read_gold_table(spark, data_dir, HOURLY))


ZONE_DAILY_COUNTS_SQL = f"""{TRIPS_CTE}
SELECT pickup_zone_id, pickup_date, tolled AS is_post_congestion_pricing, count(*) AS daily_trip_count,
    count(DISTINCT pickup_hour)::INT AS active_hours,
    avg(count(*)) OVER (PARTITION BY pickup_zone_id, tolled) AS avg_daily_trips
FROM trips GROUP BY pickup_zone_id, pickup_date, tolled"""


def borough_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored hourly table by borough and month, with subtotals and trip-weighted means."""
    lookup = read_input_table(spark, data_dir, "zone_lookup")
    return demand.borough_month_rollup(read_gold_table(spark, data_dir, HOURLY), lookup)


BOROUGH_MONTH_ROLLUP_SQL = f"""{TRIPS_CTE}, {ZONE_NAMES_CTE}
SELECT ['borough_month', 'borough', 'month', 'all'][grouping(borough, pickup_year_month) + 1] AS grain,
    borough, pickup_year_month, count(*) AS trip_count, sum(total_amount) AS total_revenue,
    avg(fare_amount / trip_distance) AS avg_fare_per_mile, avg(trip_distance) AS avg_trip_distance
FROM trips LEFT JOIN names ON pickup_zone_id = zone_id
GROUP BY CUBE (borough, pickup_year_month) HAVING count(*) > 0"""


def _build_silver_only_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse with silver built directly from the source tables, as gold needs no bronze trips."""
    lake = create_lakehouse(spark)
    replace_all(Dataset(spark, data_dir).raw_trips(), lake.silver())
    return lake


def _build_silver_and_lookup_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = _build_silver_only_lakehouse(spark, data_dir)
    write_lookup(read_input_table(spark, data_dir, "zone_lookup"), lake.bronze_dir)
    return lake


def _read_published_gold(lake: Lakehouse, table_name: str) -> DataFrame:
    lake.aggregate([table_name])
    return lake.gold(table_name).read()
