"""Queries that run the streaming jobs over the trip tables as file streams until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.columns import MONTH, IS_POST_POLICY
from tollwake.queries.gold import (
    GOLD_DEMAND_SHIFT_BY_ZONE_SQL,
    GOLD_MONTHLY_FEE_SUMMARY_SQL,
    GOLD_ZONE_HOURLY_METRICS_SQL,
)
from tollwake.queries.shared import (
    CLEAN_TRIPS_SQL,
    TOLL_FLAGGED_TRIPS_CTE,
    TRIPS_CTE,
    ZONE_NAMES_CTE,
    build_trips_cte,
)
from tollwake.sources.dataset import Dataset
from tollwake.sources.files import scratch_folder
from tollwake.streaming.cutoff import Cutoff
from tollwake.streaming.feeds import read_trip_stream
from tollwake.streaming.jobs import WINDOW_MONTH
from tollwake.streaming.live import LiveLakehouse


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming trips, route them to silver or quarantine, and return the silver table."""
    return _run_stream_and_read(spark, data_dir, "silver")


STREAM_SILVER_TRIPS_SQL = CLEAN_TRIPS_SQL


def stream_zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly zone metrics as trips arrive."""
    return _run_stream_and_read(spark, data_dir, "zone_hourly_metrics")


STREAM_ZONE_HOURLY_METRICS_SQL = GOLD_ZONE_HOURLY_METRICS_SQL


def stream_demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the demand shift per zone as trips arrive."""
    return _run_stream_and_read(spark, data_dir, "demand_shift_by_zone")


STREAM_DEMAND_SHIFT_SQL = GOLD_DEMAND_SHIFT_BY_ZONE_SQL


def stream_monthly_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly fee revenue and the share of charged trips as trips arrive."""
    return _run_stream_and_read(spark, data_dir, "monthly_cbd_fee_summary")


STREAM_MONTHLY_FEE_SUMMARY_SQL = GOLD_MONTHLY_FEE_SUMMARY_SQL


def stream_reject_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the reject rate per vendor and day as rows arrive, with an alert flag for excessive rates."""
    return _run_stream_and_read(spark, data_dir, "reject_rates")


STREAM_REJECT_RATE_MONITOR_SQL = f"""{TRIPS_CTE}
SELECT vendor_id, pickup_datetime::DATE AS pickup_date, count(*) AS raw_rows,
    count(*) FILTER (len(broken) > 0) AS rejected_rows, 100 * rejected_rows / raw_rows AS pct_rejected,
    raw_rows >= 20 AND 2 * rejected_rows > raw_rows AS alert
FROM verdicts GROUP BY vendor_id, pickup_date"""


def stream_toll_inflow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips entering the toll area per one-hour sliding window and pickup borough as rows arrive."""
    return _run_stream_and_read(spark, data_dir, "toll_inflow_windows").drop(
        WINDOW_MONTH
    )


STREAM_TOLL_INFLOW_WINDOWS_SQL = f"""{TRIPS_CTE}, {TOLL_FLAGGED_TRIPS_CTE}, {ZONE_NAMES_CTE},
inbound AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        borough, cbd_congestion_fee
    FROM located LEFT JOIN names ON pickup_zone_id = zone_id WHERE ends_inside AND NOT starts_inside)
SELECT window_start, borough, count(*) AS inbound_trips, count(*) FILTER (cbd_congestion_fee > 0) AS trips_charged
FROM inbound GROUP BY ALL"""


def trip_feed_hour_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's on-time and late trip totals per zone and hour, and whether each hour is finalized."""
    return _run_cutoff_job(spark, data_dir).ledger()


# The feed's valid trips, flagged with whether each is ``late`` and its hour ``is_final``. The feed has no
# ``store_and_fwd_flag``, so that column is reused to carry the late flag through cleaning.
_LATE_FLAGGED_FEED_SQL = """
    SELECT *, if(arrived_at >= date_trunc('hour', tpep_pickup_datetime) + INTERVAL 25 HOUR, 'Y', 'N')
        AS store_and_fwd_flag
    FROM trip_feed UNION ALL BY NAME (FROM trips_2025 LIMIT 0)"""

_FEED_CTE = f"""{build_trips_cte(_LATE_FLAGGED_FEED_SQL)},
feed AS (
    SELECT *, store_and_fwd_flag = 'Y' AS late,
        date_trunc('hour', pickup_datetime) + INTERVAL 25 HOUR <= (SELECT max(arrived_at) FROM trip_feed) AS is_final
    FROM trips)"""

TRIP_FEED_HOUR_LEDGER_SQL = f"""{_FEED_CTE}
SELECT pickup_zone_id, pickup_date, pickup_hour, is_final,
    count(*) FILTER (NOT late) AS trip_count, coalesce(sum(total_amount) FILTER (NOT late), 0) AS total_revenue,
    count(*) FILTER (late) AS late_trips, coalesce(sum(total_amount) FILTER (late), 0) AS late_revenue
FROM feed GROUP BY ALL"""


def late_trip_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trips that arrived over 24 hours late and return the feed's finalized hourly metrics."""
    job = _run_cutoff_job(spark, data_dir)
    job.backfill()
    return job.final_hours().read().drop(MONTH, IS_POST_POLICY)


LATE_TRIP_BACKFILL_SQL = f"""{_FEED_CTE}
SELECT pickup_zone_id, pickup_date, pickup_hour, count(*) FILTER (late) AS backfilled_trips, count(*) AS trip_count,
    sum(total_amount) AS total_revenue, avg(fare_amount / trip_distance) AS avg_fare_per_mile,
    avg(trip_distance) AS avg_trip_distance, avg(round(seconds / 60, 2)) AS avg_duration_minutes
FROM feed WHERE is_final GROUP BY ALL"""


def _run_cutoff_job(spark: SparkSession, data_dir: str) -> Cutoff:
    """Create a cutoff job, process the entire feed in a single run, and return the job."""
    job = Cutoff(spark, scratch_folder(spark, "cutoff"))
    job.take_delivery(
        read_trip_stream(spark, Dataset(spark, data_dir).trip_feeds("trip_feed"))
    )
    return job


def _run_stream_and_read(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Run a table's streaming job from an empty checkpoint and read the resulting table."""
    return LiveLakehouse(
        Dataset(spark, data_dir), scratch_folder(spark, "live")
    ).catch_up(table_name)
