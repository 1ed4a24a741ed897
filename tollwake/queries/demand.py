"""Queries on the location, timing and statistical significance of demand changes."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.columns import DROPOFF_ZONE
from tollwake.operators import demand, metrics, series
from tollwake.queries.shared import (
    TRIPS_CTE,
    ZONE_DAY_GRID_CTE,
    ZONE_NAMES_CTE,
    clean_trips,
    load_daily_pickups,
    read_input_table,
)


def demand_shift_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand shift per zone, counting days with no trips as zero so low-volume zones aren't overstated."""
    return demand.compute_calendar_day_shift(load_daily_pickups(spark, data_dir))


DEMAND_SHIFT_CALENDAR_DAYS_SQL = f"""{TRIPS_CTE},
zones AS (
    SELECT pickup_zone_id, count(*) FILTER (NOT tolled) AS trips_before, count(*) FILTER (tolled) AS trips_after,
        count(DISTINCT pickup_date) FILTER (NOT tolled) AS active_days_before,
        count(DISTINCT pickup_date) FILTER (tolled) AS active_days_after,
        trips_before / (SELECT greatest(count(DISTINCT pickup_date), 1) FROM daily WHERE NOT tolled) AS daily_before,
        trips_after / (SELECT greatest(count(DISTINCT pickup_date), 1) FROM daily WHERE tolled) AS daily_after
    FROM trips GROUP BY pickup_zone_id)
SELECT *, 100 * (daily_after - daily_before) / nullif(daily_before, 0) AS pct_change FROM zones"""


def demand_shift_by_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand shift per dropoff zone. Trips are attributed to their pickup date."""
    daily_dropoffs_df = metrics.count_daily_trips(
        clean_trips(spark, data_dir), DROPOFF_ZONE
    )
    return metrics.compute_demand_shift(
        daily_dropoffs_df,
        read_input_table(spark, data_dir, "zone_lookup"),
        DROPOFF_ZONE,
    )


DEMAND_SHIFT_BY_DROPOFF_ZONE_SQL = f"""{TRIPS_CTE}, {ZONE_NAMES_CTE},
arrivals AS (
    SELECT dropoff_zone_id, coalesce(avg(n) FILTER (NOT tolled), 0) AS b, coalesce(avg(n) FILTER (tolled), 0) AS a
    FROM (SELECT dropoff_zone_id, pickup_date, tolled, count(*)::DOUBLE AS n FROM trips GROUP BY ALL) GROUP BY ALL)
SELECT dropoff_zone_id, borough, zone_name, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
    round((100 * (a - b) / nullif(b, 0))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS pct_change
FROM arrivals LEFT JOIN names ON dropoff_zone_id = zone_id"""


def demand_shift_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand and median travel time before and after the toll for each origin-destination pair."""
    return demand.compute_route_shift(clean_trips(spark, data_dir))


DEMAND_SHIFT_BY_ROUTE_SQL = f"""{TRIPS_CTE},
routes AS (
    SELECT pickup_zone_id, dropoff_zone_id,
        count(*) FILTER (NOT tolled) AS trips_before, count(*) FILTER (tolled) AS trips_after,
        trips_before / (SELECT greatest(count(DISTINCT pickup_date), 1) FROM daily WHERE NOT tolled) AS daily_before,
        trips_after / (SELECT greatest(count(DISTINCT pickup_date), 1) FROM daily WHERE tolled) AS daily_after,
        median(seconds) FILTER (NOT tolled) AS early, median(seconds) FILTER (tolled) AS late
    FROM trips GROUP BY pickup_zone_id, dropoff_zone_id)
SELECT * EXCLUDE (early, late), 100 * (daily_after - daily_before) / nullif(daily_before, 0) AS pct_change,
    early AS median_seconds_before, late AS median_seconds_after
FROM routes"""


def shift_significance_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Welch's t-statistic per zone to distinguish a real demand shift from day-to-day noise."""
    return demand.compute_shift_significance(load_daily_pickups(spark, data_dir))


SHIFT_SIGNIFICANCE_BY_ZONE_SQL = f"""{TRIPS_CTE},
samples AS (
    SELECT pickup_zone_id, count(*) FILTER (NOT tolled) AS days_before, count(*) FILTER (tolled) AS days_after,
        avg(n) FILTER (NOT tolled) AS mean_before, avg(n) FILTER (tolled) AS mean_after,
        var_samp(n) FILTER (NOT tolled) / days_before AS u, var_samp(n) FILTER (tolled) / days_after AS v
    FROM daily GROUP BY pickup_zone_id)
SELECT * EXCLUDE (u, v), sqrt(nullif(u + v, 0)) AS std_error, (mean_after - mean_before) / std_error AS t_value,
    nullif(u + v, 0) ** 2 / (u ** 2 / (days_before - 1) + v ** 2 / (days_after - 1)) AS degrees_of_freedom
FROM samples"""


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's three busiest hours of the day, before and after the toll began."""
    return demand.get_peak_hours(clean_trips(spark, data_dir))


ZONE_PEAK_HOURS_SQL = f"""{TRIPS_CTE}
SELECT pickup_zone_id, tolled AS is_post_congestion_pricing,
    row_number() OVER (PARTITION BY pickup_zone_id, tolled ORDER BY count(*) DESC, pickup_hour)::INT AS peak_no,
    pickup_hour, count(*) AS trip_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone_id, tolled) AS pct_of_trips
FROM trips GROUP BY pickup_zone_id, tolled, pickup_hour QUALIFY peak_no <= 3"""


def citywide_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide daily trips and revenue, with the seven-day moving average and week-over-week change in trips."""
    return series.compute_daily_trend(clean_trips(spark, data_dir))


CITYWIDE_DAILY_TREND_SQL = f"""{TRIPS_CTE},
calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date FROM trips),
totals AS (
    SELECT pickup_date, count(pickup_zone_id) AS trip_count, coalesce(sum(total_amount), 0) AS total_revenue
    FROM calendar LEFT JOIN trips USING (pickup_date) GROUP BY ALL)
SELECT *, avg(trip_count) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS avg_trips_7d,
    100 * trip_count / nullif(lag(trip_count, 7) OVER (ORDER BY pickup_date), 0) - 100 AS pct_vs_week_before
FROM totals"""


def zone_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each zone's strongest change point in mean demand, and its offset in days from the policy start."""
    return series.detect_change_points(load_daily_pickups(spark, data_dir))


ZONE_CHANGE_POINTS_SQL = f"""{TRIPS_CTE}, {ZONE_DAY_GRID_CTE},
splits AS (
    SELECT pickup_zone_id, pickup_date, count(*) OVER early AS k, sum(n) OVER early AS s,
        count(*) OVER late AS m, sum(n) OVER late AS t
    FROM grid
    WINDOW early AS (PARTITION BY pickup_zone_id ORDER BY pickup_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        late AS (PARTITION BY pickup_zone_id ORDER BY pickup_date DESC))
SELECT pickup_zone_id, pickup_date AS change_date, s / k AS mean_before, t / m AS mean_after,
    (pickup_date - DATE '2025-01-05')::INT AS days_from_policy
FROM splits WHERE k >= 14 AND m >= 14
QUALIFY row_number() OVER (
    PARTITION BY pickup_zone_id ORDER BY (s * s * m + t * t * k) * 1000000000000 // (k * m) DESC, pickup_date) = 1"""


def zone_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily demand spikes and drops per zone that could distort the before/after comparison."""
    return series.detect_anomalies(load_daily_pickups(spark, data_dir))


ZONE_DEMAND_ANOMALIES_SQL = f"""{TRIPS_CTE}, {ZONE_DAY_GRID_CTE}
SELECT pickup_zone_id, pickup_date, n AS trip_count,
    median(n) OVER (PARTITION BY pickup_zone_id, tolled, isodow(pickup_date)) AS expected_trips,
    (n - expected_trips) / sqrt(expected_trips + 1) AS score, if(score > 0, 'spike', 'drop') AS anomaly
FROM grid QUALIFY abs(score) >= 4"""
