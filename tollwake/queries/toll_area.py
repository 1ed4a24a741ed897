"""Queries that compare the toll area with the rest of the city."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import series, toll_area
from tollwake.queries.shared import (
    TOLL_FLAGGED_TRIPS_CTE,
    TRIPS_CTE,
    clean_trips,
    load_daily_pickups,
    read_input_table,
)

_ROADS_CTE = """
roads AS (
    SELECT zone_id AS here, neighbor_zone_id AS there, crossing FROM zone_borders
    UNION SELECT neighbor_zone_id, zone_id, crossing FROM zone_borders)"""

_AREA_DAYS_CTE = f"""{TOLL_FLAGGED_TRIPS_CTE},
area_days AS (
    SELECT pickup_date, tolled, count(*) FILTER (starts_inside) AS inside,
        count(*) FILTER (NOT starts_inside) AS outside
    FROM located GROUP BY ALL)"""


def demand_shift_by_toll_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand change by toll area class: inside, bridge or tunnel approach, edge and outside."""
    toll_zones, borders = (
        read_input_table(spark, data_dir, name)
        for name in ("toll_zones", "zone_borders")
    )
    return toll_area.compute_shift_by_area_class(
        load_daily_pickups(spark, data_dir), toll_zones, borders
    )


DEMAND_SHIFT_BY_TOLL_AREA_SQL = f"""{TRIPS_CTE}, {_ROADS_CTE},
gates AS (FROM roads WHERE there IN (SELECT zone_id FROM toll_zones)),
classes AS (
    SELECT *, CASE WHEN pickup_zone_id IN (SELECT zone_id FROM toll_zones) THEN 'inside'
        WHEN pickup_zone_id IN (SELECT here FROM gates WHERE crossing IN ('bridge', 'tunnel')) THEN 'approach'
        WHEN pickup_zone_id IN (SELECT here FROM gates) THEN 'edge' ELSE 'outside' END AS area_class
    FROM means)
SELECT area_class, count(*) AS zone_count, count(*) FILTER (a < b) AS zones_down, sum(b) AS total_before,
    sum(a) AS total_after, 100 * (total_after - total_before) / nullif(total_before, 0) AS pct_change
FROM classes GROUP BY area_class"""


def shift_by_border_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand change by hop distance from the toll area to measure how far displacement extends."""
    toll_zones, borders = (
        read_input_table(spark, data_dir, name)
        for name in ("toll_zones", "zone_borders")
    )
    return toll_area.compute_shift_by_distance(
        load_daily_pickups(spark, data_dir), toll_zones, borders
    )


SHIFT_BY_BORDER_DISTANCE_SQL = f"""{TRIPS_CTE}, {_ROADS_CTE},
walks(pickup_zone_id, steps) AS (
    SELECT zone_id, 0 FROM toll_zones
    UNION SELECT there, steps + 1 FROM walks JOIN roads ON pickup_zone_id = here
    WHERE steps < (SELECT count(DISTINCT here) FROM roads))
SELECT pickup_zone_id, hops, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
    100 * sum(a - b) OVER (PARTITION BY hops) / nullif(sum(b) OVER (PARTITION BY hops), 0) AS ring_pct_change
FROM means LEFT JOIN (SELECT pickup_zone_id, min(steps) AS hops FROM walks GROUP BY ALL) USING (pickup_zone_id)"""


def demand_shift_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which hours of the week demand moved, inside and outside the toll area."""
    return toll_area.shift_by_hour_of_week(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "toll_zones")
    )


DEMAND_SHIFT_BY_HOUR_OF_WEEK_SQL = f"""{TRIPS_CTE}, {TOLL_FLAGGED_TRIPS_CTE},
slots AS (
    SELECT i < 168 AS in_toll_area, (i % 168 // 24 + 1)::INT AS weekday_no, (i % 24)::INT AS pickup_hour
    FROM range(336) numbers(i)),
weekdays AS (
    SELECT isodow(pickup_date) AS weekday_no, count(DISTINCT pickup_date) FILTER (NOT tolled) AS early,
        count(DISTINCT pickup_date) FILTER (tolled) AS late
    FROM daily GROUP BY ALL),
pickups AS (SELECT starts_inside AS in_toll_area, isodow(pickup_date) AS weekday_no, pickup_hour, tolled FROM located)
SELECT in_toll_area, weekday_no, pickup_hour,
    count(*) FILTER (NOT tolled) AS trips_before, count(*) FILTER (tolled) AS trips_after,
    trips_before / greatest(max(early), 1) AS daily_before, trips_after / greatest(max(late), 1) AS daily_after,
    100 * (daily_after - daily_before) / nullif(daily_before, 0) AS pct_change
FROM slots LEFT JOIN weekdays USING (weekday_no) LEFT JOIN pickups USING (in_toll_area, weekday_no, pickup_hour)
GROUP BY in_toll_area, weekday_no, pickup_hour"""


def toll_difference_in_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toll area's change against the rest of the city's, at the real start and at nine placebo dates."""
    return toll_area.difference_in_differences(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "toll_zones")
    )


TOLL_DIFFERENCE_IN_DIFFERENCES_SQL = f"""{TRIPS_CTE}, {_AREA_DAYS_CTE},
gaps AS (SELECT pickup_date, tolled, ln(inside / outside) AS gap FROM area_days WHERE inside > 0 AND outside > 0),
cutoffs AS (
    SELECT DATE '2025-01-05' AS cutoff_date, false AS is_placebo
    UNION ALL SELECT DATE '2024-10-20' + 7 * i::INT, true FROM range(9) numbers(i))
SELECT cutoff_date, is_placebo, count(*) FILTER (pickup_date < cutoff_date) AS days_before,
    count(*) FILTER (pickup_date >= cutoff_date) AS days_after,
    avg(gap) FILTER (pickup_date >= cutoff_date) - avg(gap) FILTER (pickup_date < cutoff_date) AS effect,
    100 * (exp(effect) - 1) AS pct_effect
FROM cutoffs LEFT JOIN gaps ON NOT (is_placebo AND tolled) GROUP BY cutoff_date, is_placebo"""


def toll_weekly_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly demand inside and outside the toll area to show pre-trends and whether the drop persists."""
    return toll_area.compute_weekly_event_study(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "toll_zones")
    )


TOLL_WEEKLY_EVENT_STUDY_SQL = f"""{TRIPS_CTE}, {_AREA_DAYS_CTE}
SELECT floor((pickup_date - DATE '2025-01-05') / 7)::INT AS week_no, count(*) AS day_count,
    sum(inside)::BIGINT AS inside_trips, sum(outside)::BIGINT AS outside_trips,
    100 * avg(inside) / (SELECT nullif(avg(inside), 0) FROM area_days WHERE NOT tolled) AS inside_index,
    100 * avg(outside) / (SELECT nullif(avg(outside), 0) FROM area_days WHERE NOT tolled) AS outside_index
FROM area_days GROUP BY week_no"""


def toll_area_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether traffic got faster: median speeds by hour within and clear of the toll area, before and after."""
    return toll_area.speed_by_hour(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "toll_zones")
    )


TOLL_AREA_SPEED_BY_HOUR_SQL = f"""{TRIPS_CTE}, {TOLL_FLAGGED_TRIPS_CTE},
speeds AS (
    SELECT starts_inside AS in_toll_area, pickup_hour,
        count(*) FILTER (NOT tolled) AS trips_before, count(*) FILTER (tolled) AS trips_after,
        list_sort(list(3600 * trip_distance / seconds) FILTER (NOT tolled)) AS early,
        list_sort(list(3600 * trip_distance / seconds) FILTER (tolled)) AS late
    FROM located WHERE seconds > 0 AND starts_inside = ends_inside GROUP BY ALL)
SELECT * EXCLUDE (early, late),
    (early[(trips_before + 1) // 2] + early[trips_before // 2 + 1]) / 2 AS median_mph_before,
    (late[(trips_after + 1) // 2] + late[trips_after // 2 + 1]) / 2 AS median_mph_after
FROM speeds"""


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in progress every 15 minutes, citywide and for trips that start or end in the toll area."""
    return series.trips_in_progress(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "toll_zones")
    )


TRIPS_IN_PROGRESS_SQL = f"""{TRIPS_CTE}, {TOLL_FLAGGED_TRIPS_CTE},
ticks AS (
    SELECT min(pickup_datetime) AS earliest,
        unnest(generate_series(date_trunc('hour', min(pickup_datetime)), max(pickup_datetime), INTERVAL 15 MINUTE))
            AS tick_time
    FROM trips),
under_way AS (
    FROM (SELECT pickup_datetime, dropoff_datetime, starts_inside OR ends_inside AS touches,
            unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 15 MINUTE))
                AS tick_time
          FROM located)
    WHERE pickup_datetime <= tick_time AND tick_time < dropoff_datetime)
SELECT tick_time, count(touches) AS open_trips, count(*) FILTER (touches) AS open_toll_trips
FROM ticks LEFT JOIN under_way USING (tick_time) WHERE tick_time >= earliest GROUP BY tick_time"""
