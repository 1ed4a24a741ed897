"""Audits for data quality issues that pass cleaning but still distort the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import audits
from tollwake.queries.shared import TRIPS_CTE, clean_trips, read_input_table, raw_trips


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rides in silver and the excess revenue they add."""
    return audits.find_duplicate_rides(clean_trips(spark, data_dir))


REPEATED_TRIPS_SQL = f"""{TRIPS_CTE}
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id, count(*) AS copies,
    count(DISTINCT total_amount) AS distinct_totals, sum(total_amount) - max(total_amount) AS excess_amount
FROM trips GROUP BY ALL HAVING count(*) > 1"""


def fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much gold overstates trips and fares because cleaning drops refunds but keeps the refunded rides."""
    return audits.fare_reversals(raw_trips(spark, data_dir))


FARE_REVERSALS_SQL = f"""{TRIPS_CTE},
reversed AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id, fare_amount FROM trips
    INTERSECT ALL
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id, -fare_amount
    FROM raw WHERE fare_amount < 0)
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_year_month, pickup_zone_id, count(gross) AS clean_trips,
    count(refunded) AS reversed_trips, sum(gross) AS gross_fare, coalesce(sum(refunded), 0) AS reversed_fare
FROM (SELECT pickup_datetime, pickup_zone_id, fare_amount AS gross FROM trips
      UNION ALL BY NAME SELECT pickup_datetime, pickup_zone_id, fare_amount AS refunded FROM reversed)
GROUP BY ALL"""


def demand_shift_settled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each zone's shift survives counting repeated rides once and leaving refunded ones out."""
    return audits.reconciled_demand_shift(raw_trips(spark, data_dir))


DEMAND_SHIFT_SETTLED_RIDES_SQL = f"""{TRIPS_CTE},
settled AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id, fare_amount FROM trips
    EXCEPT
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id, -fare_amount
    FROM raw WHERE fare_amount < 0),
settled_days AS (
    SELECT daily.*, count(pickup_datetime) AS rides
    FROM daily LEFT JOIN settled
        ON daily.pickup_zone_id = settled.pickup_zone_id AND pickup_date = pickup_datetime::DATE
    GROUP BY ALL)
SELECT pickup_zone_id, sum(n - rides)::BIGINT AS surplus_trips, b AS published_before, a AS published_after,
    coalesce(avg(rides) FILTER (NOT tolled), 0) AS settled_before,
    coalesce(avg(rides) FILTER (tolled), 0) AS settled_after, 100 * (a - b) / nullif(b, 0) AS published_pct_change,
    100 * (settled_after - settled_before) / nullif(settled_before, 0) AS settled_pct_change
FROM settled_days JOIN means USING (pickup_zone_id) GROUP BY pickup_zone_id, b, a"""


def fare_per_mile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose fare per mile is an outlier for their route and therefore distorts the hourly mean."""
    return audits.fare_outliers(clean_trips(spark, data_dir))


FARE_PER_MILE_OUTLIERS_SQL = f"""{TRIPS_CTE},
priced AS (
    SELECT pickup_zone_id, dropoff_zone_id, pickup_datetime, fare_amount, trip_distance,
        fare_amount / trip_distance AS fare_per_mile
    FROM trips WHERE isfinite(fare_amount / trip_distance)),
quartiles AS (
    SELECT pickup_zone_id, dropoff_zone_id, list_sort(list(fare_per_mile))[(count(*) + 3) // 4] AS q1,
        list_sort(list(fare_per_mile))[(3 * count(*) + 3) // 4] AS q3
    FROM priced GROUP BY pickup_zone_id, dropoff_zone_id HAVING count(*) >= 8)
FROM priced JOIN quartiles USING (pickup_zone_id, dropoff_zone_id)
WHERE fare_per_mile > q3 + 3 * (q3 - q1) OR fare_per_mile < q1 - 3 * (q3 - q1)"""


def clock_change_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is distorted by a DST transition, including those rejected solely for that reason."""
    return audits.clock_change_trips(
        raw_trips(spark, data_dir), read_input_table(spark, data_dir, "clock_changes")
    )


CLOCK_CHANGE_DURATIONS_SQL = f"""{TRIPS_CTE},
crossing AS (
    SELECT *, epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime)) AS seconds,
        (SELECT sum(epoch(jump_to) - epoch(jump_from)) FROM clock_changes
         WHERE pickup_datetime < jump_from AND (dropoff_datetime >= greatest(jump_from, jump_to)
            OR (jump_to <= dropoff_datetime AND dropoff_datetime < pickup_datetime))) AS jumped
    FROM verdicts WHERE broken = [] OR broken = ['time_order'])
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id,
    if(len(broken) = 0, 'bent', 'rejected') AS status, round(seconds / 60, 2) AS recorded_minutes,
    round((seconds - jumped) / 60, 2) AS true_minutes
FROM crossing WHERE jumped IS NOT NULL"""
