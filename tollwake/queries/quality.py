"""Data quality checks on the raw trips and sensitivity analysis of the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import quality
from tollwake.queries.shared import (
    TRIPS_CTE,
    ZONE_NAMES_CTE,
    read_input_table,
    raw_trips,
)


def reject_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per validation rule and source month."""
    return quality.count_rejects_by_rule(raw_trips(spark, data_dir))


REJECT_COUNTS_BY_RULE_SQL = f"""{TRIPS_CTE}
SELECT source_month, rule_name, count(*) AS raw_rows,
    count(*) FILTER (list_contains(broken, rule_name)) AS failed_rows,
    count(*) FILTER (broken[1] = rule_name) AS first_failed_rows,
    count(*) FILTER (broken = [rule_name]) AS only_failed_rows
FROM (SELECT source_month, broken, unnest(['fare_positive', 'distance_positive', 'passengers_positive', 'time_order',
    'pickup_zone', 'dropoff_zone', 'source_month']) AS rule_name FROM verdicts)
GROUP BY ALL"""


def misfiled_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups outside their source month, from late-arriving rows to timestamps that are decades off."""
    return quality.count_out_of_month_pickups(raw_trips(spark, data_dir))


MISFILED_PICKUPS_SQL = f"""{TRIPS_CTE}
SELECT source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_year_month,
    CASE WHEN regexp_full_match(source_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
        THEN date_diff('month', try_cast(source_month || '-01' AS DATE), pickup_datetime::DATE)::INT END AS months_off,
    count(*) AS row_count, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) FILTER (len(broken) = 1) AS otherwise_clean_rows
FROM verdicts WHERE strftime(pickup_datetime, '%Y-%m') <> source_month GROUP BY ALL"""


def zone_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag zones that are missing from the lookup, unnamed, or not used by any trip."""
    return quality.compute_lookup_coverage(
        raw_trips(spark, data_dir), read_input_table(spark, data_dir, "zone_lookup")
    )


ZONE_LOOKUP_COVERAGE_SQL = f"""{TRIPS_CTE}, {ZONE_NAMES_CTE}
SELECT zone_id, coalesce(starts, 0) AS pickups, coalesce(stops, 0) AS dropoffs,
    zone_id BETWEEN 1 AND 263 AS in_valid_range,
    CASE WHEN location_id IS NULL THEN 'unlisted' WHEN pickups + dropoffs = 0 THEN 'unused'
        WHEN borough IS NULL OR zone_name IS NULL THEN 'unnamed' ELSE 'ok' END AS status
FROM names
FULL JOIN (SELECT pickup_zone_id AS zone_id, count(*) AS starts FROM raw GROUP BY ALL) USING (zone_id)
FULL JOIN (SELECT dropoff_zone_id AS zone_id, count(*) AS stops FROM raw GROUP BY ALL) USING (zone_id)
WHERE zone_id IS NOT NULL"""


def headline_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the citywide demand change with one rule disabled at a time to check for cleaning artefacts."""
    return quality.compute_rule_sensitivity(raw_trips(spark, data_dir))


HEADLINE_RULE_SENSITIVITY_SQL = f"""{TRIPS_CTE},
waivers AS (
    SELECT unnest(['none', 'fare_positive', 'distance_positive', 'passengers_positive', 'time_order', 'dropoff_zone'])
        AS waived_rule),
kept AS (
    SELECT waived_rule, pickup_zone_id, pickup_datetime >= '2025-01-05' AS tolled, count(*) AS n,
        count(*) / count(DISTINCT pickup_datetime::DATE) AS per_day
    FROM verdicts JOIN waivers ON len(broken) = 0 OR broken = [waived_rule] GROUP BY ALL)
SELECT waived_rule, coalesce(sum(n), 0)::BIGINT AS trip_count,
    coalesce(sum(per_day) FILTER (NOT tolled), 0) AS total_before,
    coalesce(sum(per_day) FILTER (tolled), 0) AS total_after,
    100 * (total_after - total_before) / nullif(total_before, 0) AS pct_change
FROM waivers LEFT JOIN kept USING (waived_rule) GROUP BY waived_rule"""
