"""Queries on fares and revenue, and how they changed after the toll began."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import revenue
from tollwake.queries.shared import (
    TRIPS_CTE,
    ZONE_NAMES_CTE,
    clean_trips,
    read_input_table,
    raw_trips,
)


def zone_economics_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, fare and tip metrics per zone before and after the toll began."""
    return revenue.compute_zone_economics(clean_trips(spark, data_dir))


ZONE_ECONOMICS_SHIFT_SQL = f"""{TRIPS_CTE}
SELECT pickup_zone_id, tolled AS is_post_congestion_pricing, count(*) AS trip_count,
    sum(total_amount) / count(DISTINCT pickup_date) AS revenue_per_day,
    sum(fare_amount) / sum(trip_distance) AS pooled_fare_per_mile,
    (list_sort(list(fare_amount))[(count(*) + 1) // 2] + list_sort(list(fare_amount))[count(*) // 2 + 1]) / 2
        AS median_fare,
    100 * sum(tip_amount) FILTER (payment_type = 1)
        / sum(fare_amount) FILTER (payment_type = 1 AND tip_amount IS NOT NULL) AS card_tip_pct
FROM trips GROUP BY pickup_zone_id, tolled"""


def revenue_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each borough's daily revenue change into trip volume, fare, tip, fee and other effects."""
    return revenue.decompose_revenue_change(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "zone_lookup")
    )


REVENUE_CHANGE_BREAKDOWN_SQL = f"""{TRIPS_CTE}, {ZONE_NAMES_CTE},
bills AS (
    SELECT borough, tolled, isfinite(total_amount) IS TRUE AS priced, if(priced, total_amount, 0) AS total,
        if(isfinite(fare_amount), fare_amount, 0) AS fare, if(isfinite(tip_amount), tip_amount, 0) AS tip,
        if(isfinite(cbd_congestion_fee), cbd_congestion_fee, 0) AS fee, total - fare - tip - fee AS other,
        count(DISTINCT pickup_date) OVER (PARTITION BY tolled) AS days
    FROM trips LEFT JOIN names ON pickup_zone_id = zone_id),
boroughs AS (
    SELECT borough, count(*) AS trip_count, count(*) FILTER (NOT priced) AS unpriced_trips,
        coalesce(sum(total / days) FILTER (NOT tolled), 0) AS daily_revenue_before,
        coalesce(sum(total / days) FILTER (tolled), 0) AS daily_revenue_after, sum(1 / days) / 2 AS mean_trips,
        mean_trips * coalesce(avg(fare) FILTER (tolled) - avg(fare) FILTER (NOT tolled), 0) AS fare_effect,
        mean_trips * coalesce(avg(tip) FILTER (tolled) - avg(tip) FILTER (NOT tolled), 0) AS tip_effect,
        mean_trips * coalesce(avg(fee) FILTER (tolled) - avg(fee) FILTER (NOT tolled), 0) AS fee_effect,
        mean_trips * coalesce(avg(other) FILTER (tolled) - avg(other) FILTER (NOT tolled), 0) AS other_effect
    FROM bills GROUP BY borough)
SELECT borough, trip_count, unpriced_trips, daily_revenue_before, daily_revenue_after,
    daily_revenue_after - daily_revenue_before - fare_effect - tip_effect - fee_effect - other_effect AS trips_effect,
    fare_effect, tip_effect, fee_effect, other_effect
FROM boroughs"""


def bill_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bill totals against the sum of their line items and report the unexplained revenue."""
    return revenue.audit_bill_totals(raw_trips(spark, data_dir))


BILL_ITEM_AUDIT_SQL = f"""{TRIPS_CTE},
gaps AS (
    SELECT source_month, payment_type, round(total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee]), 2) AS gap
    FROM raw)
SELECT source_month, payment_type,
    CASE WHEN isfinite(gap) IS NOT TRUE THEN 'unpriced' WHEN gap > 0 THEN 'above_items'
        WHEN gap < 0 THEN 'below_items' ELSE 'balanced' END AS finding,
    count(*) AS row_count, sum(gap) FILTER (isfinite(gap)) AS unexplained_amount
FROM gaps GROUP BY ALL"""
