"""Queries on congestion fee burden, revenue and billing accuracy."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import fees
from tollwake.operators.cleaning import clean
from tollwake.queries.shared import (
    TOLL_FLAGGED_TRIPS_CTE,
    TRIPS_CTE,
    ZONE_NAMES_CTE,
    clean_trips,
    read_input_table,
    build_trips_cte,
)
from tollwake.sources.dataset import Dataset


def toll_crossing_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips and fees by flow relative to the toll area: inbound, outbound, within or outside."""
    return fees.crossing_flows(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "toll_zones")
    )


TOLL_CROSSING_FLOWS_SQL = f"""{TRIPS_CTE}, {TOLL_FLAGGED_TRIPS_CTE}
SELECT pickup_year_month, tolled AS is_post_congestion_pricing,
    if(starts_inside, if(ends_inside, 'within', 'outbound'), if(ends_inside, 'inbound', 'outside')) AS flow,
    count(*) AS trip_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_year_month, tolled) AS pct_of_trips,
    count(*) FILTER (cbd_congestion_fee > 0) AS trips_charged, coalesce(sum(cbd_congestion_fee), 0) AS fee_revenue
FROM located GROUP BY pickup_year_month, tolled, flow"""


def fee_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether each vendor charged the fee where and when the toll applies, using only files that record it."""
    dataset = Dataset(spark, data_dir)
    return fees.audit_fee_charges(
        clean(dataset.raw_trips("trips_2025")), dataset.table("toll_zones")
    )


FEE_CHARGE_AUDIT_SQL = f"""{build_trips_cte("FROM trips_2025")}, {TOLL_FLAGGED_TRIPS_CTE}
SELECT pickup_year_month, vendor_id,
    CASE WHEN fee IS NULL THEN 'missing' WHEN fee < 0 THEN 'negative' WHEN fee > 0 AND NOT tolled THEN 'early'
        WHEN fee > 0 AND NOT due THEN 'charged_outside' WHEN fee = 0 AND due THEN 'uncharged'
        ELSE 'consistent' END AS finding,
    count(*) AS trip_count, sum(fee) AS fee_sum
FROM (SELECT *, cbd_congestion_fee AS fee, tolled AND (starts_inside OR ends_inside) AS due FROM located)
GROUP BY ALL"""


def fee_burden_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fees paid per pickup zone and their share of the total amount billed."""
    return fees.compute_fee_burden_by_zone(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "zone_lookup")
    )


FEE_BURDEN_BY_ZONE_SQL = f"""{TRIPS_CTE}, {ZONE_NAMES_CTE}
SELECT pickup_zone_id, borough, zone_name, count(*) AS total_trips,
    count(*) FILTER (cbd_congestion_fee > 0) AS trips_charged, coalesce(sum(cbd_congestion_fee), 0) AS fee_revenue,
    100 * fee_revenue / nullif(sum(total_amount), 0) AS pct_of_bill,
    rank() OVER (ORDER BY round(100 * fee_revenue) DESC)::INT AS revenue_rank
FROM trips LEFT JOIN names ON pickup_zone_id = zone_id WHERE tolled GROUP BY pickup_zone_id, borough, zone_name"""


def fee_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fee revenue since the toll began, with month-to-date and overall running totals."""
    return fees.compute_cumulative_revenue(clean_trips(spark, data_dir))


FEE_REVENUE_RUNNING_TOTAL_SQL = f"""{TRIPS_CTE}
SELECT pickup_date, count(*) FILTER (cbd_congestion_fee > 0) AS trips_charged,
    coalesce(sum(cbd_congestion_fee), 0) AS fee_revenue,
    sum(fee_revenue) OVER (PARTITION BY pickup_year_month ORDER BY pickup_date) AS month_to_date,
    sum(fee_revenue) OVER (ORDER BY pickup_date) AS running_total
FROM trips WHERE tolled GROUP BY pickup_date, pickup_year_month"""
