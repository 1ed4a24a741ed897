"""Queries that build the silver trips table, rebuild it for selected months and backfill it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollwake.columns import DAY, MONTH, ROUTE_KEY
from tollwake.functions.frames import literal_frame
from tollwake.plans import quarantine
from tollwake.plans.reconciliation import summarize_silver_by_day
from tollwake.plans.silver import replace_all, replace_reissued_months
from tollwake.queries.shared import (
    CLEAN_TRIPS_SQL,
    LATEST_VERSIONS,
    TRIPS_CTE,
    build_lakehouse_to_silver,
    create_lakehouse,
    build_trips_cte,
)
from tollwake.sources.dataset import Dataset

# The last full month before the toll and the month in which it began.
NARROW_WINDOW = ("2024-12", "2025-01")


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all months, transform them into silver and return the silver table."""
    return build_lakehouse_to_silver(spark, data_dir).silver().read()


SILVER_TRANSFORM_SQL = CLEAN_TRIPS_SQL


def silver_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and return the run's raw, clean and rejected row counts and its reject rate."""
    counts = replace_all(
        Dataset(spark, data_dir).raw_trips(), create_lakehouse(spark).silver()
    )
    return literal_frame(
        spark,
        [
            (
                counts.raw_count,
                counts.clean_count,
                counts.rejected_count,
                counts.pct_rejected,
            )
        ],
        "raw_count bigint, clean_count bigint, rejected_count bigint, pct_rejected double",
    )


SILVER_RUN_COUNTS_SQL = f"""{TRIPS_CTE}
SELECT count(*) AS raw_count, count(*) FILTER (len(broken) = 0) AS clean_count,
    raw_count - clean_count AS rejected_count, 100 * rejected_count / nullif(raw_count, 0) AS pct_rejected
FROM verdicts"""


def silver_rebuild_selected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all of silver, overwrite it with only the ``NARROW_WINDOW`` months, and return a daily summary."""
    lake = build_lakehouse_to_silver(spark, data_dir)
    lake.transform(NARROW_WINDOW)
    return summarize_silver_by_day(lake)


SILVER_REBUILD_SELECTED_MONTHS_SQL = f"""{TRIPS_CTE}
SELECT pickup_date, pickup_year_month, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trips WHERE source_month IN ('2024-12', '2025-01') GROUP BY ALL"""


def silver_replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, replace only the reissued months, and return a daily summary."""
    dataset = Dataset(spark, data_dir)
    lake = create_lakehouse(spark)
    replace_all(dataset.raw_trips(), lake.silver())
    replaced_months = replace_reissued_months(
        dataset.raw_trips("trips_reissued"), lake.silver(), date.today()
    )
    is_reissued = col(MONTH).isin(replaced_months).alias("reissued")
    return summarize_silver_by_day(lake).select(
        DAY, MONTH, is_reissued, "trip_count", "total_revenue"
    )


SILVER_REPLACE_REISSUED_MONTHS_SQL = f"""{build_trips_cte(LATEST_VERSIONS)}
SELECT pickup_date, pickup_year_month, pickup_year_month IN (SELECT source_month FROM trips_reissued) AS reissued,
    count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trips GROUP BY pickup_date, pickup_year_month"""


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected row with its failed rules, and return the columns relevant to validation."""
    quarantine_table = create_lakehouse(spark).quarantine()
    quarantine.replace_all(Dataset(spark, data_dir).raw_trips(), quarantine_table)
    return quarantine_table.read().select(
        "source_month",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        *ROUTE_KEY,
        "fare_amount",
        "total_amount",
        "reasons",
    )


QUARANTINE_TRIPS_SQL = f"""{TRIPS_CTE}
SELECT source_month, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_zone_id,
    dropoff_zone_id, fare_amount, total_amount, array_to_string(broken, ',') AS reasons
FROM verdicts WHERE len(broken) > 0"""
