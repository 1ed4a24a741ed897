"""Queries that ingest and read the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.functions.frames import literal_frame
from tollwake.operators.zones import parse_zone_lookup
from tollwake.queries.shared import (
    ORIGINAL_VERSIONS,
    ZONE_NAMES_CTE,
    read_input_table,
    create_lakehouse,
    build_unified_sql,
)
from tollwake.sources.dataset import TRIP_TABLES, Dataset
from tollwake.sources.layouts import union_with_unified_schema
from tollwake.sources.month_files import count_rows
from tollwake.sources.zone_lookup import write_lookup


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest 2024, then all months, then the reissues. Return the action and bronze row count per run and month."""
    dataset = Dataset(spark, data_dir)
    lake = create_lakehouse(spark)
    summary_rows = []
    for run_no, tables in enumerate(
        [("trips_2024",), TRIP_TABLES, ("trips_reissued",)], start=1
    ):
        source = dataset.publication(*tables)
        results = lake.ingest(source, source.months)
        row_counts = count_rows(spark, [result.path for result in results])
        for result, row_count in zip(results, row_counts, strict=True):
            summary_rows.append((run_no, result.month, result.action, row_count))
    return literal_frame(
        spark,
        summary_rows,
        "run_no int, source_month string, action string, bronze_rows bigint",
    )


BRONZE_INGEST_SQL = """
WITH offers AS (
    SELECT 1 AS run_no, source_month FROM trips_2024
    UNION ALL SELECT 2, source_month FROM trips_2024
    UNION ALL SELECT 2, source_month FROM trips_2025
    UNION ALL SELECT 3, source_month FROM trips_reissued)
SELECT run_no, source_month, if(row_number() OVER runs = 1, 'landed', 'skipped') AS action,
    first_value(count(*)) OVER runs AS bronze_rows
FROM offers GROUP BY run_no, source_month WINDOW runs AS (PARTITION BY source_month ORDER BY run_no)"""


def raw_trips_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw rows from both source schemas under a unified schema, including invalid rows."""
    return union_with_unified_schema(
        Dataset(spark, data_dir).trips_as_stored().values()
    )


RAW_TRIPS_UNIFIED_SQL = build_unified_sql(ORIGINAL_VERSIONS)


def zone_lookup_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the zone lookup as CSV and parse it, classifying each integer zone ID as real, placeholder or invalid."""
    lake = create_lakehouse(spark)
    write_lookup(read_input_table(spark, data_dir, "zone_lookup"), lake.bronze_dir)
    return parse_zone_lookup(lake.zone_lookup())


ZONE_LOOKUP_FROM_CSV_SQL = f"""
WITH {ZONE_NAMES_CTE}
SELECT nullif(location_id, '') AS location_id, zone_id, nullif(borough, '') AS borough,
    nullif(zone_name, '') AS zone_name, nullif(service_zone, '') AS service_zone,
    CASE WHEN zone_id BETWEEN 1 AND 263 THEN 'real' WHEN zone_id IN (264, 265) THEN 'placeholder' ELSE 'invalid' END
        AS zone_kind
FROM names"""
