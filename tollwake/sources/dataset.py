"""A directory of Parquet input tables for a study: raw trips in two schemas, plus supporting data."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollwake.session import run_concurrently
from tollwake.sources.files import Folder
from tollwake.sources.layouts import (
    RAW_SCHEMA_2024,
    RAW_SCHEMA_2025,
    union_with_unified_schema,
)
from tollwake.sources.month_files import Publication, split_by_month

TRIP_TABLES = ("trips_2024", "trips_2025")

TABLE_SCHEMAS = {
    "trips_2024": f"{RAW_SCHEMA_2024}, source_month string",
    "trips_2025": f"{RAW_SCHEMA_2025}, source_month string",
    "trips_reissued": f"{RAW_SCHEMA_2025}, source_month string",
    "zone_lookup": "LocationID string, Borough string, Zone string, service_zone string",
    "toll_zones": "zone_id bigint, coverage string",
    "zone_borders": "zone_id bigint, neighbor_zone_id bigint, crossing string",
    "day_conditions": "calendar_date date, is_holiday boolean, mean_temp_c double, precipitation_mm double",
    "trips_prior_year": """
        tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint,
        trip_distance double, PULocationID bigint, DOLocationID bigint, fare_amount double, source_month string""",
    "clock_changes": "jump_from timestamp_ntz, jump_to timestamp_ntz",
    "trip_feed": """
        VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count bigint, trip_distance double, PULocationID bigint, DOLocationID bigint, fare_amount double,
        total_amount double, source_month string, arrived_at timestamp_ntz""",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for tables stored at ``<path>/<name>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a schema inference job."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.table_path(name)
        )

    def trips_as_stored(self, *names: str) -> dict[str, DataFrame]:
        """Read trip tables with inferred schemas, for jobs that must detect or preserve schema drift."""
        readers = {
            name: partial(self.spark.read.parquet, self.table_path(name))
            for name in names or TRIP_TABLES
        }
        return dict(
            zip(readers, run_concurrently(self.spark, readers.values()), strict=True)
        )

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def raw_trips(self, *names: str) -> DataFrame:
        """Union the named trip tables (default: ``TRIP_TABLES``) using the unified schema."""
        return union_with_unified_schema(
            self.table(name) for name in names or TRIP_TABLES
        )

    def publication(self, *names: str, with_lookup: bool = True) -> Publication:
        """Return the named trip tables (default: ``TRIP_TABLES``) as monthly files available for ingestion."""
        file_groups = split_by_month(list(self.trips_as_stored(*names).values()))
        return Publication(
            file_groups, self.table("zone_lookup") if with_lookup else None
        )

    def trip_feeds(self, *names: str) -> dict[str, str]:
        """Return the paths and schemas for reading the named trip tables (default: ``TRIP_TABLES``) as file streams."""
        folder = Folder(self.spark, self.path)
        feeds = {}
        for name in names or TRIP_TABLES:
            entry = f"{name}.parquet"
            # A file stream source needs a directory or a glob, so wrap a single file name in a glob.
            feeds[
                folder / (entry if folder.has_subfolder(entry) else f"{{{entry}}}")
            ] = TABLE_SCHEMAS[name]
        return feeds
