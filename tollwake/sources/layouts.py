"""Raw trip file schemas and the unified schema that they are conformed to."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tollwake.functions.frames import quoted, union_by_name

# Schema of the monthly files published through the end of 2024.
RAW_SCHEMA_2024 = """
    VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string,
    PULocationID bigint, DOLocationID bigint, payment_type int, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double"""

# From 2025 on, counts and codes are integers, airport_fee becomes Airport_fee and cbd_congestion_fee is added.
RAW_SCHEMA_2025 = """
    VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string,
    PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, Airport_fee double, cbd_congestion_fee double"""

# Superset of both raw schemas.
MERGED_RAW_SCHEMA = (
    RAW_SCHEMA_2024.replace("payment_type int", "payment_type bigint")
    + ", cbd_congestion_fee double"
)

# Maps source column names to the names used in silver and downstream. All other columns are only lowercased.
RENAMED_COLUMNS = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_zone_id",
    "DOLocationID": "dropoff_zone_id",
}

# The unified columns, each with its widest type across the raw schemas.
UNIFIED_TYPES = {
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "rate_code_id": "double",
    "store_and_fwd_flag": "string",
    "pickup_zone_id": "bigint",
    "dropoff_zone_id": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
    "source_month": "string",
}

UNIFIED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in UNIFIED_TYPES.items())


def union_with_unified_schema(raw_dfs: Iterable[DataFrame]) -> DataFrame:
    """Conform raw trip DataFrames, batch or streaming, to the unified schema and union them. No rows are dropped.

    Columns are matched by name, case-insensitively. Missing columns are filled with nulls,
    and columns not in the unified schema are appended after the known ones. Timezone-aware
    timestamps are converted to wall-clock times in the session time zone.
    """
    return union_by_name(_conform_schema(raw_df) for raw_df in raw_dfs)


def _conform_schema(raw_df: DataFrame) -> DataFrame:
    rename_map = {
        source_name.lower(): name for source_name, name in RENAMED_COLUMNS.items()
    }
    source_columns = {
        rename_map.get(column.lower(), column.lower()): column
        for column in raw_df.columns
    }
    source_types = dict(raw_df.dtypes)

    def build_select_expr(name: str) -> str:
        source_column = source_columns.get(name)
        target_type = UNIFIED_TYPES.get(name)
        expr = quoted(source_column) if source_column else "NULL"
        if target_type and source_types.get(source_column) != target_type:
            expr = f"try_cast({expr} AS {target_type})"
        # Skip redundant aliases: each one multiplies the constraints that the optimizer tracks for downstream filters.
        return expr if expr == quoted(name) else f"{expr} AS {quoted(name)}"

    return raw_df.selectExpr(*map(build_select_expr, UNIFIED_TYPES | source_columns))
