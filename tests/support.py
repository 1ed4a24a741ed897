"""Synthetic test data builders and assertion helpers that distinguish null from NaN."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tollwake.operators.cleaning import clean
from tollwake.plans.gold import GOLD_TABLES
from tollwake.plans.lakehouse import Lakehouse
from tollwake.queries.shared import TRIPS_CTE
from tollwake.settings import POLICY_START
from tollwake.sources.dataset import TABLE_SCHEMAS
from tollwake.sources.layouts import (
    RAW_SCHEMA_2024,
    RAW_SCHEMA_2025,
    union_with_unified_schema,
)

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(
    pickup: str | datetime | None = "2025-01-10 08:00",
    origin=100,
    to=150,
    seconds=600,
    **columns,
) -> dict:
    """Build a valid synthetic trip whose source month is its pickup month. ``columns`` overrides any field."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time
        and pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "PULocationID": origin,
        "DOLocationID": to,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "cbd_congestion_fee": 0.75,
        "source_month": f"{pickup_time:%Y-%m}" if pickup_time else "2025-01",
    } | columns


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and dict or positional rows, ignoring fields not in the schema."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS[table], rows), TABLE_SCHEMAS[table]
    )


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return union_with_unified_schema([make_input_df(spark, "trips_2025", rows)])


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean(make_raw_df(spark, rows))


def make_daily_counts_df(
    spark: SparkSession, start_date: date, counts_by_zone: dict[int, Sequence[int]]
) -> DataFrame:
    """Build daily counts matching the output of ``count_daily_trips``, which has no zero-count rows."""
    schema = "pickup_zone_id bigint, pickup_date date, is_post_congestion_pricing boolean, trip_count bigint"
    rows = [
        (zone, day, day >= POLICY_START, int(count))
        for zone, counts in counts_by_zone.items()
        for day, count in zip(days_from(start_date, len(counts)), counts)
        if count
    ]
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def days_from(start_date: date, n_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(n_days)]


def write_parquet(path: Path, schema: str, rows: Iterable[dict | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_dataset(data_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def publish(
    source_dir: Path, rows_by_month: dict[str, list[dict]], with_lookup: bool = True
) -> str:
    """Write one source file per month using that year's schema, plus an optional synthetic zone lookup."""
    source_dir.mkdir(exist_ok=True)
    for month, rows in rows_by_month.items():
        write_parquet(
            source_dir / f"yellow_tripdata_{month}.parquet",
            RAW_SCHEMA_2024 if month < "2025" else RAW_SCHEMA_2025,
            rows,
        )
    if with_lookup:
        zones_csv = "LocationID,Borough,Zone,service_zone\n100,Centre,Mint | Quay,Core\n200,Harbour,Pier,Outer\n"
        (source_dir / "taxi_zone_lookup.csv").write_text(zones_csv)
    return str(source_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def clean_trips_in_pandas(data_dir: str, *extra_columns: str) -> pd.DataFrame:
    """Return the cleaned trips from the reference SQL, for checks independent of Spark."""
    columns = ", ".join(["* EXCLUDE (broken)", *extra_columns])
    return run_sql(data_dir, f"{TRIPS_CTE} SELECT {columns} FROM trips").to_pandas()


def to_indexed_pandas(
    df: DataFrame, key: str | list[str] = "pickup_zone_id"
) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by ``key``."""
    return df.toArrow().to_pandas().set_index(key).sort_index()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = _as_arrow(result)
    return _sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match as multisets. Floats use a tolerance because summation order affects rounding."""
    actual_rows = collect_rows(actual)
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual_table = _as_arrow(actual)
    expected_table = run_sql(data_dir, sql)
    actual_columns, expected_columns = (
        list(zip(table.column_names, table.schema.types))
        for table in (actual_table, expected_table)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert_same_rows(actual_table, expected_table)


def assert_same_tables(lake: Lakehouse, expected_lake: Lakehouse) -> None:
    """Assert that the tables in ``lake``, read directly as Parquet, match those in ``expected_lake``."""
    for table in (
        expected_lake.silver(),
        expected_lake.quarantine(),
        *map(expected_lake.gold, GOLD_TABLES),
    ):
        expected = table.read().toArrow()
        actual = pq.read_table(lake.root + table.path.removeprefix(expected_lake.root))
        assert sorted(actual.column_names) == sorted(expected.column_names)
        assert_same_rows(actual.select(expected.column_names), expected)


def snapshot_file_mtimes(root_dir: str | Path) -> dict[Path, int]:
    """Map each file to its modification time, to verify that a job did not modify any files."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


class Stop(Exception):
    """Raised to simulate a job interruption."""


def make_interrupt_hook(suffix: str):
    """Return a publish hook that interrupts a job at the dataset whose path ends with ``suffix``."""

    def hook(path: str) -> None:
        if path.endswith(suffix):
            raise Stop(path)

    return hook


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
