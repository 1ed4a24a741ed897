"""Data loaders and lakehouse builders shared by the queries, with their SQL equivalents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import metrics
from tollwake.operators.cleaning import clean
from tollwake.plans.gold import FEES, HOURLY, SHIFT
from tollwake.plans.lakehouse import Lakehouse
from tollwake.plans.silver import require_policy_start
from tollwake.session import run_concurrently
from tollwake.settings import POLICY_START
from tollwake.sources.dataset import Dataset
from tollwake.sources.files import Folder, scratch_folder
from tollwake.sources.table import Table


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trips in the unified schema, from bronze if a lakehouse exists or else from both trip tables."""
    return (
        _find_existing_lakehouse(spark, data_dir) or Dataset(spark, data_dir)
    ).raw_trips()


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips from silver if a lakehouse exists, or else clean both trip tables on the fly."""
    if lake := _find_existing_lakehouse(spark, data_dir):
        require_policy_start(lake.silver(), POLICY_START)
        return lake.silver().read()
    return clean(Dataset(spark, data_dir).raw_trips())


def load_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per pickup zone and day."""
    return metrics.count_daily_trips(clean_trips(spark, data_dir))


def read_input_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a zone or day reference table. A lakehouse stores the zone lookup in bronze and the rest at its root."""
    if table_name == "zone_lookup" and (
        lake := _find_existing_lakehouse(spark, data_dir)
    ):
        return lake.zone_lookup()
    return Dataset(spark, data_dir).table(table_name)


def create_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse in the cluster's shared scratch directory."""
    return Lakehouse(spark, scratch_folder(spark, "lakehouse"))


def build_lakehouse_to_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse, ingest every month into bronze, and transform it into silver."""
    publication = Dataset(spark, data_dir).publication(with_lookup=False)
    lake = create_lakehouse(spark)
    lake.ingest(publication, publication.months)
    lake.transform(publication.months)
    return lake


def get_or_build_gold_lakehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lakehouse:
    """Return the existing lakehouse at ``data_dir`` unchanged, or build a new one with the given gold tables."""
    if lake := _find_existing_lakehouse(spark, data_dir):
        return lake
    dataset, lake = Dataset(spark, data_dir), create_lakehouse(spark)
    trips = clean(dataset.raw_trips())
    builders = {
        HOURLY: metrics.zone_hourly_metrics,
        SHIFT: lambda df: metrics.compute_demand_shift(
            metrics.count_daily_trips(df), dataset.table("zone_lookup")
        ),
        FEES: metrics.monthly_fee_summary,
    }
    run_concurrently(
        spark,
        [
            partial(lake.gold(name).overwrite, builders[name](trips))
            for name in table_names
        ],
    )
    return lake


def read_gold_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a gold table via ``get_or_build_gold_lakehouse``.

    Raises ``MissingTableError`` if an existing lakehouse lacks the table.
    """
    return (
        get_or_build_gold_lakehouse(spark, data_dir, table_name).gold(table_name).read()
    )


def overwrite_and_read(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table and read it back."""
    table.overwrite(df)
    return table.read()


def _find_existing_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse | None:
    return (
        Lakehouse(spark, data_dir)
        if Folder(spark, data_dir).names(pattern="{bronze,silver,gold}")
        else None
    )


# SQL for the raw rows as originally published, and with every reissued month replaced.
ORIGINAL_VERSIONS = "FROM trips_2024 UNION ALL BY NAME FROM trips_2025"

LATEST_VERSIONS = f"""
    FROM ({ORIGINAL_VERSIONS}) WHERE source_month NOT IN (SELECT source_month FROM trips_reissued)
    UNION ALL BY NAME FROM trips_reissued"""


def build_unified_sql(source_sql: str) -> str:
    """Build SQL that maps the rows of ``source_sql`` to the unified schema."""
    return f"""
    SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count::DOUBLE AS passenger_count, trip_distance, RatecodeID::DOUBLE AS rate_code_id,
        store_and_fwd_flag, PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id,
        payment_type::BIGINT AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee AS airport_fee,
        cbd_congestion_fee, source_month
    FROM ({source_sql})"""


def build_trips_cte(source_sql: str = ORIGINAL_VERSIONS) -> str:
    """Build the ``WITH`` clause that defines the shared trip CTEs.

    ``raw`` holds the unified rows and ``verdicts`` lists their failed rules in ``broken``. ``trips`` holds the valid
    rows with derived columns, and ``silver`` projects them to the silver schema. ``daily`` counts pickups (``n``) per
    zone and day, and ``means`` averages those counts per zone before (``b``) and after (``a``) the toll began.
    """
    return f"""
WITH RECURSIVE raw AS ({build_unified_sql(source_sql)}),
verdicts AS (
    SELECT *, list_filter([
        CASE WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare_positive' END,
        CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance_positive' END,
        CASE WHEN (passenger_count > 0) IS NOT TRUE THEN 'passengers_positive' END,
        CASE WHEN (dropoff_datetime > pickup_datetime) IS NOT TRUE THEN 'time_order' END,
        CASE WHEN (pickup_zone_id BETWEEN 1 AND 263) IS NOT TRUE THEN 'pickup_zone' END,
        CASE WHEN (dropoff_zone_id BETWEEN 1 AND 263) IS NOT TRUE THEN 'dropoff_zone' END,
        CASE WHEN (strftime(pickup_datetime, '%Y-%m') = source_month) IS NOT TRUE THEN 'source_month' END
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM raw),
trips AS (
    SELECT *, pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS pickup_hour,
        strftime(pickup_datetime, '%Y-%m') AS pickup_year_month, pickup_datetime >= '2025-01-05' AS tolled,
        epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime)) AS seconds
    FROM verdicts WHERE len(broken) = 0),
silver AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, round(seconds / 60, 2) AS trip_duration_minutes,
        passenger_count, trip_distance, pickup_zone_id, dropoff_zone_id, payment_type, fare_amount, tip_amount,
        tolls_amount, total_amount, congestion_surcharge, cbd_congestion_fee, pickup_date, pickup_hour,
        pickup_year_month, tolled AS is_post_congestion_pricing
    FROM trips),
daily AS (SELECT pickup_zone_id, pickup_date, tolled, count(*) AS n FROM trips GROUP BY ALL),
means AS (
    SELECT pickup_zone_id, coalesce(avg(n::DOUBLE) FILTER (NOT tolled), 0) AS b,
        coalesce(avg(n::DOUBLE) FILTER (tolled), 0) AS a
    FROM daily GROUP BY ALL)"""


TRIPS_CTE = build_trips_cte()

CLEAN_TRIPS_SQL = f"{TRIPS_CTE} FROM silver"

# The zone lookup with an integer join key.
ZONE_NAMES_CTE = """
names AS (
    SELECT CASE WHEN regexp_full_match(trim(LocationID, ' '), '[+-]?[0-9]+')
        THEN try_cast(trim(LocationID, ' ') AS BIGINT) END AS zone_id,
        LocationID AS location_id, Borough AS borough, Zone AS zone_name, service_zone
    FROM zone_lookup)"""

# Daily counts, zero-filled for days on which an active zone had no pickups.
ZONE_DAY_GRID_CTE = """
grid AS (
    SELECT pickup_zone_id, pickup_date, tolled, coalesce(n, 0) AS n
    FROM (SELECT *, unnest((SELECT list(pickup_zone_id) FROM means)) AS pickup_zone_id
          FROM (SELECT DISTINCT pickup_date, tolled FROM daily))
    LEFT JOIN daily USING (pickup_zone_id, pickup_date, tolled))"""

# Valid trips, with flags for whether the pickup and dropoff are in the toll area.
TOLL_FLAGGED_TRIPS_CTE = """
located AS (
    SELECT *, pickup_zone_id IN (SELECT zone_id FROM toll_zones) AS starts_inside,
        dropoff_zone_id IN (SELECT zone_id FROM toll_zones) AS ends_inside
    FROM trips)"""
