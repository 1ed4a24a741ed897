"""Schema and data drift across monthly files, and diffs against their reissued versions."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import drift
from tollwake.queries.shared import TRIPS_CTE, raw_trips, build_unified_sql
from tollwake.sources.dataset import Dataset


def column_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monthly file's columns: presence, raw name, data type, null count and numeric range."""
    return drift.profile_columns(Dataset(spark, data_dir).trips_as_stored())


COLUMN_PROFILE_BY_MONTH_SQL = """
WITH fields AS (
    SELECT source_table, lower(column_name) AS column_name, column_name AS raw_name,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type
    FROM (SELECT 'trips_2024' AS source_table, * FROM (DESCRIBE trips_2024)
          UNION ALL SELECT 'trips_2025', * FROM (DESCRIBE trips_2025))
    WHERE column_name <> 'source_month'),
texts AS (
    SELECT 'trips_2024' AS source_table, COLUMNS(*)::VARCHAR FROM trips_2024
    UNION ALL BY NAME SELECT 'trips_2025' AS source_table, COLUMNS(*)::VARCHAR FROM trips_2025),
filled AS (
    SELECT source_table, source_month, lower(field) AS column_name, count(*) AS cells,
        min(nullif(try_cast(cell AS DOUBLE), 'NaN')) AS low, max(nullif(try_cast(cell AS DOUBLE), 'NaN')) AS high
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (source_table, source_month)) INTO NAME field VALUE cell) GROUP BY ALL),
slots AS (
    SELECT *, unnest((SELECT list(DISTINCT column_name) FROM fields)) AS column_name
    FROM (SELECT source_table, source_month, count(*) AS row_count FROM texts GROUP BY ALL))
SELECT source_table, source_month, column_name, raw_name, data_type, row_count,
    row_count - coalesce(cells, 0) AS null_count,
    if(data_type IN ('int', 'bigint', 'double'), low, NULL) AS min_value,
    if(data_type IN ('int', 'bigint', 'double'), high, NULL) AS max_value
FROM slots LEFT JOIN fields USING (source_table, column_name)
LEFT JOIN filled USING (source_table, source_month, column_name)"""


def value_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in vendor, payment, rate, passengers, distance and fare from the prior monthly file."""
    return drift.compute_value_drift(raw_trips(spark, data_dir))


VALUE_DRIFT_BY_MONTH_SQL = f"""{TRIPS_CTE},
cells AS (
    SELECT source_month, dense_rank() OVER (ORDER BY source_month) AS file_no,
        unnest(['vendor_id', 'payment_type', 'rate_code_id', 'passenger_count', 'trip_distance', 'fare_amount'])
            AS column_name,
        unnest([vendor_id, payment_type, rate_code_id, passenger_count, trip_distance, fare_amount]) AS cell
    FROM raw),
shares AS (
    SELECT source_month, file_no, column_name,
        CASE WHEN column_name IN ('trip_distance', 'fare_amount') AND isfinite(cell) AND cell <> 0
            THEN sign(cell) * 2 ** floor(log2(abs(cell))) ELSE cell END AS class,
        count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY file_no, column_name) AS share
    FROM cells GROUP BY source_month, file_no, column_name, class),
changes AS (
    SELECT file_no, column_name, class, max(source_month) AS month, sum(n) AS n, sum(share) AS points
    FROM (FROM shares UNION ALL BY NAME SELECT file_no + 1 AS file_no, column_name, class, -share AS share FROM shares)
    GROUP BY ALL)
SELECT max(month) AS source_month, column_name, sum(n)::BIGINT AS row_count, sum(abs(points)) / 2 AS pct_moved,
    first(class ORDER BY points DESC, class DESC NULLS LAST) AS grown_class, max(points) AS grown_points
FROM changes WHERE file_no > 1 GROUP BY file_no, column_name HAVING row_count > 0"""


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows and amounts each reissued month would add and remove, for review before accepting it."""
    dataset = Dataset(spark, data_dir)
    return drift.diff_versions(dataset.raw_trips(), dataset.raw_trips("trips_reissued"))


REISSUE_CHANGES_SQL = f"""{TRIPS_CTE},
second_edition AS ({build_unified_sql("FROM trips_reissued")}),
first_edition AS (FROM raw WHERE source_month IN (SELECT source_month FROM second_edition)),
fates AS (
    SELECT 'old' AS fate, * FROM first_edition
    UNION ALL SELECT 'new', * FROM second_edition
    UNION ALL SELECT 'unchanged', * FROM (FROM first_edition INTERSECT ALL FROM second_edition)
    UNION ALL SELECT 'removed', * FROM (FROM first_edition EXCEPT ALL FROM second_edition)
    UNION ALL SELECT 'added', * FROM (FROM second_edition EXCEPT ALL FROM first_edition))
SELECT source_month, count(*) FILTER (fate = 'old') AS old_rows, count(*) FILTER (fate = 'new') AS new_rows,
    count(*) FILTER (fate = 'unchanged') AS unchanged_rows, count(*) FILTER (fate = 'removed') AS removed_rows,
    count(*) FILTER (fate = 'added') AS added_rows,
    coalesce(sum(total_amount) FILTER (fate = 'removed'), 0) AS removed_amount,
    coalesce(sum(total_amount) FILTER (fate = 'added'), 0) AS added_amount
FROM fates GROUP BY source_month"""
