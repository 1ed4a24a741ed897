"""Dashboard views over the stored gold tables. Given a directory of trip tables, gold is built first."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import dashboard
from tollwake.plans.gold import FEES, SHIFT
from tollwake.plans.report import build_report
from tollwake.queries.gold import FEES_CTE, SHIFT_CTE
from tollwake.queries.shared import (
    TRIPS_CTE,
    get_or_build_gold_lakehouse,
    read_gold_table,
)

_SCOPE_CTE = f"""{TRIPS_CTE}, {SHIFT_CTE},
scope AS (FROM shift WHERE borough IS NOT NULL AND avg_daily_trips_before >= 5)"""


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide daily trips before and after the toll, the percent change, and total fee revenue."""
    lake = get_or_build_gold_lakehouse(spark, data_dir, SHIFT, FEES)
    return dashboard.compute_headline_metrics(
        lake.gold(SHIFT).read(), lake.gold(FEES).read()
    )


DASHBOARD_HEADLINE_SQL = f"""{TRIPS_CTE}
SELECT coalesce(sum(b), 0) AS total_before, coalesce(sum(a), 0) AS total_after,
    round_even(100 * (total_after - total_before) / nullif(total_before, 0), 1) AS pct_change_citywide,
    (SELECT coalesce(sum(cbd_congestion_fee), 0) FROM trips WHERE tolled) AS total_fee_revenue
FROM means"""


def dashboard_fee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee revenue and the percentage of trips charged, ordered by month."""
    return dashboard.get_fee_trend(read_gold_table(spark, data_dir, FEES))


DASHBOARD_FEE_TREND_SQL = f"""{TRIPS_CTE}, {FEES_CTE}
SELECT row_number() OVER (ORDER BY pickup_year_month)::INT AS sort_no, pickup_year_month, total_cbd_fee_revenue,
    pct_trips_charged_cbd_fee
FROM fees"""


def dashboard_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the borough filter."""
    return dashboard.get_borough_options(read_gold_table(spark, data_dir, SHIFT))


DASHBOARD_BOROUGHS_SQL = f"""{TRIPS_CTE}, {SHIFT_CTE}
SELECT row_number() OVER (ORDER BY borough)::INT AS sort_no, borough
FROM shift WHERE borough IS NOT NULL GROUP BY borough"""


def dashboard_scoped_shift(
    spark: SparkSession,
    data_dir: str,
    boroughs: Collection[str] | None = None,
    min_baseline: float = dashboard.DEFAULT_MIN_BASELINE,
) -> DataFrame:
    """Filter zones by borough and minimum baseline demand, and rank them from largest loss to largest gain."""
    filtered_df = dashboard.filter_zones(
        read_gold_table(spark, data_dir, SHIFT), boroughs, min_baseline
    )
    return dashboard.rank_zones_by_shift(filtered_df)


DASHBOARD_SCOPED_SHIFT_SQL = f"""{_SCOPE_CTE}
SELECT row_number() OVER (ORDER BY pct_change, pickup_zone_id)::INT AS sort_no, * FROM scope"""


def dashboard_top_losses(
    spark: SparkSession,
    data_dir: str,
    boroughs: Collection[str] | None = None,
    min_baseline: float = dashboard.DEFAULT_MIN_BASELINE,
) -> DataFrame:
    """Return the ten zones with the largest percent decrease in daily demand."""
    filtered_df = dashboard.filter_zones(
        read_gold_table(spark, data_dir, SHIFT), boroughs, min_baseline
    )
    return dashboard.get_top_losses(filtered_df)


DASHBOARD_TOP_LOSSES_SQL = f"{DASHBOARD_SCOPED_SHIFT_SQL} QUALIFY sort_no <= 10"


def dashboard_top_gains(
    spark: SparkSession,
    data_dir: str,
    boroughs: Collection[str] | None = None,
    min_baseline: float = dashboard.DEFAULT_MIN_BASELINE,
) -> DataFrame:
    """Return the ten zones with the largest percent increase in daily demand."""
    filtered_df = dashboard.filter_zones(
        read_gold_table(spark, data_dir, SHIFT), boroughs, min_baseline
    )
    return dashboard.get_top_gains(filtered_df)


DASHBOARD_TOP_GAINS_SQL = f"""{_SCOPE_CTE}
SELECT row_number() OVER (ORDER BY pct_change DESC, pickup_zone_id)::INT AS sort_no, *
FROM scope QUALIFY sort_no <= 10"""


def dashboard_borough_change(
    spark: SparkSession,
    data_dir: str,
    boroughs: Collection[str] | None = None,
    min_baseline: float = dashboard.DEFAULT_MIN_BASELINE,
) -> DataFrame:
    """Return the mean percent change per borough, over zones that meet the minimum baseline demand."""
    filtered_df = dashboard.filter_zones(
        read_gold_table(spark, data_dir, SHIFT), boroughs, min_baseline
    )
    return dashboard.borough_change(filtered_df)


DASHBOARD_BOROUGH_CHANGE_SQL = f"""{_SCOPE_CTE}
SELECT row_number() OVER (ORDER BY round(avg(pct_change), 9), borough)::INT AS sort_no, borough,
    count(*) AS zone_count, avg(pct_change) AS avg_pct_change
FROM scope GROUP BY borough"""


def dashboard_movers_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top losses and gains per borough, with no minimum baseline so that new zones are included."""
    return dashboard.get_top_movers_by_borough(
        dashboard.filter_zones(read_gold_table(spark, data_dir, SHIFT), min_baseline=0)
    )


DASHBOARD_MOVERS_PER_BOROUGH_SQL = f"""{TRIPS_CTE}, {SHIFT_CTE},
gains AS (
    FROM shift WHERE borough IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY borough ORDER BY pct_change DESC NULLS FIRST, pickup_zone_id) <= 10)
SELECT borough, 'losses' AS list_name,
    row_number() OVER (PARTITION BY borough ORDER BY pct_change NULLS LAST, pickup_zone_id)::INT AS sort_no,
    pickup_zone_id, zone_name, pct_change
FROM shift WHERE borough IS NOT NULL QUALIFY sort_no <= 10
UNION ALL
SELECT borough, 'gains',
    row_number() OVER (PARTITION BY borough ORDER BY pct_change DESC NULLS LAST, pickup_zone_id)::INT,
    pickup_zone_id, zone_name, pct_change
FROM gains"""


def dashboard_baseline_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the borough chart at every minimum baseline threshold, to show its sensitivity to low-volume zones."""
    return dashboard.sweep_min_baseline(read_gold_table(spark, data_dir, SHIFT))


DASHBOARD_BASELINE_SWEEP_SQL = f"""{TRIPS_CTE}, {SHIFT_CTE}
SELECT setting::INT AS min_baseline, borough, count(*) AS zone_count, avg(pct_change) AS avg_pct_change
FROM shift JOIN range(51) settings(setting) ON avg_daily_trips_before >= setting
WHERE borough IS NOT NULL GROUP BY ALL"""


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    boroughs: Collection[str] = ("Carrowmere", "Oxenvale"),
    min_baseline: float = 2,
) -> DataFrame:
    """Combine the borough list, both rankings and the borough chart into one report for the selected zones."""
    return build_report(
        spark,
        get_or_build_gold_lakehouse(spark, data_dir, SHIFT).gold_dir,
        boroughs,
        min_baseline,
    )


DASHBOARD_REPORT_SQL = f"""{TRIPS_CTE}, {SHIFT_CTE},
chosen AS (
    SELECT borough, pickup_zone_id, zone_name, pct_change
    FROM shift WHERE borough IN ('Carrowmere', 'Oxenvale') AND avg_daily_trips_before >= 2)
SELECT 'losses' AS section, row_number() OVER (ORDER BY pct_change, pickup_zone_id)::INT AS sort_no, *
FROM chosen QUALIFY sort_no <= 10
UNION ALL SELECT 'gains', row_number() OVER (ORDER BY pct_change DESC, pickup_zone_id)::INT AS sort_no, *
FROM chosen QUALIFY sort_no <= 10
UNION ALL SELECT 'boroughs', row_number() OVER (ORDER BY borough)::INT, borough, NULL, NULL, NULL
FROM shift WHERE borough IS NOT NULL GROUP BY borough
UNION ALL SELECT 'borough_change', row_number() OVER (ORDER BY round(avg(pct_change), 9), borough)::INT, borough,
    NULL, NULL, avg(pct_change)
FROM chosen GROUP BY borough"""
