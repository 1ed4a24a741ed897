"""Tests for the gold table metrics and the dashboard, using small hand-checked inputs."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    make_daily_counts_df,
    make_input_df,
    collect_rows,
    make_silver_df,
    trip,
)
from tollwake.functions.frames import literal_frame
from tollwake.operators import dashboard, metrics


def test_hourly_fare_per_mile_is_a_mean_of_ratios(spark):
    rows = [
        trip(
            "2025-01-10 08:00",
            seconds=600,
            fare_amount=12.0,
            trip_distance=2.0,
            total_amount=15.0,
        ),
        trip(
            "2025-01-10 08:59",
            seconds=1200,
            fare_amount=16.0,
            trip_distance=8.0,
            total_amount=None,
        ),
        trip("2025-01-10 09:00", total_amount=None),
    ]
    assert collect_rows(metrics.zone_hourly_metrics(make_silver_df(spark, rows))) == [
        (100, date(2025, 1, 10), 8, "2025-01", True, 2, 15.0, 4.0, 5.0, 15.0),
        (100, date(2025, 1, 10), 9, "2025-01", True, 1, None, 4.0, 2.5, 10.0),
    ]


def test_demand_shift_averages_active_days_and_keeps_single_period_zones(spark):
    counts = {
        1: [1, 0, 3, 4, 0, 0],
        2: [5, 5, 5, 0, 0, 0],
        3: [0, 0, 0, 1, 2, 0],
        4: [16, 0, 0, 15, 0, 0],
    }
    lookup_df = make_input_df(
        spark,
        "zone_lookup",
        [(" 1", "Centre", "Mint"), ("2", None, "N/A"), ("x", "Centre", "Malformed")],
    )
    assert collect_rows(
        metrics.compute_demand_shift(
            make_daily_counts_df(spark, date(2025, 1, 2), counts), lookup_df
        )
    ) == [
        (1, "Centre", "Mint", 2.0, 4.0, 100.0),
        (2, None, "N/A", 5.0, 0.0, -100.0),
        (3, None, None, 0.0, 1.5, None),
        (4, None, None, 16.0, 15.0, -6.3),
    ]


def test_period_means_match_full_outer_join_of_periods(spark):
    counts = {
        zone: [zone * day % 5 * (zone % 3 != day // 4) for day in range(8)]
        for zone in range(1, 30)
    }
    daily_df = make_daily_counts_df(spark, date(2025, 1, 1), counts)
    before_df, after_df = (
        daily_df.filter(f"is_post_congestion_pricing = {is_post_policy}")
        .groupBy("pickup_zone_id")
        .avg("trip_count")
        for is_post_policy in (False, True)
    )
    joined_df = before_df.toDF("zone", "before").join(
        after_df.toDF("zone", "after"), "zone", "full_outer"
    )
    assert_same_rows(metrics.compute_period_means(daily_df), joined_df.fillna(0))


def test_fee_summary_counts_only_positive_fees_but_sums_all_fees(spark):
    rows = [
        trip("2025-01-04 23:00", cbd_congestion_fee=0.75),
        *(
            trip("2025-01-05 08:00", cbd_congestion_fee=fee)
            for fee in (0.75, 1.5, 0.75, 0.75, -0.75, None)
        ),
        trip("2025-02-01 08:00", cbd_congestion_fee=None),
    ]
    summary_df = metrics.monthly_fee_summary(make_silver_df(spark, rows))
    assert collect_rows(summary_df) == [
        ("2025-01", 6, 4, 3.0, 66.7),
        ("2025-02", 1, 0, None, 0.0),
    ]


@pytest.fixture(scope="module")
def shift(spark):
    return literal_frame(
        spark,
        [
            (1, "North", "Tied", 10.0, 5.0, -50.0),
            (2, "North", "Also tied", 20.0, 10.0, -50.0),
            (3, "North", "At the baseline", 5.0, 7.0, 40.0),
            (4, "South", "Quiet", 4.0, 12.0, 200.0),
            (5, "South", "New", 0.0, 3.0, None),
            (6, None, "Unlisted", 41.0, 38.0, -7.3),
        ],
        "pickup_zone_id bigint, borough string, zone_name string, "
        "avg_daily_trips_before double, avg_daily_trips_after double, pct_change double",
    )


def collect_zone_ids(ranking_df) -> list[int]:
    return [row.pickup_zone_id for row in ranking_df.collect()]


def test_headline_metrics_include_unmatched_zones_and_round_half_to_even(spark, shift):
    fees_df = literal_frame(
        spark, [(1.5,), (None,), (-0.75,)], "total_cbd_fee_revenue double"
    )
    assert collect_rows(dashboard.compute_headline_metrics(shift, fees_df)) == [
        (80.0, 75.0, -6.2, 0.75)
    ]


@pytest.mark.parametrize(
    ("controls", "zones"),
    [
        ({}, [1, 2, 3]),
        ({"min_baseline": 0}, [1, 2, 3, 4, 5]),
        ({"boroughs": ["South"], "min_baseline": 1}, [4]),
        ({"boroughs": []}, []),
    ],
)
def test_filters_zones_by_borough_and_min_baseline(shift, controls, zones):
    assert (
        collect_zone_ids(
            dashboard.rank_zones_by_shift(dashboard.filter_zones(shift, **controls))
        )
        == zones
    )


def test_zero_baseline_zone_is_listed_last_in_top_gains(shift):
    filtered_df = dashboard.filter_zones(shift, min_baseline=0)
    assert collect_zone_ids(dashboard.get_top_gains(filtered_df, length=3)) == [4, 3, 5]
    assert collect_zone_ids(dashboard.get_top_losses(filtered_df, length=1)) == [1]


def test_borough_means_are_unweighted_and_skip_zero_baseline_zones(shift):
    means_df = dashboard.borough_change(dashboard.filter_zones(shift, min_baseline=0))
    assert collect_rows(means_df) == [(1, "North", 3, -20.0), (2, "South", 2, 200.0)]
