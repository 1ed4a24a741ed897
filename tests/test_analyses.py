"""Tests for the analysis operators, using small hand-checked inputs and different settings from the queries."""

from datetime import date, datetime

import pytest

from tests.cities import awkward_tables
from tests.support import (
    NAN,
    assert_same_rows,
    make_daily_counts_df,
    make_input_df,
    make_raw_df,
    collect_rows,
    make_silver_df,
    trip,
)
from tollwake.operators import (
    audits,
    demand,
    drift,
    fees,
    metrics,
    quality,
    revenue,
    series,
    toll_area,
    zones,
)


@pytest.fixture(scope="module")
def toll_zones(spark):
    return make_input_df(spark, "toll_zones", [(1, "full")])


def test_refund_reverses_one_duplicate_but_reconciles_entire_ride(spark):
    refunded = trip("2025-01-10 08:00", VendorID=None)
    paid = trip("2025-01-10 09:00")
    refunds = [refunded | {"fare_amount": -10.0}, paid | {"fare_amount": -3.0}]
    raw_df = make_raw_df(
        spark, [trip("2025-01-02 08:00"), *[refunded] * 3, *[paid] * 2, *refunds]
    )
    assert collect_rows(audits.fare_reversals(raw_df)) == [
        ("2025-01", 100, 6, 1, 60.0, 10.0)
    ]
    assert collect_rows(audits.reconciled_demand_shift(raw_df)) == [
        (100, 4, 1.0, 5.0, 1.0, 1.0, 400.0, 0.0)
    ]


def test_fare_on_iqr_fence_is_not_an_outlier(spark):
    fares = [1.0, 8.0, 10.0, 11.0, 11.0, 11.0, 12.0, 14.0, 14.5, NAN]
    trips_df = make_silver_df(
        spark, [trip(fare_amount=fare, trip_distance=1.0) for fare in fares]
    )
    outliers_df = audits.fare_outliers(trips_df, fence=1, min_route_trips=9)
    assert collect_rows(outliers_df, "fare_per_mile", "q1", "q3") == [
        (1.0, 10.0, 12.0),
        (14.5, 10.0, 12.0),
    ]


def test_revenue_effects_sum_to_total_change(spark):
    before = trip(
        "2025-01-02 08:00",
        fare_amount=10.0,
        tip_amount=2.0,
        cbd_congestion_fee=None,
        total_amount=13.0,
    )
    after = trip(
        "2025-01-10 08:00",
        fare_amount=12.0,
        tip_amount=1.0,
        cbd_congestion_fee=0.75,
        total_amount=15.25,
    )
    other_borough = after | {"PULocationID": 200, "tip_amount": NAN}
    trips_df = make_silver_df(
        spark,
        [*[before] * 3, after, other_borough, other_borough | {"total_amount": None}],
    )
    effects_df = revenue.decompose_revenue_change(
        trips_df, make_input_df(spark, "zone_lookup", [("100", "Old"), ("200", "New")])
    )
    assert_same_rows(
        effects_df,
        [
            ("Old", 4, 0, 39.0, 15.25, -28.25, 4.0, -2.0, 1.5, 1.0),
            ("New", 2, 1, 0.0, 15.25, 15.25, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_bill_totals_are_audited_to_the_cent(spark):
    rows = [
        trip(fare_amount=10.1, tip_amount=2.2, total_amount=total)
        for total in (13.05, 13.06, 12.3, None, NAN)
    ]
    actual = collect_rows(
        revenue.audit_bill_totals(make_raw_df(spark, rows)),
        "finding",
        "row_count",
        "unexplained_amount",
    )
    assert actual == [
        ("above_items", 1, 0.01),
        ("balanced", 1, 0.0),
        ("below_items", 1, -0.75),
        ("unpriced", 2, None),
    ]


def test_drift_compares_each_month_with_previous_month(spark):
    payments = {
        "2025-01": [1, 1, 2, 2],
        "2025-02": [1, 1, 1, None],
        "2025-03": [1, 2, 2, 2],
    }
    rows = [
        trip(source_month=month, payment_type=code)
        for month, codes in payments.items()
        for code in codes
    ]
    drift_df = drift.compute_value_drift(make_raw_df(spark, rows)).filter(
        "pct_moved > 0"
    )
    assert collect_rows(drift_df) == [
        ("2025-02", "payment_type", 4, 50.0, 1, 25.0),
        ("2025-03", "payment_type", 4, 75.0, 2, 75.0),
    ]


def test_drift_is_detected_for_values_of_any_magnitude(spark):
    rows = [
        trip(
            source_month="2025-01", VendorID=200, fare_amount=130.0, trip_distance=1e6
        ),
        trip(
            source_month="2025-02",
            VendorID=300,
            fare_amount=13_000.0,
            trip_distance=NAN,
        ),
    ]
    drift_df = (
        drift.compute_value_drift(make_raw_df(spark, rows))
        .filter("pct_moved = 100")
        .select("column_name", "grown_class")
    )
    assert_same_rows(
        drift_df,
        [("fare_amount", 8192.0), ("trip_distance", NAN), ("vendor_id", 300.0)],
    )


def test_duplicate_rides_report_exact_count_of_distinct_totals(spark):
    totals_by_vendor = {
        None: [1.0, 2.0, 3.0],
        1: [1.0, 3.0, 3.0],
        2: [4.0, 4.0, 4.0],
        3: [None, None],
        4: [1.0, 2.0],
        5: [9.0],
    }
    rows = [
        trip(VendorID=vendor, total_amount=total)
        for vendor, totals in totals_by_vendor.items()
        for total in totals
    ]
    actual = collect_rows(
        audits.find_duplicate_rides(make_silver_df(spark, rows)),
        "vendor_id",
        "distinct_totals",
        "excess_amount",
    )
    assert actual == [
        (None, 3, 3.0),
        (1, 2, 4.0),
        (2, 1, 8.0),
        (3, 0, None),
        (4, 2, 1.0),
    ]


def test_trips_spanning_dst_transition_have_distorted_or_negative_durations(spark):
    clock_changes_df = make_input_df(
        spark, "clock_changes", awkward_tables()["clock_changes"]
    )
    rows = [
        trip("2024-11-03 01:55", seconds=-3000),
        trip("2024-11-03 01:10", seconds=600),
        trip("2025-03-09 01:55", seconds=4200),
        trip("2025-03-09 01:55", seconds=600),
        trip("2025-03-09 01:55", seconds=4200, fare_amount=0.0),
        trip("2024-11-01 00:00", seconds=200 * 86400),
    ]
    result_df = audits.clock_change_trips(make_raw_df(spark, rows), clock_changes_df)
    assert collect_rows(result_df, "status", "recorded_minutes", "true_minutes") == [
        ("bent", 70.0, 10.0),
        ("bent", 288_000.0, 288_000.0),
        ("rejected", -50.0, 10.0),
    ]


def test_waiving_a_rule_keeps_only_rows_that_pass_all_other_rules(spark):
    null_passengers = trip(passenger_count=None)
    rows = [
        trip("2025-01-08 08:00"),
        trip(),
        null_passengers,
        null_passengers | {"fare_amount": 0.0},
        trip(None),
    ]
    sensitivity_df = quality.compute_rule_sensitivity(
        make_raw_df(spark, rows), policy_start=date(2025, 1, 9)
    )
    assert collect_rows(sensitivity_df.filter("pct_change != 0")) == [
        ("passengers_positive", 3, 1.0, 2.0, 100.0)
    ]


def test_change_point_ties_resolve_to_earliest_date_at_any_scale(spark):
    counts = [1, 1, 5, 5, 1, 1]
    daily_df = make_daily_counts_df(
        spark,
        date(2025, 1, 1),
        {1: counts, 2: [count * (10**12 + 1) for count in counts]},
    )
    actual = collect_rows(
        series.detect_change_points(daily_df, min_days=2),
        "change_date",
        "days_from_policy",
    )
    assert actual == [(date(2025, 1, 3), -2)] * 2


def test_in_progress_interval_includes_pickup_and_excludes_dropoff(spark, toll_zones):
    rows = [
        trip("2025-01-10 08:00", to=1, seconds=2 * 3600),
        trip("2025-01-10 08:00:00.000001", seconds=365 * 86400),
        trip("2025-01-10 11:10"),
    ]
    assert collect_rows(
        series.trips_in_progress(
            make_silver_df(spark, rows), toll_zones, step_minutes=60
        )
    ) == [
        (datetime(2025, 1, 10, 8), 1, 1),
        (datetime(2025, 1, 10, 9), 2, 1),
        (datetime(2025, 1, 10, 10), 1, 0),
        (datetime(2025, 1, 10, 11), 1, 0),
    ]


def test_t_value_is_null_when_variance_is_zero(spark):
    daily_df = make_daily_counts_df(
        spark, date(2025, 1, 3), {1: [1, 3, 6, 6], 2: [2, 2, 5, 5], 3: [0, 1, 4, 6]}
    )
    stats_df = demand.compute_shift_significance(daily_df).select(
        "pickup_zone_id", "t_value", "degrees_of_freedom"
    )
    assert_same_rows(stats_df, [(1, 4.0, 1.0), (2, None, None), (3, None, None)])


def test_placebo_estimates_exclude_post_policy_data(spark, toll_zones):
    toll_trips_by_day = {"2025-01-20": 2, "2025-01-27": 2, "2025-02-03": 1}
    rows = [
        trip(f"{day} 08:00", zone)
        for day, count in toll_trips_by_day.items()
        for zone in [*[1] * count, 2]
    ]
    effects_df = toll_area.difference_in_differences(
        make_silver_df(spark, rows), toll_zones, date(2025, 2, 2), [1, 2]
    )
    assert_same_rows(
        effects_df.select("cutoff_date", "is_placebo", "pct_effect"),
        [
            (date(2025, 1, 19), True, None),
            (date(2025, 1, 26), True, 0.0),
            (date(2025, 2, 2), False, -50.0),
        ],
    )


@pytest.mark.parametrize(
    ("within", "hops"), [(None, [0, 2, 7, 15, None]), (2, [0, 2, None, None, None])]
)
def test_hops_to_toll_area_are_unbounded_unless_limited(
    spark, toll_zones, within, hops
):
    chain_borders_df = make_input_df(
        spark, "zone_borders", [(zone + 1, zone, "street") for zone in range(1, 16)]
    )
    daily_df = make_daily_counts_df(
        spark, date(2025, 1, 1), {zone: [1] for zone in (1, 3, 8, 16, 17)}
    )
    result_df = zones.with_hops_to_toll_area(
        daily_df, toll_zones, chain_borders_df, within
    )
    assert [
        distance for _, distance in collect_rows(result_df, "pickup_zone_id", "hops")
    ] == hops


def test_inflow_windows_use_wall_clock_time_across_dst_gap(spark, toll_zones):
    trips_df = make_silver_df(
        spark, [trip("2025-03-09 02:00", 100, 1), trip("2025-03-09 02:00", 1, 1)]
    )
    windows_df = fees.aggregate_inflow_windows(
        trips_df,
        toll_zones,
        make_input_df(spark, "zone_lookup", []),
        slide="30 minutes",
    )
    assert collect_rows(windows_df) == [
        (datetime(2025, 3, 9, 1, 30), None, 1, 1),
        (datetime(2025, 3, 9, 2), None, 1, 1),
    ]


def test_anomaly_detection_uses_same_weekday_baseline(spark):
    counts = [24] * 21
    counts[7:10] = [44, 0, 43]
    daily_df = make_daily_counts_df(spark, date(2024, 12, 2), {1: counts, 2: [1] * 21})
    assert collect_rows(series.detect_anomalies(daily_df)) == [
        (1, date(2024, 12, 9), 44, 24.0, 4.0, "spike"),
        (1, date(2024, 12, 10), 0, 24.0, -4.8, "drop"),
    ]


def test_event_study_indexes_weeks_to_pre_policy_daily_mean(spark, toll_zones):
    toll_trips_by_day = {
        "2024-12-28": 6,
        "2024-12-29": 3,
        "2025-01-04": 3,
        "2025-01-05": 2,
    }
    rows = [
        trip(f"{day} 08:00", zone)
        for day, count in toll_trips_by_day.items()
        for zone in [*[1] * count, 2]
    ]
    assert collect_rows(
        toll_area.compute_weekly_event_study(make_silver_df(spark, rows), toll_zones)
    ) == [
        (-2, 1, 6, 1, 150.0, 100.0),
        (-1, 2, 6, 2, 75.0, 100.0),
        (0, 1, 2, 1, 50.0, 100.0),
    ]


def test_fee_is_due_only_for_post_policy_trips_in_toll_area(spark, toll_zones):
    charges = [
        ("04", 1, 0.75),
        ("04", 1, 0.0),
        ("05", 1, 1.5),
        ("05", 1, 0.0),
        ("05", 2, 0.75),
        ("05", 1, -0.75),
    ]
    rows = [
        trip(f"2025-01-{day} 08:00", to=zone, cbd_congestion_fee=fee)
        for day, zone, fee in [*charges, ("05", 2, None)]
    ]
    assert collect_rows(
        fees.audit_fee_charges(make_silver_df(spark, rows), toll_zones),
        "finding",
        "trip_count",
        "fee_sum",
    ) == [
        ("charged_outside", 1, 0.75),
        ("consistent", 2, 1.5),
        ("early", 1, 0.75),
        ("missing", 1, None),
        ("negative", 1, -0.75),
        ("uncharged", 1, 0.0),
    ]


def test_out_of_month_pickups_distinguish_late_data_from_clock_errors(spark):
    pickups = [
        ("2024-12-31 23:59", 10.0),
        ("2024-12-01 00:00", 0.0),
        ("2035-01-10 08:00", 10.0),
        (None, 10.0),
    ]
    rows = [
        trip(),
        *(
            trip(time, fare_amount=fare, source_month="2025-01")
            for time, fare in pickups
        ),
    ]
    result_df = quality.count_out_of_month_pickups(make_raw_df(spark, rows))
    assert collect_rows(
        result_df,
        "pickup_year_month",
        "months_off",
        "row_count",
        "otherwise_clean_rows",
    ) == [
        ("2024-12", -1, 2, 1),
        ("2035-01", 120, 1, 1),
    ]


def test_rollup_weights_by_trip_count_and_separates_null_borough_from_grand_total(
    spark,
):
    rows = [
        *[trip(trip_distance=1.0)] * 3,
        trip("2025-01-10 09:00", trip_distance=5.0),
        trip(origin=7),
    ]
    hourly_df = metrics.zone_hourly_metrics(make_silver_df(spark, rows))
    rollup_df = demand.borough_month_rollup(
        hourly_df, make_input_df(spark, "zone_lookup", [("100", "Centre")])
    )
    assert_same_rows(
        rollup_df.filter("pickup_year_month IS NULL").drop("pickup_year_month"),
        [
            ("all", None, 5, 60.0, 7.2, 2.1),
            ("borough", None, 1, 12.0, 4.0, 2.5),
            ("borough", "Centre", 4, 48.0, 8.0, 2.0),
        ],
    )
