"""Tests for the boundary cases of the seven validation rules and the columns derived for valid trips."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    NAN,
    assert_same_rows,
    make_raw_df,
    collect_rows,
    make_silver_df,
    trip,
)
from tollwake.operators.cleaning import (
    RULES,
    SILVER_COLUMNS,
    clean,
    passes_rules,
    quarantine,
)

# Deliberately corrupted rows, each paired with the rules it is expected to fail.
VALIDATION_CASES = {
    "valid": (trip(), ""),
    "zero fare": (trip(fare_amount=0.0), "fare_positive"),
    "negative fare": (trip(fare_amount=-5.0), "fare_positive"),
    "null fare": (trip(fare_amount=None), "fare_positive"),
    "NaN fare": (trip(fare_amount=NAN), ""),
    "zero distance": (trip(trip_distance=0.0), "distance_positive"),
    "no passenger": (trip(passenger_count=0), "passengers_positive"),
    "null passengers": (trip(passenger_count=None), "passengers_positive"),
    "dropoff first": (trip(seconds=-60), "time_order"),
    "no time passes": (trip(seconds=0), "time_order"),
    "one microsecond": (trip(seconds=1e-6), ""),
    "lowest and highest zone": (trip(origin=1, to=263), ""),
    "placeholder origin": (trip(origin=264), "pickup_zone"),
    "placeholder destination": (trip(to=265), "dropoff_zone"),
    "zone zero and null zone": (trip(origin=0, to=None), "pickup_zone,dropoff_zone"),
    "first instant of the month": (trip("2025-01-01 00:00"), ""),
    "ends in the next month": (trip("2025-01-31 23:59:59.999999"), ""),
    "filed a day late": (
        trip("2024-12-31 23:59", source_month="2025-01"),
        "source_month",
    ),
    "decades off": (trip("2002-01-10 08:00", source_month="2025-01"), "source_month"),
    "month without its zero": (trip(source_month="2025-1"), "source_month"),
    "same month of a shorter year": (
        trip("0202-01-10 08:00", source_month="2025-01"),
        "source_month",
    ),
    "month with its day": (trip(source_month="2025-01-01"), "source_month"),
    "null pickup": (trip(None), "time_order,source_month"),
    "nothing right": (
        trip(None, 0, 0, fare_amount=None, trip_distance=-1.0, passenger_count=0),
        ",".join(RULES),
    ),
}


@pytest.fixture(scope="module")
def judged(spark):
    """Return the names of the valid cases and the rejection reasons for each quarantined case."""
    case_names = list(VALIDATION_CASES)
    raw_df = make_raw_df(
        spark,
        [
            row | {"VendorID": index}
            for index, (row, _) in enumerate(VALIDATION_CASES.values())
        ],
    )
    valid_cases = [
        case_names[index] for (index,) in collect_rows(clean(raw_df), "vendor_id")
    ]
    return valid_cases, {
        case_names[index]: reasons
        for index, reasons in collect_rows(quarantine(raw_df), "vendor_id", "reasons")
    }


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_row_is_either_valid_or_quarantined_with_reasons(judged, case):
    valid_cases, reasons_by_case = judged
    expected_reasons = VALIDATION_CASES[case][1]
    assert (case in valid_cases, reasons_by_case.get(case, "")) == (
        not expected_reasons,
        expected_reasons,
    )


def test_silver_has_expected_columns_and_keeps_duplicates(spark):
    trips_df = make_silver_df(spark, [trip("2025-01-10 08:00", seconds=600)] * 2)
    assert trips_df.columns == list(SILVER_COLUMNS)
    derived = collect_rows(trips_df, "trip_duration_minutes", *SILVER_COLUMNS[-4:])
    assert derived == [(10.0, date(2025, 1, 10), 8, "2025-01", True)] * 2


@pytest.mark.parametrize(
    ("policy_start", "flags"),
    [
        (date(2025, 1, 5), [False, False, True, True]),
        (date(2024, 12, 16), [False, True, True, True]),
    ],
)
def test_toll_applies_from_midnight_on_policy_start_date(spark, policy_start, flags):
    pickups = [
        "2024-12-15 12:00",
        "2025-01-04 23:59:59.999999",
        "2025-01-05 00:00",
        "2025-02-01 00:00",
    ]
    trips_df = clean(make_raw_df(spark, map(trip, pickups)), policy_start)
    assert [
        flag
        for _, flag in collect_rows(
            trips_df, "pickup_datetime", "is_post_congestion_pricing"
        )
    ] == flags


def test_dst_transitions_do_not_affect_pickup_hour_or_duration(spark):
    rows = [
        trip("2025-03-09 01:30", seconds=7200),
        trip("2025-03-09 02:30"),
        trip("2024-11-03 00:30", seconds=7200),
    ]
    actual = collect_rows(
        make_silver_df(spark, rows), "pickup_hour", "trip_duration_minutes"
    )
    assert actual == [(0, 120.0), (1, 120.0), (2, 10.0)]


def test_waiving_unknown_rule_raises():
    with pytest.raises(ValueError, match="fare_is_nice"):
        passes_rules(waived=["fare_is_nice"])


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
            st.timedeltas(timedelta(microseconds=1), timedelta(days=400)),
        ),
        min_size=50,
        max_size=50,
    )
)
def test_derived_columns_match_python_datetime(spark, rides):
    def compute_expected_row(start: datetime, duration: timedelta) -> tuple:
        seconds = (
            (start + duration).replace(microsecond=0) - start.replace(microsecond=0)
        ).total_seconds()
        minutes = (Decimal(seconds) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return start.date(), start.hour, f"{start:%Y-%m}", float(minutes)

    trips_df = make_silver_df(
        spark,
        [
            trip(start, tpep_dropoff_datetime=start + duration)
            for start, duration in rides
        ],
    )
    derived_df = trips_df.select(
        "pickup_date", "pickup_hour", "pickup_year_month", "trip_duration_minutes"
    )
    assert_same_rows(derived_df, [compute_expected_row(*ride) for ride in rides])
