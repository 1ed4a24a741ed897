"""Test sketches and samples against the exact results that they approximate."""

import math
from collections import Counter

import numpy as np

from tests.support import (
    clean_trips_in_pandas,
    make_raw_df,
    collect_rows,
    run_sql,
    trip,
    write_dataset,
)
from tollwake.operators.summaries import draw_stratified_sample
from tollwake.plans.silver import replace_all, get_silver_table
from tollwake.queries.shared import CLEAN_TRIPS_SQL
from tollwake.queries.summaries import (
    approx_distinct_routes,
    approx_trip_quantiles,
    stratified_trip_sample,
)

STRATUM = ["pickup_zone_id", "is_post_congestion_pricing"]


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, any_city):
    trips = clean_trips_in_pandas(any_city)
    trips = trips.assign(
        duration_seconds=trips.seconds,
        fare_per_mile=trips.fare_amount / trips.trip_distance,
    )
    groups = dict(list(trips.groupby(["pickup_zone_id", "tolled"])))
    actual = collect_rows(approx_trip_quantiles(spark, any_city))
    assert len(actual) == 3 * len(groups)
    for zone, tolled, metric, count, *estimates in actual:
        sorted_values = np.sort(groups[zone, tolled][metric])
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = sorted_values.searchsorted(estimate) + 1
            max_rank = sorted_values.searchsorted(estimate, "right")
            assert min_rank <= max_rank
            assert min_rank <= math.ceil((quantile + 0.005) * count)
            assert max_rank >= math.floor((quantile - 0.005) * count)


def test_merged_route_sketches_are_within_five_percent(spark, any_city):
    trips = clean_trips_in_pandas(any_city)
    route_keys = 1000 * trips.pickup_zone_id + trips.dropoff_zone_id
    periods = {
        "day": trips.pickup_date.astype(str),
        "month": trips.pickup_year_month,
        "all": ["all"] * len(trips),
    }
    expected = {
        (grain, period): (len(group), group.nunique())
        for grain, trip_periods in periods.items()
        for period, group in route_keys.groupby(np.array(trip_periods))
    }
    actual = collect_rows(approx_distinct_routes(spark, any_city))
    assert [row[:2] for row in actual] == sorted(expected)
    for grain, period, count, estimate in actual:
        exact_count, exact_routes = expected[grain, period]
        assert count == exact_count
        assert abs(estimate - exact_routes) <= max(2, 0.05 * exact_routes)


def test_sample_draws_source_trips_uniformly_within_each_stratum(spark, any_city):
    sample = stratified_trip_sample(spark, any_city).toArrow()
    columns = [
        name for name in sample.column_names if name not in ("draw_no", "weight")
    ]
    silver = run_sql(any_city, CLEAN_TRIPS_SQL)
    assert Counter(map(str, collect_rows(sample, *columns))) <= Counter(
        map(str, collect_rows(silver, *columns))
    )

    sample_by_stratum = sample.to_pandas().groupby(STRATUM)
    relative_ranks = []
    for stratum, pickups in silver.to_pandas().groupby(STRATUM).pickup_datetime:
        draws, sample_size = sample_by_stratum.get_group(stratum), min(len(pickups), 50)
        assert sorted(draws.draw_no) == list(range(1, sample_size + 1))
        np.testing.assert_allclose(draws.weight, len(pickups) / sample_size)
        if len(pickups) > sample_size:
            ranks = [
                np.sort(pickups).searchsorted(draws.pickup_datetime, side)
                for side in ("left", "right")
            ]
            relative_ranks.extend(np.mean(ranks, axis=0) / len(pickups))
    assert abs(np.mean(relative_ranks) - 0.5) <= 2 / math.sqrt(len(relative_ranks))


def test_sample_treats_duplicates_as_separate_trips_and_is_deterministic(
    spark, tmp_path
):
    duplicates = [trip(origin=zone, total_amount=0.0) for zone in range(1, 21)] * 100
    unique_trips = [
        trip(origin=zone, total_amount=float(amount))
        for zone in range(1, 21)
        for amount in range(1, 201)
    ]
    data_dir = write_dataset(tmp_path, trips_2025=duplicates + unique_trips)
    sample = collect_rows(stratified_trip_sample(spark, data_dir))
    duplicates_by_zone = Counter(zone for zone, *_, amount in sample if amount == 0)
    assert len(duplicates_by_zone) == 20
    assert abs(duplicates_by_zone.total() / len(sample) - 1 / 3) < 0.05
    assert collect_rows(stratified_trip_sample(spark, data_dir)) == sample


def test_silver_table_can_be_sampled_with_custom_size_and_seed(spark, tmp_path):
    silver = get_silver_table(spark, str(tmp_path))
    replace_all(
        make_raw_df(spark, [trip(total_amount=float(amount)) for amount in range(100)]),
        silver,
    )
    first_sample, second_sample = (
        collect_rows(
            draw_stratified_sample(silver.read(), size=10, seed=seed),
            "total_amount",
            "weight",
        )
        for seed in (1, 2)
    )
    assert [weight for _, weight in first_sample + second_sample] == [10.0] * 20
    assert first_sample != second_sample
