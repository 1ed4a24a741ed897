"""Test the predictive models on a held-out month and check the clustering invariants."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    clean_trips_in_pandas,
    make_daily_counts_df,
    make_input_df,
    to_indexed_pandas,
    collect_rows,
    make_silver_df,
    trip,
)
from tollwake.models.clusters import profile_clusters
from tollwake.models.duration import DurationModel
from tollwake.models.fee_exposure import fee_exposure
from tollwake.models.forecast import daily_levels, hourly_forecast
from tollwake.queries import models
from tollwake.queries.shared import clean_trips

MARCH = date(2025, 3, 1)
ZONE_HOUR = ["pickup_zone_id", "pickup_date", "pickup_hour"]
ROUTE = ["pickup_zone_id", "dropoff_zone_id"]


def test_forecast_covers_every_hour_and_beats_mean_baseline(spark, any_city, city):
    trips = clean_trips_in_pandas(any_city)
    training_trips = trips[trips.pickup_date < MARCH]
    baseline = training_trips.groupby("pickup_zone_id").size() / (
        24 * training_trips.pickup_date.nunique()
    )
    forecast = to_indexed_pandas(
        models.hourly_demand_forecast(spark, any_city), ZONE_HOUR
    )
    assert forecast.index.is_unique
    assert len(forecast) == len(baseline) * 31 * 24
    assert list(forecast.actual_trips) == list(
        trips.groupby(ZONE_HOUR).size().reindex(forecast.index, fill_value=0)
    )
    np.testing.assert_allclose(forecast.baseline_trips, baseline.repeat(31 * 24))
    assert forecast.forecast_trips.between(0, np.inf, inclusive="left").all()
    if any_city == city:
        errors = (
            forecast[["forecast_trips", "baseline_trips"]].sub(
                forecast.actual_trips, axis=0
            )
            ** 2
        ).sum()
        assert errors.forecast_trips <= 0.95 * errors.baseline_trips


def test_forecast_has_no_leakage_from_holdout_month(spark, small_city):
    trips = clean_trips(spark, small_city)
    with_march, without_march = (
        hourly_forecast(df, MARCH, 2)
        for df in (trips, trips.where(trips.pickup_date < MARCH))
    )
    assert_same_rows(
        with_march.drop("actual_trips"), without_march.drop("actual_trips")
    )


def test_forecast_repeats_single_day_of_history_across_week(spark):
    trips = make_silver_df(spark, [trip("2025-02-26 08:00")] * 3)
    forecast = hourly_forecast(trips, MARCH, 7).where("forecast_trips != 0")
    assert_same_rows(forecast.select("pickup_hour", "forecast_trips"), [(8, 3.0)] * 7)


def test_daily_level_ignores_spikes_and_scales_with_counts(spark):
    steady_with_spike = [10] * 50 + [2000] + [10] * 49
    spike_only = [0] * 50 + [200] + [0] * 49
    counts = dict(
        enumerate(
            [
                steady_with_spike,
                spike_only,
                100 * np.array(steady_with_spike),
                100 * np.array(spike_only),
            ],
            start=1,
        )
    )
    levels = to_indexed_pandas(
        daily_levels(make_daily_counts_df(spark, date(2024, 11, 1), counts))
    ).level.to_numpy()
    np.testing.assert_allclose(levels[:2], [10, 0], atol=0.01)
    np.testing.assert_allclose(levels[2:], 100 * levels[:2])


def test_duration_model_trains_on_all_trips_and_is_robust_to_outliers(spark):
    inliers = [
        trip(trip_distance=miles, seconds=180 * miles) for miles in (1.0, 2.0, 4.0, 8.0)
    ] * 50
    outliers = [trip(trip_distance=miles) for miles in (1e5, 1e-3, NAN, INF)] + [
        trip(seconds=s) for s in (0.5, 86400)
    ]
    model = DurationModel.fit(make_silver_df(spark, inliers + outliers))
    assert model.trips == 206
    scored = model.predict(
        make_silver_df(
            spark, [trip(trip_distance=miles) for miles in (3.0, 1000.0, NAN)]
        )
    )
    predicted = [
        minutes
        for _, minutes in collect_rows(scored, "trip_distance", "predicted_minutes")
    ]
    np.testing.assert_allclose(predicted, [9, 3000, 3 * 8**0.5], rtol=0.2)


def test_duration_model_beats_median_baseline(spark, any_city):
    trips = clean_trips_in_pandas(any_city)
    scored = models.trip_duration_model(spark, any_city).toArrow().to_pandas()
    assert sorted(scored.pickup_datetime) == sorted(
        trips.pickup_datetime[trips.pickup_date >= MARCH]
    )
    assert scored.predicted_minutes.between(0, np.inf, inclusive="neither").all()
    median_minutes = trips.seconds[trips.pickup_date < MARCH].median() / 60
    minutes = scored.trip_duration_minutes
    assert (minutes - scored.predicted_minutes).abs().median() <= 0.6 * (
        minutes - median_minutes
    ).abs().median()


def test_duration_model_defaults_to_12_mph_without_training_data(spark):
    scored = DurationModel.fit(make_silver_df(spark, [])).predict(
        make_silver_df(spark, [trip(trip_distance=3.0)])
    )
    assert_same_rows(scored.select("predicted_minutes"), [(15.0,)])


def test_charge_probabilities_halve_squared_error_of_base_rate(spark, any_city, city):
    trips = clean_trips_in_pandas(any_city, "cbd_congestion_fee > 0 AS charged").astype(
        {"charged": "boolean"}
    )
    in_test_set = trips.charged.notna() & (trips.pickup_date >= MARCH)
    by_route = trips.assign(
        before=~trips.tolled, tested=in_test_set, hit=in_test_set & trips.charged
    ).groupby(ROUTE)
    exposure = to_indexed_pandas(models.fee_exposure_backcast(spark, any_city), ROUTE)
    np.testing.assert_array_equal(
        exposure.iloc[:, :3], by_route[["before", "tested", "hit"]].sum()
    )
    assert exposure.charge_probability.between(0, 1).all()
    np.testing.assert_allclose(
        exposure.exposed_trips_before,
        exposure.trips_before * exposure.charge_probability,
    )

    def squared_error(probability) -> float:
        return (
            exposure.test_charged * (1 - 2 * probability)
            + exposure.test_trips * probability**2
        ).sum()

    if any_city == city:
        base_rate = trips.charged[trips.tolled & (trips.pickup_date < MARCH)].mean()
        assert (
            squared_error(exposure.charge_probability) <= squared_error(base_rate) / 2
        )


def test_only_training_trips_override_toll_rule_prior(spark):
    rows = [
        trip(f"{day} 08:00", 1, 2, cbd_congestion_fee=0.0)
        for day in ("2025-01-02", "2025-03-02")
    ]
    rows += [trip("2025-02-02 08:00", 3, 4)] * 100
    exposure = fee_exposure(
        make_silver_df(spark, rows),
        make_input_df(spark, "toll_zones", [(1, "full")]),
        MARCH,
    )
    assert collect_rows(exposure, "pickup_zone_id", "charge_probability") == [
        (1, 1.0),
        (3, pytest.approx(1, abs=0.01)),
    ]


def test_every_zone_is_assigned_to_nearest_centroid(spark, any_city):
    trips = clean_trips_in_pandas(any_city)
    hourly_counts = pd.crosstab(trips.pickup_zone_id, trips.pickup_hour)
    weights = hourly_counts.sum(axis=1)
    profiles = hourly_counts.div(weights, axis=0)
    actual = to_indexed_pandas(models.zone_profile_clusters(spark, any_city))
    assert actual.trip_count.to_dict() == weights.to_dict()

    def squared_distances(members: pd.Index) -> pd.Series:
        return (
            (
                profiles
                - np.average(profiles.loc[members], axis=0, weights=weights[members])
            )
            ** 2
        ).sum(axis=1)

    clusters = actual.groupby("cluster_id").groups
    assert list(clusters) == [members.min() for members in clusters.values()]
    assert len(clusters) == 4
    for members in clusters.values():
        np.testing.assert_allclose(
            actual.squared_distance[members],
            squared_distances(members)[members],
            atol=1e-12,
        )
        assert (actual.squared_distance <= squared_distances(members) + 1e-9).all()
    assert (
        weights @ actual.squared_distance
        <= weights @ squared_distances(actual.index) / 2
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [
        trip("2025-01-10 08:00", 1),
        *[trip("2025-01-11 08:30", 2)] * 3,
        trip("2025-01-10 22:00", 3),
    ]
    assert collect_rows(profile_clusters(make_silver_df(spark, rows))) == [
        (1, 1, 1, 0.0),
        (2, 3, 1, 0.0),
        (3, 1, 3, 0.0),
    ]
