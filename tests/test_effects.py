"""Tests for the toll effect estimators against reference fits and synthetic data with known effects."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    clean_trips_in_pandas,
    make_daily_counts_df,
    days_from,
    make_input_df,
    to_indexed_pandas,
    collect_rows,
    run_sql,
)
from tollwake.models import bootstrap, calendar_effects, causal
from tollwake.queries.models import (
    bootstrap_shift_intervals,
    counterfactual_zone_demand,
    weather_adjusted_shift,
)
from tollwake.settings import POLICY_START

FIRST_DAY = date(2024, 10, 1)
DAYS = days_from(FIRST_DAY, 182)
POST_POLICY_MASK = np.array([day >= POLICY_START for day in DAYS])
CONDITION_COLUMNS = ["is_holiday", "mean_temp_c", "precipitation_mm"]


def load_complete_panel(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return covariates and per-zone pickup counts for days with pickups and no missing covariates."""
    trips = clean_trips_in_pandas(data_dir)
    counts = pd.crosstab(trips.pickup_date, trips.pickup_zone_id)
    days = (
        run_sql(data_dir, "FROM day_conditions")
        .to_pandas()
        .dropna()
        .set_index("calendar_date")
        .astype(float)
    )
    days = days[days.index.isin(counts.index)]
    days = days.assign(
        tolled=days.index >= POLICY_START, weekday=[day.weekday() for day in days.index]
    )
    return days, counts.loc[days.index]


def make_weather_df(spark, holidays=DAYS[::30]):
    rng = np.random.default_rng(1)
    rows = [
        (day, day in holidays, rng.normal(8, 5), rng.exponential(2)) for day in DAYS
    ]
    return make_input_df(spark, "day_conditions", rows)


def test_weather_adjustment_matches_per_zone_least_squares_fit(spark, any_city):
    days, counts = load_complete_panel(any_city)
    design_matrix = np.column_stack(
        [np.ones(len(days)), days.tolled, days.weekday >= 5, days[CONDITION_COLUMNS]]
    )
    result = to_indexed_pandas(weather_adjusted_shift(spark, any_city))
    assert list(result.index) == list(counts.columns)
    assert set(result.pop("day_count")) == {len(days)}
    np.testing.assert_allclose(
        result, np.linalg.lstsq(design_matrix, counts, rcond=None)[0].T, atol=1e-8
    )


def test_all_coefficients_are_null_without_holidays(spark):
    daily_df = make_daily_counts_df(spark, FIRST_DAY, {1: range(1, 183)})
    result_df = calendar_effects.weather_adjusted_shift(
        daily_df, make_weather_df(spark, holidays=())
    )
    assert collect_rows(result_df) == [(1, 182, *[None] * 6)]


def test_counterfactual_matches_poisson_fit_with_zone_fixed_effects(
    spark, awkward_city
):
    days, counts = load_complete_panel(awkward_city)
    counts = counts.loc[:, counts[~days.tolled].sum() > 0]
    num_zones = counts.shape[1]
    covariates = np.column_stack(
        [np.eye(7)[days.weekday][:, 1:], days[CONDITION_COLUMNS]]
    )
    design_matrix = np.hstack(
        [
            np.tile(np.eye(num_zones), (len(days), 1)),
            covariates.repeat(num_zones, axis=0),
        ]
    )
    train_mask = ~days.tolled.to_numpy().repeat(num_zones)
    x_train = design_matrix[train_mask]
    y_train = counts.to_numpy().ravel()[train_mask]
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        means = np.exp(x_train @ coefficients)
        coefficients += np.linalg.solve(
            x_train.T * means @ x_train, x_train.T @ (y_train - means)
        )
    predicted = (
        np.exp(design_matrix[~train_mask] @ coefficients)
        .reshape(-1, num_zones)
        .sum(axis=0)
    )
    observed = counts[days.tolled].sum()

    result = to_indexed_pandas(counterfactual_zone_demand(spark, awkward_city))
    assert list(result.index) == list(counts.columns)
    np.testing.assert_allclose(
        result, np.column_stack([observed, predicted, observed / predicted]), rtol=1e-7
    )


@pytest.mark.parametrize(("holidays", "expected"), [((), 3 * 86), (DAYS[-1:], None)])
def test_counterfactual_is_null_only_for_conditions_unseen_in_training(
    spark, holidays, expected
):
    daily_df = make_daily_counts_df(
        spark, FIRST_DAY, {1: np.where(POST_POLICY_MASK, 2, 3)}
    )
    [(_, observed, predicted, _)] = collect_rows(
        calendar_effects.counterfactual_demand(
            daily_df, make_weather_df(spark, holidays)
        )
    )
    assert (observed, predicted) == (2 * 86, pytest.approx(expected))


def test_bootstrap_intervals_match_reference_with_more_resamples(spark, any_city):
    daily_counts = (
        clean_trips_in_pandas(any_city)
        .groupby(["pickup_zone_id", "tolled", "pickup_date"])
        .size()
    )
    days_per_period = daily_counts.groupby(level=[0, 1]).size().unstack(fill_value=0)
    result = to_indexed_pandas(bootstrap_shift_intervals(spark, any_city))
    assert list(result.index) == list(
        days_per_period.index[days_per_period.min(axis=1) >= 2]
    )
    rng = np.random.default_rng(99)
    for zone, pct_change, ci_low, ci_high in result.itertuples():
        samples = [
            daily_counts[zone, is_post_policy].to_numpy()
            for is_post_policy in (False, True)
        ]
        before, after = (
            rng.choice(sample, (10_000, len(sample))).mean(axis=1) for sample in samples
        )
        bounds = np.quantile(
            100 * (after - before) / before, [0.005, 0.06, 0.94, 0.995]
        )
        assert pct_change == pytest.approx(
            100 * (samples[1].mean() / samples[0].mean() - 1)
        )
        assert bounds[0] <= ci_low <= bounds[1]
        assert bounds[2] <= ci_high <= bounds[3]


def test_bootstrap_intervals_do_not_depend_on_row_order(spark):
    daily_df = make_daily_counts_df(
        spark, FIRST_DAY, {1: np.random.default_rng(0).poisson(20, len(DAYS))}
    )
    reordered_df = daily_df.sort(daily_df.pickup_date.desc()).repartition(3)
    assert collect_rows(bootstrap.shift_intervals(daily_df)) == collect_rows(
        bootstrap.shift_intervals(reordered_df)
    )


def test_injected_effect_is_separated_from_seasonality_and_spillover(spark):
    rng = np.random.default_rng(5)
    baseline = 400 * np.linspace(1.2, 0.7, len(DAYS)) * rng.lognormal(0, 0.1, len(DAYS))
    injected_effects = dict.fromkeys(range(1, 21), 0.0) | {1: -0.2, 2: 0.1}
    counts = {
        zone: rng.poisson(baseline * (1 + effect * POST_POLICY_MASK))
        for zone, effect in injected_effects.items()
    }
    counts |= {
        21: 50 * POST_POLICY_MASK,
        22: [5000 * (day_index % 60 == 59) for day_index in range(len(DAYS))],
    }
    chain_borders_df = make_input_df(
        spark, "zone_borders", [(zone, zone + 1, "street") for zone in range(1, 5)]
    )
    daily_df = make_daily_counts_df(spark, FIRST_DAY, counts)
    toll_zones_df = make_input_df(spark, "toll_zones", [(1, "full")])

    effects = to_indexed_pandas(
        causal.toll_effects(
            daily_df, toll_zones_df, chain_borders_df, make_weather_df(spark)
        )
    )
    assert list(effects.role) == [
        "tolled",
        *["spillover"] * 2,
        *["control"] * 17,
        *["erratic"] * 2,
    ]
    np.testing.assert_allclose(
        effects.pct_effect[:20],
        100 * np.array(list(injected_effects.values())),
        atol=2.5,
    )
    assert effects.significant[:2].all()
    assert effects.significant[2:20].sum() <= 3
    true_effects = (
        np.array(list(injected_effects.values())) * baseline[POST_POLICY_MASK].mean()
    )
    assert (
        (effects.ci_low[:20] <= true_effects) & (true_effects <= effects.ci_high[:20])
    ).sum() >= 17


def test_false_positive_rate_matches_significance_level_in_short_study(spark):
    rng = np.random.default_rng(0)
    start_date = date(2024, 12, 8)
    lookup_dfs = (
        make_input_df(spark, "toll_zones", []),
        make_input_df(spark, "zone_borders", []),
        make_weather_df(spark),
    )
    false_positives = []
    for _ in range(4):
        daily_df = make_daily_counts_df(
            spark, start_date, {zone: rng.poisson(30, 56) for zone in range(1, 251)}
        )
        false_positives += list(
            to_indexed_pandas(causal.toll_effects(daily_df, *lookup_dfs)).significant
        )
    assert np.mean(false_positives) == pytest.approx(0.05, abs=0.02)


def test_effect_is_null_without_control_zones(spark):
    daily_df = make_daily_counts_df(spark, FIRST_DAY, {1: [9] * 182})
    toll_zones_df = make_input_df(spark, "toll_zones", [(1, "full")])
    effects_df = causal.toll_effects(
        daily_df,
        toll_zones_df,
        make_input_df(spark, "zone_borders", []),
        make_weather_df(spark),
    )
    assert collect_rows(effects_df, "role", "daily_effect", "significant") == [
        ("tolled", None, None)
    ]


def test_roles_and_pct_effects_are_scale_invariant(spark):
    rng = np.random.default_rng(2)
    counts = {
        zone: rng.poisson(mean, len(DAYS))
        for zone, mean in enumerate([0.03, 0.2, 0.5, 3, 40], start=1)
    }
    lookup_dfs = (
        make_input_df(spark, "toll_zones", []),
        make_input_df(spark, "zone_borders", []),
        make_weather_df(spark),
    )
    unscaled_df, scaled_df = (
        causal.toll_effects(
            make_daily_counts_df(
                spark, FIRST_DAY, {zone: scale * n for zone, n in counts.items()}
            ),
            *lookup_dfs,
        )
        for scale in (1, 100)
    )
    assert_same_rows(
        *(
            effects_df.select("pickup_zone_id", "role", "pct_effect")
            for effects_df in (unscaled_df, scaled_df)
        )
    )


def test_prior_year_adjustment_separates_zone_seasonality_from_toll_effect(spark):
    rng = np.random.default_rng(8)
    seasonal_effects = dict.fromkeys(range(1, 251), 0.0) | {1: -0.1, 2: 0.15}
    lookup_dfs = make_input_df(
        spark, "toll_zones", [(1, "full"), (2, "full")]
    ), make_input_df(spark, "zone_borders", [])

    def estimate_simulated_year(baseline: int, toll_effect: float):
        shifts = seasonal_effects | {1: seasonal_effects[1] + toll_effect}
        counts = {
            zone: rng.poisson(baseline * (1 + shift * POST_POLICY_MASK))
            for zone, shift in shifts.items()
        }
        return causal.toll_effects(
            make_daily_counts_df(spark, FIRST_DAY, counts), *lookup_dfs, conditions=None
        )

    net_effects = to_indexed_pandas(
        causal.subtract_seasonal_effect(
            estimate_simulated_year(1000, toll_effect=-0.2),
            estimate_simulated_year(600, toll_effect=0),
        )
    )
    np.testing.assert_allclose(net_effects.seasonal_effect[:2], [-100, 150], atol=20)
    np.testing.assert_allclose(
        net_effects.daily_effect[:20], [-200] + [0] * 19, atol=25
    )
    assert net_effects.significant[1]
    assert net_effects.significant[1:].mean() == pytest.approx(0.05, abs=0.03)
