"""Causal effect of the toll on each zone's demand.

A zone's pickups are divided by those of control zones on the same day, which removes seasonality and
other shocks shared by the whole city. Zones near the toll area may be affected by spillover, so they are
excluded from the controls and get their own estimates. The daily ratio is regressed on the toll and on
weekends, holidays and weather, to which zones respond differently.

The estimate is causal only if the toll doesn't affect the controls and if, without it, the zone's ratio to
them would have stayed the same. The controls' own estimates act as placebo tests: few should be significant.
Zone-specific seasonality violates the stable ratio; ``subtract_seasonal_effect`` removes it using an earlier year.
"""

from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hypot, nullifzero, try_divide, when

from tollwake.columns import DAY, IS_POST_POLICY, ZONE
from tollwake.functions.frames import global_window
from tollwake.functions.measures import percent
from tollwake.functions.solvers import fit_daily_series
from tollwake.functions.wallclock import is_weekend, weeks_since
from tollwake.models.calendar_effects import DAY_COVARIATES, with_day_covariates
from tollwake.operators.metrics import fill_missing_days
from tollwake.operators.zones import with_hops_to_toll_area
from tollwake.settings import POLICY_START

# A zone's stability is its squared mean over its mean square: 1 if daily counts are constant, and 0.1 if its trips fall
# on a tenth of the days. Controls are weighted by stability, and zones below this threshold are not used as controls.
_MIN_STABILITY = 0.1


def toll_effects(
    daily: DataFrame,
    toll_zones: DataFrame,
    borders: DataFrame,
    conditions: DataFrame | None,
    spillover_hops: int = 2,
    confidence: float = 0.95,
    policy_start: date = POLICY_START,
) -> DataFrame:
    """Estimate the toll's effect on each zone's daily pickups, with a confidence interval.

    ``role`` is 'tolled', or 'spillover' for a zone whose ``hops`` to the toll area are at most ``spillover_hops``.
    Other zones are 'control', or 'erratic' if they opened, closed or have event-driven demand. Estimates are null
    where the toll is collinear with the other terms. Without ``conditions``, the weekend flag is the only covariate.
    """
    zone_days = with_hops_to_toll_area(
        fill_missing_days(daily), toll_zones, borders, within=spillover_hops
    )
    contribution = when(
        col("role") == "control", col("steadiness") * col("trip_count")
    ).otherwise(0)
    panel = (
        _with_role(zone_days)
        # Subtract a control zone's own contribution so it is only compared with the other controls.
        .withColumn(
            "control_trips",
            nullifzero(
                F.sum(contribution).over(Window.partitionBy(DAY)) - contribution
            ),
        ).withColumn("week_no", weeks_since(policy_start, DAY))
    )
    if conditions is None:
        panel = panel.withColumn("weekend", is_weekend(DAY))
        covariates = ["weekend"]
    else:
        panel = with_day_covariates(panel, conditions)
        covariates = DAY_COVARIATES
    estimates = fit_daily_series(
        panel,
        [ZONE, "role", "hops"],
        ["trip_count", "control_trips", "week_no", IS_POST_POLICY, *covariates],
        _estimate_zone,
        ["daily_trips_after", "daily_effect", "std_error", "degrees_of_freedom"],
    )
    return _with_confidence_intervals(estimates, confidence)


def subtract_seasonal_effect(
    effects: DataFrame, placebo: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Subtract ``seasonal_effect``, the placebo estimate for the same date in an untolled year, from ``toll_effects``.

    The placebo year is rescaled to the policy year by the ratio of control trips. The standard errors of both years
    are added in quadrature, and zones without a placebo estimate get nulls.
    """
    prior_year = placebo.selectExpr(
        ZONE,
        "daily_trips_after AS level",
        "daily_effect AS shift",
        "std_error AS error",
        "degrees_of_freedom AS weeks",
    )
    is_shared_control = (col("role") == "control") & col("level").isNotNull()
    current_total, prior_total = (
        F.sum(when(is_shared_control, col(name))).over(global_window())
        for name in ("daily_trips_after", "level")
    )
    scale = try_divide(current_total, prior_total)
    adjustments = {
        "seasonal_effect": scale * col("shift"),
        "daily_effect": col("daily_effect") - scale * col("shift"),
        "std_error": hypot("std_error", scale * col("error")),
        "degrees_of_freedom": col("degrees_of_freedom") + col("weeks"),
    }
    adjusted = (
        effects.join(prior_year, ZONE, "left")
        .withColumns(adjustments)
        .select(*effects.columns, "seasonal_effect")
    )
    return _with_confidence_intervals(adjusted, confidence)


def _with_confidence_intervals(estimates: DataFrame, confidence: float) -> DataFrame:
    effect = col("daily_effect")
    margin = _t_quantile((1 + confidence) / 2, nullifzero("degrees_of_freedom")) * col(
        "std_error"
    )
    counterfactual = col("daily_trips_after") - effect
    return estimates.withColumns(
        {
            "ci_low": effect - margin,
            "ci_high": effect + margin,
            "significant": F.abs(effect) > margin,
            # A percentage needs a baseline significantly above zero, which a new zone lacks.
            "pct_effect": when(
                counterfactual > margin, percent(effect, counterfactual)
            ),
        }
    )


def _t_quantile(probability: float, degrees_of_freedom: Column) -> Column:
    """Approximate a Student's t quantile (Cornish-Fisher). With so few weeks, the normal quantile is too small."""
    z = NormalDist().inv_cdf(probability)
    return (
        z
        + (z**3 + z) / (4 * degrees_of_freedom)
        + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * degrees_of_freedom**2)
    )


def _with_role(zone_days: DataFrame) -> DataFrame:
    zone_window = Window.partitionBy(ZONE)
    trip_count = col("trip_count")
    active_period = when(trip_count > 0, col(IS_POST_POLICY))
    in_both_periods = F.min(active_period).over(zone_window) != F.max(
        active_period
    ).over(zone_window)
    stability = avg(trip_count).over(zone_window) ** 2 / avg(trip_count**2).over(
        zone_window
    )
    role = (
        when(col("hops") == 0, "tolled")
        .when(col("hops") > 0, "spillover")
        .when(in_both_periods & (col("steadiness") >= _MIN_STABILITY), "control")
        .otherwise("erratic")
    )
    return zone_days.withColumn("steadiness", F.round(stability, 9)).withColumn(
        "role", role
    )


def _estimate_zone(days: np.ndarray) -> list[float]:
    """Return a zone's mean post-policy daily trips, the toll effect, its standard error and degrees of freedom.

    Daily counts are autocorrelated, so the standard error comes from a leave-one-week-out jackknife.
    """
    trip_counts, control_trips, weeks, is_post, *covariates = days[
        np.isfinite(days).all(axis=1)
    ].T
    if not is_post.any():
        return [np.nan] * 4
    # Weight by control trips so that low-volume days, whose ratios are the noisiest, don't dominate.
    sqrt_weights = np.sqrt(control_trips)
    design = (
        np.column_stack([is_post, np.ones(len(trip_counts)), *covariates])
        * sqrt_weights[:, None]
    )
    ratios = trip_counts / control_trips * sqrt_weights
    jackknife = [
        _first_coefficient(design[weeks != week], ratios[weeks != week])
        for week in np.unique(weeks)
    ]
    degrees_of_freedom = len(jackknife) - 1
    control_mean = control_trips[is_post == 1].mean()
    effect = _first_coefficient(design, ratios) * control_mean
    std_error = np.sqrt(degrees_of_freedom * np.var(jackknife)) * control_mean
    return [trip_counts[is_post == 1].mean(), effect, std_error, degrees_of_freedom]


def _first_coefficient(design: np.ndarray, observed: np.ndarray) -> float:
    """Return the least-squares coefficient of the first column, or NaN if it is collinear with the others."""
    if not len(design):
        return np.nan
    coefficients, _, rank, _ = np.linalg.lstsq(design, observed, rcond=None)
    return coefficients[0] if rank > np.linalg.matrix_rank(design[:, 1:]) else np.nan
