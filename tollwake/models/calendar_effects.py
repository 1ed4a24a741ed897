"""Per-zone demand adjusted for day of week, holidays and weather."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, weekday

from tollwake.columns import DAY, IS_POST_POLICY, ZONE
from tollwake.functions.measures import aggregate_before_after, sum_or_zero
from tollwake.functions.solvers import fit_daily_series, solve_per_group
from tollwake.functions.wallclock import is_weekend
from tollwake.operators.metrics import fill_missing_days
from tollwake.sources.files import checkpoint_dataframe

CONDITION_COLUMNS = ("is_holiday", "mean_temp_c", "precipitation_mm")

# Predictors of daily demand other than the toll.
DAY_COVARIATES = ("weekend", *CONDITION_COLUMNS)

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-9


def drop_incomplete_conditions(conditions: DataFrame) -> DataFrame:
    """Select the date and ``CONDITION_COLUMNS``, dropping rows where any condition is null."""
    daily_conditions = conditions.select(
        col("calendar_date").alias(DAY), *CONDITION_COLUMNS
    )
    return daily_conditions.where(
        " AND ".join(f"{name} IS NOT NULL" for name in CONDITION_COLUMNS)
    )


def with_day_covariates(zone_days: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add the ``DAY_COVARIATES`` columns. If any condition is missing for a date, all its conditions are null."""
    return zone_days.join(
        drop_incomplete_conditions(conditions), DAY, "left"
    ).withColumn("weekend", is_weekend(DAY))


def weather_adjusted_shift(daily: DataFrame, conditions: DataFrame) -> DataFrame:
    """Regress each zone's daily pickups on the toll, weekends, holidays, temperature and precipitation.

    The least-squares fit uses the ``day_count`` dates with complete conditions and a pickup in any zone, with the
    zone's missing days filled with zero. The coefficients are null if those dates can't identify them.
    """
    fitted = fit_daily_series(
        with_day_covariates(fill_missing_days(daily), conditions),
        [ZONE],
        ["trip_count", IS_POST_POLICY, *DAY_COVARIATES],
        _fit_daily_effects,
        [
            "day_count",
            "intercept",
            "policy_effect",
            "weekend_effect",
            "holiday_effect",
            "temp_effect",
            "rain_effect",
        ],
    )
    return fitted.withColumn("day_count", col("day_count").cast("bigint"))


def _fit_daily_effects(days: np.ndarray) -> list[float]:
    trip_counts = days[:, 0]
    design = np.column_stack([np.ones(len(days)), days[:, 1:]])
    coefficients = np.full(design.shape[1], np.nan)
    if (
        len(days)
        and np.isfinite(design).all()
        and np.linalg.matrix_rank(design) == len(coefficients)
    ):
        coefficients = np.linalg.lstsq(design, trip_counts, rcond=None)[0]
    return [len(days), *coefficients]


def counterfactual_demand(daily: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compare each zone's post-policy pickups with the prediction of a Poisson model fitted on pre-policy data.

    The log mean is a zone term plus weekday, holiday and weather terms. On a full grid of zones and days
    the likelihood factorizes: the shared terms can be fitted on citywide daily totals, and each zone's
    prediction is proportional to its share of the training trips.
    """
    daily = checkpoint_dataframe(daily)
    city_totals = daily.groupBy(DAY, IS_POST_POLICY).agg(
        F.sum("trip_count").alias("city_trips")
    )
    days = city_totals.join(drop_incomplete_conditions(conditions), DAY).withColumn(
        "weekday", weekday(DAY)
    )
    growth = solve_per_group(days, [], _expected_growth, f"{DAY} date, growth double")
    expected_trips = col("trips_before") * col("growth")
    return (
        daily.join(growth, DAY)
        .groupBy(ZONE, "growth")
        .agg(*aggregate_before_after("trips", sum_or_zero, "trip_count"))
        .where("trips_before > 0")
        .select(
            ZONE,
            col("trips_after").alias("actual_trips"),
            expected_trips.alias("expected_trips"),
            try_divide("trips_after", expected_trips).alias("actual_to_expected"),
        )
    )


def _expected_growth(days: pd.DataFrame) -> pd.DataFrame:
    """Return total predicted post-policy trips per training trip, repeated per day; null unless unique and finite."""
    days = days.sort_values(DAY)
    design = np.column_stack(
        [np.eye(7)[days["weekday"]], days[list(CONDITION_COLUMNS)].to_numpy(float)]
    )
    is_post = days[IS_POST_POLICY].to_numpy()
    x_train = design[~is_post]
    x_post = design[is_post]
    y_train = days["city_trips"].to_numpy(float)[~is_post]
    growth = np.nan
    # A prediction is unique only if its design row is a linear combination of the training rows.
    if (
        len(y_train)
        and np.isfinite(design).all()
        and np.linalg.matrix_rank(x_train) == np.linalg.matrix_rank(design)
    ):
        with np.errstate(over="ignore"):
            growth = (
                np.exp(x_post @ _fit_poisson(x_train, y_train)).sum() / y_train.sum()
            )
    return days[[DAY]].assign(growth=growth if np.isfinite(growth) else np.nan)


def _fit_poisson(design: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood Poisson coefficients to positive counts by iteratively reweighted least squares."""
    log_mean = np.log(counts)
    for _ in range(_MAX_NEWTON_STEPS):
        sqrt_weights = np.exp(log_mean / 2)
        working_response = log_mean + counts / sqrt_weights**2 - 1
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], working_response * sqrt_weights, rcond=None
        )[0]
        previous_log_mean = log_mean
        log_mean = design @ coefficients
        if np.abs(log_mean - previous_log_mean).max() < _TOLERANCE:
            return coefficients
    raise ArithmeticError(
        f"The Poisson fit did not converge in {_MAX_NEWTON_STEPS} steps"
    )
