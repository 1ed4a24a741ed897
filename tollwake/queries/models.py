"""Statistical estimates and predictions. Predictive models train on the months before ``HOLDOUT_START``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollwake.columns import MONTH, ROUTE_KEY
from tollwake.models import (
    bootstrap,
    calendar_effects,
    causal,
    clusters,
    fee_exposure,
    forecast,
)
from tollwake.models.duration import DurationModel
from tollwake.operators.cleaning import clean
from tollwake.operators.metrics import count_daily_trips
from tollwake.queries.shared import clean_trips, load_daily_pickups, read_input_table
from tollwake.settings import POLICY_START
from tollwake.sources.dataset import Dataset

# The last month of the study is held out to evaluate predictions.
HOLDOUT_START = date(2025, 3, 1)
HOLDOUT_DAYS = 31


def bootstrap_shift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each zone's percent change in daily demand."""
    return bootstrap.shift_intervals(load_daily_pickups(spark, data_dir))


def weather_adjusted_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's daily demand change at the toll's start, controlling for weekends, holidays and weather."""
    conditions = read_input_table(spark, data_dir, "day_conditions")
    return calendar_effects.weather_adjusted_shift(
        load_daily_pickups(spark, data_dir), conditions
    )


def counterfactual_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's actual post-toll pickups with a counterfactual predicted from its pre-toll days."""
    conditions = read_input_table(spark, data_dir, "day_conditions")
    return calendar_effects.counterfactual_demand(
        load_daily_pickups(spark, data_dir), conditions
    )


def causal_toll_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the toll's causal effect per zone and its uncertainty, adjusted for seasonality and spillover."""
    lookups = (
        read_input_table(spark, data_dir, name)
        for name in ("toll_zones", "zone_borders", "day_conditions")
    )
    return causal.toll_effects(load_daily_pickups(spark, data_dir), *lookups)


def causal_effect_net_of_zone_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the toll's effect per zone, minus the zone's seasonal (placebo) effect from 52 weeks earlier."""
    placebo_start = POLICY_START - timedelta(weeks=52)
    daily_counts = count_daily_trips(
        clean(Dataset(spark, data_dir).raw_trips("trips_prior_year"), placebo_start)
    )
    zone_tables = (
        read_input_table(spark, data_dir, name)
        for name in ("toll_zones", "zone_borders")
    )
    placebo_effects = causal.toll_effects(
        daily_counts, *zone_tables, conditions=None, policy_start=placebo_start
    )
    return causal.subtract_seasonal_effect(
        causal_toll_effect(spark, data_dir), placebo_effects
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout month's pickups per zone and hour from earlier months, and include the actual counts."""
    return forecast.hourly_forecast(
        clean_trips(spark, data_dir), HOLDOUT_START, HOLDOUT_DAYS
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip in the holdout month from its distance, zones and time of day."""
    trips = clean_trips(spark, data_dir)
    is_holdout = col(MONTH) >= f"{HOLDOUT_START:%Y-%m}"
    scored = DurationModel.fit(trips.filter(~is_holdout)).predict(
        trips.filter(is_holdout)
    )
    return scored.select(
        "pickup_datetime",
        *ROUTE_KEY,
        "trip_distance",
        "trip_duration_minutes",
        "predicted_minutes",
    )


def fee_exposure_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's probability of being charged and how many pre-toll trips would have paid the fee."""
    toll_zones = read_input_table(spark, data_dir, "toll_zones")
    return fee_exposure.fee_exposure(
        clean_trips(spark, data_dir), toll_zones, HOLDOUT_START
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by time-of-day profile, such as office, residential, nightlife and airport."""
    return clusters.profile_clusters(clean_trips(spark, data_dir))
