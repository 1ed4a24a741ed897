"""Compare changes in demand and traffic speed between the toll area and the rest of the city."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expm1,
    lit,
    log,
    size,
    try_divide,
    when,
    zeroifnull,
)

from tollwake.columns import DAY, HOUR, IS_POST_POLICY, ZONE
from tollwake.functions.frames import literal_frame, global_window
from tollwake.functions.measures import (
    aggregate_before_after,
    percent,
    percent_change,
    sum_or_zero,
)
from tollwake.functions.wallclock import trip_seconds, weekday_no, weeks_since
from tollwake.operators.metrics import (
    AVG_TRIPS_AFTER,
    AVG_TRIPS_BEFORE,
    compute_period_means,
)
from tollwake.operators.quantiles import compute_exact_medians
from tollwake.operators.zones import (
    with_area_class,
    with_hops_to_toll_area,
    with_toll_endpoint_flags,
    with_toll_flag,
)
from tollwake.settings import POLICY_START

# Placebo cutoffs, in whole weeks before the policy start.
PLACEBO_WEEKS = range(3, 12)


def compute_shift_by_area_class(
    daily_counts: DataFrame, toll_zones: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compare total pre- and post-policy demand by area class: inside, bridge or tunnel approach, edge and outside."""
    return (
        with_area_class(compute_period_means(daily_counts), toll_zones, borders)
        .groupBy("area_class")
        .agg(
            count("*").alias("zone_count"),
            count_if(col(AVG_TRIPS_AFTER) < col(AVG_TRIPS_BEFORE)).alias("zones_down"),
            F.sum(AVG_TRIPS_BEFORE).alias("total_before"),
            F.sum(AVG_TRIPS_AFTER).alias("total_after"),
        )
        .withColumn("pct_change", percent_change("total_before", "total_after"))
    )


def compute_shift_by_distance(
    daily_counts: DataFrame, toll_zones: DataFrame, borders: DataFrame
) -> DataFrame:
    """Return each zone's period means, its hops to the toll area and the change across all zones at that distance."""
    by_hops = Window.partitionBy("hops")
    before = F.sum(AVG_TRIPS_BEFORE).over(by_hops)
    after = F.sum(AVG_TRIPS_AFTER).over(by_hops)
    return with_hops_to_toll_area(
        compute_period_means(daily_counts), toll_zones, borders
    ).select(
        ZONE,
        "hops",
        AVG_TRIPS_BEFORE,
        AVG_TRIPS_AFTER,
        percent(after - before, before).alias("ring_pct_change"),
    )


def shift_by_hour_of_week(trips: DataFrame, toll_zones: DataFrame) -> DataFrame:
    """Pickups inside and outside the toll area for all 168 hours of the week, per day of that weekday."""
    slot_keys = ["in_toll_area", "weekday_no", HOUR]
    all_slots = literal_frame(
        trips.sparkSession,
        product((True, False), range(1, 8), range(24)),
        f"in_toll_area boolean, weekday_no int, {HOUR} int",
    )
    weekday_count = size(
        collect_set(DAY).over(Window.partitionBy("weekday_no", IS_POST_POLICY))
    )
    hourly_counts = (
        with_toll_flag(trips, toll_zones)
        .groupBy("in_toll_area", DAY, HOUR, IS_POST_POLICY)
        .agg(count("*").alias("trips"))
        .withColumn("weekday_no", weekday_no(DAY))
        .withColumn("days", weekday_count)
    )
    daily_means = {
        f"daily_{period}": zeroifnull(col(f"trips_{period}") / col(f"days_{period}"))
        for period in ("before", "after")
    }
    return (
        all_slots.unionByName(hourly_counts, allowMissingColumns=True)
        .groupBy(*slot_keys)
        .agg(
            *aggregate_before_after("trips", sum_or_zero, "trips"),
            *aggregate_before_after("days", F.max, "days"),
        )
        .withColumns(daily_means)
        .withColumn("pct_change", percent_change(*daily_means))
        .drop("days_before", "days_after")
    )


def difference_in_differences(
    trips: DataFrame,
    toll_zones: DataFrame,
    policy_start: date = POLICY_START,
    placebo_weeks: Sequence[int] = PLACEBO_WEEKS,
) -> DataFrame:
    """Estimate the change in the daily log ratio of inside to outside pickups at the policy and placebo cutoffs.

    Placebo tests use only pre-policy days, so their effects show how much change noise and seasonality produce.
    """
    cutoffs = [
        policy_start,
        *(policy_start - timedelta(weeks=weeks) for weeks in placebo_weeks),
    ]
    day = col(DAY)
    cutoff = col("cutoff_date")
    log_ratio = log(col("inside") / col("outside"))
    observations = (
        _count_daily_trips_by_area(trips, toll_zones)
        .filter("inside > 0 AND outside > 0")
        .withColumn(
            "cutoff_date",
            explode(when(day < policy_start, lit(cutoffs)).otherwise(lit(cutoffs[:1]))),
        )
    )
    return (
        literal_frame(trips.sparkSession, zip(cutoffs), "cutoff_date date")
        .unionByName(observations, allowMissingColumns=True)
        .groupBy(cutoff)
        .agg(
            (cutoff != policy_start).alias("is_placebo"),
            count_if(day < cutoff).alias("days_before"),
            count_if(day >= cutoff).alias("days_after"),
            (
                avg(when(day >= cutoff, log_ratio)) - avg(when(day < cutoff, log_ratio))
            ).alias("effect"),
        )
        .withColumn("pct_effect", 100 * expm1("effect"))
    )


def compute_weekly_event_study(
    trips: DataFrame, toll_zones: DataFrame, policy_start: date = POLICY_START
) -> DataFrame:
    """Index mean daily pickups inside and outside the toll area by week since the policy start (pre-policy = 100)."""

    def index_to_baseline(area: str) -> Column:
        pickups = col(f"{area}_trips")
        days = col("day_count")
        baseline = [
            F.sum(when(col("week_no") < 0, value)).over(global_window())
            for value in (pickups, days)
        ]
        return percent(pickups / days, try_divide(*baseline)).alias(f"{area}_index")

    return (
        _count_daily_trips_by_area(trips, toll_zones)
        .groupBy(weeks_since(policy_start, DAY).alias("week_no"))
        .agg(
            count("*").alias("day_count"),
            *(F.sum(area).alias(f"{area}_trips") for area in ("inside", "outside")),
        )
        .select("*", index_to_baseline("inside"), index_to_baseline("outside"))
    )


def speed_by_hour(trips: DataFrame, toll_zones: DataFrame) -> DataFrame:
    """Exact median speeds by hour and period for trips wholly within and wholly clear of the toll area."""
    same_area_trips = with_toll_endpoint_flags(trips, toll_zones).filter(
        "starts_inside = ends_inside"
    )
    miles_per_hour = try_divide(3600 * col("trip_distance"), trip_seconds())
    return (
        compute_exact_medians(
            same_area_trips, ["starts_inside", HOUR, IS_POST_POLICY], miles_per_hour
        )
        .groupBy(col("starts_inside").alias("in_toll_area"), HOUR)
        .agg(
            *aggregate_before_after("trips", sum_or_zero, "trip_count"),
            *aggregate_before_after("median_mph", F.max, "median"),
        )
    )


def _count_daily_trips_by_area(trips: DataFrame, toll_zones: DataFrame) -> DataFrame:
    is_inside = col("in_toll_area")
    trips_by_day = with_toll_flag(trips, toll_zones).groupBy(DAY)
    return trips_by_day.agg(
        count_if(is_inside).alias("inside"), count_if(~is_inside).alias("outside")
    )
