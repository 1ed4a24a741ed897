"""Toll fee analysis: charged trips, fee revenue and billing accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank, trunc, when, window

from tollwake.columns import DAY, FEE, MONTH, IS_POST_POLICY, ZONE
from tollwake.functions.frames import global_window
from tollwake.functions.measures import percent, sum_or_zero, trips_charged
from tollwake.operators.zones import (
    classify_toll_flow,
    with_toll_endpoint_flags,
    with_zone_names,
)


def crossing_flows(trips: DataFrame, toll_zones: DataFrame) -> DataFrame:
    """Aggregate trips and fees by month, period and toll area ``flow``: 'within', 'inbound', 'outbound', 'outside'."""
    share = percent(
        col("trip_count"),
        F.sum("trip_count").over(Window.partitionBy(MONTH, IS_POST_POLICY)),
    )
    return (
        with_toll_endpoint_flags(trips, toll_zones)
        .groupBy(MONTH, IS_POST_POLICY, "starts_inside", "ends_inside")
        .agg(
            classify_toll_flow().alias("flow"),
            count("*").alias("trip_count"),
            *_fee_aggregations(),
        )
        .select(
            MONTH,
            IS_POST_POLICY,
            "flow",
            "trip_count",
            share.alias("pct_of_trips"),
            "trips_charged",
            "fee_revenue",
        )
    )


def aggregate_inflow_windows(
    trips: DataFrame,
    toll_zones: DataFrame,
    lookup: DataFrame,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> DataFrame:
    """Count total and charged trips into the toll area per sliding pickup window and origin borough."""
    inbound = with_toll_endpoint_flags(trips, toll_zones).filter(
        "ends_inside AND NOT starts_inside"
    )
    return (
        with_zone_names(inbound, lookup)
        .groupBy(
            window("pickup_datetime", length, slide).start.alias("window_start"),
            "borough",
        )
        .agg(count("*").alias("inbound_trips"), trips_charged().alias("trips_charged"))
    )


def audit_fee_charges(trips: DataFrame, toll_zones: DataFrame) -> DataFrame:
    """Aggregate trips and fees by month, vendor and audit ``finding``.

    The fee is due on post-policy trips that start or end in the toll area.
    """
    fee = col(FEE)
    is_post_policy = col(IS_POST_POLICY)
    is_fee_due = is_post_policy & (col("starts_inside") | col("ends_inside"))
    finding = (
        when(fee.isNull(), "missing")
        .when(fee < 0, "negative")
        .when((fee > 0) & ~is_post_policy, "early")
        .when((fee > 0) & ~is_fee_due, "charged_outside")
        .when((fee == 0) & is_fee_due, "uncharged")
        .otherwise("consistent")
    )
    return (
        with_toll_endpoint_flags(trips, toll_zones)
        .groupBy(MONTH, "vendor_id", finding.alias("finding"))
        .agg(count("*").alias("trip_count"), F.sum(fee).alias("fee_sum"))
    )


def compute_fee_burden_by_zone(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each pickup zone's post-policy fee revenue, the fee's share of the total billed, and revenue rank."""
    # Rank on whole cents so floating-point error in the sum cannot break a tie.
    revenue_rank = rank().over(
        global_window().orderBy(F.round(100 * col("fee_revenue")).desc())
    )
    zone_fees = (
        trips.filter(IS_POST_POLICY)
        .groupBy(ZONE)
        .agg(
            count("*").alias("total_trips"),
            *_fee_aggregations(),
            percent(sum_or_zero(FEE), F.sum("total_amount")).alias("pct_of_bill"),
        )
    )
    enriched = with_zone_names(zone_fees, lookup)
    return enriched.select(
        ZONE,
        "borough",
        "zone_name",
        *zone_fees.columns[1:],
        revenue_rank.alias("revenue_rank"),
    )


def compute_cumulative_revenue(trips: DataFrame) -> DataFrame:
    """Compute daily post-policy fee revenue with month-to-date and overall running totals."""
    return (
        trips.filter(IS_POST_POLICY)
        .groupBy(DAY)
        .agg(*_fee_aggregations())
        .withColumn(
            "month_to_date",
            F.sum("fee_revenue").over(
                Window.partitionBy(trunc(DAY, "month")).orderBy(DAY)
            ),
        )
        .withColumn(
            "running_total", F.sum("fee_revenue").over(global_window().orderBy(DAY))
        )
    )


def _fee_aggregations() -> list[Column]:
    return [
        trips_charged().alias("trips_charged"),
        sum_or_zero(FEE).alias("fee_revenue"),
    ]
