"""Revenue analysis: fares and tips per zone, revenue change decomposition and bill reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    rint,
    size,
    try_divide,
    when,
    zeroifnull,
)

from tollwake.columns import DAY, FEE, IS_POST_POLICY, ZONE
from tollwake.functions.measures import (
    aggregate_before_after,
    is_finite,
    percent,
    sum_or_zero,
)
from tollwake.operators.quantiles import compute_exact_medians
from tollwake.operators.zones import with_zone_names

# Payment type code for cards. The meter records tips only for card payments.
CARD_PAYMENT_TYPE = 1

# Line items of a raw row that should sum to ``total_amount``.
LINE_ITEM_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    FEE,
)

# Buckets are under a cent wide for fares up to 200 dollars, so their medians resolve in a single pass.
_FARE_BUCKET_WIDTH = 0.00005

# Bill components whose effect on revenue is reported separately.
_REVENUE_COMPONENTS = {"fare": "fare_amount", "tip": "tip_amount", "fee": FEE}


def compute_zone_economics(trips: DataFrame) -> DataFrame:
    """Compute revenue per active day, pooled fare per mile, median fare and card tip rate per zone and period."""
    has_card_tip = (col("payment_type") == CARD_PAYMENT_TYPE) & col(
        "tip_amount"
    ).isNotNull()
    measures = {
        "revenue_per_day": F.sum("total_amount") / count_distinct(DAY),
        "pooled_fare_per_mile": try_divide(
            F.sum("fare_amount"), F.sum("trip_distance")
        ),
        "card_tip_pct": percent(
            *(
                F.sum(when(has_card_tip, col(name)))
                for name in ("tip_amount", "fare_amount")
            )
        ),
    }
    totals = trips.groupBy(ZONE, IS_POST_POLICY).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    median_fares = compute_exact_medians(
        trips, [ZONE, IS_POST_POLICY], col("fare_amount"), _FARE_BUCKET_WIDTH
    )
    return totals.join(
        median_fares.withColumnRenamed("median", "median_fare"), [ZONE, IS_POST_POLICY]
    ).select(
        ZONE,
        IS_POST_POLICY,
        "trip_count",
        "revenue_per_day",
        "pooled_fare_per_mile",
        "median_fare",
        "card_tip_pct",
    )


def decompose_revenue_change(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Decompose each borough's change in daily revenue into trip volume, fare, tip, fee and other effects.

    The volume change is weighted by the mean of both periods' revenue per trip, and each component's per-trip
    change by the mean of both periods' daily trips, so the five effects sum to the total change. If a period has
    no trips, the whole change is attributed to volume. All trips are counted. Null or non-finite amounts contribute
    nothing, and ``unpriced_trips`` counts the trips with a null or non-finite total.
    """
    amount_columns = {"revenue": "total_amount"} | _REVENUE_COMPONENTS
    amounts = {
        name: when(is_finite(col(column)), col(column))
        for name, column in amount_columns.items()
    }
    period_days = size(collect_set(DAY).over(Window.partitionBy(IS_POST_POLICY)))
    zone_daily = trips.groupBy(ZONE, DAY, IS_POST_POLICY).agg(
        count("*").alias("trips"),
        count("*").alias("trip_count"),
        count_if(amounts["revenue"].isNull()).alias("unpriced_trips"),
        *(sum_or_zero(amount).alias(name) for name, amount in amounts.items()),
    )
    count_columns = ["trip_count", "unpriced_trips"]
    measures = ["trips", *amounts]
    borough_daily_means = (
        with_zone_names(zone_daily, lookup)
        .withColumn("days", period_days)
        .withColumns({name: col(name) / col("days") for name in measures})
        .groupBy("borough")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            *(
                column
                for name in measures
                for column in aggregate_before_after(name, sum_or_zero, name)
            ),
        )
    )
    component_effects = {
        f"{component}_effect": _price_effect(component)
        for component in _REVENUE_COMPONENTS
    }
    return borough_daily_means.select(
        "borough",
        *count_columns,
        col("revenue_before").alias("daily_revenue_before"),
        col("revenue_after").alias("daily_revenue_after"),
        (col("revenue_after") - col("revenue_before") - _price_effect("revenue")).alias(
            "trips_effect"
        ),
        *(effect.alias(name) for name, effect in component_effects.items()),
        (_price_effect("revenue") - sum(component_effects.values())).alias(
            "other_effect"
        ),
    )


def _price_effect(measure: str) -> Column:
    """Return the per-trip change in ``measure`` multiplied by the mean of both periods' daily trips."""
    change_per_trip = try_divide(f"{measure}_after", "trips_after") - try_divide(
        f"{measure}_before", "trips_before"
    )
    return zeroifnull(change_per_trip * (col("trips_before") + col("trips_after")) / 2)


def audit_bill_totals(raw: DataFrame) -> DataFrame:
    """Count raw rows and sum unreconciled amounts by monthly file, payment type and ``finding``.

    A total is 'balanced' if it equals the sum of ``LINE_ITEM_COLUMNS`` to the cent, and otherwise 'above_items' or
    'below_items'. Null line items count as 0; a row with a null total or any non-finite amount is 'unpriced'.
    """
    diff = col("gap_cents")
    finding = (
        when(diff.isNull(), "unpriced")
        .when(diff > 0, "above_items")
        .when(diff < 0, "below_items")
        .otherwise("balanced")
    )
    diff_cents = rint(
        100
        * (col("total_amount") - sum(zeroifnull(item) for item in LINE_ITEM_COLUMNS))
    )
    return (
        raw.withColumn("gap_cents", when(is_finite(diff_cents), diff_cents))
        .groupBy("source_month", "payment_type", finding.alias("finding"))
        .agg(
            count("*").alias("row_count"),
            (F.sum(diff) / 100).alias("unexplained_amount"),
        )
    )
