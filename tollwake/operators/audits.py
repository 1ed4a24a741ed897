"""Audits for issues that pass cleaning but distort gold tables: duplicates, refunds, fare outliers and DST changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    least,
    struct,
    trunc,
    when,
)

from tollwake.columns import DAY, MONTH, RIDE_KEY, ROUTE_KEY, IS_POST_POLICY, ZONE
from tollwake.functions.frames import broadcast_if_small
from tollwake.functions.measures import (
    aggregate_before_after,
    fare_per_mile,
    is_finite,
    mean_or_zero,
    percent_change,
    sum_or_zero,
)
from tollwake.functions.wallclock import day_of, trip_minutes, trip_seconds, year_month
from tollwake.operators.cleaning import passes_rules
from tollwake.operators.quantiles import compute_values_at_ranks
from tollwake.settings import POLICY_START, ROUTE_COUNT
from tollwake.sources.files import checkpoint_dataframe

# There are two DST transitions a year. Each adds a condition to the query plan.
_MAX_CLOCK_CHANGES = 400


def find_duplicate_rides(trips: DataFrame) -> DataFrame:
    """Return rides with duplicate rows, and the revenue in excess of each ride's largest ``total_amount``.

    The trips are shuffled once, after partial aggregation. A ride's min and max amounts determine its distinct count,
    unless they differ and it has three or more amounts; only those rides are re-read for an exact distinct count.
    """
    amount = col("total_amount")
    min_amount = col("low")
    max_amount = col("high")
    duplicates = checkpoint_dataframe(
        trips.groupBy(*RIDE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count(amount).alias("bills"),
            F.min(amount).alias("low"),
            F.max(amount).alias("high"),
            (F.sum(amount) - F.max(amount)).alias("excess_amount"),
        )
        .filter("copies > 1")
        .withColumn("ride", struct(*RIDE_KEY))
    )
    ambiguous_rides = duplicates.filter(
        (col("bills") > 2) & (min_amount != max_amount)
    ).select("ride")
    distinct_counts = (
        trips.select(struct(*RIDE_KEY).alias("ride"), amount)
        .join(
            broadcast_if_small(ambiguous_rides, ambiguous_rides.count()),
            "ride",
            "left_semi",
        )
        .groupBy("ride")
        .agg(count_distinct(amount).alias("counted"))
    )
    distinct_totals = coalesce(
        "counted",
        when(min_amount != max_amount, 2)
        .when(min_amount == max_amount, 1)
        .otherwise(0),
    )
    return duplicates.join(distinct_counts, "ride", "left").select(
        *RIDE_KEY, "copies", distinct_totals.alias("distinct_totals"), "excess_amount"
    )


def fare_reversals(raw: DataFrame) -> DataFrame:
    """Aggregate clean and refunded trips and fares by month and pickup zone. Each refund reverses at most one trip."""
    trip_count, fare = col("trips"), col("fare")
    reversed_count = least(trip_count, col("refunds"))
    measures = {
        "clean_trips": F.sum(trip_count),
        "reversed_trips": F.sum(reversed_count),
        "gross_fare": F.sum(trip_count * fare),
        "reversed_fare": sum_or_zero(when(reversed_count > 0, reversed_count * fare)),
    }
    return (
        _fares_with_refunds(raw)
        .groupBy(trunc(DAY, "month").alias("month"), ZONE)
        .agg(*(value.alias(name) for name, value in measures.items()))
        .select(year_month("month").alias(MONTH), ZONE, *measures)
    )


def reconciled_demand_shift(
    raw: DataFrame, policy_start: date = POLICY_START
) -> DataFrame:
    """Compare each zone's published demand shift with the shift after removing duplicates and refunded rides.

    Rows are deduplicated by ride and fare, and excluded if that fare was refunded. Both shifts are
    computed over the same days, those with a clean trip, so they differ only by the ``surplus_trips``.
    """
    return (
        _fares_with_refunds(raw)
        .groupBy(ZONE, DAY)
        .agg(
            F.sum("trips").alias("trips"), count_if(col("refunds") == 0).alias("rides")
        )
        .withColumn(IS_POST_POLICY, col(DAY) >= policy_start)
        .groupBy(ZONE)
        .agg(
            (F.sum("trips") - F.sum("rides")).alias("surplus_trips"),
            *aggregate_before_after("published", mean_or_zero, "trips"),
            *aggregate_before_after("settled", mean_or_zero, "rides"),
        )
        .withColumn(
            "published_pct_change",
            percent_change("published_before", "published_after"),
        )
        .withColumn(
            "settled_pct_change", percent_change("settled_before", "settled_after")
        )
    )


def _fares_with_refunds(raw: DataFrame) -> DataFrame:
    """Count clean ``trips`` and negative-fare ``refunds`` for each ride and absolute ``fare`` that has a clean row.

    Grouping both on a shared key matches them without a join, which would be many-to-many when rows are
    duplicated.
    """
    is_refund = col("fare_amount") < 0
    return (
        raw.filter(is_refund | passes_rules())
        .groupBy(*RIDE_KEY, F.abs("fare_amount").alias("fare"))
        .agg(count_if(~is_refund).alias("trips"), count_if(is_refund).alias("refunds"))
        .filter("trips > 0")
        .withColumn(DAY, day_of("pickup_datetime"))
    )


def fare_outliers(
    trips: DataFrame, fence: float = 3, min_route_trips: int = 8
) -> DataFrame:
    """Return trips whose fare per mile is more than ``fence`` interquartile ranges outside their route's quartiles.

    The quartiles are exact and are broadcast to avoid shuffling the trips.
    """
    rate = col("fare_per_mile")
    q1 = col("q1")
    q3 = col("q3")
    fares = trips.select(*ROUTE_KEY, "pickup_datetime", "fare_amount", "trip_distance")
    fares = fares.withColumn("fare_per_mile", fare_per_mile()).filter(is_finite(rate))
    ranks = {
        "q1": lambda count: ceil(count / 4),
        "q3": lambda count: ceil(3 * count / 4),
    }
    quartiles = compute_values_at_ranks(fares, ROUTE_KEY, rate, ranks).filter(
        col("trip_count") >= min_route_trips
    )
    margin = fence * (q3 - q1)
    fares_with_quartiles = fares.join(
        broadcast_if_small(quartiles.drop("trip_count"), ROUTE_COUNT), list(ROUTE_KEY)
    )
    return fares_with_quartiles.filter((rate > q3 + margin) | (rate < q1 - margin))


def clock_change_trips(raw: DataFrame, clock_changes: DataFrame) -> DataFrame:
    """Return otherwise valid trips that span a DST transition, with their recorded and true durations.

    ``status`` is 'bent' if the trip passes cleaning, and 'rejected' if the transition put its dropoff before pickup.
    Trips within the repeated hour whose timestamps are in order are indistinguishable from normal ones and are omitted.
    """
    transitions = (
        clock_changes.select("jump_from", "jump_to")
        .dropna()
        .limit(_MAX_CLOCK_CHANGES + 1)
        .collect()
    )
    if len(transitions) > _MAX_CLOCK_CHANGES:
        raise ValueError(
            f"There are over {_MAX_CLOCK_CHANGES} clock changes; pass only those of the trips' years"
        )
    offset_exprs = (
        [
            f"""if(pickup_datetime < TIMESTAMP_NTZ '{start}' AND dropoff_datetime >= TIMESTAMP_NTZ '{end}'
            AND (dropoff_datetime >= TIMESTAMP_NTZ '{start}' OR dropoff_datetime < pickup_datetime),
            {(end - start).total_seconds()}D, NULL)"""
            for start, end in transitions
        ]
        or ["double(NULL)"]
    )
    offset_seconds = expr(
        f"aggregate(array({', '.join(offset_exprs)}), 0D, (total, jump) -> total + coalesce(jump, 0))"
    )
    spans_transition = expr(f"coalesce({', '.join(offset_exprs)}) IS NOT NULL")
    return raw.filter(spans_transition & passes_rules(waived=["time_order"])).select(
        *RIDE_KEY,
        expr("if(dropoff_datetime > pickup_datetime, 'bent', 'rejected')").alias(
            "status"
        ),
        trip_minutes().alias("recorded_minutes"),
        F.round((trip_seconds() - offset_seconds) / 60, 2).alias("true_minutes"),
    )
