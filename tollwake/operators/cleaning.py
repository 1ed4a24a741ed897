"""Trip validation rules and the transformations that produce silver and quarantine rows.

The rules are defined in one ordered mapping. The filter, the reject counts and the quarantine reasons are all
derived from it, so they stay consistent. All functions also support streaming DataFrames.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tollwake.columns import DAY, DROPOFF_ZONE, FEE, HOUR, MONTH, IS_POST_POLICY, ZONE
from tollwake.functions.wallclock import (
    day_of,
    hour_of,
    in_month_sql,
    midnight,
    trip_minutes,
)
from tollwake.settings import MIN_ZONE_ID, MAX_ZONE_ID, POLICY_START

# A row passes a rule only if the condition is true, so a null column fails every rule that references it.
RULES = {
    "fare_positive": "fare_amount > 0",
    "distance_positive": "trip_distance > 0",
    "passengers_positive": "passenger_count > 0",
    "time_order": "dropoff_datetime > pickup_datetime",
    "pickup_zone": f"{ZONE} >= {MIN_ZONE_ID} AND {ZONE} <= {MAX_ZONE_ID}",
    "dropoff_zone": f"{DROPOFF_ZONE} >= {MIN_ZONE_ID} AND {DROPOFF_ZONE} <= {MAX_ZONE_ID}",
    "source_month": in_month_sql("pickup_datetime", "source_month"),
}

RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

# The columns of the silver table, in order.
SILVER_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "passenger_count",
    "trip_distance",
    ZONE,
    DROPOFF_ZONE,
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    FEE,
    DAY,
    HOUR,
    MONTH,
    IS_POST_POLICY,
)

# The columns that ``validate_trips`` adds to a raw row.
VALIDATED_SCHEMA = f"""
    reasons string, trip_duration_minutes double, {DAY} date, {HOUR} int, {MONTH} string, {IS_POST_POLICY} boolean"""


def passes_rules(waived: Collection[str] = ()) -> Column:
    """Return a predicate that is true for rows passing all rules not in ``waived``, and false or null otherwise."""
    if unknown := set(waived) - set(RULES):
        raise ValueError(
            f"Unknown rules {sorted(unknown)}; the rules are {list(RULES)}"
        )
    return expr(
        " AND ".join(
            f"({condition})" for name, condition in RULES.items() if name not in waived
        )
    )


def is_rejected() -> Column:
    """Return a predicate that is true for rows failing any rule. It is never null."""
    return ~passes_rules().eqNullSafe(True)


def failed_rules_bitmask() -> Column:
    """Encode a row's failed rules as a bitmask of ``RULE_BITS``, for use as a compact grouping key."""
    return expr(
        " + ".join(f"if({RULES[name]}, 0, {bit})" for name, bit in RULE_BITS.items())
    )


def clean(raw: DataFrame, policy_start: date = POLICY_START) -> DataFrame:
    """Return the valid trips in the silver schema."""
    return (
        raw.filter(passes_rules())
        .withColumns(_derived_columns(policy_start))
        .selectExpr(*SILVER_COLUMNS)
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Return the rejected rows with an added ``reasons`` column: their failed rules, comma-separated in rule order."""
    return raw.filter(is_rejected()).withColumn("reasons", _rejection_reasons())


def validate_trips(raw: DataFrame, policy_start: date = POLICY_START) -> DataFrame:
    """Add ``reasons`` to all rows and derived columns to valid ones, to build silver and quarantine in one pass."""
    is_valid = col("reasons") == ""
    derived = {
        name: when(is_valid, value)
        for name, value in _derived_columns(policy_start).items()
    }
    return raw.withColumn("reasons", _rejection_reasons()).withColumns(derived)


def _rejection_reasons() -> Column:
    failed_rules_sql = ", ".join(
        f"if({condition}, NULL, '{name}')" for name, condition in RULES.items()
    )
    return expr(f"concat_ws(',', {failed_rules_sql})")


def _derived_columns(policy_start: date) -> dict[str, Column]:
    # The month check is redundant, but lets a filter on the flag prune earlier files even if they have bad timestamps.
    in_tolled_month = col("source_month") >= f"{policy_start:%Y-%m}"
    return {
        "trip_duration_minutes": trip_minutes(),
        DAY: day_of("pickup_datetime"),
        HOUR: hour_of("pickup_datetime"),
        # The source_month rule guarantees this is the pickup month, which avoids formatting the timestamp.
        MONTH: col("source_month"),
        IS_POST_POLICY: in_tolled_month
        & (col("pickup_datetime") >= midnight(policy_start)),
    }
