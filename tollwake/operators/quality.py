"""Data quality reports on the raw feed: rejected rows, zone lookup coverage and sensitivity to cleaning rules."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    months_between,
    trunc,
    when,
)

from tollwake.columns import DAY, DROPOFF_ZONE, ROUTE_KEY, IS_POST_POLICY, ZONE
from tollwake.functions.frames import literal_frame, union_by_name
from tollwake.functions.measures import (
    aggregate_before_after,
    percent,
    percent_change,
    sum_or_zero,
)
from tollwake.functions.wallclock import day_of, month_start, year_month
from tollwake.operators.cleaning import (
    RULE_BITS,
    RULES,
    failed_rules_bitmask,
    is_rejected,
    passes_rules,
)
from tollwake.operators.zones import is_valid_zone, parse_zone_lookup
from tollwake.settings import POLICY_START

# Without a valid pickup zone and a plausible date, a row can't be attributed to a zone and day.
_MANDATORY_RULES = ("pickup_zone", "source_month")


def count_rejects_by_rule(raw: DataFrame) -> DataFrame:
    """Count rows failing each rule per monthly file: in total, as their first failure and as their only failure.

    The scan only counts rows per combination of failed rules. All three metrics are derived from those counts.
    """
    failed_mask, bit = col("broken"), col("bit")
    conditions = {
        "raw_rows": lit(True),
        "failed_rows": failed_mask.bitwiseAND(bit) != 0,
        "first_failed_rows": failed_mask.bitwiseAND(2 * bit - 1) == bit,
        "only_failed_rows": failed_mask == bit,
    }
    bits_by_rule = map_from_arrays(lit(list(RULE_BITS)), lit(list(RULE_BITS.values())))
    return (
        raw.groupBy("source_month", failed_rules_bitmask().alias("broken"))
        .count()
        .select("*", explode(bits_by_rule).alias("rule_name", "bit"))
        .groupBy("source_month", "rule_name")
        .agg(
            *(
                sum_or_zero(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def reject_rates(
    raw: DataFrame, min_rows: int = 20, alert_threshold: float = 0.5
) -> DataFrame:
    """Compute the reject rate per vendor and pickup date, setting ``alert`` when it exceeds ``alert_threshold``.

    An alert requires at least ``min_rows`` rows. Null vendors and corrupt dates form their own groups.
    """
    raw_rows = col("raw_rows")
    rejected_rows = col("rejected_rows")
    return (
        raw.groupBy("vendor_id", day_of("pickup_datetime").alias(DAY))
        .agg(
            count("*").alias("raw_rows"), count_if(is_rejected()).alias("rejected_rows")
        )
        .withColumn("pct_rejected", percent(rejected_rows, raw_rows))
        .withColumn(
            "alert",
            (raw_rows >= min_rows) & (rejected_rows > alert_threshold * raw_rows),
        )
    )


def count_out_of_month_pickups(raw: DataFrame) -> DataFrame:
    """Count pickups outside their file's month, by source month and pickup month, with the offset in months."""
    measures = {
        "row_count": count("*"),
        "first_pickup": F.min("pickup_datetime"),
        "last_pickup": F.max("pickup_datetime"),
        "otherwise_clean_rows": count_if(passes_rules(waived=["source_month"])),
    }
    return (
        raw.filter(f"pickup_datetime IS NOT NULL AND NOT ({RULES['source_month']})")
        .groupBy(
            "source_month",
            trunc(day_of("pickup_datetime"), "month").alias("pickup_month"),
        )
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .select(
            "source_month",
            year_month("pickup_month").alias("pickup_year_month"),
            F.round(months_between("pickup_month", month_start("source_month")))
            .cast("int")
            .alias("months_off"),
            *measures,
        )
    )


def compute_lookup_coverage(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report pickup and dropoff counts and coverage status for every zone ID in the trips or the lookup."""
    zone_usage = (
        raw.groupBy(*ROUTE_KEY)
        .count()
        .selectExpr(
            f"stack(2, {ZONE}, count, 0L, {DROPOFF_ZONE}, 0L, count) AS (zone_id, pickups, dropoffs)"
        )
    )
    lookup_zones = parse_zone_lookup(lookup).selectExpr(
        "zone_id", "borough IS NOT NULL AND zone_name IS NOT NULL AS named"
    )
    status = (
        when(col("named").isNull(), "unlisted")
        .when(col("pickups") + col("dropoffs") == 0, "unused")
        .when(~col("named"), "unnamed")
        .otherwise("ok")
    )
    return (
        union_by_name([zone_usage, lookup_zones])
        .filter("zone_id IS NOT NULL")
        .groupBy("zone_id")
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("pickups", "dropoffs")),
            bool_or("named").alias("named"),
        )
        .withColumns({"in_valid_range": is_valid_zone("zone_id"), "status": status})
        .drop("named")
    )


def compute_rule_sensitivity(
    raw: DataFrame, policy_start: date = POLICY_START
) -> DataFrame:
    """Compute the citywide demand change with all rules applied ('none') and with each optional rule waived in turn.

    One scan counts rows per zone, day and failed-rule bitmask; each scenario then sums the counts it accepts.
    """
    scenarios = {"none": 0} | {
        name: bit for name, bit in RULE_BITS.items() if name not in _MANDATORY_RULES
    }
    failed_mask = col("broken")
    bits = list(scenarios.values())
    matching_scenarios = when(failed_mask == 0, lit(bits)).when(
        failed_mask.isin(bits), array(failed_mask)
    )
    zone_periods = (
        raw.groupBy(
            ZONE,
            day_of("pickup_datetime").alias(DAY),
            failed_rules_bitmask().alias("broken"),
        )
        .count()
        .withColumn("bit", explode(matching_scenarios))
        .groupBy("bit", ZONE, (col(DAY) >= policy_start).alias(IS_POST_POLICY))
        .agg(
            F.sum("count").alias("trips"),
            (F.sum("count") / count_distinct(DAY)).alias("daily"),
        )
    )
    return (
        literal_frame(
            raw.sparkSession, scenarios.items(), "waived_rule string, bit int"
        )
        .join(zone_periods, "bit", "left")
        .groupBy("waived_rule")
        .agg(
            sum_or_zero("trips").alias("trip_count"),
            *aggregate_before_after("total", sum_or_zero, "daily"),
        )
        .withColumn("pct_change", percent_change("total_before", "total_after"))
    )
