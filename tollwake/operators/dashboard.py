"""Dashboard metrics, rankings and chart series, computed from the gold tables.

``shift`` is the demand shift table, with one row per zone, and ``fees`` is the monthly fee summary.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bround,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    floor,
    least,
    lit,
    rint,
    row_number,
    sequence,
    try_divide,
)

from tollwake.columns import MONTH, ZONE
from tollwake.functions.frames import with_sort_number
from tollwake.functions.measures import percent_change, sum_or_zero
from tollwake.operators.metrics import AVG_TRIPS_AFTER, AVG_TRIPS_BEFORE

# Dashboard controls: the default and upper limit of the minimum baseline filter, and the default ranking length.
DEFAULT_MIN_BASELINE = 5
MAX_SWEEP_BASELINE = 50
DEFAULT_TOP_N = 10


def compute_headline_metrics(shift: DataFrame, fees: DataFrame) -> DataFrame:
    """Return one row with citywide daily trips before and after the toll, their percent change and total fee revenue.

    The totals sum per-zone means taken over each zone's active days, so they can exceed the true daily mean.
    """
    combined = shift.select(AVG_TRIPS_BEFORE, AVG_TRIPS_AFTER).unionByName(
        fees.select("total_cbd_fee_revenue"), allowMissingColumns=True
    )
    return combined.agg(
        sum_or_zero(AVG_TRIPS_BEFORE).alias("total_before"),
        sum_or_zero(AVG_TRIPS_AFTER).alias("total_after"),
        sum_or_zero("total_cbd_fee_revenue").alias("total_fee_revenue"),
    ).select(
        "total_before",
        "total_after",
        bround(percent_change("total_before", "total_after"), 1).alias(
            "pct_change_citywide"
        ),
        "total_fee_revenue",
    )


def get_fee_trend(fees: DataFrame) -> DataFrame:
    """Return fee revenue and the percentage of trips charged, ordered by month."""
    return with_sort_number(
        fees.select(MONTH, "total_cbd_fee_revenue", "pct_trips_charged_cbd_fee"), MONTH
    )


def get_borough_options(shift: DataFrame) -> DataFrame:
    """Return the distinct boroughs that have pickups, sorted. Names are compared without normalization."""
    return with_sort_number(shift.select("borough").dropna().distinct(), "borough")


def filter_zones(
    shift: DataFrame,
    boroughs: Collection[str] | None = None,
    min_baseline: float = DEFAULT_MIN_BASELINE,
) -> DataFrame:
    """Filter to zones in ``boroughs`` (default: all) with at least ``min_baseline`` mean daily pre-policy trips."""
    borough_filter = (
        col("borough").isNotNull()
        if boroughs is None
        else col("borough").isin(*boroughs)
    )
    return shift.filter(borough_filter & (col(AVG_TRIPS_BEFORE) >= min_baseline))


def rank_zones_by_shift(shift: DataFrame) -> DataFrame:
    """Rank zones from the largest loss to the largest gain. New zones have a null change and sort last."""
    return with_sort_number(shift, *_order_losses_first())


def get_top_losses(shift: DataFrame, length: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``length`` zones with the largest percent decrease in demand."""
    return with_sort_number(
        shift.orderBy(*_order_losses_first()).limit(length), *_order_losses_first()
    )


def get_top_gains(shift: DataFrame, length: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``length`` zones with the largest percent increase. New zones are selected first but listed last."""
    return with_sort_number(
        shift.orderBy(*_order_new_zones_first()).limit(length), *_order_gains_first()
    )


def get_top_movers_by_borough(
    shift: DataFrame, length: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``get_top_losses`` and ``get_top_gains`` rankings per borough, labelled 'losses' and 'gains'."""
    borough_window = Window.partitionBy("borough")

    def build_ranking(
        list_name: str, selection_order: list[Column], display_order: list[Column]
    ) -> DataFrame:
        ranked = shift.withColumn(
            "place", row_number().over(borough_window.orderBy(*selection_order))
        )
        sort_no = row_number().over(borough_window.orderBy(*display_order))
        return ranked.filter(col("place") <= length).select(
            "borough",
            lit(list_name).alias("list_name"),
            sort_no.alias("sort_no"),
            ZONE,
            "zone_name",
            "pct_change",
        )

    losses = build_ranking("losses", _order_losses_first(), _order_losses_first())
    return losses.unionByName(
        build_ranking("gains", _order_new_zones_first(), _order_gains_first())
    )


def borough_change(shift: DataFrame) -> DataFrame:
    """Return the unweighted mean percent change of each borough's zones, in ascending order."""
    return with_sort_number(
        _aggregate_mean_change(shift, "borough"),
        asc_nulls_last("avg_pct_change"),
        "borough",
    )


def sweep_min_baseline(
    shift: DataFrame, max_threshold: int = MAX_SWEEP_BASELINE
) -> DataFrame:
    """Compute ``borough_change`` for every integer minimum baseline from 0 to ``max_threshold``."""
    thresholds_met = sequence(
        lit(0), least(floor(AVG_TRIPS_BEFORE), lit(max_threshold)).cast("int")
    )
    zones_by_threshold = filter_zones(shift, min_baseline=0).withColumn(
        "min_baseline", explode(thresholds_met)
    )
    return _aggregate_mean_change(zones_by_threshold, "min_baseline", "borough")


def _aggregate_mean_change(shift: DataFrame, *keys: str) -> DataFrame:
    # Changes have one decimal place. Summing whole tenths avoids float error, so equal means tie and sort stably.
    tenths = rint(col("pct_change") * 10)
    return shift.groupBy(*keys).agg(
        count("*").alias("zone_count"),
        try_divide(F.sum(tenths), 10 * count(tenths)).alias("avg_pct_change"),
    )


def _order_losses_first() -> list[Column]:
    return [asc_nulls_last("pct_change"), asc(ZONE)]


def _order_gains_first() -> list[Column]:
    return [desc_nulls_last("pct_change"), asc(ZONE)]


def _order_new_zones_first() -> list[Column]:
    return [desc_nulls_first("pct_change"), asc(ZONE)]
