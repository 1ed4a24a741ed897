"""Lakehouse reconciliation checks. Every metric is computed directly from the stored table it describes."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tollwake.columns import DAY, MONTH
from tollwake.functions.frames import union_by_name
from tollwake.functions.measures import sum_or_zero
from tollwake.plans.gold import FEES, GOLD_TABLES, HOURLY, SHIFT
from tollwake.plans.lakehouse import Lakehouse
from tollwake.session import run_concurrently


def build_dataset_inventory(lake: Lakehouse) -> DataFrame:
    """Return one row per dataset with its stage, row count and, where applicable, the number of trips it covers."""
    row_count = count("*")
    null_trip_count = lit(None).cast("bigint")
    datasets = [
        (1, "bronze_trips", lake.raw_trips(), row_count),
        (1, "zone_lookup", lake.zone_lookup(), null_trip_count),
        (2, "silver_trips", lake.silver().read(), row_count),
        (3, HOURLY, lake.gold(HOURLY).read(), sum_or_zero("trip_count")),
        (3, SHIFT, lake.gold(SHIFT).read(), null_trip_count),
        (3, FEES, lake.gold(FEES).read(), sum_or_zero("total_trips")),
    ]
    return union_by_name(
        df.agg(
            lit(stage).alias("stage_no"),
            lit(name).alias("dataset"),
            row_count.alias("row_count"),
            trip_count.alias("trips_covered"),
        )
        for stage, name, df, trip_count in datasets
    )


def get_dataset_sizes(lake: Lakehouse) -> list[tuple[str, int, int | None]]:
    """Return each dataset's name and row count, plus column counts for silver and gold (read as plain Parquet)."""
    paths = {"silver_trips": lake.silver_dir} | {
        name: lake.gold(name).path for name in GOLD_TABLES
    }

    def get_size(name: str) -> tuple[str, int, int | None]:
        if name in paths:
            df = lake.spark.read.parquet(paths[name])
            return name, df.count(), len(df.columns)
        return (
            name,
            (
                lake.raw_trips() if name == "bronze_trips" else lake.quarantine().read()
            ).count(),
            None,
        )

    return run_concurrently(
        lake.spark,
        [
            partial(get_size, name)
            for name in ("bronze_trips", "quarantine_trips", *paths)
        ],
    )


def count_rows_by_month(lake: Lakehouse) -> DataFrame:
    """Count rows and trips per source month in bronze, silver and the two monthly gold tables."""
    one = lit(1)
    return _aggregate_monthly_totals(
        [
            (lake.raw_trips(), "source_month", {"bronze_rows": one}),
            (lake.silver().read(), MONTH, {"silver_rows": one}),
            (
                lake.gold(HOURLY).read(),
                MONTH,
                {"hourly_rows": one, "hourly_trips": col("trip_count")},
            ),
            (lake.gold(FEES).read(), MONTH, {"fee_summary_trips": col("total_trips")}),
        ]
    )


def reconcile_by_month(lake: Lakehouse) -> DataFrame:
    """Return each layer's row counts and amounts per source month, and whether every raw row is accounted for."""
    one, amount = lit(1), col("total_amount")
    gold_measures = {
        "gold_trips": col("trip_count"),
        "gold_revenue": col("total_revenue"),
    }
    totals_df = _aggregate_monthly_totals(
        [
            (
                lake.raw_trips(),
                "source_month",
                {"bronze_rows": one, "bronze_amount": amount},
            ),
            (
                lake.quarantine().read(),
                "source_month",
                {"quarantine_rows": one, "quarantine_amount": amount},
            ),
            (
                lake.silver().read(),
                MONTH,
                {"silver_rows": one, "silver_amount": amount},
            ),
            (lake.gold(HOURLY).read(), MONTH, gold_measures),
        ]
    )
    count_cols = ["bronze_rows", "quarantine_rows", "silver_rows", "gold_trips"]
    amount_cols = [
        "bronze_amount",
        "quarantine_amount",
        "silver_amount",
        "gold_revenue",
    ]
    is_balanced = F.expr(
        "bronze_rows = quarantine_rows + silver_rows AND gold_trips = silver_rows"
    )
    return totals_df.select(
        "source_month", *count_cols, *amount_cols, is_balanced.alias("rows_balance")
    )


def summarize_silver_by_day(lake: Lakehouse) -> DataFrame:
    """Return the trip count and total revenue in silver for each date."""
    by_day = lake.silver().read().groupBy(DAY, MONTH)
    return by_day.agg(
        count("*").alias("trip_count"), F.sum("total_amount").alias("total_revenue")
    )


def _aggregate_monthly_totals(
    layers: Sequence[tuple[DataFrame, str, Mapping[str, Column]]],
) -> DataFrame:
    """Sum each layer's measures by its month column. Unioning the layers and aggregating once avoids outer joins."""
    measures_df = union_by_name(
        df.select(
            col(month_col).alias("source_month"),
            *(expr.alias(name) for name, expr in measures.items())
        )
        for df, month_col, measures in layers
    )
    return measures_df.groupBy("source_month").agg(
        *(sum_or_zero(name).alias(name) for name in measures_df.columns[1:])
    )
