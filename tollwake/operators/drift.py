"""Schema drift, value drift and version diffs for the monthly source files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    max_by,
    posexplode,
    signum,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tollwake.functions.frames import literal_frame, quoted, union_by_name
from tollwake.functions.measures import is_finite, percent, sum_or_zero
from tollwake.sources.month_files import get_source_months

# Columns monitored for drift. Numeric values are bucketed by powers of two; each category is its own bucket.
_MONITORED_CATEGORICAL_COLUMNS = (
    "vendor_id",
    "payment_type",
    "rate_code_id",
    "passenger_count",
)
_MONITORED_NUMERIC_COLUMNS = ("trip_distance", "fare_amount")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column found in any table: raw name, data type, null count and range per table and month.

    Each table is aggregated once over all its columns; only the aggregated result is exploded into rows.
    """
    column_names = sorted(
        {column.lower() for table in tables.values() for column in table.columns}
        - {"source_month"}
    )
    return union_by_name(
        _profile_table(table_name, table, column_names)
        for table_name, table in tables.items()
    )


def _profile_table(
    table_name: str, table: DataFrame, column_names: list[str]
) -> DataFrame:
    fields = {field.name.lower(): field for field in table.schema}
    metadata_rows, stat_exprs = [], []
    for position, name in enumerate(column_names):
        field = fields.get(name)
        column = quoted(field.name) if field else "NULL"
        is_numeric = field and isinstance(field.dataType, NumericType)
        numeric_expr = (
            f"nanvl(CAST({column if is_numeric else 'NULL'} AS double), NULL)"
        )
        stat_exprs.append(
            f"struct(count({column}) AS filled, min({numeric_expr}) AS low, max({numeric_expr}) AS high)"
        )
        data_type = field and field.dataType.simpleString().removesuffix("_ntz")
        metadata_rows.append((position, name, field and field.name, data_type))
    column_metadata = literal_frame(
        table.sparkSession,
        metadata_rows,
        "position int, column_name string, raw_name string, data_type string",
    )
    return (
        table.groupBy("source_month")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({', '.join(stat_exprs)})").alias("columns"),
        )
        .select(
            "source_month",
            "row_count",
            posexplode("columns").alias("position", "found"),
        )
        .join(column_metadata, "position")
        .select(
            lit(table_name).alias("source_table"),
            "source_month",
            "column_name",
            "raw_name",
            "data_type",
            "row_count",
            (col("row_count") - col("found.filled")).alias("null_count"),
            col("found.low").alias("min_value"),
            col("found.high").alias("max_value"),
        )
    )


def compute_value_drift(raw: DataFrame) -> DataFrame:
    """Measure each monitored column's distribution drift between consecutive monthly files.

    ``pct_moved`` is the total variation distance: the share of rows that must change bucket for the distributions
    to match. ``grown_class`` is the bucket whose share rose most, by ``grown_points``; null represents missing values.
    Each category has its own bucket, as do zero, NaN and each infinity in numeric columns.
    """
    buckets = {
        name: col(name).cast("double") for name in _MONITORED_CATEGORICAL_COLUMNS
    }
    buckets |= {
        name: _floor_to_power_of_two(col(name)) for name in _MONITORED_NUMERIC_COLUMNS
    }
    file_no = col("file_no")
    share = col("share")
    previous_share = col("earlier_share")
    bucket_window = Window.partitionBy("column_name", "class").orderBy(file_no)
    in_previous_file = lag(file_no).over(bucket_window) == file_no - 1
    return (
        raw.groupBy(
            "source_month", *(expr.alias(name) for name, expr in buckets.items())
        )
        .count()
        .unpivot(["source_month", "count"], list(buckets), "column_name", "class")
        .groupBy("source_month", "column_name", "class")
        .agg(F.sum("count").alias("rows"))
        .withColumn(
            "file_no",
            dense_rank().over(
                Window.partitionBy("column_name").orderBy("source_month")
            ),
        )
        .withColumn(
            "share",
            percent(
                col("rows"),
                F.sum("rows").over(Window.partitionBy("column_name", file_no)),
            ),
        )
        .withColumn(
            "earlier_share",
            when(in_previous_file, lag(share).over(bucket_window)).otherwise(0),
        )
        .filter(file_no > 1)
        .groupBy("source_month", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            # Share gains and losses balance out, so a bucket that disappeared needs no row of its own.
            F.sum(greatest(share - previous_share, lit(0))).alias("pct_moved"),
            max_by("class", struct(share - previous_share, "class")).alias(
                "grown_class"
            ),
            F.max(share - previous_share).alias("grown_points"),
        )
    )


def _floor_to_power_of_two(value: Column) -> Column:
    """Round a value's magnitude down to a power of two, preserving its sign."""
    rounded = signum(value) * F.pow(2.0, floor(log2(F.abs(value))))
    return when(is_finite(value) & (value != 0), rounded).otherwise(value)


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Summarize the rows and amounts removed and added relative to ``old`` for each month in ``new``.

    The versions are compared as multisets in one aggregation over all columns: identical rows reduce to a
    pair of counts before the shuffle, and nulls and NaN compare equal to themselves. Only the reissued
    months of ``old`` are read.
    """
    versions = union_by_name(
        [
            old.filter(col("source_month").isin(get_source_months(new))).withColumn(
                "is_new", lit(False)
            ),
            new.withColumn("is_new", lit(True)),
        ]
    )
    old_count = col("old_copies")
    new_count = col("new_copies")
    unchanged_count = least(old_count, new_count)
    change_counts = {
        "removed": old_count - unchanged_count,
        "added": new_count - unchanged_count,
    }
    return (
        versions.groupBy(
            *(quoted(column) for column in versions.columns if column != "is_new")
        )
        .agg(
            count_if(~col("is_new")).alias("old_copies"),
            count_if("is_new").alias("new_copies"),
        )
        .groupBy("source_month")
        .agg(
            F.sum(old_count).alias("old_rows"),
            F.sum(new_count).alias("new_rows"),
            F.sum(unchanged_count).alias("unchanged_rows"),
            *(
                F.sum(count).alias(f"{change}_rows")
                for change, count in change_counts.items()
            ),
            *(
                sum_or_zero(when(count > 0, count * col("total_amount"))).alias(
                    f"{change}_amount"
                )
                for change, count in change_counts.items()
            ),
        )
    )
