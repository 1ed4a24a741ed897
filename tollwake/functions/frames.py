"""DataFrame helpers. A *summary* is a DataFrame whose size depends on zones and dates, never on trip volume."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import broadcast, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# With a few numeric columns per row, this is a hash table of about 100 MB on every executor.
MOST_BROADCAST_ROWS = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and widening types where they differ."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or job results. It is embedded in the query plan and starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Add a broadcast hint if ``most_rows``, a known upper bound on the row count, is within the threshold.

    Above the threshold the join shuffles, and adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if most_rows <= MOST_BROADCAST_ROWS else df


def global_window() -> WindowSpec:
    """Return an unpartitioned window. It runs in a single task, so use it only with one row per zone, day or month."""
    return Window.partitionBy()


def with_sort_number(summary_df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort a summary and prepend a 1-based row number as ``sort_no``."""
    return summary_df.select(
        row_number().over(global_window().orderBy(*sort_cols)).alias("sort_no"), "*"
    ).orderBy("sort_no")
