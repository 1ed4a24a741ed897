"""Running totals over groups of any size, without shuffling a whole group to a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def with_offsets(
    df: DataFrame, max_rows: int, weights_df: DataFrame | None = None
) -> DataFrame:
    """Add ``offset``: the exclusive prefix sum of ``weight`` within each ``group``, ordered by ``lot``.

    ``lot`` is a 64-bit hash. ``max_rows`` is an upper bound on the group size and only affects the query plan. The
    leading bits of ``lot`` split a group into about sqrt(``max_rows``) buckets. One window sums across buckets and
    another within each bucket, so neither has partitions much larger than that many rows. If ``df`` is expensive to
    compute twice, pass a cheaper ``weights_df`` with the same ``group``, ``lot`` and ``weight`` values.
    """
    bucket = shiftright("lot", 64 - max(1, max_rows.bit_length() // 2)).alias("cell")
    totals_df = (
        (df if weights_df is None else weights_df)
        .groupBy("group", bucket)
        .agg(F.sum("weight").alias("weight"))
    )
    running_total = F.sum("weight").over(Window.partitionBy("group").orderBy("cell"))
    bucket_offsets_df = totals_df.select(
        "group", "cell", (running_total - col("weight")).alias("offset")
    )
    bucket_window = (
        Window.partitionBy("group", "cell")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.select("*", bucket)
        .join(bucket_offsets_df, ["group", "cell"])
        .withColumn(
            "offset",
            col("offset") + F.sum("weight").over(bucket_window) - col("weight"),
        )
        .drop("cell")
    )
