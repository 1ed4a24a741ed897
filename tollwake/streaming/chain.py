"""Incremental pipeline from a drop directory to gold: stream new monthly files into bronze, then run the batch stages."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tollwake.plans.lakehouse import Lakehouse, RunReport
from tollwake.sources.files import Folder
from tollwake.sources.month_files import (
    Publication,
    get_drop_dir_feeds,
    list_stored_months,
    get_stream_sink_dir,
    read_streamed_rows,
)
from tollwake.sources.zone_lookup import LOOKUP_FILE, read_lookup
from tollwake.streaming.feeds import DEFAULT_BATCH_BYTES, read_month_file_stream
from tollwake.streaming.sinks import build_append_writer, catch_up


def process_new_files(
    lake: Lakehouse, drop_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> RunReport:
    """Ingest new files, then update silver, quarantine and gold for only the months that changed.

    The resulting tables match those of the batch pipeline. If interrupted at any point, rerun to resume.
    """
    land(lake, drop_dir, batch_bytes=batch_bytes)
    return lake.carry_forward()


def land(
    lake: Lakehouse,
    drop_dir: str,
    run_no: int | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Ingest the zone lookup and each new monthly file in ``drop_dir`` into bronze, exactly once and without validation.

    Rows are partitioned by ``source_month`` and tagged with ``run_no``, which defaults to the next run number. The
    stream's checkpoint tracks processed files. Months already ingested by a batch job are skipped.
    """
    spark = lake.spark
    if Folder(spark, drop_dir).has(LOOKUP_FILE):
        lake.ingest(Publication([], read_lookup(spark, drop_dir)), months=[])
    if run_no is None:
        run_no = (
            read_streamed_rows(spark, lake.bronze_dir).agg(F.max("run_no")).first()[0]
            or 0
        ) + 1
    new_trips_df = (
        read_month_file_stream(spark, get_drop_dir_feeds(drop_dir), batch_bytes)
        .filter(~col("source_month").isin(list_stored_months(spark, lake.bronze_dir)))
        .withColumn("run_no", lit(run_no))
    )
    checkpoint_dir = f"{lake.root}/progress/landing"
    catch_up(
        build_append_writer(
            new_trips_df,
            get_stream_sink_dir(lake.bronze_dir),
            ["source_month", "run_no"],
            checkpoint_dir,
        )
    )
