"""Read and write the zone lookup as CSV, preserving every value as a string."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.sources.files import Folder
from tollwake.sources.table import MissingTableError, PublishHook

# File name and header of the published lookup.
LOOKUP_FILE = "taxi_zone_lookup.csv"
LOOKUP_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")

# RFC 4180: quotes inside a value are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_lookup(
    lookup_df: DataFrame, path: str, before_publish: PublishHook | None = None
) -> None:
    """Atomically write the zone lookup to the directory at ``path``."""
    folder = Folder(lookup_df.sparkSession, path)
    with folder.staging() as staging_dir:
        lookup_df.select(*LOOKUP_COLUMNS).write.csv(
            folder / staging_dir, quoteAll=True, **_CSV_OPTIONS
        )
        if before_publish:
            before_publish(folder / LOOKUP_FILE)
        folder.rename(staging_dir, LOOKUP_FILE)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup under ``path``. All columns are strings; empty fields become null and 'N/A' is preserved."""
    folder = Folder(spark, path)
    if not folder.has(LOOKUP_FILE):
        raise MissingTableError(f"There is no zone lookup at {folder / LOOKUP_FILE}")
    schema = ", ".join(f"{name} string" for name in LOOKUP_COLUMNS)
    return spark.read.csv(
        folder / LOOKUP_FILE,
        schema,
        multiLine=True,
        enforceSchema=False,
        **_CSV_OPTIONS,
    )
