"""Read and write raw trips as one Parquet dataset per month, the format in which they are published and ingested.

Stored months are immutable. If a month is republished, the new version is stored alongside the original::

    bronze/yellow_tripdata_2025-02.parquet
    bronze/reissued-2025-04-10/yellow_tripdata_2025-02.parquet

Months ingested by a stream are stored in a single partitioned table instead, and are read like any others::

    bronze/streamed/source_month=2025-03/
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tollwake.functions.frames import literal_frame, union_by_name
from tollwake.session import run_concurrently
from tollwake.sources.files import Folder, read_file_sink
from tollwake.sources.layouts import (
    MERGED_RAW_SCHEMA,
    RAW_SCHEMA_2024,
    RAW_SCHEMA_2025,
    UNIFIED_SCHEMA,
    union_with_unified_schema,
)
from tollwake.sources.table import MissingTableError, PublishHook
from tollwake.sources.zone_lookup import LOOKUP_FILE, read_lookup

# A month is published as yellow_tripdata_<yyyy-MM>.parquet.
_PREFIX = "yellow_tripdata_"
_SUFFIX = ".parquet"

# A reissue is identified by its publication date, so versions sort chronologically.
ORIGINAL_VERSION = ""
_REISSUE_PREFIX = "reissued-"

# A streamed month can still receive files, so it is versioned by row count. It sorts before every reissue.
_STREAMED_VERSION_PREFIX = "(streamed) "


@dataclass(frozen=True)
class MonthFiles:
    """Monthly files that share a raw schema: their rows, an expression for each row's month, and the months covered."""

    rows: DataFrame
    month_of_row: Column
    months: tuple[str, ...]

    def only(self, requested_months: Collection[str]) -> "MonthFiles":
        """Return a copy filtered to the requested months."""
        months = tuple(month for month in self.months if month in requested_months)
        return replace(
            self, rows=self.rows.filter(self.month_of_row.isin(*months)), months=months
        )


@dataclass(frozen=True)
class Publication:
    """Source data available for ingestion: monthly files in any number of schemas, and an optional zone lookup."""

    layouts: Sequence[MonthFiles]
    zone_lookup: DataFrame | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, only: Collection[str] | None = None
    ) -> "Publication":
        """Load a directory that holds one Parquet file or dataset per month, plus the lookup CSV if present.

        If ``only`` is set, files for other months aren't opened, so an incomplete upload among them can't fail the read.
        """
        available_months = list_stored_months(spark, path)
        if not available_months:
            raise MissingTableError(
                f"There is no file named {_PREFIX}<yyyy-MM>{_SUFFIX} in {path}"
            )
        months = [month for month in available_months if only is None or month in only]
        month_dfs = _read_months_separately(
            spark, [get_month_path(path, month) for month in months]
        )
        file_groups = [
            MonthFiles(df, lit(month), (month,))
            for month, df in zip(months, month_dfs, strict=True)
        ]
        return cls(
            file_groups,
            read_lookup(spark, path) if Folder(spark, path).has(LOOKUP_FILE) else None,
        )

    @property
    def months(self) -> list[str]:
        """All available months, in ascending order."""
        return sorted(month for group in self.layouts for month in group.months)

    def raw_trips(self) -> DataFrame:
        """Return all trips, conformed to the unified schema."""
        return union_with_unified_schema(
            group.rows.withColumn("source_month", group.month_of_row)
            for group in self.layouts
        )


def get_source_months(raw_df: DataFrame) -> list[str]:
    """Return the distinct ``source_month`` values in ascending order."""
    return sorted(
        row.source_month for row in raw_df.select("source_month").distinct().collect()
    )


def split_by_month(dfs: Sequence[DataFrame]) -> list[MonthFiles]:
    """Group DataFrames into ``MonthFiles`` by ``source_month``, scanning only that column.

    A month that spans several DataFrames becomes one file with the union of their columns.
    """
    tagged_df = union_by_name(
        df.selectExpr("source_month", f"{index} AS table")
        for index, df in enumerate(dfs)
    )
    months_by_df_indices = defaultdict(list)
    for month, month_rows in groupby(
        sorted(tagged_df.distinct().collect()), key=lambda row: row.source_month
    ):
        months_by_df_indices[tuple(row.table for row in month_rows)].append(month)
    return [
        MonthFiles(
            union_by_name(dfs[index] for index in df_indices),
            col("source_month"),
            tuple(months),
        ).only(months)
        for df_indices, months in months_by_df_indices.items()
    ]


def get_version_dir(path: str, version: str) -> str:
    """Return the directory that holds a version's monthly files, given the base ``path``."""
    return path if version == ORIGINAL_VERSION else f"{path}/{_REISSUE_PREFIX}{version}"


def get_month_path(path: str, month: str) -> str:
    """Return the path of a month's file under ``path``."""
    return f"{str(path).rstrip('/')}/{_month_file_name(month)}"


def get_drop_dir_feeds(drop_dir: str) -> dict[str, str]:
    """Return glob patterns for the monthly files in a drop directory, mapped to their schemas.

    The schema is chosen by the year in the file name, or by the ``trips_2024`` or ``trips_2025`` subdirectory if any.
    """
    return {
        f"{drop_dir}/{{trips_2024,{_PREFIX}20[01]*{_SUFFIX},{_PREFIX}202[0-4]*{_SUFFIX}}}": RAW_SCHEMA_2024,
        f"{drop_dir}/{{trips_2025,{_PREFIX}202[5-9]*{_SUFFIX},{_PREFIX}20[3-9]*{_SUFFIX}}}": RAW_SCHEMA_2025,
    }


def extract_month_from_path(file_uri: Column) -> Column:
    """Extract the month from a data file's URI. It is URL-encoded twice: once in the file name and again in the URI."""
    month = substring_index(substring_index(file_uri, f"/{_PREFIX}", -1), _SUFFIX, 1)
    return when(month.contains("%"), url_decode(url_decode(month))).otherwise(month)


def list_stored_months(spark: SparkSession, path: str) -> list[str]:
    """List the months that have been fully written to a directory."""
    names = Folder(spark, path).names(pattern=f"{_PREFIX}*{_SUFFIX}")
    return sorted(
        unquote(name.removeprefix(_PREFIX).removesuffix(_SUFFIX)) for name in names
    )


def get_stream_sink_dir(path: str) -> str:
    """Return the streaming sink directory under ``path``."""
    return f"{path}/streamed"


def read_streamed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows committed to the streaming sink under ``path``, with the ``run_no`` that ingested them."""
    df = read_file_sink(
        spark,
        get_stream_sink_dir(path),
        f"{MERGED_RAW_SCHEMA}, run_no int, source_month string",
    )
    # Partition directory names don't distinguish an empty string from null.
    return df.withColumn("source_month", coalesce("source_month", lit("")))


def get_streamed_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the version of each month ingested by a stream. Only Parquet footers are read."""
    if not Folder(spark, get_stream_sink_dir(path)).has(""):
        return {}
    counts = read_streamed_rows(spark, path).groupBy("source_month").count().collect()
    return {
        month: f"{_STREAMED_VERSION_PREFIX}{row_count:019d}"
        for month, row_count in counts
    }


def get_latest_versions(
    spark: SparkSession, path: str, months: Iterable[str] | None = None
) -> dict[str, str]:
    """Return the latest stored version of the given months (default: all). Raise ``MissingTableError`` if any is missing."""
    reissue_dirs = Folder(spark, path).names(pattern=f"{_REISSUE_PREFIX}*")
    latest_versions = get_streamed_versions(spark, path)
    for version in [
        ORIGINAL_VERSION,
        *(name.removeprefix(_REISSUE_PREFIX) for name in reissue_dirs),
    ]:
        latest_versions |= dict.fromkeys(
            list_stored_months(spark, get_version_dir(path, version)), version
        )
    requested_months = sorted(latest_versions if months is None else set(months))
    if missing_months := [
        month for month in requested_months if month not in latest_versions
    ]:
        raise MissingTableError(
            f"The months {missing_months} are not in {path}. Ingest them first."
        )
    return {month: latest_versions[month] for month in requested_months}


def write_months(
    files: MonthFiles, path: str, before_publish: PublishHook | None = None
) -> None:
    """Write monthly files unchanged, in one pass and without a shuffle. Each month is published atomically."""
    folder = Folder(files.rows.sparkSession, path)
    with folder.staging() as staging_dir:
        if len(files.months) > 1:
            month_slot = array_position(lit(list(files.months)), files.month_of_row)
            files.rows.withColumn("month_slot", month_slot).write.partitionBy(
                "month_slot"
            ).parquet(folder / staging_dir)
        for index, month in enumerate(files.months, start=1):
            partition_dir = f"{staging_dir}/month_slot={index}"
            if not folder.has(partition_dir):
                # Either a single month, which needs no partitioning, or an empty month, written to preserve its schema.
                files.only([month]).rows.write.parquet(folder / partition_dir)
            if before_publish:
                before_publish(get_month_path(path, month))
            folder.rename(partition_dir, _month_file_name(month))


def read_months(
    spark: SparkSession, path: str, versions: Mapping[str, str]
) -> DataFrame:
    """Read the given version of each month into the unified schema, with ``source_month`` taken from the file name."""
    if not versions:
        return literal_frame(spark, [], UNIFIED_SCHEMA)
    streamed_months = [
        month
        for month, version in versions.items()
        if version.startswith(_STREAMED_VERSION_PREFIX)
    ]
    batch_months = [month for month in versions if month not in streamed_months]
    month_dfs = _read_months_separately(
        spark,
        [
            get_month_path(get_version_dir(path, versions[month]), month)
            for month in batch_months
        ],
    )
    dfs_by_schema = defaultdict(list)
    for month, df in zip(batch_months, month_dfs, strict=True):
        dfs_by_schema[tuple(df.dtypes)].append(
            df.withColumn("source_month", lit(month))
        )
    if streamed_months:
        dfs_by_schema[MERGED_RAW_SCHEMA] = [
            read_streamed_rows(spark, path)
            .filter(col("source_month").isin(streamed_months))
            .drop("run_no")
        ]
    return union_with_unified_schema(
        union_by_name(dfs) for dfs in dfs_by_schema.values()
    )


def count_rows(spark: SparkSession, paths: Iterable[str]) -> list[int]:
    """Count the rows of each stored month. No columns are selected, so only the Parquet footers are read."""
    return run_concurrently(
        spark, [spark.read.schema(StructType()).parquet(path).count for path in paths]
    )


def _read_months_separately(
    spark: SparkSession, paths: Iterable[str]
) -> list[DataFrame]:
    """Read each month with its own schema, since Parquet schema merging can't reconcile integer and double columns."""
    return run_concurrently(
        spark, [partial(spark.read.parquet, path) for path in paths]
    )


def _month_file_name(month: str) -> str:
    # The month comes from unvalidated data, so URL-encode it to prevent path traversal.
    return _PREFIX + quote(month, safe="") + _SUFFIX
