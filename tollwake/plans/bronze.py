"""Bronze layer: idempotent ingestion of unmodified source files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tollwake.session import run_concurrently
from tollwake.sources.files import Folder
from tollwake.sources.month_files import (
    Publication,
    get_version_dir,
    get_month_path,
    list_stored_months,
    get_streamed_versions,
    get_stream_sink_dir,
    write_months,
)
from tollwake.sources.table import MissingTableError, PublishHook
from tollwake.sources.zone_lookup import LOOKUP_FILE, write_lookup

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """A month's bronze path, and whether this run 'landed' or 'skipped' it."""

    month: str
    path: str
    action: str


def ingest(
    spark: SparkSession,
    publication: Publication,
    months: Sequence[str],
    bronze_dir: str,
    *,
    before_publish: PublishHook | None = None,
) -> list[IngestResult]:
    """Ingest the zone lookup, then the months missing from bronze. Return a result per month in the requested order.

    Data is not validated, and existing files are never overwritten, even if the source has changed.
    """
    streamed_paths = dict.fromkeys(
        get_streamed_versions(spark, bronze_dir), get_stream_sink_dir(bronze_dir)
    )
    new_months = set(months) - {*list_stored_months(spark, bronze_dir), *streamed_paths}
    if unpublished := sorted(new_months - set(publication.months)):
        raise MissingTableError(f"The months {unpublished} have not been published")

    if publication.zone_lookup is not None and not Folder(spark, bronze_dir).has(
        LOOKUP_FILE
    ):
        write_lookup(publication.zone_lookup, bronze_dir, before_publish)
    new_files = [
        layout.only(new_months)
        for layout in publication.layouts
        if new_months & set(layout.months)
    ]
    run_concurrently(
        spark,
        [
            partial(write_months, files, bronze_dir, before_publish)
            for files in new_files
        ],
    )

    log.info(
        "Bronze: landed %s, skipped %s",
        sorted(new_months),
        sorted(set(months) - new_months),
    )
    paths = {
        month: get_month_path(bronze_dir, month) for month in months
    } | streamed_paths
    return [
        IngestResult(
            month, paths[month], "landed" if month in new_months else "skipped"
        )
        for month in months
    ]


def ingest_reissue(
    spark: SparkSession,
    reissue: Publication,
    published_on: date,
    bronze_dir: str,
    *,
    before_publish: PublishHook | None = None,
) -> list[IngestResult]:
    """Ingest reissued months alongside their earlier versions. Subsequent reads use the latest version."""
    version_dir = get_version_dir(bronze_dir, published_on.isoformat())
    return ingest(
        spark,
        Publication(reissue.layouts),
        reissue.months,
        version_dir,
        before_publish=before_publish,
    )
