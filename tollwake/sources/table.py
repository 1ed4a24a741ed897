"""Plain Parquet tables that are overwritten by renaming staged output into place.

Spark's own overwrite deletes the old files before it writes the new ones, so a failed job leaves no table. Here the
new files are staged next to the table first::

    silver/pickup_year_month=2025-02/part-....parquet    table data, readable by any Parquet reader
    silver/_table.json                                   the schema and custom job metadata (notes)
    _silver/ready-<time>/                                fully written output that is being renamed into place
    _silver/replaced/<time>/                             replaced files, kept until their retention period expires

An interrupted swap is completed the next time the table is opened. A table supports one writer at a time. The output
of any other successful Spark job is treated as a table without notes; directories with other content are never modified.
"""

import json
import threading
from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollwake.sources.files import Folder

# Called with a dataset's path after its files are written and before they are visible to readers.
# Raising an exception aborts the job and leaves the dataset unchanged.
PublishHook = Callable[[str], None]

_METADATA_FILE = "_table.json"
_SWAP_LOCK = threading.Lock()


class MissingTableError(FileNotFoundError):
    """Raised when a job needs data that no upstream job has published."""


class Table:
    """A Parquet table, optionally partitioned by one string column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        before_publish: PublishHook | None = None,
    ):
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        parent, separator, self._name = self.path.rpartition("/")
        self._spark = spark
        self._before_publish = before_publish
        self._parent, self._work = (
            Folder(spark, parent if separator else "."),
            f"_{self._name}",
        )

    def exists(self) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return bool(self._about()) or self._parent.has(f"{self._name}/_SUCCESS")

    def notes(self) -> dict:
        """Return the custom metadata recorded by the last write, or an empty dict if the table doesn't exist."""
        return self._about().get("notes", {})

    def read(self) -> DataFrame:
        """Read the table with its columns in the order written. A later write invalidates the returned DataFrame."""
        if metadata := self._about():
            schema = StructType.fromJson(metadata["schema"])
            return self._spark.read.schema(schema).parquet(self.path).to(schema)
        if not self.exists():
            raise MissingTableError(
                f"No table is published at {self.path}. Run the job that writes it first."
            )
        return self._spark.read.parquet(self.path)

    def overwrite(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Replace all rows and all notes."""
        self._require_replaceable(self._about())
        self._publish(df, df.schema, notes or {})

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[str],
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the given partitions, clearing any that have no rows in ``df``. Other partitions are unchanged."""
        metadata = self._about()
        self._require_replaceable(metadata)
        stored_schema = (
            StructType.fromJson(metadata["schema"]) if metadata else StructType()
        )
        stored_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        if mismatched_columns := [
            name for name, dtype in df.dtypes if stored_types.get(name, dtype) != dtype
        ]:
            raise ValueError(
                f"New rows for {self.path} change the type of the stored columns {mismatched_columns}"
            )
        merged_schema = StructType(
            [
                *stored_schema,
                *(field for field in df.schema if field.name not in stored_types),
            ]
        )
        self._publish(
            df,
            merged_schema,
            {**metadata.get("notes", {}), **(notes or {})},
            set(partition_values),
        )

    def _about(self) -> dict:
        self._finish_swaps()
        metadata_file = f"{self._name}/{_METADATA_FILE}"
        return (
            json.loads(self._parent.read_text(metadata_file))
            if self._parent.has(metadata_file)
            else {}
        )

    def _require_replaceable(self, metadata: dict) -> None:
        if not metadata and self._parent.names(self._name) and not self.exists():
            raise FileExistsError(f"{self.path} holds files but no table")
        if metadata and metadata["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {metadata['partition_by']}, not by {self.partition_by}"
            )

    def _partitions(self, table_dir: str) -> dict[str, str]:
        """Map each partition value to its directory name."""
        return {
            unquote(name.partition("=")[2]): name
            for name in self._parent.names(table_dir)
            if "=" in name
        }

    def _publish(
        self,
        df: DataFrame,
        schema: StructType,
        notes: Mapping,
        partition_values: set[str] | None = None,
    ) -> None:
        parent = self._parent
        existing_partitions = (
            {} if partition_values is None else self._partitions(self._name)
        )
        is_full_overwrite = (
            partition_values is None or existing_partitions.keys() <= partition_values
        )
        with parent.staging(self._work) as staging_dir:
            output_dir = f"{staging_dir}/{'whole' if is_full_overwrite else 'parts'}"
            (
                df.write.partitionBy(self.partition_by)
                if self.partition_by
                else df.write
            ).parquet(parent / output_dir)
            written_partitions = (
                self._partitions(output_dir) if self.partition_by else {}
            )
            if partition_values is not None and (
                unexpected_values := sorted(
                    written_partitions.keys() - partition_values
                )
            ):
                raise ValueError(
                    f"Rows of {unexpected_values} lie outside the partitions being replaced, {sorted(partition_values)}"
                )
            if not is_full_overwrite:
                for cleared_partition in (
                    existing_partitions.keys() & partition_values
                ) - written_partitions.keys():
                    parent.create(
                        f"{output_dir}/{existing_partitions[cleared_partition]}"
                    )
            elif self.partition_by and not written_partitions:
                # With no partitions, write a zero-row file so that readers can still infer the schema.
                df.limit(0).write.mode("append").parquet(parent / output_dir)
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "partition_by": self.partition_by,
                "notes": dict(notes),
            }
            parent.write_text(f"{output_dir}/{_METADATA_FILE}", json.dumps(metadata))
            if self._before_publish:
                self._before_publish(self.path)
            parent.rename(
                staging_dir, f"{self._work}/ready-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
        self._finish_swaps()

    def _finish_swaps(self) -> None:
        """Rename fully written output into place. Every step is idempotent, so an interrupted swap can be resumed."""
        parent = self._parent
        with _SWAP_LOCK:
            for name in parent.names(self._work, "ready-*"):
                ready_dir, backup_dir = (
                    f"{self._work}/{name}",
                    f"{self._work}/replaced/{name.removeprefix('ready-')}",
                )
                parent.create(backup_dir)
                if parent.has(f"{ready_dir}/whole"):
                    self._swap(
                        f"{ready_dir}/whole", self._name, f"{backup_dir}/{self._name}"
                    )
                for entry in [
                    *self._partitions(f"{ready_dir}/parts").values(),
                    *parent.names(f"{ready_dir}/parts", _METADATA_FILE),
                ]:
                    self._swap(
                        f"{ready_dir}/parts/{entry}",
                        f"{self._name}/{entry}",
                        f"{backup_dir}/{entry}",
                    )
                parent.rename(ready_dir, f"{backup_dir}/_finished")

    def _swap(self, staged_path: str, target_path: str, backup_path: str) -> None:
        if self._parent.has(target_path) and not self._parent.has(backup_path):
            self._parent.rename(target_path, backup_path)
        # An empty staged directory marks a partition to drop.
        if not self._parent.is_empty(staged_path):
            self._parent.rename(staged_path, target_path)
