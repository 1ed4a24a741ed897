"""Tests that table writes are atomic."""

from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import Stop, snapshot_file_mtimes, collect_rows, make_interrupt_hook
from tollwake.functions.frames import literal_frame
from tollwake.sources.files import Folder
from tollwake.sources.table import MissingTableError, Table


@pytest.fixture
def rows(spark):
    return lambda *values: literal_frame(spark, values, "month string, amount bigint")


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "sales"), "month")
    table.overwrite(rows(("01", 1), ("02", 2), ("03", 3)))
    return table


def test_read_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path / "nothing"))
    assert not table.exists()
    with pytest.raises(MissingTableError, match="nothing"):
        table.read()


def read_by_path(table: Table) -> list[tuple]:
    """Read the table's Parquet files directly with DuckDB, as an external engine would."""
    parquet_scan = (
        f"read_parquet('{table.path}/**/*.parquet', hive_types_autocast = false)"
    )
    return (
        duckdb.connect()
        .sql(f"SELECT month, * EXCLUDE (month) FROM {parquet_scan} ORDER BY ALL")
        .fetchall()
    )


def test_overwrite_moves_previous_files_out_of_table_directory(table, rows, tmp_path):
    previous_files = {path.name for path in snapshot_file_mtimes(table.path)}
    table.overwrite(rows(("04", 4)))
    assert collect_rows(table.read()) == read_by_path(table) == [("04", 4)]
    assert previous_files <= {
        path.name for path in snapshot_file_mtimes(tmp_path / "_sales")
    }


def test_emptied_table_preserves_schema_and_accepts_new_rows(spark, table, rows):
    table.replace_partitions(rows(), ["01", "02", "03"])
    assert table.read().dtypes == spark.read.parquet(table.path).dtypes == rows().dtypes
    assert read_by_path(table) == []
    table.replace_partitions(rows(("05", 5)), ["05"])
    assert collect_rows(table.read()) == read_by_path(table) == [("05", 5)]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(table, rows):
    mtimes_before = snapshot_file_mtimes(Path(table.path, "month=01"))
    table.replace_partitions(rows(("02", 20)), ["02", "03"])
    assert collect_rows(table.read()) == read_by_path(table) == [("01", 1), ("02", 20)]
    assert mtimes_before == snapshot_file_mtimes(Path(table.path, "month=01")) != {}


def test_replace_partitions_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="01"):
        table.replace_partitions(rows(("01", 10)), ["02"])
    assert table.read().count() == 3


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, rows):
    table.replace_partitions(rows(("03", 30)).withColumn("note", lit("new")), ["03"])
    table.replace_partitions(rows(("02", 20)), ["02"])
    assert collect_rows(table.read()) == [
        ("01", 1, None),
        ("02", 20, None),
        ("03", 30, "new"),
    ]
    with pytest.raises(ValueError, match="amount"):
        table.replace_partitions(rows(("01", 1)).withColumn("amount", lit(0.5)), ["01"])


def test_partitioning_mismatch_is_rejected_before_writing(spark, table, rows, tmp_path):
    mtimes_before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="partitioned by month"):
        Table(spark, table.path).overwrite(rows(("04", 4)))
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_reads_external_parquet_and_refuses_to_overwrite_non_table_directory(
    spark, rows, tmp_path
):
    rows(("01", 1)).write.parquet(str(tmp_path / "theirs"))
    assert collect_rows(Table(spark, str(tmp_path / "theirs")).read()) == [("01", 1)]
    mtimes_before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="no table"):
        Table(spark, str(tmp_path)).overwrite(rows())
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_task_failure_during_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "amount", when(col("amount") < 3, 0).otherwise(raise_error("made up"))
    )
    with pytest.raises(PySparkException, match="made up"):
        table.overwrite(failing_df)
    assert collect_rows(table.read(), "amount") == [(1,), (2,), (3,)]


def test_interrupt_before_commit_leaves_files_unchanged(spark, table, rows, tmp_path):
    mtimes_before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(Stop):
        Table(spark, table.path, "month", make_interrupt_hook("sales")).overwrite(
            rows(("09", 9))
        )
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("months", "renames"),
    [(["01", "02", "03"], 4), (["02", "03"], 7)],
    ids=["whole", "parts"],
)
def test_commit_interrupted_at_any_rename_completes_on_reopen(
    spark, table, rows, monkeypatch, months, renames
):
    original_rename = Folder.rename
    retained_rows = [] if "01" in months else [("01", 1)]
    for stop_after in range(1, renames):
        table.overwrite(rows(("01", 1), ("02", 2), ("03", 3)))
        call_counter = count()

        def failing_rename(folder, *names):
            if next(call_counter) == stop_after:
                raise Stop
            original_rename(folder, *names)

        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(Folder, "rename", failing_rename)
            table.replace_partitions(rows(("02", 20)), months, {"stopped": stop_after})
        reopened = Table(spark, table.path)
        assert (collect_rows(reopened.read()), reopened.notes()) == (
            [*retained_rows, ("02", 20)],
            {"stopped": stop_after},
        )
