"""Test schema unification, the zone lookup CSV and the shared folder."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, make_input_df, collect_rows, trip
from tollwake.functions.frames import literal_frame
from tollwake.operators.zones import parse_zone_lookup
from tollwake.sources.files import (
    Folder,
    checkpoint_dataframe,
    scratch_folder,
    shared_folder,
)
from tollwake.sources.layouts import UNIFIED_TYPES, union_with_unified_schema
from tollwake.sources.table import MissingTableError
from tollwake.sources.zone_lookup import LOOKUP_FILE, read_lookup, write_lookup


def test_union_matches_columns_by_name_and_widens_types(spark):
    old_df = make_input_df(
        spark,
        "trips_2024",
        [trip("2024-11-10 08:00", passenger_count=1.5, airport_fee=1.25)],
    )
    new_df = make_input_df(
        spark,
        "trips_2025",
        [trip("2025-01-10 08:00", passenger_count=2, Airport_fee=1.75)],
    )
    unified = union_with_unified_schema(
        [new_df.select(*reversed(new_df.columns)), old_df]
    )
    assert dict(unified.dtypes) == UNIFIED_TYPES
    assert collect_rows(
        unified,
        "pickup_datetime",
        "passenger_count",
        "airport_fee",
        "cbd_congestion_fee",
    ) == [
        (datetime(2024, 11, 10, 8), 1.5, 1.25, None),
        (datetime(2025, 1, 10, 8), 2.0, 1.75, 0.75),
    ]


def test_union_fills_missing_columns_with_null_and_keeps_unknown_columns(spark):
    schema = "vendorid int, FARE_AMOUNT string, `Cab.Tint` string"
    partial_df = literal_frame(spark, [(7, "12.5", "blue"), (8, "free", None)], schema)
    unified = union_with_unified_schema(
        [partial_df, make_input_df(spark, "trips_2025", [trip()])]
    )
    assert unified.columns == [*UNIFIED_TYPES, "cab.tint"]
    assert collect_rows(
        unified, "vendor_id", "fare_amount", "pickup_zone_id", "cab.tint"
    ) == [
        (1, 10.0, 100, None),
        (7, 12.5, None, "blue"),
        (8, None, None, None),
    ]


def test_timestamps_are_converted_to_session_local_time(spark):
    utc_df = spark.sql(
        "SELECT TIMESTAMP '2025-01-10 13:00:00Z' AS tpep_pickup_datetime"
    )
    assert collect_rows(union_with_unified_schema([utc_df]), "pickup_datetime") == [
        (datetime(2025, 1, 10, 8),)
    ]


def test_lookup_values_round_trip_through_csv(spark, tmp_path):
    # Synthetic names, each covering a different CSV edge case.
    names = [
        'a, "b"',
        "two\nlines",
        "two\r\nlines",
        " padded ",
        "Île-Øst",
        "N/A",
        "NULL",
        "#1",
        "a\\",
        '"',
        "x" * 5000,
    ]
    rows = [(str(zone), name, name, None) for zone, name in enumerate(names)]
    write_lookup(
        make_input_df(spark, "zone_lookup", [*rows, ("99", "", None, "")]),
        str(tmp_path),
    )
    assert_same_rows(
        read_lookup(spark, str(tmp_path)), [*rows, ("99", None, None, None)]
    )


def test_external_lookup_csv_is_read_as_strings(spark, tmp_path):
    (tmp_path / LOOKUP_FILE).write_bytes(
        b'"LocationID","Borough","Zone","service_zone"\r\n007,"N/A",Quay,\r\n'
    )
    assert collect_rows(read_lookup(spark, str(tmp_path))) == [
        ("007", "N/A", "Quay", None)
    ]


def test_missing_lookup_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match=LOOKUP_FILE):
        read_lookup(spark, str(tmp_path))


def test_lookup_ids_are_parsed_without_cast_errors(spark):
    expected = [
        (" 7 ", 7, "real"),
        ("+263", 263, "real"),
        ("264", 264, "placeholder"),
        ("266", 266, "invalid"),
        ("-1", -1, "invalid"),
        *(
            (raw_id, None, "invalid")
            for raw_id in ("x", "8.0", "1e2", "9\n", "٣", "9" * 20)
        ),
    ]
    lookup = make_input_df(
        spark, "zone_lookup", [(raw_id,) for raw_id, _, _ in expected]
    )
    assert_same_rows(
        parse_zone_lookup(lookup).select("location_id", "zone_id", "zone_kind"),
        expected,
    )


def test_failure_cleans_up_only_staging_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("kept", "text")
    with pytest.raises(FileExistsError), folder.staging() as staging:
        folder.write_text(f"{staging}/part", "other text")
        folder.rename(staging, "kept")
    assert (folder.names(), folder.read_text("kept")) == (["kept"], "text")


def test_scratch_data_uses_shared_folder(spark):
    first_path = scratch_folder(spark, "trial")
    second_path = scratch_folder(spark, "trial")
    assert first_path != second_path
    assert second_path.startswith(f"{shared_folder(spark)}/trial-")
    assert (
        "ReliableCheckpointRDD"
        in checkpoint_dataframe(spark.range(3)).rdd.toDebugString().decode()
    )


@pytest.mark.parametrize("conf", [{}, {"spark.checkpoint.dir": "file:///tmp/scratch"}])
def test_cluster_rejects_missing_or_local_checkpoint_dir(conf):
    cluster_session = SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
