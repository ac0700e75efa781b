"""Tests for reading trip files and zone lookups, and for creating scratch folders.

All input files are synthetic, and some are intentionally malformed.
"""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.errors import MissingInput
from meterhouse.functions.months import month_in_name
from meterhouse.sources.archive import Archive
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.trip_files import fingerprint, list_trip_files, read_trip_files
from meterhouse.sources.zone_csv import (
    read_zone_csv,
    validate_zone_drafts,
    write_zone_csv,
)
from meterhouse.warehouse.tables import DIM_ZONE, RAW
from tests.support import awkward
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.trips import (
    arrow_table,
    at,
    write_landing_files,
    make_df,
    make_raw_df,
    trip,
    write_trips,
)


def read_landed_trips(spark, folder: Path):
    return read_trip_files(spark, list_trip_files(spark, str(folder)))


def test_drifted_files_are_conformed_to_raw_schema(spark, tmp_path):
    write_landing_files(tmp_path, {"2024-01": [trip()]})
    drifted_schema = """
        Trip_Distance float, VendorID int, PULocationID int, passenger_count double, x string
    """
    pq.write_table(
        arrow_table(drifted_schema, [(1.94, 1, 7, 2.0, "x")]),
        tmp_path / "a_2024-02.parquet",
    )

    raw_df = read_landed_trips(spark, tmp_path)

    base_row = dict.fromkeys(RAW.columns) | {
        "source_month": "2024-02",
        "passenger_count": 2,
    }
    widened_values = {
        "trip_distance": 1.940000057220459,
        "vendor_id": 1,
        "pickup_location_id": 7,
    }
    assert_same_rows(raw_df, make_raw_df(spark, [trip(), base_row | widened_values]))


@pytest.mark.parametrize("legacy_encoding", [False, True])
def test_utc_timestamps_are_not_converted_to_session_time_zone(
    spark, tmp_path, legacy_encoding
):
    pickup_time = at("2024-03-10 02:30")
    table = pa.table(
        {"tpep_pickup_datetime": pa.array([pickup_time], pa.timestamp("us", "UTC"))}
    )
    pq.write_table(
        table, tmp_path / "t.parquet", use_deprecated_int96_timestamps=legacy_encoding
    )
    assert to_sorted_rows(
        read_landed_trips(spark, tmp_path).select("pickup_datetime")
    ) == [(pickup_time,)]


def test_glob_pattern_selects_one_feed_from_shared_folder(spark, tmp_path):
    for name in (
        "yellow_2024-01.parquet",
        "yellow_2024-02.csv",
        "green_2024-03.parquet",
    ):
        write_trips(tmp_path / name, [trip()])
    assert to_sorted_rows(
        read_landed_trips(spark, tmp_path / "yellow_*").select("source_month")
    ) == [("2024-01",)]


def test_source_month_is_parsed_from_file_name(spark, tmp_path):
    folder = tmp_path / "2019-07 [x]"
    write_trips(folder / "t_2024-03.parquet", [trip()])
    write_trips(folder / "t{1}_2024-04.parquet" / "part-1999-01.parquet", [trip()])
    write_trips(folder / "t{1}_2024-04.parquet" / "part-1999-02.parquet", [trip()])
    write_trips(folder / "latest.parquet", [trip()])
    write_trips(folder / "t_2024-05.parquet.part", [trip()])

    months = to_sorted_rows(read_landed_trips(spark, folder).select("source_month"))

    assert months == [("",), ("2024-03",), ("2024-04",), ("2024-04",)]


def test_fingerprint_changes_only_when_a_file_changes(spark, tmp_path):
    files = list_trip_files(spark, write_landing_files(tmp_path, {"2024-01": [trip()]}))
    initial_fingerprint = fingerprint(spark, files)
    assert fingerprint(spark, files) == initial_fingerprint
    write_landing_files(tmp_path, {"2024-01": [trip(), trip("09:00")]})
    assert fingerprint(spark, files) != initial_fingerprint


def test_archive_restore_writes_one_file_per_source_file(spark, awkward_dir):
    files = list_trip_files(spark, Archive(spark, awkward_dir).restore(*awkward.FILES))
    feed_tables = [
        pq.read_table(Path(awkward_dir, f"{name}.parquet")) for name in awkward.FILES
    ]
    source_files = [
        name
        for table in feed_tables
        for name in table["source_file"].unique().to_pylist()
    ]
    assert sorted(file.month for file in files) == sorted(
        map(month_in_name, source_files)
    )


def test_csv_round_trip_preserves_zones(spark, tmp_path):
    zones_df = make_df(
        spark, DIM_ZONE.ddl, [*awkward.ZONES, (9, " a\r\nb ", '"', "#,")]
    )
    write_zone_csv(zones_df, str(tmp_path / "zones"))
    assert_same_rows(read_zone_csv(spark, str(tmp_path / "zones")), zones_df)


@pytest.mark.parametrize(
    "text",
    [
        "LocationID,Zone,Borough,service_zone\n1,a,b,c",
        "LocationID,Borough,Zone,service_zone\nx,a,b,c",
        "LocationID,Borough,Zone,service_zone\n1,a,b,c,d",
    ],
    ids=["columns swapped", "id not a number", "extra field"],
)
def test_malformed_zone_csv_raises_on_read(spark, tmp_path, text):
    (tmp_path / "zones.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_zone_csv(spark, str(tmp_path / "zones.csv")).collect()


def test_draft_validation_reports_first_matching_issue_per_line(spark):
    # These lines include intentionally invalid records.
    expected = {
        '7,"a, ""b""", ,N/A': (7, 'a, "b"', " ", "N/A", None),
        '8,a,b,"cut': (None, None, None, None, "malformed"),
        ",,b,c": (None, None, "b", "c", "null_key"),
        "9,,b,c": (9, None, "b", "c", "duplicate_key"),
        "09,a,,": (9, "a", None, None, "duplicate_key"),
        '10,"",b,c': (10, None, "b", "c", "null_borough"),
    }
    lines = [
        (line_id, "draft", text)
        for line_id, text in enumerate(["header", "", *expected])
    ]
    validated_df = validate_zone_drafts(
        make_df(spark, "line_id bigint, file_name string, line_text string", lines)
    )
    assert [row[2:] for row in to_sorted_rows(validated_df)] == [
        (*row, False) for row in expected.values()
    ]


def test_scratch_folders_are_unique_and_under_configured_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir", "file:"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MissingInput, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
