"""Test column expressions against results computed in plain Python."""

from datetime import datetime, timedelta
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.errors import InvalidMonth
from meterhouse.functions import months, wallclock
from meterhouse.functions.keys import nulls_last_key, surrogate_key
from meterhouse.functions.measures import percent
from tests.support.compare import to_sorted_rows
from tests.support.trips import at, make_df

EDGE_CASE_TIMESTAMPS = [
    at("1969-12-31 23:59:59.999999"),
    at("2024-03-10 02:30:00"),
    at("2024-10-06 02:15:00.5"),
    at("2024-11-03 01:59:59"),
    at("9999-12-31 23:59:59.999999"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_wall_clock_arithmetic_ignores_session_time_zone(session_with, zone):
    spark = session_with({"spark.sql.session.timeZone": zone})
    start = at("2024-03-10 01:50:59")
    time_col = col("time")
    result = make_df(
        spark, "time timestamp_ntz", [(ts,) for ts in EDGE_CASE_TIMESTAMPS]
    ).select(
        wallclock.from_micros(wallclock.to_micros(time_col)),
        wallclock.to_micros(time_col),
        wallclock.from_units(
            wallclock.to_units(time_col, wallclock.HOUR), wallclock.HOUR
        ),
        wallclock.minutes_crossed(wallclock.timestamp_literal(start), time_col),
    )
    assert to_sorted_rows(result) == [
        (
            ts,
            (ts - datetime.min) // timedelta(microseconds=1),
            ts.replace(minute=0, second=0, microsecond=0),
            (ts - start.replace(second=0)) // timedelta(minutes=1),
        )
        for ts in EDGE_CASE_TIMESTAMPS
    ]


def test_python_and_spark_extract_same_month_from_file_name(spark):
    expected = {
        "": "",
        "12024-011_2025-02": "2024-01",
        "latest.parquet": "",
        "trips_2024-13.parquet": "2024-13",
        "x-1_2023-12": "2023-12",
        "٢٠٢٤-٠١": "",
    }
    df = make_df(spark, "name string", [(name,) for name in expected])
    assert (
        dict(to_sorted_rows(df.select("name", months.extract_month(col("name")))))
        == expected
    )
    assert {name: months.month_in_name(name) for name in expected} == expected


def test_month_numbers_round_trip_and_are_null_for_invalid_labels(spark):
    labels = ["", "0000-01", "2023-12", "2024-00", "2024-01", "2024-13"]
    round_trip_col = months.month_label(months.month_number(col("label")))
    result = make_df(spark, "label string", [(label,) for label in labels]).select(
        "label", round_trip_col
    )
    assert to_sorted_rows(result) == [
        (label, label if months.is_valid_month(label) else None) for label in labels
    ]


@pytest.mark.parametrize("label", ["2024-13", "2024-1", "", "2024-01\n", "../2024-01"])
def test_validate_month_rejects_malformed_labels(label):
    with pytest.raises(InvalidMonth):
        months.validate_month(label)


def test_surrogate_key_preserves_null_position(spark):
    df = make_df(spark, "a bigint, b bigint", [(1, None), (None, 1)])
    keys = {key for (key,) in to_sorted_rows(df.select(surrogate_key("a", "b")))}
    assert keys == {md5(b"1|_").hexdigest(), md5(b"_|1").hexdigest()}


def test_key_amounts_cast_to_shortest_decimal_string(spark):
    cents = range(-50_000, 200_000)
    df = spark.range(cents.start, cents.stop).select((col("id") / 100).cast("string"))
    assert df.toArrow().column(0).to_pylist() == [repr(cent / 100) for cent in cents]


def test_nulls_last_key_orders_nulls_after_values(spark):
    expected = [
        (1, 1.0),
        (1, float("inf")),
        (1, None),
        (2, 0.0),
        (None, 0.0),
        (None, None),
    ]
    df = make_df(spark, "a bigint, b double", expected[::-1])
    assert df.orderBy(nulls_last_key("a", "b")).collect() == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_percent_is_null_for_zero_denominator_and_rounds_half_up(session_with, ansi):
    spark = session_with({"spark.sql.ansi.enabled": ansi})
    df = make_df(spark, "part bigint, whole bigint", [(201, 20_000), (1, 0)])
    assert to_sorted_rows(df.select(F.round(percent("part", "whole"), 2))) == [
        (1.01,),
        (None,),
    ]
