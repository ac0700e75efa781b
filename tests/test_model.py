"""Tests for cleaning, surrogate keys, deduplication and lookups, using each rule's edge cases."""

from datetime import date
from hashlib import md5

import pytest
from meterhouse.model.cleaning import RULE_FLAGS, rejected_rows
from meterhouse.model.dimensions import (
    build_date_dimension,
    write_dimensions,
    read_dimensions,
)
from meterhouse.model.layers import Layers
from meterhouse.model.trips import (
    DEDUP_ORDER,
    ISSUES,
    to_fact,
    to_quarantine,
    to_silver,
)
from meterhouse.quality.funnel import monthly_funnel
from meterhouse.warehouse.tables import (
    DIM_DATE,
    FACT,
    QUARANTINE,
    RAW,
    SILVER,
)
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.trips import EDGE_CASES, make_raw_df, trip

REJECTED = {
    "301 minutes": "bad_duration",
    "no time at all": "bad_time_order",
    "zero fare": "bad_fare",
    "null fare": "bad_fare",
    "over 100 miles": "bad_distance",
    "refund without dropoff zone": "bad_fare",
}
QUARANTINED = {
    "unknown pickup zone": ("unknown_pickup_zone", None, None),
    "refund without dropoff zone": (None, "unknown_dropoff_zone", None),
    "junk year": (None, None, "pickup_date_outside_calendar"),
}
DUPLICATE_CASES = ("exact copy", "copy with a higher tip")


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, EDGE_CASES.values())


def get_pickup_time(case: str):
    return EDGE_CASES[case]["pickup_datetime"]


def test_silver_keeps_only_valid_unique_rows_unchanged(spark, raw, dimensions):
    dropped_cases = {*REJECTED, *QUARANTINED, *DUPLICATE_CASES}
    valid_rows = [row for case, row in EDGE_CASES.items() if case not in dropped_cases]
    assert_same_rows(
        to_silver(raw, dimensions).select(*RAW.columns), make_raw_df(spark, valid_rows)
    )


def test_duration_counts_minute_boundaries_crossed(raw, dimensions):
    minutes_by_pickup = dict(
        to_sorted_rows(
            to_silver(raw, dimensions).select("pickup_datetime", "trip_minutes")
        )
    )
    cases = ("no minute in 50 seconds", "one minute in 20 seconds", "300 minutes")
    assert [minutes_by_pickup[get_pickup_time(case)] for case in cases] == [0, 1, 300]


def test_rejected_rows_flag_the_failed_rule(raw):
    assert to_sorted_rows(
        rejected_rows(raw).select("pickup_datetime", *RULE_FLAGS)
    ) == sorted(
        (get_pickup_time(case), *(flag == failed_rule for flag in RULE_FLAGS))
        for case, failed_rule in REJECTED.items()
    )


def test_failed_lookups_are_quarantined_regardless_of_cleaning_rules(raw, dimensions):
    assert to_sorted_rows(
        to_quarantine(raw, dimensions).select("pickup_datetime", *ISSUES)
    ) == sorted(
        (get_pickup_time(case), *issues) for case, issues in QUARANTINED.items()
    )


def test_monthly_funnel_accounts_for_every_row(raw, dimensions):
    assert to_sorted_rows(monthly_funnel(raw, dimensions)) == [
        ("2024-01", 21, 6, 2, 2, 11, 3),
        ("2024-02", 1, 0, 0, 0, 1, 0),
    ]


def test_each_layer_matches_its_declared_schema(raw, dimensions):
    silver_df = to_silver(raw, dimensions)
    assert silver_df.dtypes == list(SILVER.columns.items())
    assert to_fact(silver_df).dtypes == list(FACT.columns.items())
    assert to_quarantine(raw, dimensions).dtypes == list(QUARANTINE.columns.items())


def test_surrogate_key_is_md5_of_the_six_key_columns(spark, dimensions):
    trips = [
        trip("08:00:00.120", "08:10", vendor_id=None, total_amount=t)
        for t in (13, 0.0, -0.0)
    ]
    keys = to_sorted_rows(
        to_silver(make_raw_df(spark, trips), dimensions).select("trip_sk")
    )
    assert keys == sorted(
        (
            md5(
                f"2024-01-05 08:00:00.12|2024-01-05 08:10:00|1|2|_|{total}".encode()
            ).hexdigest(),
        )
        for total in ("13.0", "0.0", "-0.0")
    )


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_does_not_depend_on_row_order(spark, dimensions, step):
    duplicates = [
        trip(source_month="2023-12", fare_amount=0.0),
        trip(source_month="2024-01", payment_type=None),
        trip(source_month="2024-01", payment_type=4),
        trip(source_month="2024-02", payment_type=0),
    ]
    raw_df = make_raw_df(spark, duplicates[::step])

    def get_retained_rows(within_month: bool) -> list[tuple]:
        silver_df = to_silver(raw_df, dimensions, within_month)
        return to_sorted_rows(silver_df.select("source_month", "payment_type"))

    assert get_retained_rows(within_month=False) == [("2024-01", 4)]
    assert get_retained_rows(within_month=True) == [("2024-01", 4), ("2024-02", 0)]


def test_slim_silver_matches_silver_without_dedup_order_columns(spark, awkward_dir):
    layers = Layers(spark, awkward_dir)
    expected_df = layers.silver.drop(*DEDUP_ORDER)
    assert sorted(layers.slim_silver.columns) == sorted(expected_df.columns)
    assert_same_rows(layers.slim_silver.select(expected_df.columns), expected_df)


def test_date_dimension_matches_python_datetime(spark):
    dim_date_df = build_date_dimension(spark, date(2020, 12, 25), date(2025, 1, 5))
    assert dim_date_df.dtypes == list(DIM_DATE.columns.items())
    assert to_sorted_rows(dim_date_df) == [
        (
            *(day, day.year, (day.month + 2) // 3, day.month, f"{day:%B}", day.day),
            *(
                day.isocalendar().week,
                day.isoweekday() % 7,
                f"{day:%A}",
                day.isoweekday() > 5,
            ),
        )
        for ordinal in range(
            date(2020, 12, 25).toordinal(), date(2025, 1, 6).toordinal()
        )
        for day in [date.fromordinal(ordinal)]
    ]
