"""Test that each quality gate and check accepts valid data and detects its target violation."""

import logging
from datetime import date, datetime

import pytest

from meterhouse.errors import CheckFailure, GateFailure
from meterhouse.quality.gates import GATES, enforce_gates, gate_report
from meterhouse.quality.timeliness import (
    enforce_freshness,
    enforce_volumes,
    month_volumes,
)
from meterhouse.warehouse.tables import FACT
from tests.support.compare import to_sorted_rows
from tests.support.trips import fact, make_df, make_raw_df, trip


def get_gate_failures(raw, facts, dimensions) -> dict[str, int]:
    report = to_sorted_rows(gate_report(raw, facts, dimensions))
    assert [gate for _, gate, *_ in report] == list(GATES)
    failures = {
        gate: violations for _, gate, violations, passed, _ in report if not passed
    }
    assert [gate for _, gate, _, _, stops_run in report if stops_run] == list(failures)[
        :1
    ]
    return failures


@pytest.mark.parametrize(
    ("faulty", "expected"),
    [
        ([], {}),
        ([fact(None)], {"assert_not_null_keys": 1}),
        ([fact("b", dropoff_zone_key=None)], {"assert_not_null_keys": 1}),
        ([fact("a"), fact("a")], {"assert_trip_sk_unique": 1}),
        (
            [fact("b", payment_type_key=9)],
            {"assert_payment_type": 1, "assert_payment_type_fk": 1},
        ),
        ([fact("b", payment_type_key=None)], {"assert_payment_type_fk": 1}),
        ([fact("b", trip_minutes=301, trip_distance=101.0)], {"assert_ranges": 1}),
        ([fact("b", trip_minutes=-1, trip_distance=None)], {"assert_ranges": 1}),
        ([fact("b", trip_minutes=None)], {}),
        ([fact("b", pickup_zone_key=999)], {"assert_zone_fk": 1}),
        ([fact("b", pickup_date_key=date(2025, 1, 1))], {"assert_date_fk": 1}),
        (
            [fact("b", vendor_key=3), fact("c", vendor_key=None)],
            {"assert_vendor_fk": 2},
        ),
    ],
)
def test_gates_report_fact_violations(spark, dimensions, faulty, expected):
    facts = make_df(spark, FACT.ddl, [fact("a"), *faulty])
    assert (
        get_gate_failures(make_raw_df(spark, [trip()]), facts, dimensions) == expected
    )


def test_missing_lineage_and_incomplete_seeds_fail_even_without_facts(
    spark, dimensions
):
    incomplete_dimensions = dimensions._replace(
        payment_type=dimensions.payment_type.filter("payment_type_key < 5"),
        vendor=dimensions.vendor.filter("vendor_key <> 7"),
    )
    raw = make_raw_df(spark, [trip(), trip(source_month=""), trip(source_month=None)])
    assert get_gate_failures(
        raw, make_df(spark, FACT.ddl, []), incomplete_dimensions
    ) == {
        "check_source_month_populated": 2,
        "assert_dim_payment_type_seeded": 2,
        "assert_dim_vendor_seeded": 1,
    }


def test_enforce_gates_logs_each_pass_and_raises_on_first_failure(
    spark, dimensions, caplog
):
    caplog.set_level(logging.INFO, "meterhouse")
    raw = make_raw_df(spark, [trip()])
    enforce_gates(raw, make_df(spark, FACT.ddl, [fact("a")]), dimensions)
    assert caplog.messages == [f"{gate} ok" for gate in GATES]

    invalid_facts = make_df(
        spark, FACT.ddl, [fact("a", trip_minutes=999, vendor_key=3)]
    )
    with pytest.raises(GateFailure, match="assert_ranges failed with 1 violation"):
        enforce_gates(raw, invalid_facts, dimensions)


def make_months_with_row_counts(spark, row_counts: dict[str, int]):
    trips = [
        trip(source_month=month)
        for month, count in row_counts.items()
        for _ in range(count)
    ]
    return make_raw_df(spark, trips)


def test_volume_check_reports_missing_and_anomalous_months(spark):
    row_counts = {
        "2023-11": 10,
        "2023-12": 10,
        "2024-01": 10,
        "2024-03": 5,
        "2024-13": 1,
        "": 1,
    }
    with pytest.raises(
        CheckFailure, match=r"in 2024-01 \(high\), 2024-02 \(missing\)$"
    ):
        enforce_volumes(make_months_with_row_counts(spark, row_counts))
    enforce_volumes(make_months_with_row_counts(spark, {"2024-01": 10, "2024-02": 14}))


def test_volume_check_reports_no_anomalies_without_adjacent_months(spark):
    assert (
        to_sorted_rows(month_volumes(make_months_with_row_counts(spark, {"": 3}))) == []
    )
    single_month_volumes = month_volumes(
        make_months_with_row_counts(spark, {"2024-01": 3})
    )
    assert to_sorted_rows(single_month_volumes) == [("2024-01", 3, None, None, "ok")]


@pytest.mark.parametrize("month", ["2024-05", "2024-09", "2024-13"])
def test_freshness_check_fails_on_stale_future_or_missing_latest_month(
    spark, dimensions, month
):
    with pytest.raises(CheckFailure, match="newest month"):
        enforce_freshness(
            make_months_with_row_counts(spark, {month: 1}),
            dimensions.vendor,
            datetime(2024, 8, 1),
        )


def test_inactive_vendors_do_not_fail_freshness_check(spark, dimensions):
    raw = make_months_with_row_counts(spark, {"2024-06": 1})
    enforce_freshness(raw, dimensions.vendor, datetime(2024, 8, 31, 23, 59))
