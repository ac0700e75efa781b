"""Test the standard reports against hand-calculated results for the edge cases."""

from datetime import date

import pytest

from meterhouse.model.trips import to_fact, to_silver
from meterhouse.reports import marts
from meterhouse.reports.star import reconcile_reports
from tests.support.compare import to_sorted_rows
from tests.support.trips import EDGE_CASES, make_raw_df


@pytest.fixture(scope="module")
def facts(spark, dimensions):
    silver = to_silver(make_raw_df(spark, EDGE_CASES.values()), dimensions)
    return spark.createDataFrame(to_fact(silver).toArrow())


def test_daily_metrics_group_by_pickup_date_and_exclude_zero_miles_from_ratio(
    facts, dimensions
):
    assert marts.daily_metrics(facts, dimensions).collect() == [
        (date(2023, 12, 31), "Sunday", True, 1, 13.0, 5.0),
        (date(2024, 1, 5), "Friday", False, 10, 124.0, 0.78),
        (date(2024, 2, 29), "Thursday", False, 1, 13.0, 5.0),
    ]
    zero_distance_metrics = marts.daily_metrics(
        facts.filter("trip_distance = 0"), dimensions
    )
    assert zero_distance_metrics.first().avg_fare_per_mile is None


def test_top_od_pairs_group_by_source_month_and_zone_name(facts, dimensions):
    assert marts.top_od_pairs(facts, dimensions).collect() == [
        ("2024-01", "Old Town", "Airfield", 10),
        ("2024-01", "N/A", "Airfield", 1),
        ("2024-02", "Old Town", "Airfield", 1),
    ]
    top_pairs = marts.top_od_pairs(facts, dimensions, limit=1)
    assert [row.trips for row in top_pairs.collect()] == [10, 1]


def test_tip_rates_require_min_trips_with_recorded_tips(facts, dimensions):
    assert marts.tip_rate_by_borough_hour(facts, dimensions).collect() == []
    assert marts.tip_rate_by_borough_hour(facts, dimensions, min_trips=2).collect() == [
        ("Harbour", 8, 3, 66.7, 20.0, 13.33),
        ("Harbour", 9, 2, 100.0, 20.0, 20.0),
        ("Harbour", 12, 2, 100.0, 20.0, 20.0),
    ]


def test_payment_shares_are_computed_per_source_month(facts, dimensions):
    assert marts.payment_share(facts, dimensions).collect() == [
        ("2024-01", "Credit card", 9, 81.82),
        ("2024-01", "Cash", 1, 9.09),
        ("2024-01", "Flex Fare", 1, 9.09),
        ("2024-02", "Credit card", 1, 100.0),
    ]


def test_vendor_shares_round_to_four_decimals_and_omit_inactive_vendors(
    facts, dimensions
):
    assert marts.vendor_share(facts, dimensions).collect() == [
        ("Curb Mobility, LLC", 10, 83.3333),
        ("Creative Mobile Technologies, LLC", 1, 8.3333),
        ("Myle Technologies Inc", 1, 8.3333),
    ]


def test_empty_reports_reconcile_with_empty_fact_table(facts, dimensions):
    assert to_sorted_rows(reconcile_reports(facts.limit(0), dimensions)) == [
        (report, 0, 0, 0, 0, True) for report in sorted(marts.REPORTS)
    ]
