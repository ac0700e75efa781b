"""Tests for reports and audits on small synthetic datasets with hand-calculated results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from meterhouse.analytics import queries as analytics
from meterhouse.model.dimensions import PAYMENT_TYPES, VENDORS
from meterhouse.quality import queries as quality
from meterhouse.reports import queries as reports
from meterhouse.sources.archive import FEED_SCHEMA
from meterhouse.warehouse.tables import DIM_PAYMENT_TYPE, DIM_VENDOR
from tests.support.compare import to_sorted_rows
from tests.support.trips import ZONES, arrow_table, at, trip, write_trips

ZONE_LOOKUP_SCHEMA = (
    "locationid bigint, borough string, zone_name string, service_zone string"
)
JAN, FEB, APR = "2024-01", "2024-02", "2024-04"


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on an archive of the given trips. `zone_lookup_next` omits zones 2 and 265."""

    def run_query(query, trips, redelivered_trips=()):
        feeds = {
            "trip_feed": trips,
            "trip_redelivery": redelivered_trips,
            "trip_feed_legacy": (),
        }
        for name, rows in feeds.items():
            write_trips(tmp_path / f"{name}.parquet", rows, FEED_SCHEMA)
        lookups = {
            "zone_lookup": (ZONE_LOOKUP_SCHEMA, ZONES),
            "zone_lookup_next": (
                ZONE_LOOKUP_SCHEMA,
                [(1, "Docks", "Renamed"), ZONES[2], ZONES[3]],
            ),
            "payment_codes": (DIM_PAYMENT_TYPE.ddl, PAYMENT_TYPES),
            "vendor_codes": (DIM_VENDOR.ddl, VENDORS),
        }
        for name, (schema, rows) in lookups.items():
            pq.write_table(arrow_table(schema, rows), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def make_route_trips(
    count: int, start: int = 1, end: int = 2, day: str = "2024-01-05", **overrides
) -> list:
    """Build distinct trips on one route, a minute apart from 08:00, with `source_month` from `day`."""
    defaults = {
        "source_month": day[:7],
        "pickup_location_id": start,
        "dropoff_location_id": end,
    }
    return [
        trip(f"{day} 08:{minute:02}", **defaults | overrides) for minute in range(count)
    ]


def make_trips_with_values(column: str, values, **overrides) -> list:
    return [
        row | {column: value}
        for row, value in zip(make_route_trips(len(values), **overrides), values)
    ]


def test_revenue_rollup(ask):
    trips = [
        *make_route_trips(1, total_amount=None),
        *make_route_trips(1, start=2),
        *make_route_trips(2, start=3),
    ]
    assert to_sorted_rows(
        ask(analytics.revenue_rollup, [*trips, *make_route_trips(1, day="2024-02-01")])
    ) == [
        ("all", None, None, None, 5, 52.0, 10.0, None),
        ("borough", JAN, "Harbour", None, 1, None, 2.0, 25.0),
        ("borough", JAN, "Heath", None, 3, 39.0, 6.0, 75.0),
        ("borough", FEB, "Harbour", None, 1, 13.0, 2.0, 100.0),
        ("month", JAN, None, None, 4, 39.0, 8.0, 80.0),
        ("month", FEB, None, None, 1, 13.0, 2.0, 20.0),
        ("zone", JAN, "Harbour", 1, 1, None, 2.0, 100.0),
        ("zone", JAN, "Heath", 2, 1, 13.0, 2.0, 100 / 3),
        ("zone", JAN, "Heath", 3, 2, 26.0, 4.0, 200 / 3),
        ("zone", FEB, "Harbour", 1, 1, 13.0, 2.0, 100.0),
    ]


def test_revenue_rollup_with_empty_fact_table(ask):
    assert to_sorted_rows(ask(analytics.revenue_rollup, [trip(fare_amount=0.0)])) == [
        ("all", None, None, None, 0, None, None, None)
    ]


def test_revenue_bridge(ask):
    january = [
        *make_route_trips(3, total_amount=10.0),
        *make_route_trips(1, end=3, total_amount=30.0),
        *make_route_trips(1, 2),
    ]
    april = make_trips_with_values(
        "total_amount", [12.0, 12.0, None, math.inf], day="2024-04-01"
    )
    april += make_route_trips(
        3, end=3, day="2024-04-01", total_amount=30.0
    ) + make_route_trips(1, 264, day="2024-04-01")
    # Volume: one extra trip at the prior mean of 15. Price: two trips up by 2. Mix: the rest, from the long route.
    assert to_sorted_rows(ask(analytics.revenue_bridge, january + april)) == [
        (APR, "Harbour", JAN, 5, 4, 114.0, 60.0, 15.0, 4.0, 35.0),
        (APR, "Heath", JAN, 0, 1, 0.0, 13.0, -13.0, 0.0, 0.0),
        (APR, "Unknown", JAN, 1, 0, 13.0, 0.0, 13.0, 0.0, 0.0),
    ]


def test_borough_flow_matrix(ask):
    sub_minute_trip = trip(
        "09:00:05", "09:00:55", dropoff_location_id=1, total_amount=None
    )
    trips = [
        *make_route_trips(2),
        *make_route_trips(1, end=3, trip_distance=5.0),
        *make_route_trips(1, 2, 1),
        *make_route_trips(1, 264, 1),
    ]
    assert to_sorted_rows(
        ask(analytics.borough_flow_matrix, [*trips, sub_minute_trip])
    ) == [
        (JAN, "Harbour", "Harbour", 1, None, None, 25.0, 1),
        (JAN, "Harbour", "Heath", 3, 39.0, 18.0, 75.0, 1),
        (JAN, "Heath", "Harbour", 1, 13.0, 12.0, 100.0, 3),
        (JAN, "Unknown", "Harbour", 1, 13.0, 12.0, 100.0, 0),
    ]


def test_od_rank_movement(ask):
    january = [
        *make_route_trips(1),
        *make_route_trips(1, end=3),
        *make_route_trips(2, 2, 1),
    ]
    april = [
        *make_route_trips(2, day="2024-04-01"),
        *make_route_trips(1, 1, 1, day="2024-04-01"),
    ]
    assert to_sorted_rows(ask(analytics.od_rank_movement, january + april)) == [
        (JAN, 1, "Airfield", "Old Town", 2, None, None, None),
        (JAN, 2, "Old Town", "Airfield", 2, None, None, None),
        (APR, 1, "Old Town", "Airfield", 2, JAN, 2, 2),
        (APR, 2, "Old Town", "Old Town", 1, JAN, None, 0),
    ]


def test_demand_by_weekday_hour(ask):
    friday_trips = [
        *make_route_trips(2),
        *make_route_trips(2, day="2024-01-12"),
        *make_route_trips(1, 2, day="2024-01-19"),
    ]
    result_df = ask(analytics.demand_by_weekday_hour, friday_trips)
    assert result_df.count() == 4 * 168
    predicate = "borough = 'Harbour' AND (day_of_week, int(pickup_hour)) IN ((5, 8), (5, 9), (0, 8))"
    assert to_sorted_rows(result_df.filter(predicate).drop("borough")) == [
        (0, 8, 0, 0, None, 0, None),
        (5, 8, 4, 3, 4 / 3, 2, date(2024, 1, 5)),
        (5, 9, 0, 3, 0.0, 0, None),
    ]


def test_zone_net_flow(ask):
    return_trip = trip("23:10", pickup_location_id=2, dropoff_location_id=1)
    assert to_sorted_rows(
        ask(analytics.zone_net_flow, [*make_route_trips(2), return_trip, trip("23:50")])
    ) == [
        (1, at("08:00"), 2, 0, -2, -2),
        (1, at("23:00"), 1, 1, 0, -2),
        (2, at("08:00"), 0, 2, 2, 2),
        (2, at("23:00"), 1, 0, -1, 1),
        (2, at("2024-01-06 00:00"), 0, 1, 1, 1),
    ]


def test_top_trips_per_zone(ask):
    trips = make_trips_with_values(
        "total_amount", [5.0, None, 20.0, math.nan, 20.0, 7.0, 6.0]
    )
    rows = ask(analytics.top_trips_per_zone, trips).orderBy("trip_rank").collect()
    assert [(row.trip_rank, str(row.total_amount), row.zone_trips) for row in rows] == [
        *((1, "nan", 6), (2, "20.0", 6), (3, "20.0", 6), (4, "7.0", 6), (5, "6.0", 6))
    ]
    assert rows[1].trip_sk < rows[2].trip_sk


def test_shareable_trips(ask):
    pickup_times = ("23:57", "2024-01-06 00:02", "2024-01-06 00:07:00.000001")
    trips = [
        *map(trip, pickup_times),
        trip("23:57", vendor_id=1),
        trip("23:57", dropoff_location_id=3),
    ]
    result_df = ask(analytics.shareable_trips, trips)
    assert to_sorted_rows(result_df) == [(1, 2, 4, 3, 3, 2), (1, 3, 1, 0, 0, 0)]


def test_distribution_drift(ask):
    trips = [
        trip(fare_amount=9.99),
        *make_route_trips(1, day="2024-04-01", payment_type=None),
    ]
    # One fact row shifts to the next of n bins, so the drift score is 2 / (n + 1) * ln(2).
    assert to_sorted_rows(ask(quality.distribution_drift, trips)) == [
        (APR, "fare_amount", JAN, 1, 1, pytest.approx(2 / 11 * math.log(2))),
        (APR, "payment_type", JAN, 1, 1, pytest.approx(2 / 9 * math.log(2))),
        (APR, "trip_distance", JAN, 1, 1, 0.0),
        (APR, "trip_minutes", JAN, 1, 1, 0.0),
    ]


def test_zone_demand_drops(ask):
    baseline = [
        *make_route_trips(4),
        *make_route_trips(2, start=2),
        *make_route_trips(1, start=264),
        *make_route_trips(1, start=3),
    ]
    week_later = [
        *make_route_trips(1, day="2024-01-12"),
        *make_route_trips(7, start=3, day="2024-01-12"),
    ]
    outside_window = make_route_trips(40, start=264, day="2024-01-20")
    # Not flagged: zone 1 is at exactly 25% of its four expected trips, and zone 264 has only one expected trip.
    assert to_sorted_rows(
        ask(quality.zone_demand_drops, baseline + week_later + outside_window)
    ) == [(2, date(2024, 1, 12), 0, 2, 8, 8, 2.0)]


def test_tip_capture_by_payment(ask):
    trips = make_trips_with_values("tip_amount", [7.0, None, -1.0])
    trips += [
        trip("09:00", payment_type=2, tip_amount=0.0),
        trip(vendor_id=None, payment_type=9),
    ]
    assert to_sorted_rows(ask(quality.tip_capture_by_payment, trips)) == [
        (2, 1, True, 3, 1, 20.0, 15.0),
        (2, 2, False, 1, 0, 0.0, 15.0),
        (None, 9, None, 1, 1, 20.0, 20.0),
    ]


def test_total_amount_audit(ask):
    trips = make_trips_with_values(
        "total_amount", [13.0, 13.004, 14.5, 12.75, None], tolls_amount=1.0
    )
    trips += [trips[2], trip(vendor_id=None, fare_amount=None)]
    assert to_sorted_rows(ask(quality.total_amount_audit, trips)) == [
        (JAN, 2, 6, 1, 2, 2, 1, 3.25),
        (JAN, None, 1, 1, 0, 0, 0, 0.0),
    ]


def test_code_domain_audit(ask):
    initial_trips = [trip(source_month=FEB), trip(vendor_id=None, fare_amount=0.0)]
    redelivered_trips = [
        trip(source_month="latest"),
        trip(source_month="latest", vendor_id=3),
    ]
    result_df = ask(quality.code_domain_audit, initial_trips, redelivered_trips).filter(
        "domain = 'vendor'"
    )
    assert to_sorted_rows(result_df.drop("domain", "code_name")) == [
        (1, 0, 0, None, "unused"),
        (2, 2, 2, FEB, "used"),
        (3, 1, 1, None, "unlisted"),
        (6, 0, 0, None, "unused"),
        (7, 0, 0, None, "unused"),
        (None, 1, 0, JAN, "unlisted"),
    ]


def test_quarantine_summary(ask):
    invalid_trip = trip(
        "2009-01-01 08:00",
        pickup_location_id=999,
        dropoff_location_id=None,
        fare_amount=0,
    )
    assert to_sorted_rows(
        ask(
            quality.quarantine_summary,
            [trip(), invalid_trip, *make_route_trips(1, start=999) * 2],
        )
    ) == [
        (JAN, "pickup_date_outside_calendar", 2009, 1, 0, 25.0),
        (JAN, "unknown_dropoff_zone", None, 1, 0, 25.0),
        (JAN, "unknown_pickup_zone", 999, 3, 2, 75.0),
    ]


def test_feed_column_profile(ask):
    trips = make_trips_with_values(
        "tip_amount", [0.0, -0.0, None, -1.0], passenger_count=None
    )
    stats_by_column = {
        row[1]: row[2:]
        for row in to_sorted_rows(ask(quality.feed_column_profile, trips + trips[:1]))
    }
    assert len(stats_by_column) == 11
    assert stats_by_column["tip_amount"] == (5, 1, 2, -1.0, 0.0, None, None)
    assert stats_by_column["passenger_count"] == (5, 5, 0, None, None, None, None)
    assert stats_by_column["pickup_datetime"] == (
        5,
        0,
        4,
        None,
        None,
        at("08:00"),
        at("08:03"),
    )


def test_delivery_manifest(ask):
    # The last two trips differ only in which column is null.
    initial_trips = [
        trip(),
        trip(),
        trip("2009-01-01 08:00"),
        trip(pickup_datetime=None),
    ]
    initial_trips += [trip(surcharge_amount=1.0), trip(tolls_amount=1.0)]
    result_df = ask(
        quality.delivery_manifest, initial_trips, [trip(source_month="2024-13")]
    )
    assert to_sorted_rows(result_df.drop("source_file")) == [
        ("trip_feed", JAN, True, 6, 5, at("2009-01-01 08:00"), at("08:00"), 4),
        ("trip_redelivery", "2024-13", False, 1, 1, at("08:00"), at("08:00"), 0),
    ]


def test_late_arrival_matrix(ask):
    trips = [
        *make_route_trips(2),
        trip(source_month=FEB),
        trip("09:00", source_month=APR, total_amount=None),
    ]
    trips += [trip("10:00", source_month="latest"), trip("2024-02-01 08:00")]
    assert to_sorted_rows(ask(quality.late_arrival_matrix, trips)) == [
        ("", JAN, None, 1, 13.0, 25.0),
        (JAN, JAN, 0, 2, 26.0, 50.0),
        (JAN, FEB, -1, 1, 13.0, 100.0),
        (APR, JAN, 3, 1, None, 25.0),
    ]


def test_calendar_daily_series(ask):
    trips = [
        *make_route_trips(2, day="2024-01-26"),
        *make_route_trips(1, day="2024-02-01", total_amount=None),
    ]
    rows_by_date = {
        str(row[0]): row[1:]
        for row in to_sorted_rows(ask(reports.calendar_daily_series, trips))
    }
    assert len(rows_by_date) == 397
    assert rows_by_date["2024-01-31"][-4:] == (0, 0.0, 2, 26.0)
    assert rows_by_date["2024-02-01"][-4:] == (1, 0.0, 3, 0.0)
    assert rows_by_date["2024-02-02"][-4:] == (0, 0.0, 1, 0.0)
    assert rows_by_date["2024-12-30"][:9] == (
        2024,
        4,
        12,
        "December",
        30,
        1,
        1,
        "Monday",
        False,
    )


def test_rejection_rule_counts(ask):
    trips = [
        trip(),
        *make_route_trips(1, fare_amount=0.0) * 2,
        trip(fare_amount=None, dropoff_datetime=None),
    ]
    assert to_sorted_rows(ask(quality.rejection_rule_counts, trips)) == [
        (JAN, 2, "bad_distance", 4, 0, 0, 0.0),
        (JAN, 2, "bad_duration", 4, 1, 0, 25.0),
        (JAN, 2, "bad_fare", 4, 3, 2, 75.0),
        (JAN, 2, "bad_time_order", 4, 1, 0, 25.0),
    ]


def test_fare_outliers(ask):
    eligible_trips = make_trips_with_values(
        "fare_amount", [2.49, 2.5, 10.0, 20.0, 40.0, 40.01]
    )
    low_volume_trips = make_trips_with_values(
        "fare_amount", [1.0, 10.0, 10.0, 900.0], end=3
    )
    assert to_sorted_rows(
        ask(quality.fare_outliers, eligible_trips + low_volume_trips).drop("trip_sk")
    ) == [
        (1, 2, 2.49, 10.0, 6, "low"),
        (1, 2, 40.01, 10.0, 6, "high"),
    ]


def test_orphan_facts(ask):
    trips = [
        *make_route_trips(1, 1, 3),
        *make_route_trips(1, 2, 2, total_amount=None),
        *make_route_trips(1, 265, 1),
    ]
    assert to_sorted_rows(ask(quality.orphan_facts, trips).drop("trip_sk")) == [
        ("dropoff", 2, "Airfield", JAN, None),
        ("pickup", 2, "Airfield", JAN, None),
        ("pickup", 265, "Outside", JAN, 13.0),
    ]
