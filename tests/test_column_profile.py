"""Test that column profiling counts distinct timestamps exactly without one group per value."""

from meterhouse.quality.deliveries import column_profile
from tests.support.trips import at, make_raw_df, trip


def test_bitmap_aggregation_counts_distinct_timestamps_within_a_minute(spark, capsys):
    times = ["08:00:07", "08:00:07", "08:00:07.5", "08:00:39", "08:00:59", "08:01:07"]
    rows = [*map(trip, times), trip(pickup_datetime=None)]
    profile = column_profile(make_raw_df(spark, rows))
    profile.explain()
    assert "partial_bit_or" in capsys.readouterr().out
    row = profile.filter("column_name = 'pickup_datetime'").first()
    assert row[2:] == (7, 1, 5, None, None, at(times[0]), at(times[-1]))
