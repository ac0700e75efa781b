"""Test that larger inputs increase partition count, not partition size, with the same results."""

from datetime import timedelta

import pytest
from meterhouse.operators import shares
from meterhouse.plans import merge
from meterhouse.sources.scratch import materialize
from meterhouse.streaming.facts import upsert_facts
from meterhouse.warehouse.tables import FACT
from tests.support.trips import at, trip

SHARE = 10


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", SHARE)
    monkeypatch.setattr(shares, "MAX_UNCOUNTED_BYTES", 0)


def make_trips_at_minutes(minutes: range, **changes) -> list[dict]:
    return [
        trip(str(at("08:00") + timedelta(minutes=minute)), **changes)
        for minute in minutes
    ]


def test_partition_count_scales_with_rows_in_multiples_of_core_count(
    spark, small_shares
):
    cores = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        materialize(spark.range(n), "ids") for n in (SHARE, 3 * cores * SHARE)
    )
    assert shares.estimate_partition_count(small_df) is None
    assert shares.estimate_partition_count(large_df) == 3 * cores
    assert shares.estimate_partition_count(large_df, small_df) == 4 * cores
