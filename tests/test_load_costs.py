"""Test that loads and repairs avoid unnecessary data movement."""

from meterhouse.model.trips import to_partitioned_silver, to_silver
from meterhouse.warehouse.tables import FACT
from tests.support.compare import assert_same_rows
from tests.support.plans import count_shuffles
from tests.support.trips import EDGE_CASES, fact, make_raw_df


def test_silver_is_deduplicated_and_partitioned_in_one_shuffle(spark, dimensions):
    raw = make_raw_df(spark, EDGE_CASES.values())
    assert count_shuffles(to_partitioned_silver(raw, dimensions)) == 1
    assert_same_rows(to_partitioned_silver(raw, dimensions), to_silver(raw, dimensions))
