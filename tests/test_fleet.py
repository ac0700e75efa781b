"""Test the as-of joins that link arrivals to departures for correctness and shuffle count."""

from random import Random

import pytest

from meterhouse.operators.proximity import join_asof_forward, match_events_to_last_probe
from tests.support.compare import to_sorted_rows
from tests.support.plans import count_shuffles
from tests.support.trips import make_df

SCHEMA = "k string, t bigint, v bigint"


@pytest.mark.parametrize("reach", [0, 4, 30])
def test_matches_each_event_to_last_probe_in_one_shuffle(spark, reach):
    rng = Random(5)
    probes, events = (
        [(rng.choice("ab"), 1000 + rng.randrange(600), n) for n in range(400)]
        for _ in range(2)
    )
    expected_matches = dict.fromkeys(range(400))
    for key, time, probe in sorted(probes, key=lambda row: (row[1], -row[2])):
        if candidates := [
            (t, event) for k, t, event in events if k == key and 0 <= t - time <= reach
        ]:
            expected_matches[min(candidates)[1]] = probe
    input_dfs = (make_df(spark, SCHEMA, rows) for rows in (probes, events))
    result = match_events_to_last_probe(*input_dfs, ["k"], "t", "v", reach)
    assert count_shuffles(result) == 1
    assert to_sorted_rows(result) == list(expected_matches.items())


def test_forward_asof_join_shuffles_once_and_never_matches_nulls(spark):
    probes = make_df(spark, "k string, t bigint", [("a", 5), ("a", None), (None, 5)])
    events = make_df(
        spark, SCHEMA, [("a", 6, None), ("a", 7, 1), ("a", None, 2), (None, 6, 3)]
    )
    result = join_asof_forward(probes, events, ["k"], "t", "v", 3)
    assert count_shuffles(result) == 1
    assert to_sorted_rows(result) == [
        ("a", 5, 1, 2),
        ("a", None, None, None),
        (None, 5, None, None),
    ]
