"""Check physical plans for the optimizations that keep jobs fast on a cluster."""

import re

import pytest

from meterhouse.analytics import queries as analytics
from meterhouse.learning import queries as learning
from meterhouse.model.layers import Layers
from meterhouse.operators import joins
from meterhouse.quality import queries as quality
from meterhouse.reports import queries as reports
from meterhouse.reports.star import denormalize_trips
from meterhouse.warehouse.tables import RAW
from tests.support.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_silver_shuffles_once_after_map_side_filtering_and_deduplication(
    session_with, sample_dir, plan_of
):
    spark = session_with({"spark.sql.maxMetadataStringLength": "2000"})
    plan = plan_of(Layers(spark, sample_dir).silver)
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert before_shuffle.count("BroadcastHashJoin") == 3
    assert "GreaterThan(fare_amount,0.0)" in before_shuffle
    assert "md5" in after_shuffle and "md5" not in before_shuffle
    assert "meter_note" not in plan


def test_quarantine_does_not_shuffle(spark, sample_dir, plan_of):
    assert "Exchange hashpartitioning" not in plan_of(
        Layers(spark, sample_dir).quarantine
    )


def test_report_does_not_compute_surrogate_keys(spark, sample_dir, plan_of):
    assert "md5" not in plan_of(reports.top_od_pairs(spark, sample_dir))


def test_report_on_key_columns_skips_trip_sort_and_prunes_unused_columns(
    session_with, sample_dir, plan_of
):
    spark = session_with({"spark.sql.maxMetadataStringLength": "2000"})
    plan = plan_of(reports.vendor_share(spark, sample_dir))
    assert not re.search(r"Sort \[pickup_datetime|tip_amount|source_file", plan)


def test_percentiles_use_materialized_histogram_sorted_per_bucket(
    spark, sample_dir, plan_of
):
    plan = plan_of(analytics.od_travel_time_percentiles(spark, sample_dir))
    value_sorts = re.findall(r"Sort \[.*_value#.*", plan)
    assert value_sorts and all("_bucket#" in sort for sort in value_sorts)
    assert "pickup_datetime" not in plan


def test_dataframe_without_input_files_is_broadcast_only_if_known_small(
    session_with, plan_of
):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    lookup_dfs = [spark.range(400), spark.range(10**10), unknown_size_df]
    plans = [plan_of(joins.look_up(spark.range(10**11), df, "id")) for df in lookup_dfs]
    assert ["Broadcast" in plan for plan in plans] == [True, False, False]


def test_trips_are_not_shuffled_by_route_or_borough_pair(
    session_with, awkward_dir, plan_of
):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for query in (
        learning.fare_model,
        learning.meter_fault_scores,
        quality.fare_outliers,
    ):
        assert "hashpartitioning" not in plan_of(
            query(spark, awkward_dir)
        ), query.__name__


@pytest.mark.parametrize(
    "query",
    [reports.top_od_pairs, quality.fare_outliers],
    ids=lambda query: query.__name__,
)
def test_joins_do_not_force_broadcast_above_size_limit(
    spark, session_with, monkeypatch, awkward_dir, plan_of, query
):
    expected = query(spark, awkward_dir).toArrow()
    session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ansi.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "stored_bytes", lambda _: joins.MAX_BROADCAST_BYTES + 1)
    result = query(spark, awkward_dir)
    assert "Broadcast" not in plan_of(result)
    assert_same_rows(result, expected)


def test_lookups_add_no_shuffle_when_auto_broadcast_is_disabled(
    session_with, sample_dir, plan_of
):
    layers = Layers(
        session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"}), sample_dir
    )
    assert (
        plan_of(denormalize_trips(layers.fact, layers.dimensions)).count(
            "hashpartitioning"
        )
        == 1
    )
