"""Evaluate models on held-out trips and check for data leakage."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from meterhouse.errors import MissingInput
from meterhouse.learning import queries
from meterhouse.learning.faults import fault_scores
from meterhouse.learning.forecast import forecast_pickups
from meterhouse.learning.profiles import cluster_zones
from meterhouse.learning.regression import FARE, RouteRegression
from meterhouse.learning.tipping import TipModel, with_tipped
from meterhouse.model.layers import Layers
from meterhouse.warehouse.tables import FACT
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.trips import fact, make_df


def test_tip_model_auc_and_calibration_on_holdout(spark, sample_dir):
    scored = queries.tip_propensity_model(spark, sample_dir).dropna().toPandas()
    positives = scored.tipped.sum()
    negatives = (~scored.tipped).sum()
    rank_sum = scored.tip_probability.rank()[scored.tipped].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) > 0.68
    assert scored.tip_probability.mean() == pytest.approx(
        scored.tipped.mean(), abs=0.03
    )


def test_fare_model_fits_rare_long_trips(spark):
    miles = [1 + n % 7 for n in range(1000)] + [60, 80, 100]
    rows = [
        fact(
            str(n),
            trip_distance=float(d),
            trip_minutes=n % 13,
            fare_amount=3.0 + 4 * d + n % 2,
        )
        for n, d in enumerate(miles)
    ]
    trips = make_df(spark, FACT.ddl, rows)
    scored = RouteRegression.fit(FARE, trips).predict(
        trips.where("trip_distance = 100"), "fare"
    )
    assert scored.first().fare == pytest.approx(403, abs=2)


def test_saved_fare_model_is_robust_to_outliers_and_scores_unseen_routes(
    spark, tmp_path
):
    inliers = [
        fact("", trip_distance=n % 7 + 1, fare_amount=2 * (n % 7) + 5)
        for n in range(700)
    ]
    outliers = [fact("", fare_amount=fare) for fare in (1e12, math.inf, math.nan)]
    RouteRegression.fit(FARE, make_df(spark, FACT.ddl, inliers + outliers)).save(
        str(tmp_path)
    )

    unseen_trip = fact("", trip_distance=3.0, pickup_zone_key=77, payment_type_key=None)
    model = RouteRegression.load(spark, FARE, str(tmp_path))
    scored = model.predict(make_df(spark, FACT.ddl, [unseen_trip]), "expected").first()
    assert scored.expected == pytest.approx(9, abs=0.1)


@pytest.mark.parametrize("tip", [0.0, 2.0])
def test_models_fit_on_single_training_row(spark, dimensions, tip):
    facts = make_df(spark, FACT.ddl, [fact("", tip_amount=tip)])
    assert (
        RouteRegression.fit(FARE, facts).predict(facts, "expected").first().expected
        == 10
    )
    probability = (
        TipModel.fit(with_tipped(facts, dimensions))
        .predict(facts)
        .first()
        .tip_probability
    )
    assert probability == pytest.approx(float(tip > 0))


def test_models_raise_on_empty_training_set(spark, dimensions):
    with pytest.raises(MissingInput):
        RouteRegression.fit(FARE, make_df(spark, FACT.ddl, []))
    cash_trips = make_df(spark, FACT.ddl, [fact("", payment_type_key=2)])
    with pytest.raises(MissingInput):
        TipModel.fit(with_tipped(cash_trips, dimensions))


def test_forecast_ignores_facts_after_cutoff(spark, dimensions):
    past_rows = [fact("", pickup_date_key=date(2024, 1, day)) for day in range(1, 15)]
    future_rows = [
        fact("", pickup_date_key=date(2024, 1, 15), pickup_zone_key=z) for z in (1, 2)
    ] * 9

    def run_forecast(rows):
        result = forecast_pickups(
            make_df(spark, FACT.ddl, rows), dimensions, date(2024, 1, 14), 3
        )
        return result.select("zone_key", "date_key", "forecast_trips").toArrow()

    baseline = run_forecast(past_rows)
    assert [row[2] for row in to_sorted_rows(baseline)] == pytest.approx(
        [1] * 3 + [0] * 12
    )
    assert_same_rows(run_forecast(past_rows + future_rows), baseline)
    assert [row[2] for row in to_sorted_rows(run_forecast(future_rows))] == [0] * 15


@pytest.mark.parametrize(
    ("peak_hours", "clusters"),
    [
        ([], []),
        ([8, 8], [0, 0]),
        ([9, 8, 9, 7], [0, 1, 0, 2]),
        ([1] * 30 + [2, 3, 4], None),
    ],
)
def test_cluster_count_adapts_to_distinct_profiles(spark, peak_hours, clusters):
    rows = [
        fact("", pickup_zone_key=key, pickup_hour=hour)
        for key, hour in enumerate(peak_hours)
    ]
    result = to_sorted_rows(cluster_zones(make_df(spark, FACT.ddl, rows), min_trips=1))
    expected = [hour - 1 for hour in peak_hours] if clusters is None else clusters
    assert [row[3:] for row in result] == [(cluster, 0.0) for cluster in expected]


def test_detects_injected_meter_faults_with_few_false_positives(spark, sample_dir):
    # Inject each fault into the trips whose surrogate key starts with the given prefix.
    faults = {
        "00": ("fare_amount", "fare_amount * 10"),
        "01": ("trip_minutes", "trip_minutes + 240"),
        "02": ("trip_distance", "trip_distance + 60"),
        "03": ("tip_amount", "fare_amount * 8"),
    }
    layers = Layers(spark, sample_dir)
    fault_exprs = {
        column: expr(f"IF(startswith(trip_sk, '{prefix}'), {value}, {column})")
        for prefix, (column, value) in faults.items()
    }
    scored = fault_scores(
        layers.stored_fact().withColumns(fault_exprs), layers.dimensions
    ).toPandas()

    group = scored.trip_sk.str[:2].where(
        lambda prefixes: prefixes.isin(list(faults)), "honest"
    )
    flag_rates = scored.groupby(group).suspect.mean()
    assert flag_rates.pop("honest") < 0.03
    assert (flag_rates > 0.85).all(), flag_rates
