"""Test that solver input size scales with distinct feature vectors rather than trip count."""

import pytest
from pyspark.ml.regression import GeneralizedLinearRegression

from meterhouse.learning.regression import DURATION, RouteRegression
from meterhouse.warehouse.tables import FACT
from tests.support.trips import fact, make_df


def test_trips_with_identical_features_aggregate_to_two_training_examples(
    spark, monkeypatch
):
    example_counts = set()
    original_fit = GeneralizedLinearRegression.fit

    def spy_fit(estimator, examples):
        example_counts.add(examples.count())
        return original_fit(estimator, examples)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", spy_fit)
    rows = [
        fact("", pickup_hour=h, trip_minutes=9 + h + n % 3)
        for h in (0, 23)
        for n in range(90)
    ]
    trips = make_df(spark, FACT.ddl, rows).coalesce(1)
    scored = RouteRegression.fit(DURATION, trips).predict(trips, "minutes")
    assert example_counts == {4}
    minutes_by_hour = dict(scored.select("pickup_hour", "minutes").collect())
    assert minutes_by_hour == pytest.approx({0: 10, 23: 33}, abs=0.01)
