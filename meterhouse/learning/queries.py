"""Train models on the earlier trips of an archive's first delivery and score the later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from meterhouse.learning.faults import fault_scores
from meterhouse.learning.features import split_by_date
from meterhouse.learning.forecast import forecast_pickups
from meterhouse.learning.profiles import cluster_zones
from meterhouse.learning.regression import DURATION, FARE, RouteRegression
from meterhouse.learning.tipping import TipModel, with_tipped
from meterhouse.model.layers import Layers
from meterhouse.sources.scratch import materialize, create_scratch_folder

FIRST_SCORED_DAY = date(2024, 5, 1)


def fare_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train, save and reload a fare model, then return test set predictions and residuals."""
    train_df, test_df = _prepare_train_test(
        Layers(spark, data_dir).fact, first_scored_day
    )
    model_dir = create_scratch_folder(spark, "fare-model")
    RouteRegression.fit(FARE, train_df).save(model_dir)
    scored = RouteRegression.load(spark, FARE, model_dir).predict(
        test_df, "predicted_fare"
    )
    return scored.selectExpr(
        "trip_sk",
        "fare_amount",
        "predicted_fare",
        "fare_amount - predicted_fare AS residual",
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Return actual and predicted test set durations, using features known at pickup."""
    train_df, test_df = _prepare_train_test(
        Layers(spark, data_dir).fact, first_scored_day
    )
    scored = RouteRegression.fit(DURATION, train_df).predict(
        test_df, "predicted_minutes"
    )
    return scored.select("trip_sk", "trip_minutes", "predicted_minutes")


def tip_propensity_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the tip probability for test set trips of every payment type."""
    layers = Layers(spark, data_dir)
    fact = with_tipped(layers.fact, layers.dimensions)
    train_df, test_df = _prepare_train_test(fact, first_scored_day)
    return (
        TipModel.fit(train_df)
        .predict(test_df)
        .select("trip_sk", "tipped", "tip_probability")
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, last_known_day: date = date(2024, 4, 16)
) -> DataFrame:
    """Return a two-week forecast of daily pickups per zone, alongside the actual counts."""
    layers = Layers(spark, data_dir)
    return forecast_pickups(layers.slim_fact, layers.dimensions, last_known_day)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return cluster_zones(Layers(spark, data_dir).slim_fact)


def meter_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for meter faults based on its distance, duration, zones and amounts."""
    layers = Layers(spark, data_dir)
    return fault_scores(layers.stored_fact(), layers.dimensions)


def _prepare_train_test(
    fact: DataFrame, first_scored_day: date
) -> tuple[DataFrame, DataFrame]:
    """Materialize the model inputs and split them with `split_by_date`.

    Tip and total amounts are dropped, and `trip_sk` is populated only in the test set.
    """
    test_key = when(col("pickup_date_key") >= first_scored_day, col("trip_sk"))
    inputs = fact.withColumn("trip_sk", test_key).drop("tip_amount", "total_amount")
    return split_by_date(materialize(inputs, "model-inputs"), first_scored_day)
