"""Predict the probability of a tip, including for trips whose tips are not recorded."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, isnotnull, log, when

from meterhouse.errors import MissingInput
from meterhouse.learning.features import feature_vector, linear_score
from meterhouse.model.dimensions import Dimensions
from meterhouse.operators.joins import look_up
from meterhouse.sources.scratch import materialize

# High-cardinality columns, target-encoded from the training data instead of one-hot encoded.
TARGET_ENCODING_KEYS = (
    "pickup_zone_key",
    "dropoff_zone_key",
    "vendor_key",
    "pickup_hour",
)

# Pseudo-count for smoothing each category's tip rate toward the global rate.
PRIOR_TRIPS = 30

FEATURES = (
    *(f"{key}_habit" for key in TARGET_ENCODING_KEYS),
    "log1p(trip_distance)",
    "log1p(trip_minutes)",
    "log1p(fare_amount)",
    "weekday(pickup_date_key) >= 5",
)


def with_tipped(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add `tipped`, which is null where the payment type does not record tips."""
    tipped = when(col("records_tip"), (col("tip_amount") > 0).eqNullSafe(True))
    return look_up(fact, dimensions.payment_type, "payment_type_key", "left").select(
        *fact.columns, tipped.alias("tipped")
    )


@dataclass(frozen=True)
class TipModel:
    """A logistic regression whose features exclude the tip, the total and the payment type."""

    habits: DataFrame
    logistic: LogisticRegressionModel

    @classmethod
    def fit(cls, fact: DataFrame) -> "TipModel":
        """Fit on the output of `with_tipped`, ignoring rows where `tipped` is null."""
        labelled = fact.filter(isnotnull("tipped")).withColumn(
            "label", expr("double(tipped)")
        )
        encodings = materialize(_fit_target_encodings(labelled), "tipping-habits")
        if encodings.isEmpty():
            raise MissingInput("no facts with a recorded tip to learn from")
        logistic = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
        )
        examples = _with_target_encodings(labelled, encodings).select(
            "label", feature_vector(FEATURES)
        )
        return cls(encodings, logistic.fit(examples))

    def predict(
        self, fact: DataFrame, output_col: str = "tip_probability"
    ) -> DataFrame:
        """Add the predicted tip probability as `output_col`."""
        probability = 1 / (1 + exp(-linear_score(self.logistic, FEATURES)))
        return _with_target_encodings(fact, self.habits).select(
            *fact.columns, probability.alias(output_col)
        )

    def save(self, model_dir: str) -> None:
        """Save the model to `model_dir`, which must not already contain one."""
        self.logistic.save(f"{model_dir}/logistic")
        self.habits.write.parquet(f"{model_dir}/habits")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TipModel":
        logistic = LogisticRegressionModel.load(f"{model_dir}/logistic")
        return cls(spark.read.parquet(f"{model_dir}/habits"), logistic)


def _fit_target_encodings(labelled: DataFrame) -> DataFrame:
    """Encode each (key, value) as its smoothed log-odds of a tip minus the global log-odds."""

    def log_odds(probability: Column) -> Column:
        return log(probability / (1 - probability))

    key_window = Window.partitionBy("key")
    global_rate = (F.sum("tips").over(key_window) + 1) / (
        F.sum("trips").over(key_window) + 2
    )
    smoothed_rate = (col("tips") + PRIOR_TRIPS * global_rate) / (
        col("trips") + PRIOR_TRIPS
    )
    return (
        labelled.unpivot("label", list(TARGET_ENCODING_KEYS), "key", "value")
        .groupBy("key", "value")
        .agg(F.sum("label").alias("tips"), count("*").alias("trips"))
        .select(
            "key",
            "value",
            (log_odds(smoothed_rate) - log_odds(global_rate)).alias("habit"),
        )
    )


def _with_target_encodings(fact: DataFrame, encodings: DataFrame) -> DataFrame:
    for key in TARGET_ENCODING_KEYS:
        key_encodings = (
            encodings.filter(col("key") == key).drop("key").toDF(key, f"{key}_habit")
        )
        fact = look_up(fact, key_encodings, key, "left")
    return fact
