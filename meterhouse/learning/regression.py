"""Fare and duration prediction using a linear model with per-route corrections.

The linear model is a robust fit by iteratively reweighted least squares (IRLS). The corrections,
based on each route's median residual, capture effects that trip features cannot explain, such as
flat fares and congested bridges.
"""

import math
from dataclasses import dataclass

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    zeroifnull,
)

from meterhouse.errors import MissingInput
from meterhouse.learning.features import (
    as_number,
    feature_vector,
    linear_score,
    hourly_interactions,
)
from meterhouse.model.cleaning import MINUTES_RANGE
from meterhouse.model.trips import ROUTE
from meterhouse.operators.joins import look_up
from meterhouse.sources.scratch import materialize

# Huber loss threshold, as a multiple of the median absolute error. Capping the influence of larger
# residuals keeps meter faults from skewing the fit without discarding long trips.
HUBER_ERRORS = 2.0
IRLS_ITERATIONS = 4

# Pseudo-count for shrinking each route's correction toward zero.
PRIOR_TRIPS = 10


@dataclass(frozen=True)
class Target:
    """A regression target: its label column, SQL feature expressions and prediction bounds.

    The optional `hourly` expression gets a separate coefficient for each hour of the day.
    """

    label: str
    features: tuple[str, ...]
    bounds: tuple[float, float]
    hourly: str | None = None


FARE = Target(
    "fare_amount",
    (
        "trip_distance",
        "trip_minutes",
        "greatest(trip_distance - 8, 0)",
        "greatest(trip_minutes - 30, 0)",
        "greatest(trip_minutes - 90, 0)",
        "IF(trip_distance = 0, least(trip_minutes, 90), 0)",
        "IF(payment_type_key = 0, trip_distance, 0)",
    ),
    (0.0, math.inf),
)

DURATION = Target(
    "trip_minutes",
    (
        "trip_distance",
        "sqrt(trip_distance)",
        "log1p(trip_distance)",
        "trip_distance = 0",
        "IF(weekday(pickup_date_key) >= 5, log1p(trip_distance), 0)",
    ),
    MINUTES_RANGE,
    hourly="log1p(trip_distance)",
)


@dataclass(frozen=True)
class RouteRegression:
    """A fitted linear model with per-route corrections for one `Target`."""

    target: Target
    linear: GeneralizedLinearRegressionModel
    corrections: DataFrame

    @classmethod
    def fit(cls, target: Target, fact: DataFrame) -> "RouteRegression":
        label = col(target.label).cast("double")
        examples = fact.filter(F.abs(label) < math.inf)
        median_label = examples.agg(percentile_approx(label, 0.5)).first()[0]
        if median_label is None:
            raise MissingInput(f"no facts to learn {target.label} from")
        solver = GeneralizedLinearRegression(
            family="gaussian", weightCol="weight", regParam=1e-4
        )
        residual = label - median_label
        for _ in range(IRLS_ITERATIONS):
            abs_errors = examples.select(F.abs(residual).alias("error"))
            median_abs_error = abs_errors.agg(percentile_approx("error", 0.5)).first()[
                0
            ]
            threshold = lit(HUBER_ERRORS * median_abs_error or 1.0)
            weight = threshold / greatest(F.abs(residual), threshold)
            linear = solver.fit(_compress_examples(examples, label, weight, target))
            residual = label - linear_score(linear, target.features, target.hourly)
        shrinkage = count("*") / (count("*") + PRIOR_TRIPS)
        # Select residuals first, as Spark does not compile an expression inside a percentile.
        corrections = (
            examples.select(*ROUTE, residual.alias("error"))
            .groupBy(*ROUTE)
            .agg(
                (shrinkage * percentile_approx("error", 0.5, 1000)).alias("correction")
            )
        )
        return cls(target, linear, materialize(corrections, "route-corrections"))

    def predict(self, fact: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction clipped to the target's bounds. Unseen routes get no correction."""
        lower, upper = (lit(float(bound)) for bound in self.target.bounds)
        score = linear_score(self.linear, self.target.features, self.target.hourly)
        corrected = score + zeroifnull("correction")
        return look_up(fact, self.corrections, list(ROUTE), "left").select(
            *fact.columns, least(greatest(corrected, lower), upper).alias(output_col)
        )

    def save(self, model_dir: str) -> None:
        """Save the model to `model_dir`, which must not already contain one."""
        self.linear.save(f"{model_dir}/linear")
        self.corrections.write.parquet(f"{model_dir}/corrections")

    @classmethod
    def load(
        cls, spark: SparkSession, target: Target, model_dir: str
    ) -> "RouteRegression":
        linear = GeneralizedLinearRegressionModel.load(f"{model_dir}/linear")
        return cls(target, linear, spark.read.parquet(f"{model_dir}/corrections"))


def _compress_examples(
    examples: DataFrame, label: Column, weight: Column, target: Target
) -> DataFrame:
    """Collapse examples with identical features into two weighted rows that give the same fit.

    Least squares needs only the total weight, mean and variance of each group's labels. Two labels
    one standard deviation either side of the mean preserve all three.
    """
    inputs = {
        f"feature_{n}": as_number(feature) for n, feature in enumerate(target.features)
    }
    features = list(inputs)
    if target.hourly:
        inputs |= {"hourly": as_number(target.hourly), "pickup_hour": "pickup_hour"}
        features += hourly_interactions("hourly")
    input_cols = (expr(expression).alias(name) for name, expression in inputs.items())
    group_stats = (
        examples.select(*input_cols, label.alias("label"), weight.alias("weight"))
        .groupBy(*inputs)
        .agg(
            expr("sum(weight) / 2 AS half"),
            expr("sum(weight * label) / sum(weight) AS mean"),
            expr("sum(weight * label * label) / sum(weight) AS mean_square"),
        )
    )
    stddev = "sqrt(greatest(mean_square - mean * mean, 0))"
    return materialize(group_stats, "examples").select(
        expr(f"explode(array(mean - {stddev}, mean + {stddev})) AS label"),
        col("half").alias("weight"),
        feature_vector(features),
    )
