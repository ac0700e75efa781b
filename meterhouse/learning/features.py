"""Feature engineering and SQL scoring expressions for linear models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def split_by_date(
    fact: DataFrame, first_scored_day: date
) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set (before `first_scored_day`) and a test set (on or after)."""
    is_train = col("pickup_date_key") < first_scored_day
    return fact.filter(is_train), fact.filter(~is_train)


def as_number(feature: str) -> str:
    """Return SQL that casts a feature to double, replacing null, NaN and infinity with 0."""
    return f"IF(abs(double({feature})) < double('inf'), double({feature}), 0)"


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into MLlib's `features` vector column."""
    values = expr(f"array({', '.join(map(as_number, features))})")
    return array_to_vector(values).alias("features")


def linear_score(
    model: GeneralizedLinearRegressionModel | LogisticRegressionModel,
    features: Sequence[str],
    hourly_feature: str | None = None,
) -> Column:
    """Express a model's linear predictor in SQL, to avoid building a vector for every row.

    If the model was trained with `hourly_interactions(hourly_feature)` after `features`, the hour's
    weight is looked up in an array. One term per hour would make the generated code too long for
    the JVM to compile.
    """
    weights = [f"{weight!r}D" for weight in model.coefficients.toArray().tolist()]
    terms = [
        f"{weight} * {as_number(feature)}" for weight, feature in zip(weights, features)
    ]
    if hourly_feature:
        hourly_weights = f"array(0D, {', '.join(weights[len(features) :])})"
        terms.append(
            f"ifnull(get({hourly_weights}, int(pickup_hour)), 0) * {as_number(hourly_feature)}"
        )
    return expr(" + ".join(terms)) + model.intercept


def hourly_interactions(feature: str) -> tuple[str, ...]:
    """Return interaction terms between a feature and pickup hour, with hour 0 as the reference."""
    return tuple(f"IF(pickup_hour = {hour}, {feature}, 0)" for hour in range(1, 24))
