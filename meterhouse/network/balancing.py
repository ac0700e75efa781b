"""Update a historical origin-destination matrix using iterative proportional fitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from meterhouse.functions.measures import sum_if_or_zero
from meterhouse.model.trips import ROUTE
from meterhouse.sources.scratch import materialize

# Number of iterations in one query plan before the matrix is materialized.
ITERATIONS_PER_BATCH = 5


def balanced_matrix(fact: DataFrame, passes: int = 20) -> DataFrame:
    """Fit route counts from all earlier months to the latest month's pickup and dropoff totals.

    Each iteration scales the cells to their pickup zone's target, then to their dropoff zone's.
    The result includes the latest month's `observed_trips` for comparison.
    """
    monthly = materialize(
        fact.groupBy("source_month", *ROUTE).count(), "monthly-routes"
    )
    is_latest = col("source_month") == monthly.agg(F.max("source_month")).first()[0]
    windows = {key: Window.partitionBy(key) for key in ROUTE}
    matrix = (
        monthly.groupBy(*ROUTE)
        .agg(
            sum_if_or_zero(~is_latest, "count").alias("base_trips"),
            sum_if_or_zero(is_latest, "count").alias("observed_trips"),
        )
        .withColumns(
            {
                f"{key}_target": F.sum("observed_trips").over(windows[key])
                for key in ROUTE
            }
        )
        .filter("base_trips > 0")
        .withColumn("balanced_trips", col("base_trips").cast("double"))
    )
    for iteration in range(1, passes + 1):
        for key, window in windows.items():
            share = try_divide("balanced_trips", F.sum("balanced_trips").over(window))
            matrix = matrix.withColumn(
                "balanced_trips", coalesce(share * col(f"{key}_target"), lit(0.0))
            )
        if iteration % ITERATIONS_PER_BATCH == 0 and iteration < passes:
            matrix = materialize(matrix, "matrix")
    return matrix.select(*ROUTE, "base_trips", "balanced_trips", "observed_trips")
