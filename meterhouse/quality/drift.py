"""Detect data drift that suggests a change in the feed or in real-world travel patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    sequence,
    try_divide,
    when,
    zip_with,
)

from meterhouse.functions.measures import sum_if_or_zero
from meterhouse.model.dimensions import PAYMENT_TYPES, Dimensions
from meterhouse.operators.ranking import previous_values
from meterhouse.sources.scratch import materialize

# Histogram bin widths for numeric measures. Bins start at 0 and the last has no upper bound.
BIN_WIDTHS = {"fare_amount": 10, "trip_distance": 2, "trip_minutes": 6}
NUMERIC_BINS = 10

# One bin per payment code, plus a final bin for all other values.
PAYMENT_BINS = len(PAYMENT_TYPES) + 1


def monthly_drift(fact: DataFrame) -> DataFrame:
    """Compute the population stability index of four measures between successive source months.

    Add-one smoothing keeps the index finite when a bin is empty.
    """
    code = col("payment_type_key")
    bins = {name: _numeric_bin(col(name), width) for name, width in BIN_WIDTHS.items()}
    bins["payment_type"] = when(code.between(0, PAYMENT_BINS - 2), code).otherwise(
        PAYMENT_BINS - 1
    )
    bin_count = when(col("measure") == "payment_type", PAYMENT_BINS).otherwise(
        NUMERIC_BINS
    )
    proportions = [
        (sum_if_or_zero(col("bin") == bin_index, "facts") + 1)
        / (F.sum("facts") + bin_count)
        for bin_index in range(max(NUMERIC_BINS, PAYMENT_BINS))
    ]
    histograms = materialize(
        fact.groupBy(
            "source_month", *(bin_index.alias(name) for name, bin_index in bins.items())
        )
        .agg(count("*").alias("facts"))
        .unpivot(["source_month", "facts"], list(bins), "measure", "bin")
        .groupBy("source_month", "measure")
        .agg(
            F.sum("facts").alias("trips"),
            F.slice(array(proportions), 1, bin_count).alias("p"),
        ),
        "histograms",
    )
    baseline = histograms.toDF("previous_month", "measure", "previous_trips", "q")
    psi_terms = zip_with("p", "q", lambda p, q: (p - q) * log(p / q))
    return (
        histograms.join(
            previous_values(histograms, "source_month", "previous_month"),
            "source_month",
        )
        .join(baseline, ["previous_month", "measure"])
        .select(
            "source_month",
            "measure",
            "previous_month",
            "trips",
            "previous_trips",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
        )
    )


def demand_drops(
    fact: DataFrame,
    dimensions: Dimensions,
    prior_days: int = 7,
    min_expected: float = 2.0,
    max_fraction: float = 0.25,
) -> DataFrame:
    """Find days when a zone had far fewer pickups than its recent share of city trips predicts.

    Each daily count is exploded to the dates whose lookback window includes it, which also covers
    days with no trips. A citywide drop, such as during a storm, is not flagged.
    """
    is_current_day = col("days_on") == 0
    date_window = Window.partitionBy("date_key")
    expected = col("expected_trips")
    return (
        fact.groupBy(col("pickup_zone_key").alias("zone_key"), "pickup_date_key")
        .agg(count("*").alias("pickups"))
        .withColumn("days_on", explode(sequence(lit(0), lit(prior_days))))
        .groupBy("zone_key", date_add("pickup_date_key", "days_on").alias("date_key"))
        .agg(
            sum_if_or_zero(is_current_day, "pickups").alias("trips"),
            sum_if_or_zero(~is_current_day, "pickups").alias("prior_trips"),
        )
        .join(dimensions.date, "date_key", "left_semi")
        .select(
            "zone_key",
            "date_key",
            "trips",
            "prior_trips",
            F.sum("trips").over(date_window).alias("city_trips"),
            F.sum("prior_trips").over(date_window).alias("city_prior_trips"),
        )
        .withColumn(
            "expected_trips",
            try_divide(
                expr("CAST(prior_trips AS DOUBLE) * city_trips"), "city_prior_trips"
            ),
        )
        .filter((expected >= min_expected) & (col("trips") < expected * max_fraction))
    )


def _numeric_bin(value: Column, width: int) -> Column:
    return floor(least(value / width, lit(NUMERIC_BINS - 1.0)))
