"""Approximate statistics on raw rows that need no deduplication or dimension joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
    zeroifnull,
)

from meterhouse.functions.keys import nulls_last_key
from meterhouse.model.cleaning import keep_clean, trip_minutes
from meterhouse.model.trips import trip_key_exprs
from meterhouse.warehouse.store import Change
from meterhouse.warehouse.tables import RAW, Table

# HyperLogLog with 2^14 registers: 16 kB at most per sketch, and a standard error under 1%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

PERCENTILES = (1, 25, 50, 75, 99)

MONTH_SKETCHES = Table(
    "month_sketches",
    {
        "source_month": "string",
        "clean_rows": "bigint",
        "trips": "binary",
        "pairs": "binary",
    },
    partition_by="source_month",
)


def month_sketches(raw: DataFrame) -> DataFrame:
    """Build one `MONTH_SKETCHES` row per source month, so months can be reloaded independently."""

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(nulls_last_key(*columns)), SKETCH_PRECISION)

    trips = keep_clean(raw).select("source_month", *trip_key_exprs())
    _, *key_columns = trips.columns
    return trips.groupBy("source_month").agg(
        count("*").alias("clean_rows"),
        build_sketch(*key_columns).alias("trips"),
        build_sketch("pickup_location_id", "dropoff_location_id").alias("pairs"),
    )


def refresh_month_sketches(change: Change) -> None:
    """Rebuild the sketches of months whose raw data changed, if the sketch table exists."""
    changed_parts = set(change.parts(RAW)).symmetric_difference(change.base.parts(RAW))
    if changed_parts and change.has(MONTH_SKETCHES):
        months = {part.partition for part in changed_parts}
        change.replace(MONTH_SKETCHES, month_sketches(change.read(RAW, months)), months)


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and zone pairs from the sketches, per month and overall ('all')."""
    aggregations = [
        zeroifnull(F.sum("clean_rows")).alias("clean_rows"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("distinct_trips"),
        hll_sketch_estimate(hll_union_agg("pairs")).alias("distinct_pairs"),
    ]
    overall = sketches.agg(lit("all").alias("source_month"), *aggregations)
    return sketches.groupBy("source_month").agg(*aggregations).unionByName(overall)


def measure_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate raw fare, distance and duration percentiles, per month and overall ('all')."""
    measures = raw.select(
        "source_month",
        "fare_amount",
        "trip_distance",
        trip_minutes().cast("double").alias("trip_minutes"),
    )
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        measures.unpivot("source_month", None, "measure", "value")
        .filter(isnotnull("value") & ~isnan("value"))
        .groupingSets(
            [["source_month", "measure"], ["measure"]], "source_month", "measure"
        )
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .select(
            coalesce("source_month", lit("all")).alias("source_month"),
            "measure",
            lit(list(percentiles))[col("position")].alias("percentile"),
            "value_count",
            "estimate",
        )
    )


def heavy_pairs(raw: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return origin-destination pairs with at least `min_share` of the rows that have both zones.

    Pair cardinality is low enough that a task's partial counts are already as small as a
    frequency sketch would be, so `estimated_rows` is an exact count.
    """
    pair_columns = ["pickup_location_id", "dropoff_location_id"]
    counts = (
        raw.filter(isnotnull(pair_columns[0]) & isnotnull(pair_columns[1]))
        .groupBy(*pair_columns)
        .agg(count("*").alias("estimated_rows"))
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    ).filter(col("estimated_rows") >= col("total_rows") * min_share)
