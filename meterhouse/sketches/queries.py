"""Approximate queries and sampling over an archive."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model.layers import Layers
from meterhouse.sketches import feed
from meterhouse.sketches.known_trips import flag_maybe_loaded, write_key_filter
from meterhouse.sketches.sampling import stratified_sample


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw fare, distance and duration quantiles to compare with cleaning thresholds."""
    return feed.measure_quantiles(Layers(spark, data_dir).raw)


def approx_heavy_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent origin-destination zone pairs in the raw feed."""
    return feed.heavy_pairs(Layers(spark, data_dir).raw)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of the fact table, stratified to represent small boroughs."""
    layers = Layers(spark, data_dir)
    fact = layers.stored_fact(
        "trip_sk", "source_month", "pickup_zone_key", "trip_distance", "total_amount"
    )
    return stratified_sample(fact, layers.dimensions)
