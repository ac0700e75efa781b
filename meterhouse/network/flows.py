"""Weighted edges and node degrees of the zone graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from meterhouse.functions.measures import sum_if_or_zero
from meterhouse.sources.scratch import materialize


def zone_flows(fact: DataFrame) -> DataFrame:
    """Count `trips` per observed (`origin`, `destination`) pair, including self-loops."""
    pairs = fact.selectExpr(
        "pickup_zone_key AS origin", "dropoff_zone_key AS destination"
    )
    return materialize(
        pairs.groupBy("origin", "destination").agg(count("*").alias("trips")), "flows"
    )


def zone_traffic(flows: DataFrame) -> DataFrame:
    """Sum `out_trips` and `in_trips` for every zone in `flows`, not counting intra-zone trips."""
    is_inter_zone = col("origin") != col("destination")
    is_outbound = col("end") == "origin"
    return (
        flows.withColumn("trips", when(is_inter_zone, col("trips")))
        .unpivot("trips", ["origin", "destination"], "end", "zone_key")
        .groupBy("zone_key")
        .agg(
            sum_if_or_zero(is_outbound, "trips").alias("out_trips"),
            sum_if_or_zero(~is_outbound, "trips").alias("in_trips"),
        )
    )
