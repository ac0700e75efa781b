"""All-pairs shortest travel times, including zone pairs with few or no direct trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft, shiftright

from meterhouse.model.dimensions import Dimensions
from meterhouse.model.trips import ROUTE
from meterhouse.operators.frames import union_all
from meterhouse.operators.joins import filter_in_dimension
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.sources.scratch import materialize

# A route's cost packs minutes into the high bits and the leg count into the low bits. Costs add up
# when routes are concatenated, and the minimum is the fastest route with the fewest legs.
_LEG_BITS = 24


def travel_time_table(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute `shortest_times` over the fact table's `observed_legs`."""
    return shortest_times(observed_legs(fact, dimensions))


def observed_legs(
    fact: DataFrame, dimensions: Dimensions, min_trips: int = 3
) -> DataFrame:
    """Compute median `direct_minutes` between distinct physical zones with `min_trips` or more."""
    trips = fact.filter("pickup_zone_key <> dropoff_zone_key")
    for key in ROUTE:
        trips = filter_in_dimension(trips, col(key), dimensions.places(), "location_id")
    return (
        exact_percentiles(
            trips, ROUTE, {"direct_minutes": ("trip_minutes", 50)}, "trips"
        )
        .filter(col("trips") >= min_trips)
        .drop("trips")
        .toDF("from_zone_key", "to_zone_key", "direct_minutes")
    )


def shortest_times(legs: DataFrame) -> DataFrame:
    """Compute the minimum `minutes` for each connected zone pair, breaking ties by fewest `legs`.

    Each iteration extends the routes that improved in the previous one with every known route,
    doubling the number of legs covered. It runs until convergence, so route length is unbounded.
    """
    keys = ["from_zone_key", "to_zone_key"]
    legs = materialize(legs, "legs")
    num_partitions = legs.sparkSession.sparkContext.defaultParallelism
    cost = col("cost")
    old_cost = F.min("earlier_cost")
    routes = legs.select(
        *keys, (shiftleft("direct_minutes", _LEG_BITS) + 1).alias("cost")
    ).withColumn("improved", lit(True))
    while not (improved := routes.filter("improved")).isEmpty():
        # Repartition first, since the join can fan out each row by up to the number of zones.
        frontier = improved.repartition(num_partitions, "from_zone_key").selectExpr(
            "from_zone_key", "to_zone_key AS via", "cost AS first_cost"
        )
        extended = (
            frontier.join(routes.withColumnRenamed("from_zone_key", "via"), "via")
            .filter("from_zone_key <> to_zone_key")
            .select(*keys, (col("first_cost") + cost).alias("cost"))
        )
        routes = materialize(
            union_all(
                [extended, routes.select(*keys, cost, cost.alias("earlier_cost"))]
            )
            .groupBy(*keys)
            .agg(
                F.min(cost).alias("cost"),
                (~F.min(cost).eqNullSafe(old_cost)).alias("improved"),
            ),
            "routes",
        )
    return routes.join(legs, keys, "left").select(
        *keys,
        shiftright(cost, _LEG_BITS).alias("minutes"),
        (cost % (1 << _LEG_BITS)).cast("int").alias("legs"),
        "direct_minutes",
    )
