"""Origin-destination analytics for zones and boroughs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from meterhouse.functions.measures import percent
from meterhouse.model.dimensions import Dimensions
from meterhouse.model.trips import ROUTE
from meterhouse.operators.frames import roll_up_sums
from meterhouse.operators.joins import join_null_safe
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.operators.ranking import previous_values
from meterhouse.reports.marts import TOP_PAIRS, pair_ranking_order, named_pair_trips
from meterhouse.sources.scratch import materialize

ROUTE_PERCENTILES = {
    "p50_minutes": ("trip_minutes", 50),
    "p90_minutes": ("trip_minutes", 90),
    "p99_minutes": ("trip_minutes", 99),
    "p50_distance": ("trip_distance", 50),
    "p50_fare": ("fare_amount", 50),
}


def borough_flows(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the monthly borough origin-destination matrix with revenue, speed and reverse flow."""
    month, origin, destination = keys = (
        "source_month",
        "pickup_borough",
        "dropoff_borough",
    )
    aggs = {
        "trips": count("*"),
        "revenue": F.sum("total_amount"),
        "miles": F.sum("trip_distance"),
        "minutes": F.sum("trip_minutes"),
    }
    route_totals = fact.groupBy(month, *ROUTE).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    origin_trips = F.sum("trips").over(Window.partitionBy(month, origin))
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy(
            month, least(origin, destination), greatest(origin, destination)
        )
    )
    outbound_trips = when(col(origin) != col(destination), col("trips")).otherwise(0)
    return roll_up_sums(
        dimensions.with_both_zones(route_totals), keys, list(aggs)
    ).select(
        *keys,
        "trips",
        "revenue",
        try_divide(col("miles") * 60, "minutes").alias("mph"),
        percent("trips", origin_trips).alias("origin_share_pct"),
        (bidirectional_trips - outbound_trips).alias("return_trips"),
    )


def route_percentiles(fact: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 travel times and median distance and fare per route."""
    return exact_percentiles(fact, ROUTE, ROUTE_PERCENTILES, "trips")


def rank_movement(
    fact: DataFrame, dimensions: Dimensions, limit: int = TOP_PAIRS
) -> DataFrame:
    """Return each month's top zone pairs with their previous month's rank, even beyond `limit`."""
    rank_window = Window.partitionBy("source_month").orderBy(*pair_ranking_order())
    ranked = materialize(
        named_pair_trips(fact, dimensions).select(
            "source_month",
            row_number().over(rank_window).alias("pair_rank"),
            "pickup_zone",
            "dropoff_zone",
            "trips",
        ),
        "pair-ranks",
    )
    prev_ranks = ranked.withColumnsRenamed(
        {
            "source_month": "previous_month",
            "pair_rank": "previous_rank",
            "trips": "previous_trips",
        }
    )
    top_pairs = ranked.filter(col("pair_rank") <= limit)
    top_pairs = top_pairs.join(
        previous_values(top_pairs, "source_month", "previous_month"), "source_month"
    )
    prev_trips = when(isnotnull("previous_month"), zeroifnull("previous_trips"))
    return join_null_safe(
        top_pairs, prev_ranks, ["previous_month", "pickup_zone", "dropoff_zone"], "left"
    ).select(
        *ranked.columns,
        "previous_month",
        "previous_rank",
        prev_trips.alias("previous_trips"),
    )
