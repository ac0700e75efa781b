"""Revenue analytics by month and location."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from meterhouse.functions.measures import percent
from meterhouse.model.dimensions import Dimensions
from meterhouse.model.trips import ROUTE
from meterhouse.operators.frames import union_all
from meterhouse.operators.ranking import previous_values, top_per_group
from meterhouse.sources.scratch import materialize

# Rollup level names, indexed by how many of the three grouping columns are aggregated out.
LEVELS = ("zone", "borough", "month", "all")


def rollup_by_place(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Roll up trips, revenue and miles by source month, borough and zone, with trip shares."""
    month, borough, zone = keys = ("source_month", "borough", "pickup_zone_key")
    aggs = {
        "trips": count("*"),
        "revenue": F.sum("total_amount"),
        "miles": F.sum("trip_distance"),
    }
    level = lit(list(LEVELS))[bit_count(grouping_id())]
    # Rows with the same parent share all of their grouping keys except the last.
    parent_window = Window.partitionBy(
        "level",
        when(isnotnull(borough), col(month)),
        when(isnotnull(zone), col(borough)),
    )
    zone_totals = dimensions.with_borough(
        fact.groupBy(month, zone).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
    )
    rollup_aggs = [zeroifnull(F.sum("trips")).alias("trips")]
    rollup_aggs += [F.sum(name).alias(name) for name in ("revenue", "miles")]
    subtotals = (
        zone_totals.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(level.alias("level"), *rollup_aggs)
        .withColumn(
            "parent_share_pct", percent("trips", F.sum("trips").over(parent_window))
        )
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = zone_totals.agg(lit("all").alias("level"), *rollup_aggs)
    return union_all([subtotals, grand_total]).select(
        "level", *keys, *aggs, "parent_share_pct"
    )


def bridge_months(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Decompose each borough's revenue change between source months into three additive effects.

    `volume_effect` is the change in trip count at the previous mean total, `price_effect` comes
    from the change in mean total on routes present in both months, and `mix_effect` is the
    residual: a shift between routes. Trips without a finite total are excluded. Only aggregates
    per month and route are shuffled.
    """
    route_totals = (
        fact.filter(F.abs("total_amount") < math.inf)
        .groupBy("source_month", *ROUTE)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    route_totals = materialize(route_totals, "route-revenue")
    month_pairs = previous_values(
        route_totals, "source_month", "previous_month"
    ).dropna()
    prev_totals = route_totals.toDF(
        "previous_month", *ROUTE, "previous_trips", "previous_revenue"
    )
    joined = route_totals.join(month_pairs, "source_month").join(
        prev_totals.join(month_pairs, "previous_month"),
        [*month_pairs.columns, *ROUTE],
        "full",
    )
    sum_cols = ("trips", "previous_trips", "revenue", "previous_revenue")
    prev_mean = try_divide("previous_revenue", "previous_trips")
    price_effect = F.sum(col("revenue") - col("trips") * prev_mean)
    volume_effect = coalesce(
        (col("trips") - col("previous_trips")) * prev_mean, "revenue"
    )
    return (
        dimensions.with_borough(joined)
        .groupBy("source_month", "borough", "previous_month")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in sum_cols),
            price_effect.alias("price")
        )
        .withColumns(
            {"volume_effect": volume_effect, "price_effect": zeroifnull("price")}
        )
        .selectExpr(
            "* EXCEPT (price)",
            "revenue - previous_revenue - volume_effect - price_effect AS mix_effect",
        )
    )


def highest_charges(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top trips by total amount per pickup zone and source month, for manual review."""
    keys = ["source_month", "pickup_zone_key"]
    detail_cols = ["trip_sk", "dropoff_zone_key", "trip_distance", "total_amount"]
    charges = fact.filter(isnotnull("total_amount")).select(*keys, *detail_cols)
    trip_counts = charges.groupBy(*keys).agg(count("*").alias("zone_trips"))
    return (
        top_per_group(
            charges, keys[::-1], [desc("total_amount"), "trip_sk"], limit, "trip_rank"
        )
        .join(trip_counts, keys)
        .select(*keys, "trip_rank", *detail_cols, "zone_trips")
    )
