"""Taxi demand analytics by time and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
)

from meterhouse.functions.measures import sum_if_or_zero
from meterhouse.functions.wallclock import (
    HOUR,
    SECOND,
    day_of_week,
    from_units,
    to_micros,
    to_units,
    integer_divide,
)
from meterhouse.model.dimensions import Dimensions
from meterhouse.operators.proximity import count_neighbours
from meterhouse.sources.scratch import materialize


def weekly_rhythm(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return mean and peak pickups per borough for each of the 168 hours of the week."""
    group_keys = ["borough", "day_of_week", "pickup_hour"]
    hourly_pickups = materialize(
        dimensions.with_borough(fact)
        .groupBy("borough", "pickup_date_key", "pickup_hour")
        .agg(count("*").alias("pickups"))
        .withColumn("day_of_week", day_of_week(col("pickup_date_key"))),
        "hourly-pickups",
    )
    peak_sort_key = struct(-col("pickups"), "pickup_date_key")
    pickup_stats = hourly_pickups.groupBy(*group_keys).agg(
        F.sum("pickups").alias("trips"),
        F.max("pickups").alias("peak_trips"),
        min_by("pickup_date_key", peak_sort_key).alias("peak_date"),
    )
    day_counts = hourly_pickups.groupBy("day_of_week").agg(
        count_distinct("pickup_date_key").alias("days")
    )
    return (
        dimensions.zone.select("borough")
        .distinct()
        .withColumn("day_of_week", expr("explode(sequence(0, 6))"))
        .withColumn("pickup_hour", expr("explode(sequence(0L, 23L))"))
        .join(pickup_stats, group_keys, "left")
        .join(day_counts, "day_of_week", "left")
        .fillna(0, ["trips", "days", "peak_trips"])
        .withColumn("mean_trips", try_divide("trips", "days"))
        .select(*group_keys, "trips", "days", "mean_trips", "peak_trips", "peak_date")
    )


def hourly_net_flow(silver: DataFrame) -> DataFrame:
    """Return net flow (dropoffs minus pickups) per zone and hour, with a daily running total."""

    def build_event(event_type: str) -> Column:
        return struct(
            col(f"{event_type}_location_id").alias("zone_key"),
            to_units(col(f"{event_type}_datetime"), HOUR).alias("hour"),
            lit(event_type == "pickup").alias("is_pickup"),
        )

    hour = col("hour")
    is_pickup = col("is_pickup")
    zone_day_window = Window.partitionBy("zone_key", integer_divide(hour, 24)).orderBy(
        hour
    )
    return (
        silver.select(inline(array(build_event("pickup"), build_event("dropoff"))))
        .groupBy("zone_key", "hour")
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
        .withColumn("net_flow", col("dropoffs") - col("pickups"))
        .withColumn("day_net_flow", F.sum("net_flow").over(zone_day_window))
        .withColumn("hour", from_units(hour, HOUR))
        .withColumnRenamed("hour", "hour_start")
    )


def sharing_potential(silver: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Count trips per route starting within `max_seconds` of another, without enumerating pairs."""
    route_keys = ["pickup_location_id", "dropoff_location_id"]
    pickups = silver.select(
        *route_keys, to_micros(col("pickup_datetime")).alias("started")
    )
    return (
        count_neighbours(pickups, route_keys, "started", max_seconds * SECOND)
        .groupBy(*route_keys)
        .agg(
            F.sum("rows").alias("trips"),
            sum_if_or_zero(col("neighbours") > 0, "rows").alias("shareable_trips"),
            expr("sum(rows * neighbours) DIV 2").alias("partner_pairs"),
            F.max("neighbours").alias("max_partners"),
        )
    )
