"""Forecast daily pickups per zone for the coming weeks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    weekday,
)

from meterhouse.functions.measures import sum_if_or_zero
from meterhouse.model.dimensions import Dimensions
from meterhouse.sources.scratch import materialize

# Citywide volume uses only the most recent weeks, as it has enough trips to show a trend.
VOLUME_WEEKS = 2

# Zone and weekday shares use the full history, weighted by exponential decay.
PATTERN_HALF_LIFE_WEEKS = 8

# Pseudo-count for smoothing a zone's weekday distribution toward the citywide distribution.
PRIOR_TRIPS = 300


def forecast_pickups(
    fact: DataFrame, dimensions: Dimensions, last_known_day: date, days_ahead: int = 14
) -> DataFrame:
    """Forecast each zone's daily pickups after `last_known_day`, using only data up to that day.

    The result also includes `actual_trips` and the seasonal naive baseline `naive_trips`: the
    zone's count on the same weekday of the last known week.
    """
    daily_counts = materialize(
        fact.groupBy(
            col("pickup_zone_key").alias("zone_key"),
            col("pickup_date_key").alias("date_key"),
        ).agg(count("*").alias("actual_trips")),
        "zone-days",
    )
    cutoff_date = lit(last_known_day)
    weeks_ago = floor(datediff(cutoff_date, "date_key") / 7)
    decayed_trips = col("actual_trips") * F.pow(
        0.5, weeks_ago / PATTERN_HALF_LIFE_WEEKS
    )
    history = (
        daily_counts.filter(weeks_ago >= 0)
        .groupBy("zone_key", weekday("date_key").alias("weekday"))
        .agg(
            F.sum(decayed_trips).alias("usual"),
            sum_if_or_zero(weeks_ago < VOLUME_WEEKS, "actual_trips").alias("recent"),
            sum_if_or_zero(weeks_ago == 0, "actual_trips").alias("naive_trips"),
        )
    )
    city_total, city_recent = history.agg(F.sum("usual"), F.sum("recent")).first()
    city_total = city_total or 1.0
    weekly_volume = (city_recent or 0) / VOLUME_WEEKS

    zone_total = F.sum("usual").over(Window.partitionBy("zone_key"))
    city_day_share = F.sum("usual").over(Window.partitionBy("weekday")) / city_total
    zone_day_share = (col("usual") + PRIOR_TRIPS * city_day_share) / (
        zone_total + PRIOR_TRIPS
    )
    forecast_dates = sequence(
        date_add(cutoff_date, 1), date_add(cutoff_date, days_ahead)
    )
    matching_dates = F.filter(
        forecast_dates, lambda day: weekday(day) == col("weekday")
    )
    return (
        dimensions.zone.selectExpr(
            "location_id AS zone_key", "explode(sequence(0, 6)) AS weekday"
        )
        .join(history, ["zone_key", "weekday"], "left")
        .fillna(0)
        .withColumn(
            "forecast_trips", zone_total / city_total * weekly_volume * zone_day_share
        )
        .withColumn("date_key", explode(matching_dates))
        .join(daily_counts, ["zone_key", "date_key"], "left")
        .fillna(0)
        .select("zone_key", "date_key", "actual_trips", "naive_trips", "forecast_trips")
    )
