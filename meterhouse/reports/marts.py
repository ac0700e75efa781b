"""The five standard reports.

Each report aggregates the fact table by key before looking up names, so the dimension joins
process a few thousand rows instead of every trip, and skewed zone or vendor keys are reduced by
map-side aggregation before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, try_divide

from meterhouse.functions.measures import percent, sum_if
from meterhouse.model.dimensions import Dimensions
from meterhouse.operators.frames import roll_up_sums
from meterhouse.operators.joins import look_up
from meterhouse.operators.ranking import top_per_group

TOP_PAIRS = 10

# Rates from fewer trips than this are mostly noise, so the tip report excludes them.
MIN_TRIPS_FOR_TIP_RATE = 100

# Additive measures from which the daily report is derived.
DAILY_SUMS = ("trips", "revenue", "moving_fares", "moving_miles")


def daily_metrics(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute trip count, revenue and fare per mile for each pickup date that has trips.

    Revenue sums `total_amount`, not just the fare. Zero-distance trips count towards trips and
    revenue but are excluded from fare per mile, which is a ratio of totals.
    """
    return daily_metrics_from_sums(daily_sums(fact), dimensions).orderBy("date_key")


def daily_sums(fact: DataFrame, *also_by: str) -> DataFrame:
    """Aggregate `DAILY_SUMS` per `date_key`. Results are additive across sets of fact rows."""
    has_distance = col("trip_distance") > 0
    return fact.groupBy(*also_by, col("pickup_date_key").alias("date_key")).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        sum_if(has_distance, "fare_amount").alias("moving_fares"),
        sum_if(has_distance, "trip_distance").alias("moving_miles"),
    )


def daily_metrics_from_sums(sums: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the daily report from `daily_sums` output with one row per date."""
    return sums.join(dimensions.date, "date_key").select(
        "date_key",
        "day_name",
        "is_weekend",
        "trips",
        F.round("revenue", 2).alias("revenue"),
        F.round(try_divide("moving_fares", "moving_miles"), 2).alias(
            "avg_fare_per_mile"
        ),
    )


def top_od_pairs(
    fact: DataFrame, dimensions: Dimensions, limit: int = TOP_PAIRS
) -> DataFrame:
    """Return the busiest origin-destination pairs, by zone name, in each source month."""
    pairs = named_pair_trips(fact, dimensions)
    return (
        top_per_group(pairs, ["source_month"], pair_ranking_order(), limit, "pair_rank")
        .orderBy("source_month", "pair_rank")
        .drop("pair_rank")
    )


def named_pair_trips(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count trips per source month and zone name pair. Zones that share a name are combined."""
    by_keys = fact.groupBy("source_month", "pickup_zone_key", "dropoff_zone_key").agg(
        count("*").alias("trips")
    )
    enriched = dimensions.with_both_zones(by_keys)
    return roll_up_sums(
        enriched, ["source_month", "pickup_zone", "dropoff_zone"], ["trips"]
    )


def pair_ranking_order() -> list[Column]:
    """Return a deterministic per-month sort order for `named_pair_trips`. Zone names break ties."""
    return [
        desc("trips"),
        asc_nulls_last("pickup_zone"),
        asc_nulls_last("dropoff_zone"),
    ]


def tip_rate_by_borough_hour(
    fact: DataFrame, dimensions: Dimensions, min_trips: int = MIN_TRIPS_FOR_TIP_RATE
) -> DataFrame:
    """Compute tip incidence and tip rates by pickup borough and hour.

    Only payment types that record tips are included, since the others would look like riders who
    never tip. Non-geographic zones are excluded.
    """
    has_tip = col("tip_amount") > 0
    measures = {
        "trips": count("*"),
        "tips": F.sum("tip_amount"),
        "fares": F.sum("fare_amount"),
        "tipped_trips": count_if(has_tip),
        "tipped_tips": sum_if(has_tip, "tip_amount"),
        "tipped_fares": sum_if(has_tip, "fare_amount"),
    }
    by_zone = (
        look_up(
            fact,
            dimensions.payment_type.filter("records_tip"),
            "payment_type_key",
            "left_semi",
        )
        .groupBy("pickup_zone_key", "pickup_hour")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    geo_zones = dimensions.places().withColumnRenamed("location_id", "pickup_zone_key")
    return (
        roll_up_sums(
            by_zone.join(geo_zones, "pickup_zone_key"),
            ["borough", "pickup_hour"],
            list(measures),
        )
        .filter(col("trips") >= min_trips)
        .select(
            "borough",
            "pickup_hour",
            "trips",
            F.round(percent("tipped_trips", "trips"), 1).alias("tip_incidence_pct"),
            F.round(percent("tipped_tips", "tipped_fares"), 2).alias(
                "tip_rate_when_tipped_pct"
            ),
            F.round(percent("tips", "fares"), 2).alias("blended_tip_rate_pct"),
        )
        .orderBy("borough", "pickup_hour")
    )


def payment_share(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute each known payment type's share of trips per source month."""
    by_code = fact.groupBy("source_month", "payment_type_key").agg(
        count("*").alias("trips")
    )
    enriched = by_code.join(dimensions.payment_type, "payment_type_key")
    month_trips = F.sum("trips").over(Window.partitionBy("source_month"))
    return (
        roll_up_sums(enriched, ["source_month", "payment_type_name"], ["trips"])
        .withColumn("share_pct", F.round(percent("trips", month_trips), 2))
        .orderBy("source_month", desc("trips"), "payment_type_name")
    )


def vendor_share(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute each known vendor's share of trips, to four decimals so tiny shares stay visible."""
    by_code = fact.groupBy("vendor_key").agg(count("*").alias("trips"))
    by_name = roll_up_sums(
        by_code.join(dimensions.vendor, "vendor_key"), ["vendor_name"], ["trips"]
    )
    total_trips = by_name.agg(F.sum("trips")).scalar()
    return by_name.withColumn(
        "share_pct", F.round(percent("trips", total_trips), 4)
    ).orderBy(desc("trips"), "vendor_name")


REPORTS: dict[str, Callable[[DataFrame, Dimensions], DataFrame]] = {
    "daily_metrics": daily_metrics,
    "top_od_pairs": top_od_pairs,
    "tip_rate_by_borough_hour": tip_rate_by_borough_hour,
    "payment_share": payment_share,
    "vendor_share": vendor_share,
}
