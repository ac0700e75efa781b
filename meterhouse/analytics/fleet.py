"""Fleet analytics inferred from trips, since the source data has no vehicle identifier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, max_by, struct, when

from meterhouse.functions.keys import key_to_bytes, key_to_hex
from meterhouse.functions.wallclock import (
    DAY,
    MINUTE,
    SECOND,
    from_micros,
    to_micros,
    integer_divide,
)
from meterhouse.operators.chains import find_chain_heads
from meterhouse.operators.frames import roll_up_sums
from meterhouse.operators.proximity import join_asof_forward, match_events_to_last_probe
from meterhouse.sources.scratch import materialize

MAX_WAIT_SECONDS = 1800

# The sweep-line pass splits each day into buckets of this size and processes them independently.
_TIME_BUCKET_MICROS = 10 * MINUTE


def daily_peak_load(silver: DataFrame) -> DataFrame:
    """Return peak concurrent trips per day, a lower bound on the number of cabs in service.

    Each time bucket's peak is computed relative to the start of the bucket. Only these local
    peaks and the buckets' net changes are then combined to get the daily peak.
    """
    event_time = col("at")
    trip_count = F.sum("trips").alias("trips")

    def running_total(partition_col: Column | str, order_col: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("change").over(window)

    def build_peak_aggs(value_col: str) -> tuple[Column, Column]:
        value = when(col("trips") > 0, col(value_col))
        return F.max(value).alias(value_col), max_by(
            event_time, struct(value, -event_time)
        ).alias("at")

    bucket_peaks = (
        _concurrency_deltas(silver)
        .withColumn("stretch", integer_divide(event_time, _TIME_BUCKET_MICROS))
        .withColumn("rise", running_total("stretch", "at"))
        .groupBy("stretch")
        .agg(F.sum("change").alias("change"), trip_count, *build_peak_aggs("rise"))
    )
    return (
        bucket_peaks.withColumn("date_key", from_micros(event_time).cast("date"))
        .withColumn(
            "peak_trips",
            running_total("date_key", "stretch") - col("change") + col("rise"),
        )
        .groupBy("date_key")
        .agg(trip_count, *build_peak_aggs("peak_trips"))
        .filter("trips > 0")
        .select(
            "date_key", "trips", "peak_trips", from_micros(event_time).alias("peak_at")
        )
    )


def next_pickups(
    silver: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Find the next pickup in each trip's dropoff zone and the wait time until it."""
    dropoffs = _trip_events(silver, "dropoff")
    pickups = _trip_events(silver, "pickup").withColumnRenamed("trip", "next_trip")
    tolerance = max_wait_seconds * SECOND
    return join_asof_forward(
        dropoffs, pickups, ["zone"], "at", "next_trip", tolerance
    ).select(
        key_to_hex("trip").alias("trip_sk"),
        col("zone").alias("dropoff_location_id"),
        from_micros(col("at")).alias("dropoff_datetime"),
        key_to_hex("next_trip").alias("next_trip_sk"),
        (col("gap") / SECOND).alias("wait_seconds"),
    )


def cab_runs(silver: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS) -> DataFrame:
    """Link trips into chains that one cab could have driven, and assign each trip its position.

    Each pickup is matched to the latest of the dropoffs waiting for it. Every trip ends after it
    starts, so links only point forward in time and cannot form a cycle.
    """
    dropoffs = _trip_events(silver, "dropoff")
    pickups = _trip_events(silver, "pickup")
    links = match_events_to_last_probe(
        dropoffs, pickups, ["zone"], "at", "trip", max_wait_seconds * SECOND
    )
    links = materialize(links.toDF("node", "predecessor"), "links")
    heads = links.filter("predecessor IS NULL").selectExpr(
        "node AS head", "0L AS distance"
    )
    descendants = find_chain_heads(links.filter("predecessor IS NOT NULL"))
    return (
        descendants.unionByName(heads, allowMissingColumns=True)
        .withColumn("chain_trips", count("*").over(Window.partitionBy("head")))
        .select(
            coalesce(key_to_hex("node"), key_to_hex("head")).alias("trip_sk"),
            key_to_hex("head").alias("chain_sk"),
            (col("distance") + 1).alias("chain_position"),
            "chain_trips",
        )
    )


def _trip_events(silver: DataFrame, event_type: str) -> DataFrame:
    """Select the `trip` key, `zone` and timestamp `at` of each 'pickup' or 'dropoff' event."""
    return silver.select(
        key_to_bytes("trip_sk").alias("trip"),
        col(f"{event_type}_location_id").alias("zone"),
        to_micros(col(f"{event_type}_datetime")).alias("at"),
    )


def _concurrency_deltas(silver: DataFrame) -> DataFrame:
    """Return the `trips` started and the net `change` in concurrent trips per timestamp `at`.

    A trip that crosses midnight is added again at the start of the new day, so each day's running
    total can be computed independently.
    """
    intervals = silver.select(
        to_micros(col("pickup_datetime")).alias("started"),
        to_micros(col("dropoff_datetime")).alias("ended"),
    )
    deltas = intervals.withColumn(
        "midnight", integer_divide(col("ended"), DAY) * DAY
    ).selectExpr(
        """stack(3,
            started, 1, 1,
            ended, -1, 0,
            IF(started < midnight, midnight, NULL), 1, 0
        ) AS (at, change, trips)"""
    )
    return roll_up_sums(deltas.filter(isnotnull("at")), ["at"], ["change", "trips"])
