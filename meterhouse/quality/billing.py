"""Audits for billing anomalies that pass the cleaning rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from meterhouse.functions.keys import surrogate_key
from meterhouse.functions.measures import percent, sum_if_or_zero
from meterhouse.functions.months import extract_month
from meterhouse.functions.wallclock import SECOND, to_micros
from meterhouse.model.dimensions import Dimensions
from meterhouse.model.trips import (
    ROUTE,
    TRIP_KEY,
    filter_valid,
    per_trip,
    pickup_date,
    trip_key_exprs,
    trip_sk,
)
from meterhouse.operators.frames import union_labelled
from meterhouse.operators.joins import look_up
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.operators.proximity import find_pairs_within_tolerance
from meterhouse.sources.scratch import materialize

# The components of a source row's total, and the half-cent tolerance allowed on their sum.
CHARGES = ("fare_amount", "surcharge_amount", "tip_amount", "tolls_amount")
TOTAL_TOLERANCE = 0.005


def reconcile_totals(feed: DataFrame) -> DataFrame:
    """Reconcile totals against their component charges, per source month and vendor.

    Reads the source feed, since the raw table stores neither surcharges nor tolls.
    """
    remainder = col("total_amount")
    for charge in CHARGES:
        remainder -= zeroifnull(charge)
    gap, abs_gap = col("gap"), col("size")
    return (
        feed.select(
            extract_month(col("source_file")).alias("source_month"),
            col("vendorid").alias("vendor_id"),
            when(isnotnull("fare_amount"), remainder).alias("gap"),
        )
        .withColumn("size", F.abs(gap))
        .groupBy("source_month", "vendor_id")
        .agg(
            count("*").alias("row_count"),
            count_if(gap.isNull()).alias("unverifiable_rows"),
            count_if(abs_gap <= TOTAL_TOLERANCE).alias("balanced_rows"),
            count_if(gap > TOTAL_TOLERANCE).alias("over_rows"),
            count_if(gap < -TOTAL_TOLERANCE).alias("under_rows"),
            sum_if_or_zero(abs_gap > TOTAL_TOLERANCE, "size").alias("gap_amount"),
        )
    )


def charges_and_reversals(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Union valid rows and reversals, labelled 'charge' or 'reversal' in the `side` column.

    A reversal repeats its trip with the amounts negated. Its total is negated again here, so that
    the charge and its reversal share a trip key.
    """
    total = col("total_amount")
    reversals = raw.filter((col("fare_amount") < 0) & (total < 0))
    sides = {
        "charge": filter_valid(raw, dimensions),
        "reversal": reversals.withColumn("total_amount", -total),
    }
    return union_labelled("side", sides)


def match_reversals(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Match each distinct reversal to its trip, if any. Refunded trips still count in revenue."""
    is_reversal = col("side") == "reversal"
    month = col("source_month")
    reversed_trips = per_trip(
        charges_and_reversals(raw, dimensions),
        count_if(is_reversal).alias("copies"),
        F.min(when(is_reversal, month)).alias("reversal_month"),
        F.min(when(~is_reversal, month)).alias("trip_month"),
    ).filter("copies > 0")
    return (
        reversed_trips.withColumn("trip_sk", when(isnotnull("trip_month"), trip_sk()))
        .withColumnRenamed("total_amount", "refund_amount")
        .withColumn("total_amount", -col("refund_amount"))
        .withColumn("reversal_sk", trip_sk())
        .select(
            "reversal_sk",
            "copies",
            "reversal_month",
            "refund_amount",
            "trip_sk",
            "trip_month",
        )
    )


def net_revenue(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return revenue per pickup date, before and after subtracting reversed charges."""
    is_reversal = col("side") == "reversal"
    trips = per_trip(
        charges_and_reversals(raw, dimensions),
        bool_or(~is_reversal).alias("charged"),
        bool_or(is_reversal).alias("reversed"),
    ).filter("charged")
    return (
        trips.groupBy(pickup_date().alias("date_key"))
        .agg(
            count("*").alias("trips"),
            count_if("reversed").alias("reversed_trips"),
            F.sum("total_amount").alias("revenue"),
            sum_if_or_zero(col("reversed"), "total_amount").alias("refunds"),
        )
        .withColumn("net_revenue", col("revenue") - col("refunds"))
    )


def near_duplicates(silver: DataFrame, max_seconds: int = 2) -> DataFrame:
    """Find trip pairs with the same vendor and route, and both timestamps within `max_seconds`.

    Each pair is one ride that got two keys because of rebilling or clock drift.
    Keys are computed only for the few matching pairs instead of being carried through the search.
    """
    trips = silver.select(
        *trip_key_exprs(),
        to_micros(col("pickup_datetime")).alias("started"),
        to_micros(col("dropoff_datetime")).alias("ended"),
    )
    match_keys = ["pickup_location_id", "dropoff_location_id", "vendor_id"]
    pairs = find_pairs_within_tolerance(
        trips, match_keys, ["started", "ended"], max_seconds * SECOND
    )

    def pack_key_and_total(prefix: str) -> Column:
        key = surrogate_key(*(prefix + column for column in TRIP_KEY))
        return struct(key.alias("key"), col(f"{prefix}total_amount").alias("total"))

    return pairs.withColumn(
        "by_key",
        sort_array(array(pack_key_and_total(""), pack_key_and_total("other_"))),
    ).selectExpr(
        "by_key[0].key AS trip_sk",
        "by_key[1].key AS other_trip_sk",
        "started = other_started AND ended = other_ended AS same_times",
        "by_key[0].total AS total_amount",
        "by_key[1].total AS other_total_amount",
    )


def unusual_fares(
    fact: DataFrame, factor: float = 4.0, min_trips: int = 5
) -> DataFrame:
    """Return fare outliers that are more than `factor` times above or below the route median."""
    medians = exact_percentiles(
        fact, ROUTE, {"median_fare": ("fare_amount", 50)}, "pair_trips"
    )
    medians = materialize(medians.filter(col("pair_trips") >= min_trips), "route-fares")
    fare = col("fare_amount")
    median = col("median_fare")
    direction = when(fare > median * factor, "high").when(fare < median / factor, "low")
    return (
        look_up(fact, medians, list(ROUTE))
        .select(
            "trip_sk", *ROUTE, fare, median, "pair_trips", direction.alias("direction")
        )
        .filter(isnotnull("direction"))
    )


def tip_capture(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate tips by vendor and payment type to check they occur only where `records_tip`.

    `vendor_tip_rate_pct` covers all payment types, showing how much that dilutes the rate.
    """
    vendor_window = Window.partitionBy("vendor_key")
    vendor_rate = percent(
        F.sum("tips").over(vendor_window), F.sum("fares").over(vendor_window)
    )
    return (
        fact.groupBy("vendor_key", "payment_type_key")
        .agg(
            count("*").alias("trips"),
            count_if(col("tip_amount") > 0).alias("tipped_trips"),
            zeroifnull(F.sum("tip_amount")).alias("tips"),
            F.sum("fare_amount").alias("fares"),
        )
        .join(dimensions.payment_type, "payment_type_key", "left")
        .select(
            "vendor_key",
            "payment_type_key",
            "records_tip",
            "trips",
            "tipped_trips",
            percent("tips", "fares").alias("tip_rate_pct"),
            vendor_rate.alias("vendor_tip_rate_pct"),
        )
    )
