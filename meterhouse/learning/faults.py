"""Anomaly scoring to detect meter faults among trips that pass the cleaning rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    nanvl,
    rint,
    struct,
)

from meterhouse.model.dimensions import Dimensions
from meterhouse.model.trips import ROUTE
from meterhouse.operators.joins import look_up
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.session import run_concurrently
from meterhouse.sources.scratch import materialize

# Features that vary little among normal trips between the same locations, all on a log-like scale.
# Each maps to (SQL expression, minimum spread); the minimum handles low-variance peer groups.
SIGNALS = {
    "distance": ("log1p(trip_distance)", 0.15),
    "pace": ("ln((trip_minutes + 2) / (trip_distance + 0.5))", 0.2),
    "fare": ("ln(fare_amount / (1.5 + trip_distance + trip_minutes / 5))", 0.15),
    "tip": (
        "IF(tip_amount < 0, -2, log1p(coalesce(tip_amount, 0) / fare_amount))",
        0.15,
    ),
    "total": ("asinh((total_amount - fare_amount - coalesce(tip_amount, 0)) / 5)", 0.3),
}

# Routes with fewer trips than this fall back to their borough pair's distance baseline.
MIN_ROUTE_TRIPS = 10

# The robust z-score at which a trip's fault score is 0.5.
SUSPECT_DEVIATION = 6.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_BOROUGH_PAIR_COLUMNS = ["pickup_borough", "dropoff_borough"]
_REPORT_COLUMNS = (
    "trip_distance",
    "trip_minutes",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def fault_scores(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each trip's `fault_score` (0 to 1) and the `signal` that deviates most from its peers.

    Peer groups are borough pairs or, for distance, zone pairs. Their baselines use the median and
    interquartile range, which are robust to faulty trips within the group.
    """
    trips = dimensions.with_both_zones(fact).withColumns(
        {
            name: rint(expr(formula) * 100) / 100
            for name, (formula, _) in SIGNALS.items()
        }
    )
    all_route_stats = _peer_group_stats(trips, list(ROUTE), ["distance"], "route")
    borough_stats, route_stats = run_concurrently(
        fact.sparkSession,
        lambda: materialize(
            _peer_group_stats(trips, _BOROUGH_PAIR_COLUMNS, list(SIGNALS), "corridor"),
            "norms",
        ),
        lambda: materialize(
            all_route_stats.filter(col("route_trips") >= MIN_ROUTE_TRIPS), "norms"
        ),
    )
    baselines = {name: col(f"corridor_{name}") for name in SIGNALS}
    baselines["distance"] = coalesce("route_distance", baselines["distance"])
    top_signal = greatest(
        *(_robust_z_score(name, stats) for name, stats in baselines.items())
    )
    odds = F.pow(col("worst.deviation") / SUSPECT_DEVIATION, 4)
    return (
        look_up(
            look_up(trips, borough_stats, _BOROUGH_PAIR_COLUMNS, "left"),
            route_stats,
            list(ROUTE),
            "left",
        )
        .withColumn("worst", top_signal)
        .select(
            "trip_sk",
            "source_month",
            *ROUTE,
            *_REPORT_COLUMNS,
            (1 - 1 / (1 + odds)).alias("fault_score"),
            "worst.signal",
            "worst.deviation",
            (col("worst.deviation") >= SUSPECT_DEVIATION).alias("suspect"),
        )
    )


def _peer_group_stats(
    trips: DataFrame, group_cols: list[str], signals: list[str], prefix: str
) -> DataFrame:
    """Compute a struct of `median` and `spread` (scaled IQR) for each peer group and signal."""
    percentile_specs = {
        f"{name}_{p}": (name, p) for name in signals for p in (25, 50, 75)
    }
    return exact_percentiles(
        trips, group_cols, percentile_specs, f"{prefix}_trips"
    ).select(
        *group_cols,
        f"{prefix}_trips",
        *(
            struct(
                col(f"{name}_50").alias("median"),
                ((col(f"{name}_75") - col(f"{name}_25")) / _IQR_PER_STDDEV).alias(
                    "spread"
                ),
            ).alias(f"{prefix}_{name}")
            for name in signals
        ),
    )


def _robust_z_score(name: str, stats: Column) -> Column:
    """Return a struct of a signal's absolute robust z-score and name. Null or NaN is suspect."""
    _, min_spread = SIGNALS[name]
    z_score = F.abs(col(name) - stats["median"]) / greatest(
        stats["spread"], lit(min_spread)
    )
    fallback = lit(SUSPECT_DEVIATION)
    deviation = coalesce(nanvl(z_score, fallback), fallback)
    return struct(deviation.alias("deviation"), lit(name).alias("signal"))
