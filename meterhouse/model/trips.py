"""Transform raw rows into silver trips, quarantine records and fact rows."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, expr, hour, when

from meterhouse.functions.keys import surrogate_key
from meterhouse.functions.wallclock import isin_dates
from meterhouse.model.cleaning import keep_clean, trip_minutes
from meterhouse.model.dimensions import Dimensions
from meterhouse.operators.joins import flag_in_dimension, filter_in_dimension
from meterhouse.operators.ranking import first_per_key
from meterhouse.operators.shares import repartition_by_range, estimate_partition_count
from meterhouse.warehouse.tables import FACT

# The feed has no trip id, so these columns form the natural key. Rows that match on them are
# duplicates. The columns are hashed in this order to produce `trip_sk`.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "vendor_id",
    "total_amount",
)

# Non-key columns that can differ between duplicates of a trip.
TRIP_DETAILS = (
    "payment_type",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
)

# Deduplication keeps the first row by these columns (ascending, nulls last) to be deterministic.
DEDUP_ORDER = ("source_month", *TRIP_DETAILS)

# Maps silver columns to their foreign key names in the fact table.
FACT_KEYS = {
    "pickup_date": "pickup_date_key",
    "pickup_location_id": "pickup_zone_key",
    "dropoff_location_id": "dropoff_zone_key",
    "payment_type": "payment_type_key",
    "vendor_id": "vendor_key",
}

# The fact columns that identify an origin-destination pair.
ROUTE = ("pickup_zone_key", "dropoff_zone_key")

# Maps each quarantine reason column to the code it gets when its dimension lookup fails.
ISSUES = {
    "pickup_issue": "unknown_pickup_zone",
    "dropoff_issue": "unknown_dropoff_zone",
    "date_issue": "pickup_date_outside_calendar",
}


def trip_sk() -> Column:
    """Return the surrogate key expression for a raw row."""
    return surrogate_key(*TRIP_KEY)


def trip_key_exprs() -> list[Column | str]:
    """Return grouping expressions equivalent to `trip_sk`, without formatting and hashing.

    Grouping treats totals of 0.0 and -0.0 as equal but the key does not, hence the extra flag.
    """
    is_minus_zero = expr("total_amount = 0 AND string(total_amount) = '-0.0'")
    return [*TRIP_KEY, is_minus_zero.alias("total_is_minus_zero")]


def per_trip(
    raw: DataFrame, *figures: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Group by `TRIP_KEY` and `also_by`, computing the `figures` aggregates over duplicates."""
    total = when(col("total_is_minus_zero"), -0.0).otherwise(col("total_amount"))
    return (
        raw.groupBy(*trip_key_exprs(), *also_by)
        .agg(count("*").alias("_copies"), *figures)
        .withColumn("total_amount", total)
        .drop("total_is_minus_zero", "_copies")
    )


def collect_source_months(df: DataFrame) -> set[str]:
    """Collect the distinct `source_month` values."""
    return {row.source_month for row in df.select("source_month").distinct().collect()}


def pickup_date() -> Column:
    return col("pickup_datetime").cast("date")


def collect_pickup_dates(raw: DataFrame, dimensions: Dimensions) -> list[date]:
    """Collect the distinct pickup dates found in the date dimension, which bounds the result."""
    days = filter_in_dimension(raw, pickup_date(), dimensions.date, "date_key").select(
        pickup_date()
    )
    return sorted(day for (day,) in days.distinct().collect())


def filter_by_pickup_dates(raw: DataFrame, days: Collection[date | None]) -> DataFrame:
    """Filter raw rows to the given pickup dates, which retains all duplicates of those trips."""
    return (
        raw.withColumn("_day", pickup_date())
        .filter(isin_dates("_day", days))
        .drop("_day")
    )


def with_trip_columns(raw: DataFrame) -> DataFrame:
    """Add the four derived columns of the silver schema."""
    return raw.withColumns(
        {
            "trip_minutes": trip_minutes(),
            "pickup_date": pickup_date(),
            "pickup_hour": hour("pickup_datetime").cast("bigint"),
            "trip_sk": trip_sk(),
        }
    )


def filter_resolvable(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Keep rows whose pickup zone, dropoff zone and pickup date all exist in the dimensions."""
    for value, dimension, key in _dimension_lookups(dimensions).values():
        raw = filter_in_dimension(raw, value, dimension, key)
    return raw


def filter_valid(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Keep rows that pass the cleaning rules and dimension lookups, including duplicates."""
    return filter_resolvable(keep_clean(raw), dimensions)


def deduplicate(raw: DataFrame, within_month: bool = False) -> DataFrame:
    """Keep the first row per trip by `DEDUP_ORDER`, globally or within each source month."""
    scope = ["source_month"] if within_month else []
    order_by = [asc_nulls_last(column) for column in DEDUP_ORDER]
    return first_per_key(raw, [*trip_key_exprs(), *scope], order_by)


def to_silver(
    raw: DataFrame, dimensions: Dimensions, within_month: bool = False
) -> DataFrame:
    """Return clean, deduplicated trips with valid zones and pickup dates, in a single shuffle.

    Duplicates share their zones and date, so they pass or fail the lookups together and can be
    filtered before the shuffle without changing the result. The surrogate key is computed after
    the shuffle, so it is pruned from queries that do not select it.
    """
    return with_trip_columns(deduplicate(filter_valid(raw, dimensions), within_month))


def to_partitioned_silver(
    raw: DataFrame, dimensions: Dimensions, within_month: bool = False
) -> DataFrame:
    """Return the `to_silver` rows, range-partitioned so each output file covers one time range.

    Duplicates share their timestamps and zones, so the same shuffle co-locates them for
    deduplication. Partitions have roughly equal row counts, so high-volume dates are split and
    more data produces more partitions rather than larger ones.
    """
    partitioned = repartition_by_range(
        filter_valid(raw, dimensions), TRIP_KEY[:4], estimate_partition_count(raw)
    )
    return with_trip_columns(deduplicate(partitioned, within_month))


def repartition_by_date(trips: DataFrame, date_column: str) -> DataFrame:
    """Rebalance trips so that each output file is well sized and covers few dates.

    A merge then reads and rewrites only the files for affected dates. Spark splits skewed dates.
    """
    return trips.hint("rebalance", "source_month", date_column)


def distinct_trips(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the `to_silver` rows without the `DEDUP_ORDER` columns, at about half the cost.

    Duplicates match on all remaining columns, so no tie-breaking is needed and a hash aggregation
    replaces the sorts before and after the shuffle.
    """
    return with_trip_columns(per_trip(filter_valid(raw, dimensions)))


def with_fact_names(trips: DataFrame) -> DataFrame:
    """Rename the silver foreign key columns to their fact table names."""
    return trips.withColumnsRenamed(FACT_KEYS)


def to_fact(silver: DataFrame) -> DataFrame:
    """Select only keys and measures, so that renaming a zone never requires rewriting facts."""
    return with_fact_names(silver).select(*FACT.columns)


def filter_to_matching_dates(
    trips: DataFrame, other_trips: DataFrame, date_column: str = "pickup_date_key"
) -> DataFrame:
    """Keep trips that share a pickup date with `other_trips` and so could be duplicates.

    The dates, bounded by the date dimension, are pushed down to the scan for file skipping.
    """
    days = [day for (day,) in other_trips.select(date_column).distinct().collect()]
    return trips.filter(isin_dates(date_column, days))


def with_issues(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the three independent `ISSUES` columns, each null if its lookup succeeds."""
    for issue, (value, dimension, key) in _dimension_lookups(dimensions).items():
        raw = flag_in_dimension(raw, value, dimension, key, issue)
    return raw.withColumns(
        {issue: when(~col(issue), code) for issue, code in ISSUES.items()}
    )


def has_issue() -> Column:
    """Return a predicate that is true if any column added by `with_issues` is non-null."""
    return coalesce(*ISSUES).isNotNull()


def to_quarantine(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return every raw row that fails a dimension lookup, with its reason codes.

    Rows are not cleaned or deduplicated first, so this reflects the quality of the feed itself:
    a stale zone lookup shows up here instead of being mistaken for a drop in demand.
    """
    return with_issues(raw, dimensions).filter(has_issue())


def _dimension_lookups(
    dimensions: Dimensions,
) -> dict[str, tuple[Column, DataFrame, str]]:
    return {
        "pickup_issue": (col("pickup_location_id"), dimensions.zone, "location_id"),
        "dropoff_issue": (col("dropoff_location_id"), dimensions.zone, "location_id"),
        "date_issue": (pickup_date(), dimensions.date, "date_key"),
    }
