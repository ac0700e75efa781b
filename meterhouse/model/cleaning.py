"""The four data quality rules that a raw row must pass to be a valid trip."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.functions.wallclock import minutes_crossed
from meterhouse.warehouse.tables import RAW, Table

# Inclusive bounds for plausible trips. Outside these, the meter was faulty or left running.
MILES_RANGE = (0, 100)
MINUTES_RANGE = (0, 300)

# One violation flag column per rule.
RULE_FLAGS = ("bad_fare", "bad_distance", "bad_time_order", "bad_duration")

REJECTED = Table(
    "rejected_trips",
    {**RAW.columns, "trip_minutes": "bigint", **dict.fromkeys(RULE_FLAGS, "boolean")},
    partition_by="source_month",
)


def trip_minutes() -> Column:
    """Return the trip duration as the number of minute boundaries crossed."""
    return minutes_crossed(col("pickup_datetime"), col("dropoff_datetime"))


def keep_clean(raw: DataFrame) -> DataFrame:
    """Return rows that pass all rules. Single-column rules are pushed down to the Parquet scan."""
    return raw.filter(reduce(and_, _cleaning_rules()))


def is_clean() -> Column:
    """Return whether a raw row passes all rules; never null."""
    return reduce(and_, _cleaning_rules()).eqNullSafe(True)


def with_rule_flags(raw: DataFrame) -> DataFrame:
    """Add `trip_minutes` and the four independent violation flags. A null input fails its rule."""
    flags = {
        flag: ~rule.eqNullSafe(True)
        for flag, rule in zip(RULE_FLAGS, _cleaning_rules())
    }
    return raw.withColumns({"trip_minutes": trip_minutes(), **flags})


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows dropped by cleaning, flagged with every rule they violate."""
    return with_rule_flags(raw.filter(~is_clean()))


def _cleaning_rules() -> tuple[Column, ...]:
    """Return the predicates a valid row must satisfy, in `RULE_FLAGS` order."""
    min_minutes, max_minutes = MINUTES_RANGE
    return (
        col("fare_amount") > 0,
        col("trip_distance").between(*MILES_RANGE),
        col("pickup_datetime") < col("dropoff_datetime"),
        # `between` would evaluate the duration twice, once per bound.
        F.abs(trip_minutes() - (min_minutes + max_minutes) / 2)
        <= (max_minutes - min_minutes) / 2,
    )
