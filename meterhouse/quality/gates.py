"""The eleven data quality gates that must pass before reports are built from the fact table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    posexplode,
    transform,
)

from meterhouse.errors import GateFailure
from meterhouse.model.cleaning import MILES_RANGE, MINUTES_RANGE
from meterhouse.model.dimensions import PAYMENT_TYPES, VENDORS, Dimensions
from meterhouse.operators.frames import union_all
from meterhouse.operators.joins import flag_in_dimension
from meterhouse.operators.repeats import filter_duplicate_candidates

log = logging.getLogger(__name__)

# Gates in evaluation order. The first failure is the one reported.
GATES = (
    "check_source_month_populated",
    "assert_not_null_keys",
    "assert_trip_sk_unique",
    "assert_payment_type",
    "assert_ranges",
    "assert_zone_fk",
    "assert_date_fk",
    "assert_payment_type_fk",
    "assert_vendor_fk",
    "assert_dim_payment_type_seeded",
    "assert_dim_vendor_seeded",
)

_REQUIRED_KEYS = ("trip_sk", "pickup_date_key", "pickup_zone_key", "dropoff_zone_key")


def gate_report(
    raw: DataFrame,
    fact: DataFrame,
    dimensions: Dimensions,
    suspects: DataFrame | None = None,
) -> DataFrame:
    """Return one row per gate with its violation count, whether or not earlier gates pass.

    Seven gates share one scan of the fact table. Only the uniqueness gate needs a shuffle: of all
    keys, or just those in `suspects` if the caller knows that no other key is duplicated.
    """
    candidates = fact if suspects is None else suspects
    duplicate_keys = candidates.groupBy("trip_sk").count().filter("count > 1")
    partial_counts = union_all(
        [
            _filter_missing_lineage(raw).agg(
                F.count("*").alias("check_source_month_populated")
            ),
            duplicate_keys.agg(F.count("*").alias("assert_trip_sk_unique")),
            _count_row_violations(fact, dimensions),
            _row_count_mismatch(
                dimensions.payment_type, PAYMENT_TYPES, "assert_dim_payment_type_seeded"
            ),
            _row_count_mismatch(dimensions.vendor, VENDORS, "assert_dim_vendor_seeded"),
        ]
    )
    counts = partial_counts.selectExpr(
        f"array({', '.join(f'max({gate})' for gate in GATES)}) AS counts"
    )
    position = col("position")
    first_failure = array_position(transform("counts", lambda count: count > 0), True)
    return counts.select(
        "counts", posexplode("counts").alias("position", "violations")
    ).select(
        (position + 1).alias("gate_no"),
        lit(list(GATES))[position].alias("gate"),
        "violations",
        (col("violations") == 0).alias("passed"),
        (position + 1 == first_failure).alias("stops_run"),
    )


def enforce_gates(raw: DataFrame, fact: DataFrame, dimensions: Dimensions) -> None:
    """Log each passing gate as ok, and raise GateFailure at the first one that fails.

    A persisted fact table is cheap to read twice and rarely has duplicate keys, so keys are
    pre-filtered by hash, which cuts the shuffle to a third of its size.
    """
    duplicate_candidates = filter_duplicate_candidates(fact, ["trip_sk"])
    for result in sorted(
        gate_report(raw, fact, dimensions, duplicate_candidates).collect()
    ):
        _enforce_gate(result.gate, result.violations)


def enforce_lineage(raw: DataFrame) -> None:
    """Enforce only the `source_month` lineage gate, for loads that stop at the raw table."""
    _enforce_gate(GATES[0], _filter_missing_lineage(raw).count())


def enforce_unique_keys(fact: DataFrame) -> None:
    """Enforce only the uniqueness gate, for repairs that other gates must not block."""
    key_counts = (
        filter_duplicate_candidates(fact, ["trip_sk"]).groupBy("trip_sk").count()
    )
    _enforce_gate("assert_trip_sk_unique", key_counts.filter("count > 1").count())


def _enforce_gate(gate: str, violations: int) -> None:
    if violations:
        raise GateFailure(gate, violations)
    log.info("%s ok", gate)


def _filter_missing_lineage(raw: DataFrame) -> DataFrame:
    return raw.filter(coalesce("source_month", lit("")) == "")


def _count_row_violations(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return a single row with the violation count of each row-level gate on the fact table."""
    violation_conditions: dict[str, Column] = {
        "assert_not_null_keys": greatest(*map(isnull, _REQUIRED_KEYS)),
        "assert_payment_type": ~col("payment_type_key").isin(
            [key for key, *_ in PAYMENT_TYPES]
        ),
        "assert_ranges": ~(
            col("trip_minutes").between(*MINUTES_RANGE)
            & col("trip_distance").between(*MILES_RANGE)
        ),
    }
    foreign_keys = {
        "assert_zone_fk": ("pickup_zone_key", dimensions.zone, "location_id"),
        "assert_date_fk": ("pickup_date_key", dimensions.date, "date_key"),
        "assert_payment_type_fk": (
            "payment_type_key",
            dimensions.payment_type,
            "payment_type_key",
        ),
        "assert_vendor_fk": ("vendor_key", dimensions.vendor, "vendor_key"),
    }
    for gate, (column, dimension, key) in foreign_keys.items():
        fact = flag_in_dimension(fact, col(column), dimension, key, f"{column}_listed")
        violation_conditions[gate] = ~col(f"{column}_listed")
    return fact.agg(
        *(
            count_if(condition).alias(gate)
            for gate, condition in violation_conditions.items()
        )
    )


def _row_count_mismatch(dimension: DataFrame, seed_rows: tuple, gate: str) -> DataFrame:
    """Return the absolute row count difference from the seed data, to detect partial seeding."""
    return dimension.agg(F.abs(F.count("*") - len(seed_rows)).alias(gate))
