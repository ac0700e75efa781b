"""Dimension lookups and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull

from meterhouse.sources.filesystem import stored_bytes

# Maximum on-disk size for broadcasting a dimension. The zone lookup is 5 kB.
MAX_BROADCAST_BYTES = 8 << 20


def look_up(
    rows: DataFrame,
    dimension: DataFrame,
    on: Column | str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a small stored table (optionally filtered or projected) or generated calendar.

    Small tables are broadcast even when auto-broadcast is disabled, to avoid shuffling every trip
    by zone. Spark chooses the join strategy for tables that are large or of unknown size.
    """
    is_small = (
        stored_bytes(dimension) or _estimate_size_bytes(dimension)
    ) <= MAX_BROADCAST_BYTES
    return rows.join(broadcast(dimension) if is_small else dimension, on, how)


def filter_in_dimension(
    rows: DataFrame, value: Column, dimension: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose `value` matches a dimension key. Nulls never match."""
    keys = dimension.selectExpr(f"{key} AS _listed_key")
    return look_up(rows, keys, value == col("_listed_key"), "left_semi")


def flag_in_dimension(
    rows: DataFrame, value: Column, dimension: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a flag indicating whether `value` matches a dimension key. The keys must be unique."""
    keys = dimension.selectExpr(f"{key} AS {flag}")
    return look_up(rows, keys, value == col(flag), "left").withColumn(
        flag, isnotnull(flag)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for generated rows, or `Long.MaxValue` if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
