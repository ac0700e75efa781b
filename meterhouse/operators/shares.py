"""Repartitioning helpers that bound the number of rows per task, regardless of input size.

Spark coalesces small shuffle partitions but never creates more than `spark.sql.shuffle.partitions`,
so the data each task has to sort or hash would otherwise grow with the input.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from meterhouse.operators.frames import union_all
from meterhouse.sources.filesystem import stored_bytes

# Sorting or hashing this many trips takes 100 to 200 MB.
ROWS_PER_TASK = 750_000

# Inputs up to this total file size are too small to justify a count job.
MAX_UNCOUNTED_BYTES = 16 << 20


def estimate_partition_count(*inputs: DataFrame) -> int | None:
    """Estimate the shuffle partition count, or return None to let Spark decide for small inputs.

    The count is a multiple of the number of cores, so no core is idle in the last wave of tasks.
    """
    if sum(map(stored_bytes, inputs)) <= MAX_UNCOUNTED_BYTES:
        return None
    row_count = union_all([df.select() for df in inputs]).count()
    if row_count <= ROWS_PER_TASK:
        return None
    cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    return cores * ceil(row_count / (cores * ROWS_PER_TASK))


def repartition_by_hash(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by `keys` if `num_partitions` is set, for reuse by an aggregation or join."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


def repartition_by_range(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Range-partition by `keys`, letting Spark choose the count if `num_partitions` is None."""
    return (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )


def join_repartitioned(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or outer join, forcing sort-merge over broadcast if `num_partitions` is set.

    Spark raises a join's partition count to `spark.sql.shuffle.partitions` if that is higher. Not
    suitable for semi and anti joins, which Spark pushes below the repartition.
    """
    if num_partitions:
        left = repartition_by_hash(left, keys, num_partitions)
        right = repartition_by_hash(right, keys, num_partitions).hint("merge")
    return left.join(right, list(keys), how)
