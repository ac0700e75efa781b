"""Intermediate tables and skew-safe joins, for data where one key may hold a third of all rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from meterhouse.sources.filesystem import FileSystem, escape_glob, stored_bytes
from meterhouse.sources.parquet import write_parquet
from meterhouse.sources.scratch import create_scratch_folder

# Compressed size on disk. Arrays and repeated strings can be 50x larger in memory.
MAX_BROADCAST_BYTES = 2 << 20

# Applied only while writing a table. These settings do not affect results.
_LOW_RESOURCE_SETTINGS = {
    # Shuffle files are not reused once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow buffers are off-heap, and executors do not release them once they have grown.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new directory with reduced executor disk and memory use, and read it back."""
    spark = df.sparkSession
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_SETTINGS}
    try:
        for key, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(key, value)
        write_parquet(df, path)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in shared scratch space that lasts until the application ends."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession, purpose)}/rows")


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in shared scratch space, deleted on exit."""
    scratch_dir = create_scratch_folder(spark, purpose)
    table_ids = count()
    try:
        yield lambda df: write_table(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        FileSystem(spark, scratch_dir).discard(scratch_dir)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small. For non-skewed keys."""
    return broadcast(df) if is_broadcastable(df) else df


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a materialized table without sending all rows of a hot key to one task.

    `lookup_df` is broadcast if its files are small. Otherwise `df` is salted on `salt_by`, and
    each lookup row is replicated only for the salt values that occur with its join key.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
    replicated_df = salted_df.select(*on, "_salt").distinct().join(lookup_df, list(on))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table's files are small enough to broadcast it."""
    return 0 < stored_bytes(df) <= MAX_BROADCAST_BYTES
