"""Pre-filter a table to rows with potentially duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from meterhouse.sources.scratch import materialize


def filter_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows with duplicate keys, plus rare false positives from 64-bit hash collisions.

    Only hashes are shuffled to find them, leaving few rows for the expensive exact comparison.
    """
    key_hash = xxhash64(*keys)
    duplicate_hashes = df.groupBy(key_hash.alias("digest")).count().filter("count > 1")
    duplicate_hashes = materialize(duplicate_hashes.select("digest"), "repeats")
    return df.join(duplicate_hashes, key_hash == col("digest"), "left_semi")
