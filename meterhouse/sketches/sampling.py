"""Deterministic, weighted stratified sampling of the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, greatest, least, lit, row_number, substring

from meterhouse.model.dimensions import Dimensions
from meterhouse.operators.running import bucket_offsets
from meterhouse.sources.scratch import materialize

# The key's leading hex digits split each stratum into 4,096 ranges of roughly equal size.
_RANGE_DIGITS = 3


def stratified_sample(
    fact: DataFrame, dimensions: Dimensions, one_in: int = 100, at_least: int = 20
) -> DataFrame:
    """Sample one in `one_in` rows, with a minimum of `at_least`, per source month and borough.

    Strata use the pickup borough. The key is a hash, so the lowest keys in a stratum form an
    unbiased, deterministic sample. Row counts per key range identify the ranges that contain
    those keys, and only those ranges are shuffled and sorted. `weight` is the number of fact
    rows that each sampled row represents.
    """
    stratum_columns = ["source_month", "borough"]
    key_range = substring("trip_sk", 1, _RANGE_DIGITS)
    facts = dimensions.with_borough(fact).withColumn("key_range", key_range)
    stratum_size = col("group_total")
    sample_size = least(
        stratum_size, greatest(ceil(stratum_size / one_in), lit(at_least))
    )
    candidate_ranges = bucket_offsets(
        facts, stratum_columns, "key_range", lit(1)
    ).filter(col("offset") < sample_size)
    range_window = Window.partitionBy(*stratum_columns, "key_range").orderBy("trip_sk")
    return (
        facts.join(
            materialize(candidate_ranges, "key-ranges"), [*stratum_columns, "key_range"]
        )
        .withColumn("draw", col("offset") + row_number().over(range_window))
        .filter(col("draw") <= sample_size)
        .select(
            "trip_sk",
            *stratum_columns,
            stratum_size.alias("stratum_trips"),
            (stratum_size / sample_size).alias("weight"),
            "trip_distance",
            "total_amount",
        )
    )
