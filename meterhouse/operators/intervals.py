"""Merge overlapping or nearby intervals (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap` apart, summing `sum_cols`.

    A key's intervals are sorted in one partition, so pre-aggregate events to one interval per
    `max_gap` period. The row count then depends on the time span rather than the event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_breaks", col(start) > max_previous_end + lit(max_gap))
        .withColumn("_run", count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(c).alias(c) for c in sum_cols)
        )
        .drop("_run")
    )
