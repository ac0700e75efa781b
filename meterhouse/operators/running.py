"""Running totals for groups too large to sort in one task.

Each group is split into ordered range buckets that are sorted independently. Only the small set
of per-bucket totals is processed in a single task, to compute each bucket's starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def bucket_offsets(
    df: DataFrame, group_by: Sequence[str], bucket_col: str, weight: Column
) -> DataFrame:
    """Compute each bucket's `offset` (the weight in its group's lower buckets) and `group_total`."""
    group_window = Window.partitionBy(*group_by)
    running_window = group_window.orderBy(bucket_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*group_by, bucket_col)
        .agg(F.sum(weight).alias("own"))
        .select(
            *group_by,
            bucket_col,
            (F.sum("own").over(running_window) - col("own")).alias("offset"),
            F.sum("own").over(full_window).alias("group_total"),
        )
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    bucket: Column,
    weight_col: str,
) -> DataFrame:
    """Add the `running_total` of `weight_col` ordered by `order_by`, and the `group_total`.

    `bucket` must be non-decreasing in `order_by`. Neither it nor the group columns may be null.
    """
    bucketed = df.withColumn("_bucket", bucket)
    offsets = bucket_offsets(bucketed, group_by, "_bucket", col(weight_col))
    local_sum = F.sum(weight_col).over(
        Window.partitionBy(*group_by, "_bucket").orderBy(order_by)
    )
    return bucketed.join(offsets, [*group_by, "_bucket"]).select(
        *df.columns, (col("offset") + local_sum).alias("running_total"), "group_total"
    )
