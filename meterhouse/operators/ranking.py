"""Ranking helpers for top-N per group and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, posexplode, sort_array


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle (WindowGroupLimit), so each input
    task shuffles at most `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_per_group(df, keys, order_by, 1, "_copy_number").drop("_copy_number")


def previous_values(df: DataFrame, column: str, previous_col: str) -> DataFrame:
    """Pair each distinct value of a low-cardinality column (e.g. month) with the next lower one."""
    return (
        df.agg(sort_array(collect_set(column)).alias("ordered"))
        .select("ordered", posexplode("ordered").alias("position", column))
        .select(column, get("ordered", col("position") - 1).alias(previous_col))
    )
