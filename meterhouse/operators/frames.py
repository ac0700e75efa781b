"""Helpers to create, union and aggregate DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A balanced tree of unions keeps the plan shallow when there are hundreds of inputs.
    """
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_all`, prepending a `label_col` column that names each row's source."""
    return union_all(
        [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def roll_up_sums(
    df: DataFrame, group_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Roll up partial counts and sums to a coarser grain, preserving column names."""
    return df.groupBy(*group_by).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )
