"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, log1p, rint, signum, when

from meterhouse.operators.running import with_running_total
from meterhouse.sources.scratch import materialize

# Value buckets per factor of e. A bucket spans about 3%, and all doubles fit in 45,000 of them.
_BUCKETS_PER_LOG_UNIT = 32


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    specs: Mapping[str, tuple[str, int]],
    count_col: str,
) -> DataFrame:
    """Compute each (column, p) percentile in `specs` per group by nearest rank: ceil(p * n / 100).

    Nulls are ignored, and `count_col` holds the largest n among the columns. Equal values are
    counted map-side, and distinct values are sorted in narrow buckets to avoid a whole-group sort.
    """
    histogram = _histogram(
        df, group_by, sorted({column for column, _ in specs.values()})
    )
    bucket = rint(signum("_value") * log1p(F.abs("_value")) * _BUCKETS_PER_LOG_UNIT)
    ranked = with_running_total(
        histogram, [*group_by, "_column"], "_value", bucket, "_rows"
    )
    dtypes = dict(df.dtypes)

    def percentile(column: str, p: int) -> Column:
        meets_rank = col("running_total") * 100 >= col("group_total") * p
        value = when((col("_column") == column) & meets_rank, col("_value"))
        return F.min(value).cast(dtypes[column])

    return ranked.groupBy(*group_by).agg(
        F.max("group_total").alias(count_col),
        *(percentile(*spec).alias(name) for name, spec in specs.items()),
    )


def _histogram(df: DataFrame, group_by: Sequence[str], columns: list[str]) -> DataFrame:
    """Count the rows (`_rows`) per group, `_column` and non-null `_value`."""
    return materialize(
        df.select(*group_by, *(col(column).cast("double") for column in columns))
        .unpivot(list(group_by), columns, "_column", "_value")
        .filter(isnotnull("_value"))
        .groupBy(*group_by, "_column", "_value")
        .agg(count("*").alias("_rows")),
        "histogram",
    )
