"""Profile source data before any validation rules are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from meterhouse.functions.measures import sum_if_or_zero
from meterhouse.functions.months import (
    extract_month,
    month_number,
    date_to_month_number,
)
from meterhouse.operators.frames import union_all
from meterhouse.operators.repeats import filter_duplicate_candidates
from meterhouse.warehouse.tables import RAW

# Profiled values are unpivoted into long format, with one field per type to avoid precision loss.
_FIELD_BY_TYPE = {"bigint": "whole", "double": "real", "timestamp_ntz": "time"}


def file_manifest(feed: DataFrame) -> DataFrame:
    """Summarize each `source_file`: month, time range and total, distinct and in-month row counts.

    Full rows include long notes, so they are shuffled only if their hash is duplicated.
    """
    pickup = col("tpep_pickup_datetime")
    month = extract_month(col("source_file"))
    stats = feed.groupBy(
        "source_file", date_to_month_number(pickup.cast("date")).alias("pickup_month")
    ).agg(
        count("*").alias("rows"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
    )
    duplicate_counts = (
        filter_duplicate_candidates(feed, feed.columns).groupBy(*feed.columns).count()
    )
    by_pickup_month = union_all(
        [stats, duplicate_counts.selectExpr("source_file", "count - 1 AS surplus")]
    )
    in_month = col("pickup_month") == month_number(month)
    return by_pickup_month.groupBy("source_file").agg(
        month.alias("source_month"),
        month_number(month).isNotNull().alias("name_ok"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - zeroifnull(F.sum("surplus"))).alias("distinct_rows"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        sum_if_or_zero(in_month, "rows").alias("in_month_rows"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count and min/max per source month and column in one scan.

    Timestamps that differ only in whole seconds share a group, with a bitmap of the seconds seen.
    Each task then holds one entry per minute and fractional second, instead of nearly one per row.
    """
    columns = [name for name in RAW.columns if name != "source_month"]

    def to_struct(position: int, name: str) -> Column:
        fields = (
            f"CAST({name if RAW.columns[name] == dtype else 'NULL'} AS {dtype}) AS {field}"
            for dtype, field in _FIELD_BY_TYPE.items()
        )
        return expr(f"struct({position} AS position, {', '.join(fields)})")

    is_null = least(*map(isnull, _FIELD_BY_TYPE.values()))
    numeric_value = coalesce("real", col("whole").cast("double"))
    second = zeroifnull(F.second("time"))
    minute = (col("time") - second * expr("INTERVAL 1 SECOND")).alias("time")
    return (
        raw.select(
            "source_month",
            inline(array(*(to_struct(*item) for item in enumerate(columns)))),
        )
        .groupBy("source_month", "position", "whole", "real", minute)
        .agg(
            count("*").alias("rows"),
            bit_or(call_function("shiftleft", expr("1L"), second)).alias("seconds"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .groupBy("source_month", lit(columns)[col("position")].alias("column_name"))
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if_or_zero(is_null, "rows").alias("null_count"),
            F.sum(when(is_null, 0).otherwise(bit_count("seconds"))).alias(
                "distinct_count"
            ),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.min("first_time").alias("min_time"),
            F.max("last_time").alias("max_time"),
        )
    )
