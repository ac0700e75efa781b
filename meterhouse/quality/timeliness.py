"""File completeness and freshness checks, which row-level gates cannot cover."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    last_day,
    lit,
    map_from_entries,
    median,
    nullifzero,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from meterhouse.errors import CheckFailure
from meterhouse.functions.measures import percent
from meterhouse.functions.months import (
    month_label,
    date_to_month_label,
    month_number,
    date_to_month_number,
)
from meterhouse.functions.wallclock import timestamp_literal
from meterhouse.model.trips import pickup_date
from meterhouse.operators.frames import union_labelled
from meterhouse.operators.joins import join_null_safe

# Accepted range (inclusive) for the ratio of a month's row count to the mean of adjacent months.
VOLUME_RATIO_RANGE = (0.6, 1.4)

# A day is flagged 'thin' if its row count is below this fraction of its file's daily median.
MIN_DAY_SHARE = 0.25

# Files are published with a lag of about two months.
MAX_MONTHS_BEHIND = 2


def month_volumes(
    raw: DataFrame, ratio_range: tuple[float, float] = VOLUME_RATIO_RANGE
) -> DataFrame:
    """Compare the row count of each month, first to last, with the mean of its adjacent months.

    The `status` is 'missing', 'low', 'high' or 'ok'. A truncated download shows as 'low'.
    """
    month_index = month_number(col("source_month"))
    map_entry = when(month_index.isNotNull(), struct(month_index, "count"))
    counts = (
        raw.groupBy("source_month")
        .count()
        .agg(
            F.min(month_index).alias("first"),
            F.max(month_index).alias("last"),
            map_from_entries(collect_list(map_entry)).alias("rows"),
        )
    )

    def get_row_count(month: Column) -> Column:
        in_range = month.between(col("first"), col("last"))
        return when(in_range, zeroifnull(try_element_at("rows", month)))

    month = col("month")
    prev_count = get_row_count(month - 1)
    next_count = get_row_count(month + 1)
    min_ratio, max_ratio = ratio_range
    return (
        counts.withColumn("month", explode(sequence("first", "last")))
        .select(
            month_label(month).alias("source_month"),
            get_row_count(month).alias("raw_rows"),
            coalesce((prev_count + next_count) / 2, prev_count, next_count).alias(
                "neighbour_rows"
            ),
        )
        .withColumn("ratio", try_divide("raw_rows", "neighbour_rows"))
        .withColumn(
            "status",
            when(col("raw_rows") == 0, "missing")
            .when(col("ratio") < min_ratio, "low")
            .when(col("ratio") > max_ratio, "high")
            .otherwise("ok"),
        )
    )


def enforce_volumes(
    raw: DataFrame, ratio_range: tuple[float, float] = VOLUME_RATIO_RANGE
) -> None:
    """Raise CheckFailure listing every month whose volume is not 'ok'."""
    anomalies = sorted(
        month_volumes(raw, ratio_range).filter("status <> 'ok'").collect()
    )
    if anomalies:
        months = ", ".join(f"{row.source_month} ({row.status})" for row in anomalies)
        raise CheckFailure(f"unusual volume in {months}")


def day_coverage(raw: DataFrame, min_share: float = MIN_DAY_SHARE) -> DataFrame:
    """Count rows for each day of a file's own month and label the day 'empty', 'thin' or 'ok'.

    This needs no adjacent months and shows the day on which a truncated file ends. The baseline,
    `usual_rows`, is the median row count of the non-empty days.
    """
    month = col("source_month")
    day = col("date_key")
    row_count = col("raw_rows")
    in_month_entry = when(date_to_month_label(day) == month, struct(day, row_count))
    daily_counts = (
        raw.groupBy(month, pickup_date().alias("date_key"))
        .agg(count("*").alias("raw_rows"))
        .groupBy(month)
        .agg(map_from_entries(collect_list(in_month_entry)).alias("rows_by_day"))
    )
    first_day = concat(month, lit("-01")).try_cast("date")
    median_count = median(nullifzero(row_count)).over(Window.partitionBy(month))
    return (
        daily_counts.withColumn(
            "date_key", explode(sequence(first_day, last_day(first_day)))
        )
        .withColumn("raw_rows", zeroifnull(try_element_at("rows_by_day", day)))
        .select(month, day, row_count, median_count.alias("usual_rows"))
        .withColumn(
            "status",
            when(row_count == 0, "empty")
            .when(row_count < col("usual_rows") * min_share, "thin")
            .otherwise("ok"),
        )
    )


def freshness(
    raw: DataFrame,
    vendors: DataFrame,
    as_of: datetime,
    max_months_behind: int = MAX_MONTHS_BEHIND,
) -> DataFrame:
    """Compute how many months the latest source month lags `as_of`, overall and per known vendor.

    `latest_pickup` ignores timestamps at or after `as_of`, which come from faulty meter clocks.
    """
    as_of_ts = timestamp_literal(as_of)
    pickup = col("pickup_datetime")
    by_month = raw.groupBy(col("vendor_id").alias("vendor_key"), "source_month").agg(
        F.max(when(pickup < as_of_ts, pickup)).alias("pickup")
    )
    is_valid_month = month_number(col("source_month")).isNotNull()
    latest_aggs = (
        F.max(when(is_valid_month, col("source_month"))).alias("newest_month"),
        F.max(when(is_valid_month, col("pickup"))).alias("latest_pickup"),
    )
    by_vendor = join_null_safe(vendors, by_month, ["vendor_key"], "left").groupBy(
        "vendor_key"
    )
    scopes = {"all": by_month.agg(*latest_aggs), "vendor": by_vendor.agg(*latest_aggs)}
    months_behind = date_to_month_number(as_of_ts.cast("date")) - month_number(
        col("newest_month")
    )
    return union_labelled("scope", scopes).select(
        "scope",
        "vendor_key",
        "newest_month",
        months_behind.alias("months_behind"),
        "latest_pickup",
        months_behind.between(0, max_months_behind).eqNullSafe(True).alias("passed"),
    )


def enforce_freshness(
    raw: DataFrame,
    vendors: DataFrame,
    as_of: datetime,
    max_months_behind: int = MAX_MONTHS_BEHIND,
) -> None:
    """Raise CheckFailure if the overall feed is stale. One stale vendor does not fail the check."""
    overall = (
        freshness(raw, vendors, as_of, max_months_behind)
        .filter("scope = 'all'")
        .first()
    )
    if not overall.passed:
        raise CheckFailure(
            f"the newest month is {overall.newest_month}, "
            f"not within {max_months_behind} months before {as_of:%Y-%m}"
        )


def arrival_matrix(fact: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by source month and pickup month to show late-arriving data."""
    pickup_month = col("started")
    return (
        fact.groupBy(
            "source_month",
            date_to_month_number(col("pickup_date_key")).alias("started"),
        )
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(
            "source_month",
            month_label(pickup_month).alias("pickup_month"),
            (month_number(col("source_month")) - pickup_month).alias("months_late"),
            "trips",
            "revenue",
            percent(
                "trips", F.sum("trips").over(Window.partitionBy(pickup_month))
            ).alias("share_pct"),
        )
    )
