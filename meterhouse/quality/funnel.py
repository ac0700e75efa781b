"""Row count reconciliation between the raw and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    struct,
)

from meterhouse.functions.measures import percent, sum_if_or_zero
from meterhouse.model.cleaning import RULE_FLAGS, is_clean, keep_clean, with_rule_flags
from meterhouse.model.dimensions import Dimensions
from meterhouse.model.trips import (
    DEDUP_ORDER,
    TRIP_DETAILS,
    TRIP_KEY,
    deduplicate,
    has_issue,
    per_trip,
    trip_sk,
    with_issues,
)
from meterhouse.operators.repeats import filter_duplicate_candidates


def monthly_funnel(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Break down each month's raw row count into rejected, duplicate, orphan and silver rows.

    `quarantine_rows` is not a separate category: it overlaps the first three.
    """
    raw_counts = (
        with_issues(raw, dimensions)
        .groupBy("source_month")
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_clean()).alias("clean_rows"),
            count_if(has_issue()).alias("quarantine_rows"),
        )
    )
    deduplicated_counts = (
        with_issues(deduplicate(keep_clean(raw)), dimensions)
        .groupBy("source_month")
        .agg(
            count_if(has_issue()).alias("orphan_rows"),
            count_if(~has_issue()).alias("silver_rows"),
        )
    )
    return (
        raw_counts.join(deduplicated_counts, "source_month", "left")
        .fillna(0)
        .selectExpr(
            "source_month",
            "raw_rows",
            "raw_rows - clean_rows AS rejected_rows",
            "clean_rows - orphan_rows - silver_rows AS duplicate_rows",
            "orphan_rows",
            "silver_rows",
            "quarantine_rows",
        )
    )


def rule_counts(raw: DataFrame) -> DataFrame:
    """Count rows failing each cleaning rule, and only that rule, per source month and vendor."""
    group_cols = ["source_month", "vendor_id"]
    failed_rule_count = sum(col(flag).cast("int") for flag in RULE_FLAGS)
    failed = col("failed")
    return (
        with_rule_flags(raw)
        .groupBy(*group_cols, *RULE_FLAGS)
        .agg(count("*").alias("rows"))
        .withColumn("single_fault", failed_rule_count == 1)
        .unpivot(
            [*group_cols, "rows", "single_fault"], list(RULE_FLAGS), "rule", "failed"
        )
        .groupBy(*group_cols, "rule")
        .agg(
            F.sum("rows").alias("raw_rows"),
            sum_if_or_zero(failed, "rows").alias("failed_rows"),
            sum_if_or_zero(failed & col("single_fault"), "rows").alias(
                "sole_reason_rows"
            ),
        )
        .withColumn("failed_pct", percent("failed_rows", "raw_rows"))
    )


def repeated_trips(raw: DataFrame) -> DataFrame:
    """Return duplicated clean trips with their number of copies, source months and variants."""
    return (
        filter_duplicate_candidates(raw, TRIP_KEY)
        .transform(keep_clean)
        .transform(per_trip, count("*").alias("copies"), also_by=DEDUP_ORDER)
        .groupBy(trip_sk().alias("trip_sk"))
        .agg(
            F.sum("copies").alias("copies"),
            collect_set("source_month").alias("month_set"),
            count_distinct(struct(*TRIP_DETAILS)).alias("variants"),
        )
        .filter("copies > 1")
        .select(
            "trip_sk",
            "copies",
            size("month_set").cast("bigint").alias("months"),
            array_min("month_set").alias("first_month"),
            array_max("month_set").alias("last_month"),
            "variants",
        )
    )
