"""Dimension coverage checks for the codes and zones that trips reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
    year,
    zeroifnull,
)

from meterhouse.functions.measures import percent
from meterhouse.model.cleaning import is_clean
from meterhouse.model.dimensions import Dimensions
from meterhouse.model.trips import ROUTE, pickup_date
from meterhouse.operators.frames import union_labelled
from meterhouse.operators.joins import filter_in_dimension


def code_coverage(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Classify each defined or observed payment and vendor code as 'used', 'unused' or 'unlisted'.

    An unlisted code with nonzero `clean_rows` will fail a gate.
    """
    code_counts = raw.groupBy("source_month", "payment_type", "vendor_id").agg(
        count("*").alias("raw_rows"), count_if(is_clean()).alias("clean_rows")
    )
    observed_codes = (
        code_counts.withColumnRenamed("vendor_id", "vendor")
        .unpivot(["source_month", "raw_rows", "clean_rows"], None, "domain", "code")
        .groupBy("domain", "code")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("clean_rows").alias("clean_rows"),
            F.min(nullif("source_month", lit(""))).alias("first_month"),
        )
    )
    dimension_codes = union_labelled(
        "domain",
        {
            domain: codes.selectExpr(
                f"{domain}_key AS code", f"{domain}_name AS code_name"
            )
            for domain, codes in (
                ("payment_type", dimensions.payment_type),
                ("vendor", dimensions.vendor),
            )
        },
    )
    return dimension_codes.join(observed_codes, ["domain", "code"], "full").select(
        "domain",
        "code",
        "code_name",
        zeroifnull("raw_rows").alias("raw_rows"),
        zeroifnull("clean_rows").alias("clean_rows"),
        "first_month",
        when(isnull("code_name"), "unlisted")
        .when(isnull("raw_rows"), "unused")
        .otherwise("used")
        .alias("status"),
    )


def quarantine_causes(quarantine: DataFrame, raw: DataFrame) -> DataFrame:
    """Count quarantined rows by month, issue and invalid zone id or year, with monthly shares."""

    def build_cause(issue_col: str, value: Column) -> Column:
        return struct(
            col(issue_col).alias("issue"), value.cast("bigint").alias("bad_value")
        )

    causes = array(
        build_cause("pickup_issue", col("pickup_location_id")),
        build_cause("dropoff_issue", col("dropoff_location_id")),
        build_cause("date_issue", year(pickup_date())),
    )
    monthly_counts = raw.groupBy("source_month").agg(count("*").alias("month_rows"))
    return (
        quarantine.select("source_month", is_clean().alias("clean"), inline(causes))
        .filter(isnotnull("issue"))
        .groupBy("source_month", "issue", "bad_value")
        .agg(count("*").alias("row_count"), count_if("clean").alias("clean_rows"))
        .join(monthly_counts, "source_month")
        .withColumn("share_pct", percent("row_count", "month_rows"))
        .drop("month_rows")
    )


def find_orphaned_facts(
    fact: DataFrame, zones: DataFrame, next_zones: DataFrame
) -> DataFrame:
    """Return each fact row and `role` that would be orphaned if `next_zones` replaced `zones`."""
    removed_zones = zones.join(next_zones, "location_id", "left_anti")

    def find_orphans(role: str) -> DataFrame:
        zone_key = col(f"{role}_zone_key")
        return filter_in_dimension(
            fact, zone_key, removed_zones, "location_id"
        ).withColumn("zone_key", zone_key)

    return (
        union_labelled(
            "role", {role: find_orphans(role) for role in ("pickup", "dropoff")}
        )
        .join(zones.withColumnRenamed("location_id", "zone_key"), "zone_key")
        .select("trip_sk", "role", "zone_key", "zone", "source_month", "total_amount")
    )


def zone_usage(fact: DataFrame) -> DataFrame:
    """Count `pickups` and `dropoffs` for each `location_id` referenced by the fact table."""
    is_pickup = col("role") == "pickup_zone_key"
    return (
        fact.unpivot([], list(ROUTE), "role", "location_id")
        .groupBy("location_id")
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
    )
