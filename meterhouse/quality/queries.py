"""Queries that run the quality gates and audits against an archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model.layers import Layers
from meterhouse.model.trips import TRIP_KEY, to_fact, with_fact_names, with_trip_columns
from meterhouse.operators.frames import union_labelled
from meterhouse.quality import billing, deliveries, drift, funnel, lookups, timeliness
from meterhouse.quality.gates import gate_report
from meterhouse.sources.archive import Archive
from meterhouse.sources.scratch import materialize


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all gates on the fact table and, to show what they catch, on unvalidated raw rows."""
    layers = Layers(spark, data_dir)
    targets = {"fact": layers.fact, "unchecked": to_fact(with_trip_columns(layers.raw))}
    return union_labelled(
        "target",
        {
            name: gate_report(layers.raw, fact, layers.dimensions)
            for name, fact in targets.items()
        },
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate, orphan and silver rows per source month."""
    layers = Layers(spark, data_dir)
    return funnel.monthly_funnel(layers.raw, layers.dimensions)


def rejection_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per cleaning rule, source month and vendor."""
    return funnel.rule_counts(Layers(spark, data_dir).raw)


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated trips and report whether the duplicates span files or conflict."""
    return funnel.repeated_trips(Layers(spark, data_dir).raw)


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month, size, duplicate count and time range of each file in each delivery."""
    archive = Archive(spark, data_dir)
    feeds = ("trip_feed", "trip_feed_legacy", "trip_redelivery")
    return union_labelled(
        "feed", {feed: deliveries.file_manifest(archive.read(feed)) for feed in feeds}
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and min/max of each raw column per source month."""
    return deliveries.column_profile(Layers(spark, data_dir).raw)


def month_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's row count with adjacent months to detect truncated or missing files."""
    return timeliness.month_volumes(Layers(spark, data_dir).raw)


def file_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with few or no rows in each source month to show where a file is truncated."""
    return timeliness.day_coverage(Layers(spark, data_dir).raw)


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 8, 15)
) -> DataFrame:
    """Check the freshness of the latest source month at `as_of`, overall and per vendor."""
    layers = Layers(spark, data_dir)
    return timeliness.freshness(layers.raw, layers.archive.read("vendor_codes"), as_of)


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by source month and pickup month."""
    return timeliness.arrival_matrix(Layers(spark, data_dir).fact)


def code_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the vendor and payment codes in both deliveries against their dimensions."""
    layers = Layers(spark, data_dir)
    return lookups.code_coverage(
        layers.raw.unionByName(layers.redelivered), layers.dimensions
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unresolved zones and dates by month, reason and invalid value."""
    layers = Layers(spark, data_dir)
    return lookups.quarantine_causes(layers.quarantine, layers.raw)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that would be orphaned if the next zone lookup replaced the dimension."""
    layers = Layers(spark, data_dir)
    next_zones = layers.archive.zones("zone_lookup_next")
    return lookups.find_orphaned_facts(layers.fact, layers.dimensions.zone, next_zones)


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals with the sum of their charges, per source month and vendor."""
    return billing.reconcile_totals(Archive(spark, data_dir).read("trip_feed"))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the negative-amount rows dropped by cleaning to the trips they reverse."""
    layers = Layers(spark, data_dir)
    return billing.match_reversals(layers.raw, layers.dimensions)


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the daily report overstates each date's revenue due to reversed charges."""
    layers = Layers(spark, data_dir)
    return billing.net_revenue(layers.raw, layers.dimensions)


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate trip pairs that differ in total amount or by clock drift."""
    return billing.near_duplicates(Layers(spark, data_dir).slim_silver)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their origin-destination pair."""
    fares = materialize(
        Layers(spark, data_dir).silver.select(*TRIP_KEY, "fare_amount"), "fares"
    )
    return billing.unusual_fares(with_fact_names(with_trip_columns(fares)))


def tip_capture_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vendors and payment types record tips in the feed."""
    layers = Layers(spark, data_dir)
    return billing.tip_capture(layers.fact, layers.dimensions)


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in fares, distances, durations and the payment mix."""
    return drift.monthly_drift(Layers(spark, data_dir).fact)


def zone_demand_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's share of citywide pickups fell far below its recent baseline."""
    layers = Layers(spark, data_dir)
    return drift.demand_drops(layers.slim_fact, layers.dimensions)
