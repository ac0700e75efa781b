"""Report queries on an archive's first delivery. The five standard reports also publish a view."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model.layers import Layers
from meterhouse.reports.star import (
    TRIP_STAR,
    calendar_series,
    export_denormalized_trips,
    reconcile_reports,
)
from meterhouse.reports.views import publish_report
from meterhouse.sources.scratch import materialize, create_scratch_folder


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue and fare per mile for each pickup date."""
    return _run_report(spark, data_dir, "daily_metrics")


def top_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest origin-destination pairs in each source month."""
    return _run_report(spark, data_dir, "top_od_pairs")


def tip_rate_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip incidence and tip rates by pickup borough and hour."""
    return _run_report(spark, data_dir, "tip_rate_by_borough_hour")


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's share of trips per source month."""
    return _run_report(spark, data_dir, "payment_share")


def vendor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's share of all trips."""
    layers = Layers(spark, data_dir)
    return publish_report("vendor_share", layers.slim_fact, layers.dimensions)


def calendar_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar date with its attributes, trip count and running totals."""
    layers = Layers(spark, data_dir)
    return calendar_series(layers.slim_fact, layers.dimensions)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact table trips that each standard report includes and excludes."""
    layers = Layers(spark, data_dir)
    return reconcile_reports(
        materialize(layers.fact.drop("trip_sk"), "fact"), layers.dimensions
    )


def _run_report(spark: SparkSession, data_dir: str, report_name: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return publish_report(report_name, layers.fact, layers.dimensions)
