"""Star schema outputs: a gap-filled daily series, denormalized trips and report reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    zeroifnull,
)

from meterhouse.functions.measures import sum_if
from meterhouse.model.dimensions import Dimensions
from meterhouse.operators.frames import union_all
from meterhouse.operators.joins import look_up
from meterhouse.reports.marts import REPORTS
from meterhouse.warehouse.store import Warehouse
from meterhouse.warehouse.tables import DIM_DATE, Table

TRIP_STAR = Table(
    "trip_star",
    {
        "trip_sk": "string",
        "source_month": "string",
        "pickup_date_key": "date",
        "pickup_hour": "bigint",
        "day_name": "string",
        "is_weekend": "boolean",
        "pickup_borough": "string",
        "pickup_zone": "string",
        "pickup_service_zone": "string",
        "dropoff_borough": "string",
        "dropoff_zone": "string",
        "dropoff_service_zone": "string",
        "payment_type_name": "string",
        "is_metered": "boolean",
        "vendor_name": "string",
        "trip_distance": "double",
        "trip_minutes": "bigint",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
    },
)


def calendar_series(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return a zero-filled daily series with rolling 7-day trips and month-to-date revenue."""
    daily_totals = fact.groupBy(col("pickup_date_key").alias("date_key")).agg(
        count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    is_same_day = col("days_on") == 0
    metrics = (
        daily_totals.withColumn("days_on", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("date_key", "days_on").alias("date_key"))
        .agg(
            sum_if(is_same_day, "trips").alias("trips"),
            sum_if(is_same_day, "revenue").alias("revenue"),
            F.sum("trips").alias("trips_7d"),
        )
    )
    month_to_date_window = Window.partitionBy("year", "month").orderBy("date_key")
    return (
        dimensions.date.join(metrics, "date_key", "left")
        .select(
            *DIM_DATE.columns,
            *(
                zeroifnull(name).alias(name)
                for name in ("trips", "revenue", "trips_7d")
            ),
        )
        .withColumn(
            "revenue_month_to_date", F.sum("revenue").over(month_to_date_window)
        )
    )


def denormalize_trips(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join all dimension attributes to each fact row, leaving nulls for unmatched keys."""
    pickup_dates = dimensions.date.withColumnRenamed("date_key", "pickup_date_key")
    return (
        dimensions.with_both_zones(fact, "left")
        .transform(look_up, pickup_dates, "pickup_date_key", "left")
        .transform(look_up, dimensions.payment_type, "payment_type_key", "left")
        .transform(look_up, dimensions.vendor, "vendor_key", "left")
        .select(*TRIP_STAR.columns)
    )


def export_denormalized_trips(
    fact: DataFrame, dimensions: Dimensions, export_dir: str
) -> str:
    """Replace the export in `export_dir` and return the path of the new plain Parquet directory.

    The previous export stays readable while the new one is written, and is not deleted.
    """
    with Warehouse(fact.sparkSession, export_dir).change() as export:
        export.replace(TRIP_STAR, denormalize_trips(fact, dimensions))
    (part,) = export.parts(TRIP_STAR)
    return f"{export.location(TRIP_STAR)}/{part.folder}"


def reconcile_reports(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count the fact table trips that each standard report includes and excludes."""
    coverage = union_all(
        [
            build_report(fact, dimensions).agg(
                lit(name).alias("report"),
                count("*").alias("report_rows"),
                zeroifnull(F.sum("trips")).alias("report_trips"),
            )
            for name, build_report in REPORTS.items()
        ]
    )
    return (
        coverage.withColumn("fact_trips", fact.agg(count("*")).scalar())
        .withColumn("missing_trips", col("fact_trips") - col("report_trips"))
        .withColumn("reconciles", col("missing_trips") == 0)
    )
