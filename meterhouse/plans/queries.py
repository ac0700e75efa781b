"""Run a load plan on an archive's deliveries in a scratch warehouse and return the result."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import GateFailure, StageFailure
from meterhouse.model.dimensions import write_dimensions, read_dimensions
from meterhouse.model.layers import Layers
from meterhouse.model.trips import collect_source_months, to_partitioned_silver, to_fact
from meterhouse.operators.frames import union_all, union_labelled
from meterhouse.plans import lookups
from meterhouse.plans.merge import upsert_trips
from meterhouse.plans.refresh import Inputs, refresh
from meterhouse.plans.repair import repair, with_prior_key_counts
from meterhouse.plans.steps import build_tables, loading, month_totals
from meterhouse.quality.integrity import integrity_report
from meterhouse.quality.landing import audit_landing
from meterhouse.quality.lookups import zone_usage
from meterhouse.reports.daily_table import DAILY_REPORT, enable_daily_report
from meterhouse.reports.sql_session import SqlSession
from meterhouse.reports.views import VIEW_NAMES
from meterhouse.session import run_concurrently
from meterhouse.sources.archive import Archive
from meterhouse.sources.scratch import materialize, create_scratch_folder
from meterhouse.sources.zone_csv import write_zone_csv
from meterhouse.warehouse.tables import DIMENSION_TABLES, FACT, RAW, TRIP_TABLES

WEEKDAYS_AND_WEEKENDS = """
    SELECT
        date_format(date_key, 'yyyy-MM') AS pickup_month,
        is_weekend,
        count(*) AS days,
        sum(trips) AS trips,
        sum(revenue) AS revenue,
        min_by(date_key, struct(-trips, date_key)) AS busiest_date
    FROM v_daily_metrics
    GROUP BY ALL
"""


def restore_inputs(archive: Archive, *deliveries: str) -> Inputs:
    """Restore the refresh inputs from an archive: monthly files, a zone CSV and code tables."""
    zone_csv = f"{create_scratch_folder(archive.spark, 'lookup')}/zones.csv"
    landing, _ = run_concurrently(
        archive.spark,
        lambda: archive.restore(*deliveries),
        lambda: write_zone_csv(archive.zones(), zone_csv),
    )
    return Inputs(
        landing, zone_csv, archive.path("payment_codes"), archive.path("vendor_codes")
    )
