"""Streaming updates to the fact table and the daily report."""

from pyspark.sql import DataFrame

from meterhouse.plans.merge import merge_trips, preferred_wins
from meterhouse.reports.daily_table import enable_daily_report
from meterhouse.warehouse.store import Change


def upsert_facts(change: Change, raw: DataFrame) -> None:
    """Upsert a batch into the fact table. The result matches a full build in any arrival order."""
    merge_trips(change, raw, preferred_wins)


def update_daily_metrics(change: Change, raw: DataFrame) -> None:
    """Run `upsert_facts` and refresh the stored daily report in the same commit."""
    enable_daily_report(change)
    upsert_facts(change, raw)
