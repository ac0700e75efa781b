"""Temporary views that expose the warehouse tables and reports to SQL queries."""

from pyspark.sql import DataFrame

from meterhouse.errors import MissingInput
from meterhouse.model.dimensions import Dimensions, read_dimensions
from meterhouse.reports.marts import REPORTS
from meterhouse.warehouse.store import Change, Snapshot, Warehouse
from meterhouse.warehouse.tables import FACT

VIEW_NAMES = {report: f"v_{report}" for report in REPORTS}

_PINNED_VERSION_KEY = "views_held_at_version"


def publish_views(warehouse: Warehouse) -> None:
    """Register all stored tables and the five `v_*` reports as temporary views in the session.

    The views are not materialized and are refreshed after every warehouse commit made by this
    process. To see commits from other processes as well, query through a `SqlSession`.
    """
    register_views(published_snapshot(warehouse))
    warehouse.follow(lambda updated: register_views(published_snapshot(updated)))


def register_views(snapshot: Snapshot) -> None:
    """Register the tables and reports of a snapshot as temporary views."""
    dimensions = read_dimensions(snapshot)
    fact = snapshot.read(FACT)
    for table in snapshot.all_tables():
        snapshot.read(table).createOrReplaceTempView(table.name)
    for report in REPORTS:
        publish_report(report, fact, dimensions)


def publish_report(report: str, fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a report from the given fact table, register it as a view and return it."""
    report_df = REPORTS[report](fact, dimensions)
    report_df.createOrReplaceTempView(VIEW_NAMES[report])
    return report_df


def published_snapshot(warehouse: Warehouse) -> Snapshot:
    """Return the latest snapshot, or the pinned one while a refresh is incomplete."""
    latest = warehouse.snapshot()
    if published_version(latest) == latest.version:
        return latest
    pinned = warehouse.snapshot(published_version(latest))
    if not pinned.has(FACT):
        raise MissingInput("no refresh of this warehouse has passed its gates yet")
    return pinned


def published_version(latest: Snapshot) -> int:
    return latest.notes.get(_PINNED_VERSION_KEY, latest.version)


def pin_views(change: Change) -> None:
    """Pin the views to the version before this change until `unpin_views` is called."""
    change.notes.setdefault(_PINNED_VERSION_KEY, change.base.version)


def unpin_views(change: Change) -> None:
    change.notes.pop(_PINNED_VERSION_KEY, None)
