"""The daily report as a materialized table, refreshed incrementally from the fact table.

Daily partial aggregates for each fact file are stored alongside the report. When files are added
or removed, only the new files are scanned, and only the dates in the added or removed files are
re-aggregated. A late-arriving trip therefore updates a past date without rereading its other trips.
"""

from pyspark.sql.functions import col, lit, regexp_replace

from meterhouse.model.dimensions import read_dimensions
from meterhouse.operators.frames import roll_up_sums
from meterhouse.reports.marts import DAILY_SUMS, daily_metrics_from_sums, daily_sums
from meterhouse.warehouse.store import Change
from meterhouse.warehouse.tables import FACT, Table

DAILY_REPORT = Table(
    "daily_metrics",
    {
        "date_key": "date",
        "day_name": "string",
        "is_weekend": "boolean",
        "trips": "bigint",
        "revenue": "double",
        "avg_fare_per_mile": "double",
        "refreshed_in_version": "bigint",
    },
)

FILE_SUMS = Table(
    "daily_sums_by_file",
    {
        "file_id": "string",
        "date_key": "date",
        "trips": "bigint",
        "revenue": "double",
        "moving_fares": "double",
        "moving_miles": "double",
    },
)

_REPORT_ENABLED_KEY = "keeps_daily_report"


def enable_daily_report(change: Change) -> None:
    """Enable refreshes of the materialized report for this load and all later ones."""
    change.notes[_REPORT_ENABLED_KEY] = True


def refresh_daily_report(change: Change) -> None:
    """Incrementally refresh the report, if enabled, to match the fact table after this change."""
    if not change.notes.get(_REPORT_ENABLED_KEY):
        return
    base = change.base
    if base.has(FILE_SUMS) and base.parts(FACT) == change.parts(FACT):
        return
    aggregated_ids = {part.part_id for part in base.parts(FACT) if base.has(FILE_SUMS)}
    current_parts = {part.part_id: part for part in change.parts(FACT)}
    added_ids = sorted(current_parts.keys() - aggregated_ids)
    retired_files = [
        f"{part_id}/{name}"
        for part_id, part in current_parts.items()
        for name in part.retired
    ]
    part_id = regexp_replace("file_id", "/[^/]*$", "")
    is_removed = part_id.isin(sorted(aggregated_ids - current_parts.keys())) | col(
        "file_id"
    ).isin(retired_files)

    new_sums = daily_sums(
        change.read_parts(FACT, [current_parts[added_id] for added_id in added_ids]),
        "file_id",
    )
    old_sums = base.read(FILE_SUMS)
    change.replace(
        FILE_SUMS, old_sums.filter(~is_removed).unionByName(new_sums).hint("rebalance")
    )

    sums = change.read(FILE_SUMS)
    changed_sums = sums.filter(part_id.isin(added_ids)).union(
        old_sums.filter(is_removed)
    )
    totals = roll_up_sums(
        sums.join(changed_sums, "date_key", "left_semi"), ["date_key"], DAILY_SUMS
    )
    refreshed = daily_metrics_from_sums(totals, read_dimensions(change)).withColumn(
        "refreshed_in_version", lit(change.version)
    )
    unchanged = base.read(DAILY_REPORT).join(changed_sums, "date_key", "left_anti")
    change.replace(DAILY_REPORT, unchanged.unionByName(refreshed).hint("rebalance"))
