"""Commands that load and maintain the warehouse."""

from datetime import date

from meterhouse.cli.options import (
    LANDING,
    MONTH,
    OUTPUT,
    ZONES,
    CommandRegistry,
    Option,
    date_option,
    output,
)
from meterhouse.errors import CheckFailure
from meterhouse.model.cleaning import REJECTED, rejected_rows
from meterhouse.model.dimensions import FIRST_DAY, LAST_DAY
from meterhouse.plans import housekeeping, lookups, months
from meterhouse.plans import refresh as full_refresh
from meterhouse.plans.merge import upsert_trips
from meterhouse.plans.refresh import STAGES, Inputs
from meterhouse.plans.repair import repair as repair_months
from meterhouse.plans.steps import loading
from meterhouse.reports import daily_table
from meterhouse.sketches.feed import MONTH_SKETCHES, month_sketches
from meterhouse.sketches.known_trips import write_key_filter
from meterhouse.sources.trip_files import read_trip_files, require_trip_files
from meterhouse.sources.zone_csv import read_draft_lines, read_zone_csv
from meterhouse.streaming import demand, facts, reversals, routing
from meterhouse.streaming.landing import (
    ingest_files,
    load_landed_months,
    read_landing_stream,
)
from meterhouse.streaming.runner import read_trip_stream, start_stream
from meterhouse.warehouse.store import Warehouse
from meterhouse.warehouse.tables import RAW

# Maps each stream name to its reader and micro-batch handler.
STREAMS = {
    "months": (read_landing_stream, load_landed_months),
    "files": (read_landing_stream, ingest_files),
    "facts": (read_trip_stream, facts.upsert_facts),
    "daily-metrics": (read_trip_stream, facts.update_daily_metrics),
    "routing": (read_trip_stream, routing.route_trips),
    "demand-windows": (read_trip_stream, demand.update_demand_windows),
    "busy-spells": (read_trip_stream, demand.update_busy_spells),
    "reversal-alerts": (read_trip_stream, reversals.raise_reversal_alerts),
}

command = CommandRegistry()

_REFRESH_INPUTS = (
    Option("--landing", "folder of monthly trip files, for the raw stage"),
    Option("--zones", "zone lookup CSV, for the dimensions stage", dest="zone_csv"),
    Option(
        "--payment-codes", "Parquet table to use instead of the built-in payment codes"
    ),
    Option("--vendor-codes", "Parquet table to use instead of the built-in vendors"),
    date_option("--first-day", f"first day of the calendar ({FIRST_DAY})", FIRST_DAY),
    date_option("--last-day", f"last day of the calendar ({LAST_DAY})", LAST_DAY),
)


@command(*_REFRESH_INPUTS, Option("--only", "run this stage alone", choices=STAGES))
def refresh(warehouse: Warehouse, only: str | None, **inputs: str | date) -> None:
    """Rebuild all tables, run the quality gates and publish the reports."""
    full_refresh.refresh(warehouse, Inputs(**inputs), [only] if only else STAGES)


@command(
    *_REFRESH_INPUTS,
    Option("--from", "start here instead", choices=STAGES, dest="start"),
)
def resume(warehouse: Warehouse, start: str | None, **inputs: str | date) -> None:
    """Resume a refresh from its first unfinished stage."""
    full_refresh.resume(warehouse, Inputs(**inputs), start)


@command(LANDING)
def land(warehouse: Warehouse, landing: str) -> None:
    """Overwrite the raw table and check that every row has a source month."""
    full_refresh.land_files(warehouse, landing)


@command(LANDING, MONTH)
def reload(warehouse: Warehouse, landing: str, month: str) -> None:
    """Add or replace one source month."""
    months.reload_month(warehouse, landing, month)


@command(MONTH)
def delete(warehouse: Warehouse, month: str) -> None:
    """Delete one source month."""
    months.delete_month(warehouse, month)


@command(LANDING)
def backfill(warehouse: Warehouse, landing: str) -> None:
    """Add or replace every month that has not yet been loaded from these source files."""
    for status, names in months.backfill(warehouse, landing)._asdict().items():
        print(f"{status.replace('_', ' ')}: {', '.join(names) or 'none'}")


@command(LANDING, OUTPUT)
def publish(warehouse: Warehouse, landing: str, to: str | None) -> None:
    """Load only the source months that pass the fact table's quality checks."""
    results = months.publish_passing_months(warehouse, landing).orderBy("source_month")
    output(results, to)
    if rejected_months := [
        row.source_month for row in results.filter("NOT published").collect()
    ]:
        raise CheckFailure(f"months not published: {rejected_months}")


@command(LANDING, OUTPUT)
def upsert(warehouse: Warehouse, landing: str, to: str | None) -> None:
    """Upsert source trips into the fact table by key, and count or write the merge actions."""
    raw = read_trip_files(warehouse.spark, require_trip_files(warehouse.spark, landing))
    actions = upsert_trips(warehouse, raw)
    output(actions if to else actions.groupBy("action").count(), to)


@command()
def repair(warehouse: Warehouse) -> None:
    """Restore trips lost by monthly reloads and deletes, and merge any duplicates they created."""
    print(f"repaired months: {', '.join(repair_months(warehouse)) or 'none'}")


@command(ZONES, OUTPUT)
def merge_zones(warehouse: Warehouse, zones: str, to: str | None) -> None:
    """Merge a newer zone lookup into the zone dimension."""
    merged = lookups.merge_zones(warehouse, read_zone_csv(warehouse.spark, zones))
    output(merged.filter("action <> 'unchanged'").orderBy("location_id"), to)


@command(Option("--drafts", "file or folder of CSV drafts", required=True), OUTPUT)
def screen_zones(warehouse: Warehouse, drafts: str, to: str | None) -> None:
    """Validate zone lookup drafts line by line and store the drafts that pass."""
    results = lookups.load_zone_drafts(
        warehouse, read_draft_lines(warehouse.spark, drafts)
    )
    issues = results.filter("issue IS NOT NULL").orderBy("file_name", "line_id")
    if not issues.isEmpty():
        output(issues, to)
        raise CheckFailure("the drafts with these lines were refused")


@command(date_option("--last-day", "the calendar's new last day"))
def extend_calendar(warehouse: Warehouse, last_day: date) -> None:
    """Extend the date dimension so that trips on the new dates are no longer quarantined."""
    lookups.extend_calendar(warehouse, last_day)


@command()
def replay_quarantine(warehouse: Warehouse) -> None:
    """Reprocess quarantined trips whose dimension keys now resolve."""
    print(f"recovered trips: {lookups.replay_quarantine(warehouse).count()}")


@command()
def rejects(warehouse: Warehouse) -> None:
    """Store the raw rows rejected during cleaning, with the rules they violated."""
    rejected = warehouse.replace(REJECTED, rejected_rows(warehouse.read(RAW)))
    print(f"rejected rows: {rejected.count()}")


@command()
def keep_daily_report(warehouse: Warehouse) -> None:
    """Materialize the daily report as a table that every subsequent load updates."""
    with loading(warehouse) as transaction:
        daily_table.enable_daily_report(transaction)


@command()
def summarise(warehouse: Warehouse) -> None:
    """Store the monthly distinct-count sketches and the fact table's key filter."""
    with warehouse.change() as transaction:
        transaction.replace(MONTH_SKETCHES, month_sketches(transaction.read(RAW)))
    write_key_filter(warehouse)


@command(
    Option("name", "what to keep current", choices=STREAMS),
    Option("--source", "folder in which files arrive", required=True),
    Option("--every", "keep running at this interval, such as '5 minutes'"),
)
def stream(warehouse: Warehouse, name: str, source: str, every: str | None) -> None:
    """Stream files from a folder, resuming from the stream's last checkpoint."""
    reader, handler = STREAMS[name]
    start_stream(
        warehouse, name, reader(warehouse.spark, source), handler, every
    ).awaitTermination()


@command()
def compact(warehouse: Warehouse) -> None:
    """Compact partitions that streams and merges have fragmented into many small files."""
    print(f"compacted: {', '.join(housekeeping.compact(warehouse)) or 'nothing'}")


@command(
    Option(
        "--keep-versions", "versions that must stay readable (10)", type=int, default=10
    )
)
def obsolete(warehouse: Warehouse, keep_versions: int) -> None:
    """Print the folders that no recent version references, for a retention job to remove."""
    for folder in housekeeping.find_obsolete_folders(warehouse, keep_versions):
        print(folder)
