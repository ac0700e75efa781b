"""Commands that validate warehouse tables or inspect source files before loading."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.cli.options import (
    LANDING,
    OUTPUT,
    ZONES,
    CommandRegistry,
    Option,
    output,
)
from meterhouse.model.dimensions import read_dimensions
from meterhouse.quality import billing, deliveries, differences, lookups
from meterhouse.quality.gates import enforce_gates
from meterhouse.quality.integrity import enforce_integrity
from meterhouse.quality.landing import enforce_landing
from meterhouse.quality.timeliness import enforce_freshness, enforce_volumes
from meterhouse.sketches.known_trips import flag_maybe_loaded
from meterhouse.sources.trip_files import (
    read_source_rows,
    read_trip_files,
    require_trip_files,
)
from meterhouse.sources.zone_csv import read_zone_csv
from meterhouse.warehouse.store import Warehouse
from meterhouse.warehouse.tables import DIM_VENDOR, DIM_ZONE, FACT, RAW

command = CommandRegistry()


@command()
def gates(warehouse: Warehouse) -> None:
    """Run the eleven quality gates and fail on the first that finds violations."""
    snapshot = warehouse.snapshot()
    enforce_gates(snapshot.read(RAW), snapshot.read(FACT), read_dimensions(snapshot))


@command()
def check_integrity(warehouse: Warehouse) -> None:
    """Fail if the warehouse tables violate a constraint or are inconsistent with each other."""
    enforce_integrity(warehouse.snapshot())


@command(LANDING, OUTPUT)
def check_landing(warehouse: Warehouse, landing: str, to: str | None) -> None:
    """Reconcile the raw table with the source files, and fail if any month differs."""
    enforce_landing(
        warehouse, landing, lambda report: output(report.orderBy("source_month"), to)
    )


@command()
def check_volumes(warehouse: Warehouse) -> None:
    """Fail if a month is missing or its volume is far above or below that of nearby months."""
    enforce_volumes(warehouse.read(RAW))


@command(
    Option("--as-of", "time to judge by", required=True, type=datetime.fromisoformat)
)
def check_freshness(warehouse: Warehouse, as_of: datetime) -> None:
    """Fail if the latest month is stale."""
    snapshot = warehouse.snapshot()
    enforce_freshness(snapshot.read(RAW), snapshot.read(DIM_VENDOR), as_of)


@command(LANDING, OUTPUT)
def inspect_files(warehouse: Warehouse, landing: str, to: str | None) -> None:
    """Show the month, size, duplicates and time range of each source file."""
    output(deliveries.file_manifest(_read_source_trips(warehouse.spark, landing)), to)


@command(LANDING, OUTPUT)
def inspect_totals(warehouse: Warehouse, landing: str, to: str | None) -> None:
    """Count source rows whose total does not match the sum of their charges."""
    output(billing.reconcile_totals(_read_source_trips(warehouse.spark, landing)), to)


@command(LANDING, OUTPUT)
def inspect_codes(warehouse: Warehouse, landing: str, to: str | None) -> None:
    """Check the vendor and payment codes in the source files against the lookup tables."""
    dimensions = read_dimensions(warehouse.snapshot())
    output(
        lookups.code_coverage(_read_raw_trips(warehouse.spark, landing), dimensions), to
    )


@command(
    LANDING,
    Option("--by-day", "total them by pickup date", action="store_true"),
    OUTPUT,
)
def inspect_changes(
    warehouse: Warehouse, landing: str, by_day: bool, to: str | None
) -> None:
    """List the trips that re-issued files would add, remove or change."""
    snapshot = warehouse.snapshot()
    new_raw = _read_raw_trips(warehouse.spark, landing)
    changes = differences.delivery_changes(
        snapshot.read(RAW), new_raw, read_dimensions(snapshot)
    )
    output(differences.restated_days(changes) if by_day else changes, to)


@command(LANDING, OUTPUT)
def inspect_known(warehouse: Warehouse, landing: str, to: str | None) -> None:
    """Flag source trips that may be in the fact table, using the key filter from `summarise`."""
    output(
        flag_maybe_loaded(
            warehouse.snapshot(), _read_raw_trips(warehouse.spark, landing)
        ),
        to,
    )


@command(ZONES, OUTPUT)
def orphans(warehouse: Warehouse, zones: str, to: str | None) -> None:
    """List the fact rows that would be orphaned if this lookup replaced the zone dimension."""
    snapshot = warehouse.snapshot()
    new_zones = read_zone_csv(warehouse.spark, zones)
    output(
        lookups.find_orphaned_facts(
            snapshot.read(FACT), snapshot.read(DIM_ZONE), new_zones
        ),
        to,
    )


def _read_source_trips(spark: SparkSession, landing: str) -> DataFrame:
    return read_source_rows(spark, require_trip_files(spark, landing))


def _read_raw_trips(spark: SparkSession, landing: str) -> DataFrame:
    return read_trip_files(spark, require_trip_files(spark, landing))
