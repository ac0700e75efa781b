"""Table write steps shared by all loads.

A full build and a month load differ only in `months`: None rebuilds whole tables and deduplicates
across files, while a list of months overwrites those partitions and deduplicates within each.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from meterhouse.model.dimensions import Dimensions, write_dimensions, read_dimensions
from meterhouse.model.trips import to_partitioned_silver, to_fact, to_quarantine
from meterhouse.operators.frames import union_all
from meterhouse.reports.daily_table import refresh_daily_report
from meterhouse.session import run_concurrently
from meterhouse.sketches.feed import refresh_month_sketches
from meterhouse.warehouse.store import Change, Snapshot, Warehouse
from meterhouse.warehouse.tables import FACT, QUARANTINE, RAW, SILVER

# Metadata key that records which delivery each month's raw rows came from.
MONTH_LINEAGE_KEY = "month_origins"


@contextmanager
def loading(warehouse: Warehouse) -> Iterator[Change]:
    """Open a transaction that also refreshes the daily report and month sketches, if they exist."""
    with warehouse.change() as change:
        yield change
        refresh_daily_report(change)
        refresh_month_sketches(change)


def write_raw(
    change: Change, raw: DataFrame, months: Collection[str] | None = None
) -> None:
    change.replace(RAW, raw, months)
    clear_month_lineage(change, months)


def write_silver(change: Change, months: Collection[str] | None = None) -> None:
    """Split the stored raw rows into the silver and quarantine tables."""
    raw = change.read(RAW, months)
    dimensions = read_dimensions(change)
    silver = to_partitioned_silver(raw, dimensions, within_month=months is not None)
    run_concurrently(
        change.spark,
        lambda: change.replace(SILVER, silver, months),
        lambda: change.replace(QUARANTINE, to_quarantine(raw, dimensions), months),
    )


def write_fact(change: Change, months: Collection[str] | None = None) -> None:
    change.replace(FACT, to_fact(change.read(SILVER, months)), months)


def write_months(change: Change, raw: DataFrame, months: Collection[str]) -> None:
    """Overwrite the given month partitions in all four trip tables from new raw rows."""
    write_raw(change, raw, months)
    write_silver(change, months)
    write_fact(change, months)


def clear_month_lineage(change: Change, months: Collection[str] | None) -> None:
    """Clear the lineage of overwritten months so that their files can be reloaded."""
    lineage = change.notes.get(MONTH_LINEAGE_KEY, {})
    for month in list(lineage) if months is None else months:
        lineage.pop(month, None)


def build_tables(warehouse: Warehouse, raw: DataFrame, dimensions: Dimensions) -> None:
    """Build all eight tables from DataFrames in a single commit, without running quality gates."""
    with loading(warehouse) as change:
        run_concurrently(
            change.spark,
            lambda: write_raw(change, raw),
            lambda: write_dimensions(change, dimensions),
        )
        write_silver(change)
        write_fact(change)


def month_totals(snapshot: Snapshot) -> DataFrame:
    """Return each trip table's row count and the fact revenue per source month."""
    tables_by_alias = {"raw_rows": RAW, "silver_rows": SILVER, "fact_rows": FACT}
    tables_by_alias["quarantine_rows"] = QUARANTINE
    table_totals = [
        snapshot.read(table)
        .groupBy("source_month")
        .agg(count("*").alias(name), F.sum("total_amount").alias(f"{table.name}_total"))
        for name, table in tables_by_alias.items()
    ]
    return (
        union_all(table_totals)
        .groupBy("source_month")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in tables_by_alias),
            F.sum(f"{FACT.name}_total").alias("revenue"),
        )
    )
