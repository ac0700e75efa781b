"""Commands that query and export warehouse data."""

from meterhouse.cli.analyses import ANALYSES, run_analysis
from meterhouse.cli.options import OUTPUT, CommandRegistry, Option, output
from meterhouse.model.dimensions import read_dimensions
from meterhouse.plans.refresh import unfinished_stages
from meterhouse.plans.steps import month_totals
from meterhouse.reports.sql_session import SqlSession
from meterhouse.reports.star import export_denormalized_trips
from meterhouse.reports.views import published_snapshot
from meterhouse.warehouse.store import Warehouse
from meterhouse.warehouse.tables import FACT

command = CommandRegistry()


@command(OUTPUT)
def status(warehouse: Warehouse, to: str | None) -> None:
    """Show the unfinished stages of the latest refresh and monthly row counts per table."""
    snapshot = warehouse.snapshot()
    print(f"version: {snapshot.version}")
    print(f"unfinished stages: {', '.join(unfinished_stages(snapshot)) or 'none'}")
    output(month_totals(snapshot).orderBy("source_month"), to)


@command(Option("statement", "a query that names tables or v_* views"), OUTPUT)
def sql(warehouse: Warehouse, statement: str, to: str | None) -> None:
    """Run a read-only Spark SQL query on the published tables and report views."""
    output(SqlSession(warehouse.spark, warehouse.root).sql(statement), to)


@command(Option("name", ", ".join(ANALYSES), choices=ANALYSES, metavar="name"), OUTPUT)
def analyse(warehouse: Warehouse, name: str, to: str | None) -> None:
    """Run an audit or analysis on the warehouse tables."""
    output(run_analysis(warehouse.snapshot(), name), to)


@command(
    Option("--to", "export folder, which may hold an earlier export", required=True)
)
def export(warehouse: Warehouse, to: str) -> None:
    """Export one denormalized row per trip to Parquet and print the output path."""
    snapshot = published_snapshot(warehouse)
    print(export_denormalized_trips(snapshot.read(FACT), read_dimensions(snapshot), to))
