"""Route incoming rows to the accepted, rejected and quarantine tables."""

from functools import partial

from pyspark.sql import DataFrame

from meterhouse.model.cleaning import REJECTED, keep_clean, rejected_rows
from meterhouse.model.dimensions import read_dimensions
from meterhouse.model.trips import filter_resolvable, to_quarantine
from meterhouse.session import run_concurrently
from meterhouse.warehouse.store import Change
from meterhouse.warehouse.tables import QUARANTINE, RAW, Table

ROUTES = {
    route: Table(f"routed_{route}", template.columns, partition_by="source_month")
    for route, template in (
        ("accepted", RAW),
        ("rejected", REJECTED),
        ("quarantine", QUARANTINE),
    )
}


def route_trips(change: Change, raw: DataFrame) -> None:
    """Append each row to exactly one of the `ROUTES` tables, with any failure reasons.

    Quarantine takes precedence over rejection.
    """
    dimensions = read_dimensions(change)
    resolved_df = filter_resolvable(raw, dimensions)
    route_dfs = {
        "accepted": keep_clean(resolved_df),
        "rejected": rejected_rows(resolved_df),
        "quarantine": to_quarantine(raw, dimensions),
    }
    run_concurrently(
        change.spark,
        *(partial(change.append, ROUTES[name], df) for name, df in route_dfs.items()),
    )
