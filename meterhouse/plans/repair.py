"""Reconcile an incrementally loaded warehouse so that it matches a full rebuild.

A month reload deduplicates only within that month, so it can introduce cross-month duplicates.
Removing a month also drops trips retained from it, even if another month's file contains them.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from meterhouse.functions.wallclock import isin_dates
from meterhouse.model.dimensions import read_dimensions
from meterhouse.model.trips import (
    repartition_by_date,
    filter_by_pickup_dates,
    to_fact,
    to_silver,
)
from meterhouse.operators.comparing import differing_cells
from meterhouse.plans.steps import loading
from meterhouse.quality.gates import enforce_unique_keys
from meterhouse.warehouse.store import Change, Warehouse
from meterhouse.warehouse.tables import FACT, RAW, SILVER, Table


def repair(warehouse: Warehouse) -> list[str]:
    """Recompute silver and fact from the whole raw table and return the corrected months.

    Both tables change in one commit. No trip file is read, and only files with a mismatched date
    are rewritten, so the repair is idempotent. Corrections upserted by key are reverted.
    """
    with loading(warehouse) as change:
        change.require(RAW)
        raw = change.read(RAW)
        dimensions = read_dimensions(change)
        silver_months = _repair_table(
            change,
            SILVER,
            "pickup_date",
            to_silver(raw, dimensions),
            lambda days: to_silver(filter_by_pickup_dates(raw, days), dimensions),
        )
        facts = to_fact(change.read(SILVER))
        fact_months = _repair_table(
            change, FACT, "pickup_date_key", facts, lambda _: facts
        )
        enforce_unique_keys(change.read(FACT))
    return sorted(silver_months | fact_months)


def with_prior_key_counts(repaired: DataFrame, before: DataFrame) -> DataFrame:
    """Add `copies_before`, the number of facts that had each key before the repair.

    Keys are unique after a repair, so the prior count is 1 on dates whose keys did not change.
    """
    date_column = "pickup_date_key"
    keys = (facts.select("trip_sk", date_column) for facts in (repaired, before))
    changed = isin_dates(
        date_column, [value for (value,) in differing_cells(*keys, date_column)]
    )
    key_counts = (
        before.filter(changed).groupBy("trip_sk").agg(count("*").alias("copies_before"))
    )
    with_counts = (
        repaired.filter(changed)
        .join(key_counts, "trip_sk", "left")
        .fillna(0, ["copies_before"])
    )
    return with_counts.unionByName(
        repaired.filter(~changed).withColumn("copies_before", expr("1L"))
    )


def _repair_table(
    change: Change,
    table: Table,
    date_column: str,
    expected: DataFrame,
    expected_for_dates: Callable[[Collection[date]], DataFrame],
) -> set[str]:
    """Overwrite the dates where a table differs from `expected` and return the affected months.

    `expected_for_dates` returns at least the expected rows for the given dates, which can be
    cheaper than computing all of them.
    """
    mismatches = differing_cells(
        expected, change.read(table), "source_month", date_column
    )
    if not mismatches:
        return set()
    months, days = map(set, zip(*mismatches))
    is_affected_date = isin_dates(date_column, days)
    stale = change.read_parts(table, change.parts(table, months)).filter(
        is_affected_date
    )
    file_ids = [file_id for (file_id,) in stale.select("file_id").distinct().collect()]
    retained = (
        change.retire(table, file_ids)
        .filter(~is_affected_date.eqNullSafe(True))
        .drop("file_id")
    )
    corrected = expected_for_dates(days).filter(
        is_affected_date & col("source_month").isin(months)
    )
    change.append(
        table, retained.unionByName(repartition_by_date(corrected, date_column))
    )
    return months
