"""Update the zone and date dimensions, and reprocess quarantined trips against them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from meterhouse.model.dimensions import build_date_dimension, read_dimensions
from meterhouse.model.trips import (
    repartition_by_date,
    filter_to_matching_dates,
    to_fact,
    to_quarantine,
    to_silver,
)
from meterhouse.plans.steps import loading
from meterhouse.session import run_concurrently
from meterhouse.sources.scratch import materialize
from meterhouse.sources.zone_csv import validate_zone_drafts
from meterhouse.warehouse.constraints import enforce_constraints
from meterhouse.warehouse.store import Warehouse
from meterhouse.warehouse.tables import (
    DIM_DATE,
    DIM_ZONE,
    FACT,
    QUARANTINE,
    RAW,
    SILVER,
    Table,
)

# One typed version of the zone table per accepted draft, partitioned by file name.
ZONE_VERSIONS = Table(
    "zone_editions",
    {"file_name": "string", **DIM_ZONE.columns},
    partition_by="file_name",
)

_ATTRIBUTES = ("borough", "zone", "service_zone")


def load_zone_drafts(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store the drafts that pass `validate_zone_drafts` and return each line's validation result.

    An accepted draft overwrites a stored draft of the same name. Other drafts are unchanged.
    """
    validated = validate_zone_drafts(lines)
    accepted = validated.filter("file_accepted")
    file_names = [name for (name,) in accepted.select("file_name").distinct().collect()]
    with warehouse.change() as change:
        change.replace(ZONE_VERSIONS, accepted, file_names)
    return validated


def merge_zones(warehouse: Warehouse, new_zones: DataFrame) -> DataFrame:
    """Upsert a newer zone lookup into the dimension and return the action taken for each zone.

    New attributes overwrite the stored ones (SCD Type 1). A zone missing from the new lookup is
    marked 'retired' in the result but is not deleted, because facts still reference it.
    """

    def pack_attributes(zones: DataFrame, name: str) -> DataFrame:
        return zones.select("location_id", struct(*_ATTRIBUTES).alias(name))

    stored, new = col("stored"), col("new")
    with warehouse.change() as change:
        merged = (
            pack_attributes(change.read(DIM_ZONE), "stored")
            .join(
                pack_attributes(DIM_ZONE.conform(new_zones), "new"),
                "location_id",
                "full",
            )
            .select(
                "location_id",
                *(coalesce(new, stored)[name].alias(name) for name in _ATTRIBUTES),
                when(stored.isNull(), "inserted")
                .when(new.isNull(), "retired")
                .when(stored == new, "unchanged")
                .otherwise("updated")
                .alias("action"),
                stored["borough"].alias("previous_borough"),
            )
        )
        change.replace(DIM_ZONE, merged)
        enforce_constraints({DIM_ZONE: change.read(DIM_ZONE)})
    return merged


def extend_calendar(warehouse: Warehouse, last_day: date) -> None:
    """Extend the date dimension to `last_day`. It never shrinks, as facts reference its dates."""
    with warehouse.change() as change:
        dim_date = read_dimensions(change).date
        min_date, max_date = dim_date.agg(F.min("date_key"), F.max("date_key")).first()
        if last_day > max_date:
            change.replace(
                DIM_DATE, build_date_dimension(change.spark, min_date, last_day)
            )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Revalidate quarantined rows and return the recovered facts.

    Rows that resolve against the current dimensions are removed from quarantine, which makes the
    replay idempotent. Trips already inserted by a merge are left unchanged. No trip file is read
    and no stored trip is rewritten.
    """

    def append_new_trips(table: Table, trips: DataFrame, date_column: str) -> DataFrame:
        stored = filter_to_matching_dates(change.read(table), trips, date_column)
        new_trips = trips.join(stored, "trip_sk", "left_anti")
        return change.append(table, repartition_by_date(new_trips, date_column))

    with loading(warehouse) as change:
        dimensions = read_dimensions(change)
        quarantined = change.read(QUARANTINE).select(*RAW.columns)
        valid_trips = materialize(to_silver(quarantined, dimensions), "released-trips")
        recovered, *_ = run_concurrently(
            change.spark,
            lambda: append_new_trips(FACT, to_fact(valid_trips), "pickup_date_key"),
            lambda: append_new_trips(SILVER, valid_trips, "pickup_date"),
            lambda: change.replace(QUARANTINE, to_quarantine(quarantined, dimensions)),
        )
        return recovered
