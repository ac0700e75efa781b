"""Synthetic trips, source files and dimensions for tests."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterhouse.model.dimensions import (
    Dimensions,
    build_date_dimension,
    load_payment_types,
    load_vendors,
)
from meterhouse.sources.trip_files import CURRENT_SCHEMA, SOURCE_COLUMN_NAMES
from meterhouse.warehouse.tables import DIM_ZONE, RAW

ZONES = [
    (1, "Harbour", "Old Town", "Core Zone"),
    (2, "Heath", "Airfield", "Airfields"),
    (3, "Heath", "Airfield", "Airfields"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Outside", None),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2024-01-05 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-05 {text}")


def trip(pickup: str = "08:00", dropoff: str | None = None, **changes) -> dict:
    """Build a raw trip row. By default it lasts ten minutes and passes every validation rule."""
    return {
        "source_month": "2024-01",
        "vendor_id": 2,
        "pickup_datetime": at(pickup),
        "dropoff_datetime": (
            at(dropoff) if dropoff else at(pickup) + timedelta(minutes=10)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 13.0,
        **changes,
    }


def fact(trip_sk: str | None, **changes) -> dict:
    """Build a fact row whose default values pass every quality gate."""
    return {
        "trip_sk": trip_sk,
        "source_month": "2024-01",
        "pickup_date_key": at("08:00").date(),
        "pickup_zone_key": 1,
        "dropoff_zone_key": 2,
        "payment_type_key": 1,
        "vendor_key": 2,
        "pickup_hour": 8,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "trip_minutes": 10,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 13.0,
        **changes,
    }


def arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, given DDL such as 'id bigint, name string'."""
    fields = (field.replace("`", "").split() for field in ddl.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(ddl, rows), ddl)


def make_raw_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, RAW.ddl, trips)


def as_delivered(raw_row: Mapping) -> dict:
    """Map a raw row to the source column names and add the source file name for its month."""
    renamed = {
        SOURCE_COLUMN_NAMES.get(name, name): value for name, value in raw_row.items()
    }
    return {"source_file": f"tripdata_{raw_row['source_month']}.parquet", **renamed}


def write_trips(
    path: Path, trips: Iterable[Mapping], ddl: str = CURRENT_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(ddl, map(as_delivered, trips)), path)


def write_landing_files(
    landing_dir: Path, trips_by_month: Mapping[str, Iterable[Mapping]]
) -> str:
    """Write one trip file per month and return the landing directory."""
    for month, trips in trips_by_month.items():
        write_trips(landing_dir / f"yellow_tripdata_{month}.parquet", trips)
    return str(landing_dir)


def write_zone_file(path: Path, zones: Iterable[tuple] = ZONES) -> str:
    lines = [
        ",".join("" if value is None else str(value) for value in zone)
        for zone in zones
    ]
    path.write_text(
        "\n".join(["LocationID,Borough,Zone,service_zone", *lines]), encoding="utf-8"
    )
    return str(path)


def small_dimensions(spark: SparkSession) -> Dimensions:
    zones = make_df(spark, DIM_ZONE.ddl, ZONES).coalesce(1)
    return Dimensions(
        zones,
        build_date_dimension(spark),
        load_payment_types(spark),
        load_vendors(spark),
    )


# Rows covering both outcomes of every cleaning, deduplication and lookup rule, keyed by case name.
EDGE_CASES = {
    "plain": trip("08:00"),
    "exact copy": trip("08:00"),
    "copy with a higher tip": trip("08:00", tip_amount=3.0),
    "one minute in 20 seconds": trip("09:00:50", "09:01:10"),
    "no minute in 50 seconds": trip("09:10:05", "09:10:55"),
    "300 minutes": trip("10:00:00", "15:00:59"),
    "301 minutes": trip("10:00:59", "15:01:00"),
    "no time at all": trip("11:00", "11:00"),
    "zero fare": trip("11:10", fare_amount=0.0),
    "null fare": trip("11:30", fare_amount=None),
    "zero miles": trip("12:00", trip_distance=0.0),
    "100 miles": trip("12:20", trip_distance=100.0),
    "over 100 miles": trip("12:40", trip_distance=100.01),
    "unknown pickup zone": trip("13:00", pickup_location_id=999),
    "refund without dropoff zone": trip(
        "13:20", dropoff_location_id=None, fare_amount=-5.0
    ),
    "junk year": trip("2009-01-01 00:00"),
    "new year's eve": trip("2023-12-31 23:55"),
    "from nowhere": trip("14:00", pickup_location_id=264),
    "app priced": trip(
        "14:20",
        payment_type=0,
        passenger_count=None,
        tip_amount=0,
        total_amount=11,
        vendor_id=1,
    ),
    "cash to a namesake zone": trip(
        "14:40",
        payment_type=2,
        dropoff_location_id=3,
        tip_amount=0,
        total_amount=11,
        vendor_id=6,
    ),
    "untipped": trip("08:20", tip_amount=0.0, total_amount=11.0),
    "leap day": trip("2024-02-29 08:00", source_month="2024-02"),
}
