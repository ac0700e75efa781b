"""Schemas, partitioning and constraints of the eight core tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `columns` maps names to SQL types; `partition_by` is a string column."""

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    primary_key: str | None = None
    not_null: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in self.columns.items()
            )
        )


RAW = Table(
    "raw_yellow_trips",
    {
        "source_month": "string",
        "vendor_id": "bigint",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "passenger_count": "double",
        "trip_distance": "double",
        "pickup_location_id": "bigint",
        "dropoff_location_id": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
    },
    partition_by="source_month",
)

SILVER = Table(
    "silver_trips",
    {
        **RAW.columns,
        "trip_minutes": "bigint",
        "pickup_date": "date",
        "pickup_hour": "bigint",
        "trip_sk": "string",
    },
    partition_by="source_month",
)

QUARANTINE = Table(
    "quarantine_trips",
    {
        **RAW.columns,
        "pickup_issue": "string",
        "dropoff_issue": "string",
        "date_issue": "string",
    },
    partition_by="source_month",
)

FACT = Table(
    "fact_trip",
    {
        "trip_sk": "string",
        "source_month": "string",
        "pickup_date_key": "date",
        "pickup_zone_key": "bigint",
        "dropoff_zone_key": "bigint",
        "payment_type_key": "bigint",
        "vendor_key": "bigint",
        "pickup_hour": "bigint",
        "passenger_count": "double",
        "trip_distance": "double",
        "trip_minutes": "bigint",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
    },
    partition_by="source_month",
)

DIM_ZONE = Table(
    "dim_zone",
    {
        "location_id": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
    primary_key="location_id",
    not_null=("borough",),
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "date",
        "year": "smallint",
        "quarter": "tinyint",
        "month": "tinyint",
        "month_name": "string",
        "day_of_month": "tinyint",
        "iso_week": "tinyint",
        "day_of_week": "tinyint",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    primary_key="date_key",
)

DIM_PAYMENT_TYPE = Table(
    "dim_payment_type",
    {
        "payment_type_key": "bigint",
        "payment_type_name": "string",
        "is_metered": "boolean",
        "records_tip": "boolean",
    },
    primary_key="payment_type_key",
    not_null=("payment_type_name", "is_metered", "records_tip"),
)

DIM_VENDOR = Table(
    "dim_vendor",
    {"vendor_key": "bigint", "vendor_name": "string"},
    primary_key="vendor_key",
    not_null=("vendor_name",),
)

TRIP_TABLES = (RAW, SILVER, QUARANTINE, FACT)
DIMENSION_TABLES = (DIM_ZONE, DIM_DATE, DIM_PAYMENT_TYPE, DIM_VENDOR)
