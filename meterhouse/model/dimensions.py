"""The four conformed dimensions: zone, date, payment type and vendor."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    struct,
    weekday,
    weekofyear,
    year,
)

from meterhouse.functions.wallclock import day_of_week
from meterhouse.operators.joins import look_up
from meterhouse.session import run_concurrently
from meterhouse.warehouse.constraints import enforce_constraints
from meterhouse.warehouse.store import Change, Snapshot
from meterhouse.warehouse.tables import (
    DIM_DATE,
    DIM_PAYMENT_TYPE,
    DIM_VENDOR,
    DIMENSION_TABLES,
    Table,
)

# Default date dimension range. Trips that start outside the dimension's range are quarantined.
FIRST_DAY = date(2023, 12, 1)
LAST_DAY = date(2024, 12, 31)

# Borough values of placeholder zones, which join normally but are not real locations.
PLACEHOLDER_LOCATIONS = ("N/A", "Unknown")

# All payment codes of the yellow taxi feed: key, name, is_metered, records_tip.
PAYMENT_TYPES = (
    (0, "Flex Fare", False, False),
    (1, "Credit card", True, True),
    (2, "Cash", True, False),
    (3, "No charge", True, False),
    (4, "Dispute", True, False),
    (5, "Unknown", True, False),
    (6, "Voided trip", True, False),
)

# All meter vendors of the yellow taxi feed: key, name.
VENDORS = (
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
)


class Dimensions(NamedTuple):
    """The four dimension DataFrames, each matching its table schema."""

    zone: DataFrame
    date: DataFrame
    payment_type: DataFrame
    vendor: DataFrame

    def by_table(self) -> dict[Table, DataFrame]:
        return dict(zip(DIMENSION_TABLES, self))

    def zone_as(self, role: str) -> DataFrame:
        """Alias zones for the 'pickup' or 'dropoff' role to match fact keys like `pickup_zone_key`."""
        return self.zone.selectExpr(
            f"location_id AS {role}_zone_key",
            f"borough AS {role}_borough",
            f"zone AS {role}_zone",
            f"service_zone AS {role}_service_zone",
        )

    def with_both_zones(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join pickup and dropoff zone attributes onto `df`, which must have both zone keys."""
        for role in ("pickup", "dropoff"):
            df = look_up(df, self.zone_as(role), f"{role}_zone_key", how)
        return df

    def places(self) -> DataFrame:
        """Return the zone dimension without placeholder zones."""
        return self.zone.filter(~col("borough").isin(*PLACEHOLDER_LOCATIONS))

    def with_borough(
        self, df: DataFrame, zone_key: str = "pickup_zone_key"
    ) -> DataFrame:
        """Add `borough` by joining to the zone dimension on `zone_key`."""
        boroughs_df = self.zone.selectExpr(f"location_id AS {zone_key}", "borough")
        return look_up(df, boroughs_df, zone_key)


def build_date_dimension(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day in the inclusive date range, including days with no trips."""
    date_key = col("date_key")
    dates_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        date_add(lit(start_date.isoformat()), col("id").cast("int")).alias("date_key")
    )
    attributes = {
        "year": year(date_key),
        "quarter": quarter(date_key),
        "month": month(date_key),
        "month_name": date_format(date_key, "MMMM"),
        "day_of_month": dayofmonth(date_key),
        "iso_week": weekofyear(date_key),
        "day_of_week": day_of_week(date_key),
        "day_name": date_format(date_key, "EEEE"),
        "is_weekend": weekday(date_key) >= 5,
    }
    return DIM_DATE.conform(dates_df.withColumns(attributes))


def load_payment_types(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load payment codes from Parquet, or use the built-in codes if no path is given."""
    return _load_code_table(spark, DIM_PAYMENT_TYPE, PAYMENT_TYPES, path)


def load_vendors(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load vendor codes from Parquet, or use the built-in codes if no path is given."""
    return _load_code_table(spark, DIM_VENDOR, VENDORS, path)


def write_dimensions(change: Change, dimensions: Dimensions) -> None:
    """Overwrite the dimension tables. A constraint violation raises and aborts the change."""
    tables = dimensions.by_table()
    run_concurrently(
        change.spark,
        partial(enforce_constraints, tables),
        *(partial(change.replace, table, df) for table, df in tables.items()),
    )


def read_dimensions(snapshot: Snapshot) -> Dimensions:
    """Read the dimension tables. They must exist, or a load would quarantine every trip."""
    snapshot.require(*DIMENSION_TABLES)
    return Dimensions(*(snapshot.read(table) for table in DIMENSION_TABLES))


def _load_code_table(
    spark: SparkSession, table: Table, seed_rows: tuple, path: str | None
) -> DataFrame:
    if path:
        return table.conform(spark.read.parquet(path))
    seed_array = array(*(struct(*map(lit, row)) for row in seed_rows))
    return table.conform(spark.tvf.inline(seed_array).toDF(*table.columns))
