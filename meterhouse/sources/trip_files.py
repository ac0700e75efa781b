"""List and read the monthly trip files in a landing folder.

A trip file is an entry named `*.parquet`: either a single Parquet file or, for large months, a
folder of part files with the same schema. Its source month comes from its name, never its content.
"""

import posixpath
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from meterhouse.errors import MissingInput
from meterhouse.functions.months import extract_month, month_in_name
from meterhouse.operators.frames import empty_frame, union_all
from meterhouse.session import run_concurrently
from meterhouse.sources.filesystem import FileSystem, escape_glob
from meterhouse.warehouse.tables import RAW

SUFFIX = ".parquet"

# Maps raw table columns to their names in the source files, where the two differ.
SOURCE_COLUMN_NAMES = {
    "vendor_id": "vendorid",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}

# The current schema of vendor trip files.
CURRENT_SCHEMA = """
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint,
    fare_amount double, surcharge_amount double, tip_amount double, tolls_amount double,
    total_amount double, meter_note string
"""


@dataclass(frozen=True)
class TripFile:
    """A source trip file, optionally restricted to the part files listed in `parts`."""

    name: str
    path: str
    parts: tuple[str, ...] = ()

    @property
    def month(self) -> str:
        """The month label in the file name, or '' if there is none."""
        return month_in_name(self.name)

    @property
    def paths_to_read(self) -> list[str]:
        return [escape_glob(path) for path in self.parts or [self.path]]


def list_trip_files(spark: SparkSession, landing: str) -> list[TripFile]:
    """List the trip files directly in a folder, or matching a glob such as `<folder>/yellow_*`."""
    folder, pattern = posixpath.split(landing)
    if "*" not in pattern:
        folder, pattern = landing, "*"
    return [
        TripFile(entry.name, entry.path)
        for entry in FileSystem(spark, landing).entries(folder or ".")
        if entry.name.endswith(SUFFIX) and fnmatchcase(entry.name, pattern)
    ]


def require_trip_files(spark: SparkSession, landing: str | None) -> list[TripFile]:
    """List trip files, raising if there are none so a mistyped path cannot cause an empty load."""
    files = list_trip_files(spark, landing) if landing else []
    if not files:
        raise MissingInput(f"no trip files in the landing folder ({landing})")
    return files


def fingerprint(spark: SparkSession, files: Sequence[TripFile]) -> str:
    """Hash the files' names, sizes and modification times to detect redelivered files."""
    part_metadata = [
        (file.name, part.name, part.size, part.modified_ms)
        for file in files
        for part in FileSystem(spark, file.path).entries(file.path)
    ]
    return sha256(repr(part_metadata).encode()).hexdigest()


def read_trip_files(
    spark: SparkSession, files: Sequence[TripFile], relayed: bool = False
) -> DataFrame:
    """Read trip files with possibly different schemas and conform all rows to the raw schema.

    Spark cannot merge Parquet schemas with conflicting column types, so files are grouped by
    schema and each group is conformed before the union. Files are also grouped by month, which
    makes `source_month` a literal per scan instead of a regex match on every row.

    If `relayed` is set, rows may carry their original file name in a `source_file` column, which
    takes precedence over the name of the file being read.
    """

    def read_group(month: str, schema: StructType, paths: list[str]) -> DataFrame:
        source_month = lit(month)
        if relayed and "source_file" in map(str.lower, schema.names):
            source_month = coalesce(extract_month(col("source_file")), source_month)
        return to_raw(spark.read.schema(schema).parquet(*paths), source_month)

    schemas = run_concurrently(
        spark, *(partial(_read_file_schema, spark, file) for file in files)
    )
    groups = defaultdict(list)
    for file, schema in zip(files, schemas):
        groups[file.month, schema] += file.paths_to_read
    dfs = [
        read_group(month, schema, paths) for (month, schema), paths in groups.items()
    ]
    return union_all(dfs) if dfs else empty_frame(spark, RAW.columns)


def read_source_rows(spark: SparkSession, files: Sequence[TripFile]) -> DataFrame:
    """Read files with all their source columns, lowercasing the names and adding `source_file`."""

    def read_file(file: TripFile) -> DataFrame:
        df = spark.read.schema(_read_file_schema(spark, file)).parquet(
            *file.paths_to_read
        )
        return df.toDF(*map(str.lower, df.columns)).withColumn(
            "source_file", lit(file.name)
        )

    expected_columns = dict(field.split() for field in CURRENT_SCHEMA.split(","))
    dfs = run_concurrently(spark, *(partial(read_file, file) for file in files))
    return union_all([empty_frame(spark, expected_columns), *dfs])


def to_raw(source_df: DataFrame, source_month: Column) -> DataFrame:
    """Conform source rows to the raw table schema without filtering or cleaning them.

    Column names match case-insensitively. Missing columns become null and unknown ones are dropped.
    """
    source_columns = {name.lower(): f"`{name}`" for name in source_df.columns}
    source_columns["source_month"] = "source_month"
    select_exprs = (
        f"{source_columns.get(SOURCE_COLUMN_NAMES.get(column, column), 'NULL')} AS {column}"
        for column in RAW.columns
    )
    return RAW.conform(
        source_df.withColumn("source_month", source_month).selectExpr(*select_exprs)
    )


def feed_to_raw(feed: DataFrame) -> DataFrame:
    """Apply `to_raw`, deriving the source month from each row's `source_file` column."""
    return to_raw(feed, extract_month(col("source_file")))


def _read_file_schema(spark: SparkSession, file: TripFile) -> StructType:
    """Return a file's schema with UTC timestamps typed as NTZ to avoid time zone conversion."""

    def to_ntz(field: StructField) -> StructField:
        is_tz_aware = field.dataType == TimestampType()
        return StructField(field.name, TimestampNTZType()) if is_tz_aware else field

    return StructType(
        list(map(to_ntz, spark.read.parquet(file.paths_to_read[0]).schema))
    )
