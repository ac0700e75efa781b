"""Access to archives: folders of Parquet tables containing past deliveries and their lookups.

Each trip table is one delivery, with the name of the original file in `source_file`.
"""

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from meterhouse.session import run_concurrently
from meterhouse.sources.filesystem import Entry, FileSystem
from meterhouse.sources.parquet import write_parquet
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.trip_files import CURRENT_SCHEMA, SUFFIX

FEED_SCHEMA = f"source_file string, {CURRENT_SCHEMA}"
_ZONE_SCHEMA = (
    "locationid bigint, borough string, zone_name string, service_zone string"
)

# Schemas of unlisted tables, such as deliveries in a legacy format, are inferred from their files.
_SCHEMAS = {
    "trip_feed": FEED_SCHEMA,
    "trip_redelivery": FEED_SCHEMA,
    "zone_lookup": _ZONE_SCHEMA,
    "zone_lookup_next": _ZONE_SCHEMA,
    "zone_csv_lines": "line_id bigint, file_name string, line_text string",
    "payment_codes": (
        "payment_type_key bigint, payment_type_name string, is_metered boolean, records_tip boolean"
    ),
    "vendor_codes": "vendor_key bigint, vendor_name string",
}


class Archive:
    """Reads archive tables and restores archived deliveries as monthly files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(self.path(table), "parquet", _SCHEMAS.get(table))

    def zones(self, table: str = "zone_lookup") -> DataFrame:
        """Read a version of the zone lookup, renaming its columns to match the zone dimension."""
        return self.read(table).withColumnsRenamed(
            {"locationid": "location_id", "zone_name": "zone"}
        )

    def restore(self, *deliveries: str, fallback: str | None = None) -> str:
        """Restore the deliveries' original files to a new landing folder and return its path.

        Each file is written as a folder of part files, so no month has to go through a single
        task. Files from the `fallback` delivery are added only if no other delivery has a file
        with the same name.
        """
        staging_dir = create_scratch_folder(self.spark, "delivery")
        landing = f"{staging_dir}/landing"
        fs = FileSystem(self.spark, staging_dir)
        fs.make_folder(landing)

        def stage_files(delivery: str) -> list[Entry]:
            write_parquet(
                self.read(delivery), f"{staging_dir}/{delivery}", "source_file"
            )
            return fs.entries(f"{staging_dir}/{delivery}")

        tables = [*deliveries, fallback] if fallback else deliveries
        staged = run_concurrently(
            self.spark, *(partial(stage_files, table) for table in tables)
        )
        if fallback:
            existing_names = {
                entry.name for entries in staged[:-1] for entry in entries
            }
            staged[-1] = [
                entry for entry in staged[-1] if entry.name not in existing_names
            ]
        for entries in staged:
            for entry in entries:
                name = _sanitize_file_name(unquote(entry.name.partition("=")[2]))
                while fs.exists(f"{landing}/{name}"):
                    name = f"another_{name}"
                fs.move(entry.path, f"{landing}/{name}")
        return landing


def _sanitize_file_name(source_file: str) -> str:
    """Return a portable, non-hidden `*.parquet` file name that preserves the month label."""
    name = re.sub(r"[^A-Za-z0-9.-]", "_", source_file).removesuffix(SUFFIX).lstrip("._")
    return f"{name or 'unnamed'}{SUFFIX}"
