"""Warehouse layers as lazy, unmaterialized DataFrames over an archive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model.dimensions import Dimensions, build_date_dimension
from meterhouse.model.trips import (
    distinct_trips,
    to_fact,
    to_quarantine,
    to_silver,
    with_fact_names,
)
from meterhouse.sources.archive import Archive
from meterhouse.sources.scratch import materialize
from meterhouse.sources.trip_files import feed_to_raw


class Layers:
    """Supports ad hoc queries directly on an archive, reading only the data each query needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.archive = Archive(spark, data_dir)

    @cached_property
    def dimensions(self) -> Dimensions:
        return Dimensions(
            self.archive.zones(),
            build_date_dimension(self.spark),
            self.archive.read("payment_codes"),
            self.archive.read("vendor_codes"),
        )

    @cached_property
    def raw(self) -> DataFrame:
        """Raw rows from the initial delivery."""
        return feed_to_raw(self.archive.read("trip_feed"))

    @cached_property
    def redelivered(self) -> DataFrame:
        """Raw rows from redelivered files."""
        return feed_to_raw(self.archive.read("trip_redelivery"))

    @cached_property
    def silver(self) -> DataFrame:
        return to_silver(self.raw, self.dimensions)

    @cached_property
    def quarantine(self) -> DataFrame:
        return to_quarantine(self.raw, self.dimensions)

    @cached_property
    def fact(self) -> DataFrame:
        return to_fact(self.silver)

    @cached_property
    def slim_silver(self) -> DataFrame:
        """The silver layer for queries that need only trip timestamps, zones, vendor, total and key."""
        return distinct_trips(self.raw, self.dimensions)

    @cached_property
    def slim_fact(self) -> DataFrame:
        """`slim_silver` with the fact table's column names."""
        return with_fact_names(self.slim_silver)

    def stored_fact(self, *columns: str) -> DataFrame:
        """Materialize the given fact columns (all by default) for jobs that read them repeatedly."""
        return materialize(self.fact.select(*columns or ["*"]), "fact")
