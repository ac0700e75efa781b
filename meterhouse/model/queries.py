"""Build one warehouse layer from an archive and return the stored result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterhouse.model.cleaning import REJECTED, rejected_rows
from meterhouse.model.dimensions import write_dimensions, read_dimensions
from meterhouse.model.layers import Layers
from meterhouse.model.trips import to_fact
from meterhouse.operators.frames import union_all
from meterhouse.sources.archive import Archive
from meterhouse.sources.trip_files import list_trip_files, read_trip_files
from meterhouse.warehouse.tables import FACT, QUARANTINE, RAW, SILVER, Table


def _select_dimension_members(
    table: Table, df: DataFrame, name_col: str, group: Column, flag: Column
) -> DataFrame:
    return df.select(
        lit(table.name).alias("dimension"),
        col(table.primary_key).cast("string").alias("member_key"),
        col(name_col).alias("member_name"),
        group.cast("string").alias("member_group"),
        flag.cast("boolean").alias("flag"),
    )
