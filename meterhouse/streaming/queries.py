"""Replay an archive as a stream, with stops and restarts, and return the stored results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.model.dimensions import write_dimensions
from meterhouse.model.layers import Layers
from meterhouse.operators.frames import union_labelled
from meterhouse.plans.steps import MONTH_LINEAGE_KEY, month_totals
from meterhouse.reports.daily_table import DAILY_REPORT
from meterhouse.session import run_concurrently
from meterhouse.sources.archive import Archive
from meterhouse.sources.filesystem import Entry, FileSystem
from meterhouse.sources.parquet import write_parquet
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.streaming import demand, facts, landing, reversals, routing
from meterhouse.streaming.runner import BatchJob, read_trip_stream, start_stream
from meterhouse.warehouse.tables import FACT

# The feed's files are delivered in this many rounds, and the stream is stopped after each.
WAVES = 3


def _feed_files(spark: SparkSession, data_dir: str) -> list[Entry]:
    """Stage the first delivery unchanged, partitioned by source file, and list the partitions."""
    folder = f"{create_scratch_folder(spark, 'outbox')}/files"
    feed = Archive(spark, data_dir).read("trip_feed")
    write_parquet(feed.withColumn("file", col("source_file")), folder, "file")
    return FileSystem(spark, folder).entries(folder)
