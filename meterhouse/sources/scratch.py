"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import MissingInput
from meterhouse.sources.filesystem import FileSystem, escape_glob
from meterhouse.sources.parquet import write_parquet


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = f"{_shared_root(spark).rstrip('/')}/meterhouse-{label}-{uuid4().hex}"
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    fs.discard_at_exit(folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates lineage and gives Spark accurate size statistics, so a later join broadcasts
    the result if it is under `spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise MissingInput(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"
