"""Shared Parquet writer and its tuning options."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Writes as fast as Snappy, which cannot compress hex keys, and makes the fact table 40% smaller.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Readers split files only at row group boundaries, so a month in one row group would be read by a
# single core. A writer also buffers a full row group in memory for each open file.
# Size statistics add overhead for every value, and Spark never reads them.
_FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.size.statistics.enabled": "false",
}

# These columns are nearly unique, so Parquet's attempt at dictionary encoding is wasted work.
_HIGH_CARDINALITY_SUFFIXES = ("_sk", "_datetime")

# Without this setting, a task sorts all its rows by partition before writing. With it, a task
# sorts its remaining rows only if it encounters more partitions than this limit.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "16"

# Per-session reference count of in-progress writes that rely on the temporary config override.
_ACTIVE_WRITES: Counter[SparkSession] = Counter()
_ACTIVE_WRITES_LOCK = Lock()


def write_parquet(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as Parquet to a new folder. Fails if the folder already exists."""
    plain_columns = [
        column for column in df.columns if column.endswith(_HIGH_CARDINALITY_SUFFIXES)
    ]
    options = {
        f"parquet.enable.dictionary#{column}": "false" for column in plain_columns
    }
    writer = df.write.options(**_COMPRESSION, **_FILE_OPTIONS, **options)
    with _enable_concurrent_writers(df.sparkSession) if partition_by else nullcontext():
        writer.parquet(folder, "errorifexists", partition_by)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent partition writers, unless the session sets its own limit."""
    with _ACTIVE_WRITES_LOCK:
        if (
            override := spark in _ACTIVE_WRITES
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _ACTIVE_WRITES[spark] += 1
    try:
        yield
    finally:
        if override:
            with _ACTIVE_WRITES_LOCK:
                _ACTIVE_WRITES[spark] -= 1
                if not _ACTIVE_WRITES[spark]:
                    del _ACTIVE_WRITES[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)
