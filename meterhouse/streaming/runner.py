"""Stream trip files from a directory and apply each micro-batch to the warehouse exactly once.

Spark's Parquet stream fails on the first file whose column types differ from the declared schema.
The stream is therefore used only for file discovery. Each batch reads its files like a monthly
load: columns are matched by name and cast to the raw schema, and the month comes from the filename.
"""

import json
import posixpath
from collections import defaultdict
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from meterhouse.errors import MissingInput
from meterhouse.plans.steps import loading
from meterhouse.sources.trip_files import SUFFIX, TripFile, read_trip_files
from meterhouse.warehouse.store import Change, Warehouse

# Writes one micro-batch to a `Change`. Its input is the result of the stream's `read` function.
BatchJob = Callable[[Change, Any], None]

# Raise maxFileAge: by default Spark skips files over a week older than the newest one it has seen,
# and a file moved into the directory keeps its original modification time.
_FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{SUFFIX}",
    "maxFileAge": "36500d",
}
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_LAST_BATCH_KEY = "last_batch_of_stream"
_QUERY_ID_KEY = "query_id_of_stream"


class FileStream(NamedTuple):
    """A stream of new file `paths` and a function that reads each batch's trip files."""

    paths: DataFrame
    read: Callable[[list[TripFile]], Any]


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` and `landed_at` time of new Parquet files under `folder`, recursively."""
    reader = spark.readStream.schema(_FILE_LISTING_SCHEMA).options(
        **_FILE_STREAM_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.load(folder, "binaryFile")
    return files_df.select("path", unix_millis("modificationTime").alias("landed_at"))


def read_trip_stream(
    spark: SparkSession, feed_dir: str, files_per_batch: int | None = None
) -> FileStream:
    """Stream the trip files under `feed_dir`. Jobs receive each batch as raw rows."""
    paths = watch_folder(spark, feed_dir, files_per_batch)
    return FileStream(paths, lambda files: read_trip_files(spark, files, relayed=True))


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: FileStream,
    job: BatchJob,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the named stream, or resume it from its checkpoint.

    By default the query processes all available files and stops. With a trigger `interval` such as
    '5 minutes', it keeps running. Spark replays any batch it has not marked complete. The batch ID
    is stored in the warehouse commit, so replays are detected and skipped. Batch IDs are only valid
    for the checkpoint that assigned them, so a missing or replaced checkpoint raises MissingInput.
    """
    checkpoint = f"{warehouse.root}/_streams/{name}"
    notes = warehouse.snapshot().notes
    if (last_batch_id := notes.get(_LAST_BATCH_KEY, {}).get(name)) is not None:
        query_id = _read_query_id(warehouse, checkpoint)
        is_same_query = query_id and query_id == notes.get(_QUERY_ID_KEY, {}).get(
            name, query_id
        )
        if not (
            is_same_query
            and warehouse.files.exists(f"{checkpoint}/offsets/{last_batch_id}")
        ):
            raise MissingInput(
                f"{checkpoint} is gone or replaced, so new batches would be taken for repeats"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with loading(warehouse) as change:
            last_batch_ids = change.notes.setdefault(_LAST_BATCH_KEY, {})
            if batch_id > last_batch_ids.get(name, -1):
                job(change, stream.read(_collect_trip_files(batch_df)))
                last_batch_ids[name] = batch_id
                change.notes.setdefault(_QUERY_ID_KEY, {})[name] = _read_query_id(
                    warehouse, checkpoint
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.paths.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _read_query_id(warehouse: Warehouse, checkpoint: str) -> str | None:
    """Return the streaming query ID from the checkpoint metadata, or None if it is missing."""
    path = f"{checkpoint}/metadata"
    if not warehouse.files.exists(path):
        return None
    return json.loads(warehouse.files.read_text(path))["id"]


def _collect_trip_files(batch_df: DataFrame) -> list[TripFile]:
    """Group a batch's part files into trip files, ordered by modification time."""
    parts = defaultdict(dict)
    for path, landed_at in batch_df.collect():
        folder = posixpath.dirname(path)
        parts[folder if folder.endswith(SUFFIX) else path][path] = landed_at
    ordered = sorted(parts, key=lambda path: (max(parts[path].values()), path))
    return [
        TripFile(posixpath.basename(path), path, (*sorted(parts[path]),))
        for path in ordered
    ]
