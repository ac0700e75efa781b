"""Streaming ingestion of monthly files, either overwriting months or merging into existing data."""

import logging
import posixpath

from pyspark.sql import SparkSession

from meterhouse.functions.months import is_valid_month
from meterhouse.plans.merge import add_raw_rows
from meterhouse.plans.steps import MONTH_LINEAGE_KEY, write_months
from meterhouse.sources.trip_files import TripFile, read_trip_files
from meterhouse.streaming.runner import FileStream, watch_folder
from meterhouse.warehouse.store import Change

log = logging.getLogger(__name__)

# Key in the commit notes that lists files skipped because their name has no valid month.
SKIPPED_FILES = "skipped_files"


def read_landing_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> FileStream:
    """Stream trip files from a landing folder. Jobs receive each batch's files in arrival order."""
    return FileStream(watch_folder(spark, landing, files_per_batch), list)


def load_landed_months(change: Change, landed: list[TripFile]) -> None:
    """Overwrite each month in the batch with the latest delivery of that month.

    The landing folder has one subfolder per delivery, `<delivery>/<trip file>`, because a file
    stream never reprocesses a path and a redelivered file has the same name as the original. A
    delivery must be moved into place atomically so that all its files arrive in one batch.
    """
    files = _filter_valid_month_files(change, landed)
    lineage = {file.month: _delivery_name(file) for file in files}
    if latest_files := [
        file for file in files if lineage[file.month] == _delivery_name(file)
    ]:
        write_months(change, read_trip_files(change.spark, latest_files), lineage)
        change.notes.setdefault(MONTH_LINEAGE_KEY, {}).update(lineage)


def ingest_files(change: Change, landed: list[TripFile]) -> None:
    """Load a batch's files into all four trip tables, deduplicating against earlier files."""
    if files := _filter_valid_month_files(change, landed):
        add_raw_rows(change, read_trip_files(change.spark, files))


def _filter_valid_month_files(change: Change, files: list[TripFile]) -> list[TripFile]:
    for file in files:
        if not is_valid_month(file.month):
            log.warning("skipped %s: its name holds no valid month", file.path)
            change.notes.setdefault(SKIPPED_FILES, []).append(
                f"{_delivery_name(file)}/{file.name}"
            )
    return [file for file in files if is_valid_month(file.month)]


def _delivery_name(file: TripFile) -> str:
    return posixpath.basename(posixpath.dirname(file.path))
