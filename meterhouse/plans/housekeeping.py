"""Warehouse maintenance: compact small files and find obsolete data."""

from collections import Counter

from meterhouse.plans.steps import loading
from meterhouse.reports.views import published_version
from meterhouse.warehouse.store import Warehouse

# A partition is worth compacting once this many writes have added to it.
MIN_PARTS_TO_COMPACT = 8


def compact(warehouse: Warehouse, min_parts: int = MIN_PARTS_TO_COMPACT) -> list[str]:
    """Compact fragmented partitions and return the names of the affected tables."""
    compacted = []
    with loading(warehouse) as change:
        for table in change.all_tables():
            part_counts = Counter(part.partition for part in change.parts(table))
            fragmented = [
                partition
                for partition, count in part_counts.items()
                if count >= min_parts
            ]
            if fragmented:
                partition_columns = [table.partition_by] if table.partition_by else []
                rebalanced = change.read(table, fragmented).hint(
                    "rebalance", *partition_columns
                )
                change.replace(table, rebalanced, fragmented)
                compacted.append(table.name)
    return compacted


def find_obsolete_folders(warehouse: Warehouse, keep_versions: int) -> list[str]:
    """Return the data folders not referenced by recent versions or the published reports.

    These contain replaced rows and orphaned output from killed jobs. Folders of jobs that may still
    commit are excluded. Deletion is left to the caller, who must allow for long-running readers.
    """
    latest = warehouse.snapshot()
    recent_versions = range(max(1, latest.version - keep_versions + 1), latest.version)
    retained = [
        latest,
        *map(warehouse.snapshot, {*recent_versions, published_version(latest)}),
    ]
    obsolete = []
    for table in latest.all_tables():
        referenced = {
            part.folder for snapshot in retained for part in snapshot.parts(table)
        }
        obsolete += [
            f"{latest.location(table)}/{part.folder}"
            for part in latest.parts_on_storage(table)
            if part.folder not in referenced and part.version <= latest.version
        ]
    return obsolete
