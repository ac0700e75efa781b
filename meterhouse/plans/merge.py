"""Upsert trips into the fact table by surrogate key, instead of overwriting whole months."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)

from meterhouse.functions.keys import key_to_bytes, key_to_hex, nulls_last_key
from meterhouse.functions.wallclock import isin_dates
from meterhouse.model.dimensions import read_dimensions
from meterhouse.model.trips import (
    DEDUP_ORDER,
    FACT_KEYS,
    filter_to_matching_dates,
    to_partitioned_silver,
    to_fact,
    to_quarantine,
    with_fact_names,
)
from meterhouse.operators.frames import union_all
from meterhouse.operators.shares import (
    repartition_by_range,
    join_repartitioned,
    estimate_partition_count,
)
from meterhouse.plans.steps import clear_month_lineage, loading
from meterhouse.warehouse.store import Change, Warehouse
from meterhouse.warehouse.tables import FACT, QUARANTINE, RAW, SILVER, Table

# Stored trips matched by the latest merge, with the files that held the new and stored rows.
MERGE_MATCHES = Table(
    "last_merge_matches",
    {
        "trip_sk": "string",
        "pickup_date_key": "date",
        "updated": "boolean",
        "new_file": "string",
        "stored_file": "string",
    },
)

# Broadcast up to this many delete keys to avoid shuffling the files being rewritten.
MAX_BROADCAST_DELETES = 50_000

# Two facts with the same key can differ only in these columns; the key determines the rest.
_COMPARED_COLUMNS = tuple(FACT_KEYS.get(column, column) for column in DEDUP_ORDER)

_DATE_COLUMN = FACT_KEYS["pickup_date"]

# Takes the arriving and stored rows as comparable values; returns whether to replace the stored row.
MergePolicy = Callable[[Column, Column], Column]


def latest_wins(arriving: Column, stored: Column) -> Column:
    """Replace the stored row whenever the arriving row differs. Used for corrections."""
    return arriving != stored


def preferred_wins(arriving: Column, stored: Column) -> Column:
    """Keep the row that deduplication in a full build would keep. Used for unordered feeds."""
    return arriving < stored


def upsert_trips(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Upsert corrected and new trips into the fact table, skipping rows without a source month.

    Returns each trip's `trip_sk` and `action`: 'inserted', 'updated' or 'unchanged'. Only the fact
    table changes, so a later month reload or full refresh reverts the upsert.
    """
    with loading(warehouse) as change:
        arriving = merge_trips(
            change, raw.filter(col("source_month") != ""), latest_wins
        )
    action = when(bool_or("updated"), "updated").otherwise("unchanged")
    matched = change.read(MERGE_MATCHES).groupBy("trip_sk").agg(action.alias("action"))
    return (
        arriving.select("trip_sk")
        .join(matched, "trip_sk", "left")
        .fillna("inserted", ["action"])
    )


def merge_trips(change: Change, raw: DataFrame, policy: MergePolicy) -> DataFrame:
    """Transform raw rows into facts, merge them into the fact table and return them."""
    facts = to_fact(to_partitioned_silver(raw, read_dimensions(change)))
    return _merge(change, FACT, facts, policy)


def add_raw_rows(change: Change, raw: DataFrame) -> None:
    """Append rows to raw and update the other three trip tables to match a full build."""
    stored_parts = set(change.parts(RAW))
    dimensions = read_dimensions(change)
    appended = change.append(RAW, raw)
    clear_month_lineage(
        change, {part.partition for part in set(change.parts(RAW)) - stored_parts}
    )
    change.append(QUARANTINE, to_quarantine(appended, dimensions))
    trips = _merge(
        change, SILVER, to_partitioned_silver(appended, dimensions), preferred_wins
    )
    _merge(change, FACT, to_fact(trips), preferred_wins)


def _merge(
    change: Change, table: Table, trips: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Merge trips into the silver or fact table by key and return the arriving rows.

    All trips are appended first. The few that match a stored trip are then identified, and only
    files containing a superseded row are rewritten. A batch of new trips is therefore written only
    once, and a single correction rewrites one file regardless of the size of its month.
    """
    stored_parts = change.parts(table)
    arriving = change.append(table, trips)
    new_parts = sorted(set(change.parts(table)).difference(stored_parts))
    change.unlist(MERGE_MATCHES, change.parts(MERGE_MATCHES))
    if stored_parts and new_parts:
        sides = (
            with_fact_names(change.read_parts(table, p))
            for p in (new_parts, stored_parts)
        )
        matches = change.append(MERGE_MATCHES, _match_stored_trips(*sides, policy))
        _delete_rows(change, table, _find_rows_to_delete(matches, policy))
    return arriving


def _match_stored_trips(
    arriving: DataFrame, stored: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Return a `MERGE_MATCHES` row for each stored trip whose key matches an arriving trip."""
    may_match = _key_overlap_filter(
        arriving, filter_to_matching_dates(stored, arriving)
    )
    join_keys = ["key", _DATE_COLUMN]

    def select_candidates(facts: DataFrame, side: str) -> DataFrame:
        columns = (
            key_to_bytes("trip_sk"),
            _DATE_COLUMN,
            nulls_last_key(*_COMPARED_COLUMNS),
            "file_id",
        )
        return (
            facts.filter(may_match)
            .select(*columns)
            .toDF(*join_keys, f"{side}_copy", f"{side}_file")
        )

    sides = select_candidates(arriving, "new"), select_candidates(stored, "stored")
    return (
        join_repartitioned(*sides, join_keys, estimate_partition_count(*sides))
        .withColumn("trip_sk", key_to_hex("key"))
        .withColumn("updated", policy(col("new_copy"), col("stored_copy")))
    )


def _key_overlap_filter(arriving: DataFrame, stored: DataFrame) -> Column:
    """Build a filter for the files and dates with overlapping keys, shuffling only key hashes."""
    key_hash = xxhash64("trip_sk").alias("digest")
    new_hashes = arriving.select(key_hash, _DATE_COLUMN, col("file_id").alias("new"))
    stored_hashes = stored.select(key_hash, col("file_id").alias("stored"))
    matches = join_repartitioned(
        new_hashes,
        stored_hashes,
        ["digest"],
        estimate_partition_count(new_hashes, stored_hashes),
    )
    file_dates = (
        matches.select(explode(array("new", "stored")), _DATE_COLUMN)
        .distinct()
        .collect()
    )
    file_ids = {file_id for file_id, _ in file_dates}
    days = {day for _, day in file_dates}
    return col("file_id").isin(file_ids) & isin_dates(_DATE_COLUMN, days)


def _find_rows_to_delete(matches: DataFrame, policy: MergePolicy) -> DataFrame:
    """Return the key, date and `file_id` of the row to delete for each `MERGE_MATCHES` row."""
    delete_stored = col("updated")
    if policy is latest_wins:
        # Unchanged pairs are equal, so delete the stored row if its file is being rewritten anyway.
        rewritten_files = (
            matches.filter("updated").select("stored_file").distinct().collect()
        )
        delete_stored = col("stored_file").isin(
            [file_id for (file_id,) in rewritten_files]
        )
    file_id = when(delete_stored, col("stored_file")).otherwise(col("new_file"))
    return matches.select("trip_sk", _DATE_COLUMN, file_id.alias("file_id"))


def _delete_rows(change: Change, table: Table, deletes: DataFrame) -> None:
    """Rewrite the affected files without the `deletes` rows, keeping them clustered by date."""
    date_column = "pickup_date" if table is SILVER else _DATE_COLUMN
    deletes = deletes.withColumnRenamed(_DATE_COLUMN, date_column)
    if not (deletes_per_file := dict(deletes.groupBy("file_id").count().collect())):
        return
    file_rows = change.retire(table, deletes_per_file)
    if sum(deletes_per_file.values()) <= MAX_BROADCAST_DELETES:
        retained = file_rows.join(broadcast(deletes), deletes.columns, "left_anti")
    else:
        flagged = union_all([file_rows, deletes.withColumn("lost", lit(True))])
        retained = (
            repartition_by_range(
                flagged, [date_column, "trip_sk"], estimate_partition_count(flagged)
            )
            .withColumn(
                "lost", F.max("lost").over(Window.partitionBy(*deletes.columns))
            )
            .filter(isnull("lost"))
        )
    change.append(table, retained)
