"""Bloom filter checks for trips that may already be loaded, avoiding a full fact table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.model.cleaning import keep_clean
from meterhouse.model.trips import per_trip, trip_sk
from meterhouse.operators.bloom import WORDS, BloomFilter
from meterhouse.warehouse.store import Snapshot, Warehouse
from meterhouse.warehouse.tables import FACT, Table

KEY_FILTER = Table("trip_key_filter", dict.fromkeys(("block", *WORDS), "bigint"))

_BLOCK_COUNT_KEY = "trip_key_filter_blocks"


def write_key_filter(
    warehouse: Warehouse, fact: DataFrame | None = None, capacity: int | None = None
) -> None:
    """Rebuild the stored Bloom filter from the keys of `fact` (default: the stored fact table).

    The filter is sized for up to `capacity` keys. If omitted, the fact rows are counted first.
    """
    with warehouse.change() as change:
        fact = change.read(FACT) if fact is None else fact
        key_filter = BloomFilter.build(fact, "trip_sk", capacity or fact.count())
        change.replace(KEY_FILTER, key_filter.blocks)
        change.notes[_BLOCK_COUNT_KEY] = key_filter.block_count


def flag_maybe_loaded(snapshot: Snapshot, raw: DataFrame) -> DataFrame:
    """Flag each clean trip in a delivery with `maybe_loaded`. False means definitely new.

    Fact rows written after the stored filter are covered by a second filter built on the fly, so
    a stale filter slows the check down but never causes false negatives.
    """
    snapshot.require(KEY_FILTER)
    key_filter = BloomFilter(
        snapshot.read(KEY_FILTER), snapshot.notes[_BLOCK_COUNT_KEY]
    )
    trips = per_trip(keep_clean(raw), F.min("source_month").alias("source_month"))
    trip_keys = trips.select(trip_sk().alias("trip_sk"), "source_month")
    flagged = key_filter.flag_members(trip_keys, "trip_sk", "maybe_loaded")

    (filter_part,) = snapshot.parts(KEY_FILTER)
    if newer_parts := [
        part for part in snapshot.parts(FACT) if part.version > filter_part.version
    ]:
        recent_facts = snapshot.read_parts(FACT, newer_parts)
        recent_filter = BloomFilter.build(recent_facts, "trip_sk", recent_facts.count())
        flagged = recent_filter.flag_members(flagged, "trip_sk", "recent").selectExpr(
            "trip_sk", "source_month", "maybe_loaded OR recent AS maybe_loaded"
        )
    return flagged
