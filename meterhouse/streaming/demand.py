"""Streaming demand metrics: sliding windows per borough and pickup sessions (busy spells) per zone.

Both use only trip key columns, so deduplication can keep whichever duplicate arrives first.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, sequence

from meterhouse.functions.months import date_to_month_label
from meterhouse.functions.wallclock import MINUTE, from_units, to_units
from meterhouse.model.dimensions import read_dimensions
from meterhouse.model.trips import collect_pickup_dates, distinct_trips
from meterhouse.operators.frames import roll_up_sums, union_all
from meterhouse.operators.intervals import merge_intervals
from meterhouse.streaming.sightings import DedupStateStore, months_of
from meterhouse.warehouse.store import Change
from meterhouse.warehouse.tables import SILVER, Table

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

# A gap longer than this between consecutive pickups starts a new session.
SESSION_GAP_MINUTES = 15

_SUMS = {"trips": "bigint", "revenue": "double"}

DEMAND_WINDOWS = Table(
    "borough_demand_windows",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "borough": "string",
        **_SUMS,
        "start_month": "string",
    },
    partition_by="start_month",
)

BUSY_SESSIONS = Table(
    "zone_busy_spells",
    {
        "pickup_location_id": "bigint",
        "first_pickup": "timestamp_ntz",
        "last_pickup": "timestamp_ntz",
        **_SUMS,
        "end_month": "string",
    },
    partition_by="end_month",
)


def update_demand_windows(change: Change, raw: DataFrame) -> None:
    """Add a batch's new trips to every sliding window that contains their pickup time.

    Trips are pre-aggregated per slide interval, so only the aggregates are exploded into windows.
    """
    trips, days = _new_trips(change, raw, DEMAND_WINDOWS)
    slide = timedelta(minutes=SLIDE_MINUTES)
    duration = timedelta(minutes=WINDOW_MINUTES)
    slide_number = to_units(col("pickup_datetime"), SLIDE_MINUTES * MINUTE)
    latest_start = from_units(col("slide_number"), SLIDE_MINUTES * MINUTE)
    window_starts = sequence(
        latest_start - lit(duration - slide), latest_start, lit(slide)
    )
    increments = (
        read_dimensions(change)
        .with_borough(trips, "pickup_location_id")
        .groupBy("borough", slide_number.alias("slide_number"))
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("window_start", explode(window_starts))
    )
    months = months_of([*days, *(day - timedelta(days=1) for day in days)])
    combined = union_all([change.read(DEMAND_WINDOWS, months), increments])
    start = col("window_start")
    windows = roll_up_sums(
        combined, ["window_start", "borough"], list(_SUMS)
    ).withColumns(
        {"window_end": start + lit(duration), "start_month": date_to_month_label(start)}
    )
    change.replace(DEMAND_WINDOWS, windows, months)


def update_busy_spells(change: Change, raw: DataFrame) -> None:
    """Sessionize a batch's new trips by pickup zone, creating, extending or merging sessions.

    Sessions are partitioned by end month. The only partitions rewritten are the batch's own
    months and those containing a session within the session gap of a new trip.
    """
    trips, days = _new_trips(change, raw, BUSY_SESSIONS)
    if not days:
        return
    pickup = col("pickup_datetime")
    time_bucket = to_units(pickup, SESSION_GAP_MINUTES * MINUTE).alias("stretch")
    new_sessions = trips.groupBy("pickup_location_id", time_bucket).agg(
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
    )
    months = months_of(days) | _find_adjacent_session_months(change, new_sessions, days)
    sessions = merge_intervals(
        union_all([change.read(BUSY_SESSIONS, months), new_sessions]),
        ["pickup_location_id"],
        "first_pickup",
        "last_pickup",
        timedelta(minutes=SESSION_GAP_MINUTES),
        list(_SUMS),
    )
    change.replace(
        BUSY_SESSIONS,
        sessions.withColumn("end_month", date_to_month_label(col("last_pickup"))),
        months,
    )


def _find_adjacent_session_months(
    change: Change, new_sessions: DataFrame, days: list[date]
) -> set[str]:
    """Return the end months of stored sessions within the session gap of a new session.

    The batch's own months are excluded. Sessions are joined on zone and day.
    """
    (min_month,) = months_of([days[0] - timedelta(days=1)])
    other_months = {
        m for m in change.partitions(BUSY_SESSIONS) if m >= min_month
    } - months_of(days)
    gap = lit(timedelta(minutes=SESSION_GAP_MINUTES))
    padded_sessions = change.read(BUSY_SESSIONS, other_months).select(
        "pickup_location_id",
        "end_month",
        (col("first_pickup") - gap).alias("since"),
        (col("last_pickup") + gap).alias("until"),
    )
    first_day = greatest(col("since").cast("date"), lit(days[0]))
    last_day = least(col("until").cast("date"), lit(days[-1]))
    new_sessions_with_day = new_sessions.withColumn(
        "day", col("first_pickup").cast("date")
    )
    adjacent_sessions = (
        padded_sessions.filter(first_day <= last_day)
        .withColumn("day", explode(sequence(first_day, last_day)))
        .join(new_sessions_with_day, ["pickup_location_id", "day"])
        .filter("first_pickup <= until AND last_pickup >= since")
    )
    return {
        month for (month,) in adjacent_sessions.select("end_month").distinct().collect()
    }


def _new_trips(
    change: Change, raw: DataFrame, target: Table
) -> tuple[DataFrame, list[date]]:
    """Record and return the trips not yet counted in `target`, with their possible pickup dates."""
    columns = ("trip_sk", "pickup_location_id", "pickup_datetime", "total_amount")
    state = DedupStateStore(
        f"{target.name}_trips", ["trip_sk"], {c: SILVER.columns[c] for c in columns}
    )
    dimensions = read_dimensions(change)
    days = collect_pickup_dates(raw, dimensions)
    return state.record(change, distinct_trips(raw, dimensions), days, raw), days
