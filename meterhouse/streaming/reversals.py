"""Emit exactly one alert for each trip whose charge is reversed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.model.dimensions import read_dimensions
from meterhouse.model.trips import (
    TRIP_KEY,
    collect_pickup_dates,
    per_trip,
    with_trip_columns,
)
from meterhouse.operators.frames import union_labelled
from meterhouse.operators.shares import (
    repartition_by_hash,
    join_repartitioned,
    estimate_partition_count,
)
from meterhouse.quality.billing import charges_and_reversals
from meterhouse.streaming.sightings import DedupStateStore
from meterhouse.warehouse.store import Change
from meterhouse.warehouse.tables import Table

REVERSAL_ALERTS = Table(
    "reversal_alerts",
    {
        "trip_sk": "string",
        "pickup_datetime": "timestamp_ntz",
        "vendor_id": "bigint",
        "refund_amount": "double",
    },
)

_SIDE_STATE = DedupStateStore(
    "reversal_alert_sides",
    ["trip_sk", "side"],
    {"side": "string", **REVERSAL_ALERTS.columns},
)


def raise_reversal_alerts(change: Change, raw: DataFrame) -> None:
    """Append an alert for each charge-reversal pair that this batch completes.

    A reversal is stored in state under the key of its charge, so the two can arrive in any order.
    """
    dimensions = read_dimensions(change)
    days = collect_pickup_dates(raw, dimensions)
    events = repartition_by_hash(
        charges_and_reversals(raw, dimensions),
        TRIP_KEY[:4],
        estimate_partition_count(raw),
    )
    batch_events = with_trip_columns(per_trip(events, also_by=["side"]))
    batch_events = batch_events.withColumnRenamed("total_amount", "refund_amount")
    prior_events = _SIDE_STATE.on(change, days)
    new_events = _SIDE_STATE.record(change, batch_events, days, raw)
    if change.append(
        REVERSAL_ALERTS, _find_new_reversal_pairs(prior_events, new_events)
    ).isEmpty():
        change.revert(REVERSAL_ALERTS, [""])


def _find_new_reversal_pairs(
    prior_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return charges with a matching reversal, where at least one of the two is new.

    Relies on the state store holding at most one charge and one reversal per trip.
    """
    events = union_labelled("seen", {"earlier": prior_events, "now": new_events})
    charges = events.filter("side = 'charge'")
    reversals = events.filter("side = 'reversal'").selectExpr(
        "trip_sk", "seen AS reversal_seen"
    )
    pairs = join_repartitioned(
        charges, reversals, ["trip_sk"], estimate_partition_count(events)
    )
    return pairs.filter("seen = 'now' OR reversal_seen = 'now'")
