"""Generate a synthetic test archive covering the edge cases its schemas allow.

Values are sampled from short lists so that ties, duplicates and boundary values are common. One
trip makes up a third of the feed, files are misnamed or missing, and the CSV drafts are
deliberately malformed.
"""

import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from meterhouse.model.dimensions import PAYMENT_TYPES
from meterhouse.sources.archive import FEED_SCHEMA
from meterhouse.warehouse.tables import DIM_PAYMENT_TYPE, DIM_VENDOR
from tests.support.trips import arrow_table, as_delivered, at, trip

ZONE_SCHEMA = "locationid bigint, borough string, zone_name string, service_zone string"

LEGACY_SCHEMA = """
    source_file string, tpep_dropoff_datetime timestamp_ntz, tpep_pickup_datetime timestamp_ntz,
    dolocationid bigint, pulocationid bigint, payment_type bigint, vendorid bigint,
    total_amount double, tip_amount double, fare_amount double, trip_distance float,
    tariff_name string
"""

ZONES = [
    (1, "Harbour", "Old Town", "Core Zone"),
    (2, "Harbour", "Old Town", None),
    (3, "harbour ", "old town ", "Core Zone"),
    (4, "Heath", None, "Outer Zone"),
    (5, "Heath", "", "Outer Zone"),
    (-6, "", 'Åsk, "Upper"\nQuay\\', "NULL"),
    (7, "Unvisited", "Nowhere", "Outer Zone"),
    (264, "Unknown", "N/A", "N/A"),
    (5_000_000_000, "N/A", None, "N/A"),
]

NEXT_ZONES = [
    (1, "Harbour", "Old Town", "Core Zone"),
    (2, "Harbour", "Old Town", "Core Zone"),
    (4, "Heath", None, "Outer Zone"),
    (5, "Heath", None, "Outer Zone"),
    (264, "unknown", "N/A", "N/A"),
    (300, "Heath", "New Estate", None),
]

DRAFTS = {
    "sound.csv": ['1,A,"x, ""y""",', "", '"2", B ,N/A,NULL', '003,C,"","""x"""'],
    "a/b=c.csv": ["1,A,x,y"],
    "header_only.csv": [],
    "edited.csv": [
        *(
            "1,A,x,y",
            "01,,x,y",
            ",A,x,y",
            '"",,x,y',
            '2,"",x,y',
            "3,A,x",
            "4,A,x,y,z",
            " 5,A,x,y",
        ),
        *(
            "1234567890,A,x,y",
            '6,A,x"x,y',
            '7,A,"x"x,y',
            '8,A,x,"y',
            "-9,A,x,y",
            "٣,A,x,y",
            ",,,",
        ),
    ],
}

FILES = {
    "trip_feed": [
        *(
            f"tripdata_2024-{month}.parquet"
            for month in ("01", "02", "04", "05", "06", "13")
        ),
        *("extra #12024-041 [b].pq", "_no month"),
    ],
    "trip_redelivery": [
        *(f"tripdata_2024-{month}.parquet" for month in ("04", "05", "07", "13")),
        *("2024-05 second half.parquet", "tripdata_latest.parquet"),
    ],
    "trip_feed_legacy": ["tripdata_2023-12.parquet", "tripdata_2024-01.parquet"],
}

# Trips start within two hours of these timestamps. They cover both ends of the calendar, month
# boundaries, both DST transitions and one peak period with enough trips to meet every threshold.
STARTS = [
    *("2023-11-30 23:00", "2024-01-31 22:30", "2024-03-10 01:30", "2024-04-15 17:00"),
    *("2024-04-18 09:00", "2024-04-30 23:00", "2024-11-03 00:30", "2024-12-31 23:00"),
    *("2024-04-12 09:00",) * 6,
]

# A (zone ID, date) pair with no pickups or dropoffs.
CLOSURE = (2, date(2024, 4, 18))


def write_edge_case_archive(
    output_dir: Path, seed: int = 1, n_trips: int = 2500
) -> str:
    rng = Random(seed)
    base_trips = [_random_trip(rng) for _ in range(n_trips)]

    def make_feed_rows(name: str, n_variants: int) -> list[dict]:
        rows = [_random_variant(rng, rng.choice(base_trips)) for _ in range(n_variants)]
        rows += [trip("2024-04-12 09:30")] * (n_variants // 2)
        rng.shuffle(rows)
        return [
            as_delivered(row) | {"source_file": rng.choice(FILES[name])} for row in rows
        ]

    valid_month_rows = [as_delivered(trip("2024-08-02 10:00", source_month="2024-08"))]
    csv_lines = [
        (name, text)
        for name, draft in DRAFTS.items()
        for text in ("any,header", *draft)
    ]
    tables = {
        "trip_feed": (FEED_SCHEMA, make_feed_rows("trip_feed", n_trips * 2)),
        "trip_redelivery": (
            FEED_SCHEMA,
            make_feed_rows("trip_redelivery", n_trips) + valid_month_rows,
        ),
        "trip_feed_legacy": (
            LEGACY_SCHEMA,
            make_feed_rows("trip_feed_legacy", n_trips // 10),
        ),
        "zone_lookup": (ZONE_SCHEMA, ZONES),
        "zone_lookup_next": (ZONE_SCHEMA, NEXT_ZONES),
        "zone_csv_lines": (
            "line_id bigint, file_name string, line_text string",
            [(3 * i, *line) for i, line in enumerate(csv_lines)],
        ),
        "payment_codes": (
            DIM_PAYMENT_TYPE.ddl,
            [*PAYMENT_TYPES[:3], (3, "Cash", True, True)],
        ),
        "vendor_codes": (
            DIM_VENDOR.ddl,
            [(1, "Meters"), (2, "Cogs"), (6, "Cogs"), (7, "Idle")],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_trip(rng: Random) -> dict:
    def sample_value(typical: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.06 else typical)

    def sample_zone_id() -> int | None:
        zone_id = sample_value(
            [1, 1, 1, 2, 3, 4, 5, -6], [264, 5_000_000_000, 300, 300, 999, None]
        )
        return 1 if (zone_id, pickup.date()) == CLOSURE else zone_id

    pickup = at(
        sample_value(STARTS, ["1969-12-31 23:00", "2084-09-11 20:00"])
    ) + timedelta(
        seconds=300 * rng.randrange(24)
        + rng.choice([0, 0, 0, 0.000001, 0.25, 2, 4, 59])
    )
    duration = sample_value(
        [1, 300, 300, 302, 900, 1800, 4000], [0, -30, -90, 18_000, 18_059, 18_060]
    )
    fare = sample_value(
        [2.5, 10.0, 10.0, 12.25, 40.0], [0.0, -3.0, None, 95.0, 2.25, 1e6]
    )
    tip = sample_value([0.0, 2.0, 3.5], [None, -1.0])
    return trip(
        vendor_id=sample_value([1, 2, 2, 2], [6, 5, None]),
        pickup_datetime=sample_value([pickup], [pickup, None]),
        dropoff_datetime=sample_value(
            [pickup + timedelta(seconds=duration)], [pickup, None]
        ),
        passenger_count=sample_value([1, 2], [0, None]),
        trip_distance=sample_value(
            [0.0, 1.94, 2.0, 7.5], [None, -0.4, -0.0, 100.0, 100.5, math.nan]
        ),
        pickup_location_id=sample_zone_id(),
        dropoff_location_id=sample_zone_id(),
        payment_type=sample_value([1, 1, 1, 2, 3, 0], [6, 9, -1, None]),
        fare_amount=math.nan if pickup.month == 11 and rng.random() < 0.02 else fare,
        tip_amount=tip,
        surcharge_amount=sample_value([1.0], [None]),
        tolls_amount=sample_value([0.0], [None, 7.0]),
        total_amount=sample_value(
            [(fare or 0) + (tip or 0) + 1], [None, 0.0, -0.0, -4.0]
        ),
        meter_note=sample_value([None], ["", "É\n"]),
    )


def _random_variant(rng: Random, base_trip: dict) -> dict:
    """Return an exact duplicate, conflicting duplicate, rebill or reversal of the trip."""
    reversal = {
        name: -(base_trip[name] or 0.0) for name in ("fare_amount", "total_amount")
    }
    overrides = [
        *({},) * 12,
        *(
            {"tip_amount": None},
            {"payment_type": 2},
            {"passenger_count": 0},
            {"fare_amount": 9.5},
        ),
        *(
            {"trip_distance": 0.5},
            {"total_amount": 0.0},
            {"total_amount": -0.0},
            reversal,
            reversal,
        ),
    ]
    return base_trip | rng.choice(overrides)
