WITH RECURSIVE fact AS MATERIALIZED (
    SELECT *, source_month = max(source_month) OVER () AS newest FROM ${fact_trip}
),
routes AS (
    SELECT
        pickup_zone_key, dropoff_zone_key,
        count() FILTER (NOT newest) AS base_trips,
        count() FILTER (newest) AS observed_trips,
        sum(observed_trips) OVER (PARTITION BY pickup_zone_key) AS pickups,
        sum(observed_trips) OVER (PARTITION BY dropoff_zone_key) AS dropoffs
    FROM fact
    GROUP BY pickup_zone_key, dropoff_zone_key
),
fitting AS (
    SELECT *, base_trips::DOUBLE AS cell, 0 AS scalings FROM routes WHERE base_trips > 0
    UNION ALL
    SELECT * REPLACE (
        if(cell = 0, 0, cell * if(
            scalings % 2 = 0,
            pickups / sum(cell) OVER (PARTITION BY pickup_zone_key),
            dropoffs / sum(cell) OVER (PARTITION BY dropoff_zone_key)
        )) AS cell,
        scalings + 1 AS scalings
    )
    FROM fitting
    WHERE scalings < 40
)
SELECT pickup_zone_key, dropoff_zone_key, base_trips, cell AS balanced_trips, observed_trips
FROM fitting
WHERE scalings = 40
