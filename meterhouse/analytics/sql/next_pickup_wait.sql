WITH silver AS ${silver_trips},
pickups AS (
    SELECT pickup_location_id AS zone_id, pickup_datetime AS moment, min(trip_sk) AS first_sk
    FROM silver
    GROUP BY ALL
),
nearest AS (
    SELECT *, (epoch_us(moment) - epoch_us(dropoff_datetime)) / 1000000 AS wait
    FROM silver
    ASOF LEFT JOIN pickups ON zone_id = dropoff_location_id AND moment >= dropoff_datetime
)
SELECT
    trip_sk, dropoff_location_id, dropoff_datetime,
    if(wait <= 1800, first_sk, NULL) AS next_trip_sk,
    if(wait <= 1800, wait, NULL) AS wait_seconds
FROM nearest
