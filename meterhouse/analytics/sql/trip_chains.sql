WITH RECURSIVE claims AS MATERIALIZED ${next_pickup_wait},
links AS MATERIALIZED (
    SELECT next_trip_sk, first(trip_sk ORDER BY dropoff_datetime DESC, trip_sk) AS previous_sk
    FROM claims
    WHERE next_trip_sk IS NOT NULL
    GROUP BY next_trip_sk
),
walk (trip_sk, chain_sk, chain_position) AS (
    SELECT trip_sk, trip_sk, 1::BIGINT FROM claims ANTI JOIN links ON links.next_trip_sk = trip_sk
    UNION ALL
    SELECT next_trip_sk, chain_sk, chain_position + 1 FROM walk JOIN links ON previous_sk = trip_sk
)
SELECT *, count() OVER (PARTITION BY chain_sk) AS chain_trips
FROM walk
