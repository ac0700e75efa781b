WITH partnered AS (
    SELECT
        pickup_location_id, dropoff_location_id,
        count() OVER (
            PARTITION BY pickup_location_id, dropoff_location_id
            ORDER BY pickup_datetime
            RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
        ) - 1 AS partners
    FROM ${silver_trips}
)
SELECT
    pickup_location_id, dropoff_location_id,
    count() AS trips,
    count() FILTER (partners > 0) AS shareable_trips,
    (sum(partners) // 2)::BIGINT AS partner_pairs,
    max(partners) AS max_partners
FROM partnered
GROUP BY ALL
