WITH events AS (
    SELECT
        unnest([pickup_location_id, dropoff_location_id]) AS zone_key,
        date_trunc('hour', unnest([pickup_datetime, dropoff_datetime])) AS hour_start,
        unnest([-1, 1]) AS cabs
    FROM ${silver_trips}
)
SELECT
    zone_key, hour_start,
    count() FILTER (cabs < 0) AS pickups,
    count() FILTER (cabs > 0) AS dropoffs,
    sum(cabs)::BIGINT AS net_flow,
    sum(sum(cabs)) OVER (PARTITION BY zone_key, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS day_net_flow
FROM events
GROUP BY zone_key, hour_start
