WITH events AS (
    SELECT unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS step
    FROM ${silver_trips}
),
loads AS (SELECT *, sum(step) OVER (ORDER BY moment)::BIGINT AS under_way FROM events)
SELECT
    moment::DATE AS date_key, count() AS trips, max(under_way) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM loads
WHERE step = 1
GROUP BY ALL
