WITH gaps AS (
    SELECT
        *,
        epoch_us(pickup_datetime) - lag(epoch_us(pickup_datetime))
            OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS gap
    FROM ${silver_trips}
),
numbered AS (
    SELECT
        *,
        count() FILTER (gap > 900000000)
            OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM gaps
)
SELECT
    pickup_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count() AS trips, sum(total_amount) AS revenue
FROM numbered
GROUP BY pickup_location_id, spell
