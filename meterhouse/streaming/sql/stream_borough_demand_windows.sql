WITH placed AS (
    SELECT
        borough, total_amount,
        time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM ${silver_trips}
    JOIN zone_lookup ON locationid = pickup_location_id
)
SELECT
    window_start, window_start + INTERVAL 1 HOUR AS window_end, borough,
    count() AS trips, sum(total_amount) AS revenue
FROM placed
GROUP BY ALL
