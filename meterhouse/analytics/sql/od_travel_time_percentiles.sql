WITH routes AS (
    SELECT
        pickup_zone_key, dropoff_zone_key, count() AS trips,
        list_sort(list(trip_minutes)) AS durations,
        list_sort(list(trip_distance)) AS distances,
        list_sort(list(fare_amount)) AS fares
    FROM ${fact_trip}
    GROUP BY ALL
)
SELECT
    pickup_zone_key, dropoff_zone_key, trips,
    durations[(50 * trips + 99) // 100] AS p50_minutes,
    durations[(90 * trips + 99) // 100] AS p90_minutes,
    durations[(99 * trips + 99) // 100] AS p99_minutes,
    distances[(50 * trips + 99) // 100] AS p50_distance,
    fares[(50 * trips + 99) // 100] AS p50_fare
FROM routes
