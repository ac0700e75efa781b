SELECT
    source_month, pickup_zone_key,
    rank() OVER (zone_month ORDER BY total_amount DESC, trip_sk)::INTEGER AS trip_rank,
    trip_sk, dropoff_zone_key, trip_distance, total_amount,
    count() OVER zone_month AS zone_trips
FROM ${fact_trip}
WHERE total_amount IS NOT NULL
WINDOW zone_month AS (PARTITION BY source_month, pickup_zone_key)
QUALIFY trip_rank <= 5
