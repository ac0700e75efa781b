SELECT
    trip_sk, pickup_zone_key, dropoff_zone_key, fare_amount,
    p50_fare AS median_fare, trips AS pair_trips,
    if(fare_amount > p50_fare, 'high', 'low') AS direction
FROM ${fact_trip}
JOIN ${od_travel_time_percentiles} USING (pickup_zone_key, dropoff_zone_key)
WHERE trips >= 5 AND (fare_amount > 4 * p50_fare OR fare_amount < p50_fare / 4)
