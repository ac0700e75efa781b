WITH silver AS ${silver_trips}
SELECT
    one.trip_sk,
    other.trip_sk AS other_trip_sk,
    one.pickup_datetime = other.pickup_datetime AND one.dropoff_datetime = other.dropoff_datetime
        AS same_times,
    one.total_amount,
    other.total_amount AS other_total_amount
FROM silver AS one
JOIN silver AS other USING (pickup_location_id, dropoff_location_id)
WHERE one.trip_sk < other.trip_sk
    AND one.vendor_id IS NOT DISTINCT FROM other.vendor_id
    AND abs(epoch_us(one.pickup_datetime) - epoch_us(other.pickup_datetime)) <= 2000000
    AND abs(epoch_us(one.dropoff_datetime) - epoch_us(other.dropoff_datetime)) <= 2000000
