-- The rows of `trips` in the fact's columns.
FROM (
    SELECT
        trip_sk, source_month, pickup_date, pickup_location_id, dropoff_location_id, payment_type,
        vendor_id, pickup_hour, passenger_count, trip_distance, trip_minutes, COLUMNS('_amount')
    FROM trips
) AS fact (
    trip_sk, source_month, pickup_date_key, pickup_zone_key, dropoff_zone_key, payment_type_key,
    vendor_key
)
