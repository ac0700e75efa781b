-- The rows of `delivered` in the raw table's columns.
SELECT
    regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') AS source_month,
    vendorid AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    CAST(passenger_count AS DOUBLE) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    payment_type, fare_amount, tip_amount, total_amount
FROM delivered
