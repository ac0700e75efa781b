WITH fact AS ${fact_trip}
SELECT
    trip_sk, source_month, pickup_date_key, pickup_hour,
    dayname(pickup_date_key) AS day_name, isodow(pickup_date_key) > 5 AS is_weekend,
    pickup_borough, pickup_zone, pickup_service_zone,
    dropoff_borough, dropoff_zone, dropoff_service_zone,
    payment_type_name, is_metered, vendor_name, trip_distance, trip_minutes, COLUMNS('_amount')
FROM ${named_facts}
