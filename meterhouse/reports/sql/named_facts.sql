-- The rows of `fact` with the attributes of their zones and codes.
FROM fact
LEFT JOIN zone_lookup AS origin (pickup_zone_key, pickup_borough, pickup_zone, pickup_service_zone)
    USING (pickup_zone_key)
LEFT JOIN zone_lookup AS goal (dropoff_zone_key, dropoff_borough, dropoff_zone, dropoff_service_zone)
    USING (dropoff_zone_key)
LEFT JOIN payment_codes USING (payment_type_key)
LEFT JOIN vendor_codes USING (vendor_key)
