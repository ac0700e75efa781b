-- The rows of `raw` with everything that the rules derive from a single row.
SELECT
    *,
    CAST(floor(epoch(dropoff_datetime) / 60) - floor(epoch(pickup_datetime) / 60) AS BIGINT)
        AS trip_minutes,
    pickup_datetime::DATE AS pickup_date,
    hour(pickup_datetime) AS pickup_hour,
    md5(array_to_string(
        [ifnull(part, '_') FOR part IN [
            pickup_datetime::TEXT, dropoff_datetime::TEXT, pickup_location_id::TEXT,
            dropoff_location_id::TEXT, vendor_id::TEXT, total_amount::TEXT
        ]],
        '|'
    )) AS trip_sk,
    (fare_amount > 0) IS NOT TRUE AS bad_fare,
    (trip_distance >= 0 AND trip_distance <= 100) IS NOT TRUE AS bad_distance,
    (pickup_datetime < dropoff_datetime) IS NOT TRUE AS bad_time_order,
    (trip_minutes >= 0 AND trip_minutes <= 300) IS NOT TRUE AS bad_duration,
    NOT (bad_fare OR bad_distance OR bad_time_order OR bad_duration) AS clean,
    if(list_contains(zones, pickup_location_id), NULL, 'unknown_pickup_zone') AS pickup_issue,
    if(list_contains(zones, dropoff_location_id), NULL, 'unknown_dropoff_zone') AS dropoff_issue,
    if(pickup_date BETWEEN '2023-12-01' AND '2024-12-31', NULL, 'pickup_date_outside_calendar')
        AS date_issue,
    coalesce(pickup_issue, dropoff_issue, date_issue) IS NULL AS resolves
FROM (SELECT *, (SELECT list(locationid) FROM zone_lookup) AS zones FROM raw)
