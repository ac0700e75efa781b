WITH ends AS (
    SELECT
        *,
        unnest(['pickup', 'dropoff']) AS role,
        unnest([pickup_zone_key, dropoff_zone_key]) AS zone_key
    FROM ${fact_trip}
)
SELECT trip_sk, role, zone_key, zone_name AS zone, source_month, total_amount
FROM ends JOIN zone_lookup ON locationid = zone_key
WHERE zone_key NOT IN (SELECT locationid FROM zone_lookup_next)
