WITH fact AS ${fact_trip},
merged AS (
    SELECT *, 'inserted' AS action FROM zone_lookup_next ANTI JOIN zone_lookup USING (locationid)
    UNION ALL
    SELECT *, 'retired' FROM zone_lookup ANTI JOIN zone_lookup_next USING (locationid)
    UNION ALL
    SELECT *, 'unchanged' FROM (FROM zone_lookup_next INTERSECT FROM zone_lookup)
    UNION ALL
    SELECT *, 'updated'
    FROM (FROM zone_lookup_next EXCEPT FROM zone_lookup)
    SEMI JOIN zone_lookup USING (locationid)
)
SELECT
    locationid AS location_id, borough, zone_name AS zone, service_zone, action,
    (SELECT borough FROM zone_lookup WHERE locationid = merged.locationid) AS previous_borough,
    (SELECT count() FROM fact WHERE pickup_zone_key = locationid) AS pickups,
    (SELECT count() FROM fact WHERE dropoff_zone_key = locationid) AS dropoffs
FROM merged
