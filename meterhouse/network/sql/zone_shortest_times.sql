WITH RECURSIVE places AS (SELECT locationid FROM zone_lookup WHERE borough NOT IN ('Unknown', 'N/A')),
direct AS MATERIALIZED (
    SELECT pickup_zone_key AS from_zone_key, dropoff_zone_key AS to_zone_key, p50_minutes AS direct_minutes
    FROM ${od_travel_time_percentiles}
    WHERE trips >= 3 AND pickup_zone_key <> dropoff_zone_key
        AND pickup_zone_key IN (FROM places) AND dropoff_zone_key IN (FROM places)
),
-- Step n keeps the routes of n legs that are quicker than every route with fewer.
best (from_zone_key, to_zone_key, minutes, legs) USING KEY (from_zone_key, to_zone_key) AS (
    SELECT *, 1 FROM direct
    UNION ALL
    SELECT longer.*
    FROM (
        SELECT
            best.from_zone_key, direct.to_zone_key,
            min(best.minutes + direct_minutes) AS minutes, min(legs) + 1 AS legs
        FROM best JOIN direct ON direct.from_zone_key = best.to_zone_key
        WHERE best.from_zone_key <> direct.to_zone_key
        GROUP BY ALL
    ) AS longer
    LEFT JOIN recurring.best AS known USING (from_zone_key, to_zone_key)
    WHERE known.minutes IS NULL OR longer.minutes < known.minutes
)
FROM best LEFT JOIN direct USING (from_zone_key, to_zone_key)
