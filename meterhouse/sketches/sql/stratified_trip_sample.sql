WITH drawn AS (
    SELECT
        *,
        count() OVER stratum AS stratum_trips,
        least(stratum_trips, greatest(20, (stratum_trips + 99) // 100)) AS sample_size,
        rank() OVER (stratum ORDER BY trip_sk) AS draw
    FROM ${fact_trip}
    JOIN zone_lookup ON locationid = pickup_zone_key
    WINDOW stratum AS (PARTITION BY source_month, borough)
)
SELECT
    trip_sk, source_month, borough, stratum_trips, stratum_trips / sample_size AS weight,
    trip_distance, total_amount
FROM drawn
WHERE draw <= sample_size
