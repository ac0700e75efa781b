WITH hours AS (
    SELECT
        borough, pickup_date_key, dayofweek(pickup_date_key) AS day_of_week, pickup_hour,
        count() AS pickups
    FROM ${fact_trip}
    JOIN zone_lookup ON locationid = pickup_zone_key
    GROUP BY ALL
),
weekdays AS (SELECT day_of_week, count(DISTINCT pickup_date_key) AS dates FROM hours GROUP BY ALL),
grid AS (
    SELECT borough, slot // 24 AS day_of_week, slot % 24 AS pickup_hour
    FROM (SELECT DISTINCT borough, unnest(range(168)) AS slot FROM zone_lookup)
)
SELECT
    borough, day_of_week::INTEGER AS day_of_week, pickup_hour,
    ifnull(sum(pickups), 0)::BIGINT AS trips,
    ifnull(dates, 0) AS days,
    trips / dates AS mean_trips,
    ifnull(max(pickups), 0) AS peak_trips,
    first(pickup_date_key ORDER BY pickups DESC, pickup_date_key) AS peak_date
FROM grid
LEFT JOIN hours USING (borough, day_of_week, pickup_hour)
LEFT JOIN weekdays USING (day_of_week)
GROUP BY borough, day_of_week, pickup_hour, dates
