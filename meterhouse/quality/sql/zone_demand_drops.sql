WITH grid AS (
    SELECT locationid AS zone_key, unnest((SELECT list(date_key) FROM ${calendar_days})) AS date_key
    FROM zone_lookup
),
zone_days AS (
    SELECT
        zone_key, date_key, count(trip_sk) AS trips,
        ifnull(sum(count(trip_sk)) OVER (
            PARTITION BY zone_key ORDER BY date_key ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS prior_trips
    FROM grid
    LEFT JOIN ${fact_trip} ON pickup_zone_key = zone_key AND pickup_date_key = date_key
    GROUP BY zone_key, date_key
)
SELECT
    *,
    sum(trips) OVER (PARTITION BY date_key)::BIGINT AS city_trips,
    sum(prior_trips) OVER (PARTITION BY date_key)::BIGINT AS city_prior_trips,
    prior_trips * city_trips / nullif(city_prior_trips, 0) AS expected_trips
FROM zone_days
QUALIFY expected_trips >= 2 AND trips < expected_trips / 4
