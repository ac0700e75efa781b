WITH facts AS (
    FROM ${fact_trip} JOIN zone_lookup ON pickup_zone_key = locationid WHERE isfinite(total_amount)
),
steps AS (
    SELECT source_month AS month, lag(source_month) OVER (ORDER BY source_month) AS previous_month
    FROM (SELECT DISTINCT source_month FROM facts)
    QUALIFY previous_month IS NOT NULL
),
routes AS (
    SELECT
        month, previous_month, borough,
        count() FILTER (source_month = month) AS n_now,
        count() FILTER (source_month <> month) AS n_before,
        sum(total_amount) FILTER (source_month = month) AS now,
        sum(total_amount) FILTER (source_month <> month) AS before
    FROM facts JOIN steps ON source_month IN (month, previous_month)
    GROUP BY month, previous_month, borough, pickup_zone_key, dropoff_zone_key
)
SELECT
    month AS source_month, borough, previous_month,
    sum(n_now)::BIGINT AS trips,
    sum(n_before)::BIGINT AS previous_trips,
    ifnull(sum(now), 0) AS revenue,
    ifnull(sum(before), 0) AS previous_revenue,
    if(previous_trips = 0, revenue, (trips - previous_trips) * previous_revenue / previous_trips)
        AS volume_effect,
    ifnull(sum(n_now * (now / n_now - before / n_before)), 0) AS price_effect,
    revenue - previous_revenue - volume_effect - price_effect AS mix_effect
FROM routes
GROUP BY month, borough, previous_month
