-- The daily report over `fact`.
SELECT
    pickup_date_key AS date_key,
    dayname(pickup_date_key) AS day_name,
    isodow(pickup_date_key) > 5 AS is_weekend,
    count() AS trips,
    sum(total_amount).round(2) AS revenue,
    (sum(if(trip_distance = 0, NULL, fare_amount)) / sum(trip_distance)).round(2)
        AS avg_fare_per_mile
FROM fact
GROUP BY pickup_date_key
