SELECT
    trip_sk,
    count() AS copies,
    count(DISTINCT source_month) AS months,
    min(source_month) AS first_month,
    max(source_month) AS last_month,
    count(DISTINCT (payment_type, passenger_count, trip_distance, fare_amount, tip_amount))
        AS variants
FROM ${judged_feed}
WHERE clean
GROUP BY trip_sk
HAVING copies > 1
