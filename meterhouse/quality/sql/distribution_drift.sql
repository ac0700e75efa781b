WITH fact AS ${fact_trip},
months AS (
    SELECT
        source_month,
        lag(source_month) OVER (ORDER BY source_month) AS previous_month,
        count() AS trips
    FROM fact
    GROUP BY source_month
),
binned AS (
    SELECT
        source_month, trip_sk,
        unnest(['fare_amount', 'trip_distance', 'trip_minutes', 'payment_type']) AS measure,
        unnest([
            floor(least(fare_amount, 90) / 10),
            floor(least(trip_distance, 18) / 2),
            floor(least(trip_minutes, 54) / 6),
            if(payment_type_key BETWEEN 0 AND 6, payment_type_key, 7)
        ]) AS bin
    FROM fact
),
bins AS (
    SELECT *, unnest(range(bin_count)) AS bin
    FROM (
        SELECT DISTINCT source_month, measure, if(measure = 'payment_type', 8, 10) AS bin_count
        FROM binned
    )
),
shares AS (
    SELECT
        source_month, previous_month, trips, measure, bin,
        (count(trip_sk) + 1) / (trips + bin_count) AS share
    FROM bins
    JOIN months USING (source_month)
    LEFT JOIN binned USING (source_month, measure, bin)
    GROUP BY source_month, previous_month, trips, measure, bin, bin_count
)
SELECT
    p.source_month, p.measure, p.previous_month, p.trips, q.trips AS previous_trips,
    sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares AS p
JOIN shares AS q ON (p.previous_month, p.measure, p.bin) = (q.source_month, q.measure, q.bin)
GROUP BY ALL
