WITH fact AS ${fact_trip},
cells AS (
    SELECT
        source_month, pickup_borough, dropoff_borough,
        count() AS trips, sum(total_amount) AS revenue,
        60 * sum(trip_distance) / nullif(sum(trip_minutes), 0) AS mph
    FROM ${named_facts}
    GROUP BY ALL
)
SELECT
    there.*,
    100 * there.trips / sum(there.trips) OVER (PARTITION BY there.source_month, there.pickup_borough)
        AS origin_share_pct,
    ifnull(back.trips, 0) AS return_trips
FROM cells AS there
LEFT JOIN cells AS back ON back.source_month = there.source_month
    AND back.pickup_borough = there.dropoff_borough AND back.dropoff_borough = there.pickup_borough
