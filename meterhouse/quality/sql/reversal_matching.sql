WITH reversals AS (
    SELECT
        trip_sk AS reversal_sk, count() AS copies, min(source_month) AS reversal_month,
        -total_amount AS refund_amount,
        (pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, vendor_id) AS ride
    FROM ${judged_feed}
    WHERE fare_amount < 0 AND total_amount < 0
    GROUP BY ALL
)
SELECT reversal_sk, copies, reversal_month, refund_amount, trip_sk, source_month AS trip_month
FROM reversals
LEFT JOIN ${silver_trips} ON total_amount = refund_amount AND ride IS NOT DISTINCT FROM
    (pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, vendor_id)
