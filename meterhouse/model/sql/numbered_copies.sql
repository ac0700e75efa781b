-- The clean rows of `raw`, numbered by preference among all copies and among those of one month.
WITH preferred AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY trip_sk
            ORDER BY source_month, payment_type, passenger_count, trip_distance, fare_amount,
                tip_amount
        ) AS copy_no
    FROM ${judged_rows}
    WHERE clean
)
SELECT *, rank() OVER (PARTITION BY trip_sk, source_month ORDER BY copy_no) AS copy_no_in_month
FROM preferred
