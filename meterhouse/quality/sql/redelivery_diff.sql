WITH old AS (WITH raw AS ${raw_landing} FROM ${facts_within_months}),
new AS (WITH raw AS ${redelivered_rows} FROM ${facts_within_months}),
compared AS (
    SELECT
        source_month, trip_sk,
        CASE
            WHEN old.trip_sk IS NULL THEN 'added'
            WHEN new.trip_sk IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change,
        CASE WHEN change = 'changed' THEN concat_ws(
            ',',
            if(old.payment_type_key IS DISTINCT FROM new.payment_type_key, 'payment_type', NULL),
            if(old.passenger_count IS DISTINCT FROM new.passenger_count, 'passenger_count', NULL),
            if(old.trip_distance IS DISTINCT FROM new.trip_distance, 'trip_distance', NULL),
            if(old.fare_amount IS DISTINCT FROM new.fare_amount, 'fare_amount', NULL),
            if(old.tip_amount IS DISTINCT FROM new.tip_amount, 'tip_amount', NULL)
        ) END AS changed_columns,
        ifnull(old.pickup_date_key, new.pickup_date_key) AS pickup_date,
        ifnull(old.total_amount, new.total_amount) AS total_amount
    FROM old FULL JOIN new USING (source_month, trip_sk)
)
FROM compared
SEMI JOIN ${raw_landing} USING (source_month)
SEMI JOIN ${redelivered_rows} USING (source_month)
WHERE changed_columns IS DISTINCT FROM ''
