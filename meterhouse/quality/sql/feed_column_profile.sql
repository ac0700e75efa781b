WITH raw AS ${raw_landing}
SELECT
    source_month, column_name, count() AS row_count, count() - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('_id|_count|_distance|_type|_amount')))
GROUP BY ALL
UNION ALL BY NAME
SELECT
    source_month, column_name, count() AS row_count, count() - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_time, max(value) AS max_time
FROM raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (pickup_datetime, dropoff_datetime))
GROUP BY ALL
